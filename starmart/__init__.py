"""starmart: a Spark-native daily sales ETL.

Dirty daily sales files and country reference snapshots go through a
bronze -> silver -> gold (star schema) -> reports flow. Every step is a
plain function from DataFrames to DataFrames built from Spark's own
column functions, so Catalyst can push filters, prune columns and fuse
projections, and the same code runs on a laptop or on a large cluster.

Packages:

- ``starmart.functions``: column expressions (dates, keys, money, hashing).
- ``starmart.sources``: reading the landed tables, CSV landing, snapshots
  and partitioned Parquet storage.
- ``starmart.operators``: cleaning, dimensional modelling, joins, reports,
  audits and defect injection.
- ``starmart.plans``: composed jobs (silver, gold, daily runs, reruns).
- ``starmart.streaming``: Structured Streaming versions of the ingest and
  report jobs.
"""

DATA_SOURCE = "ERP Global - Sales System"
