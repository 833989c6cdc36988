"""Reading and writing tables: the landed feed, CSV files, snapshots, Parquet storage."""
