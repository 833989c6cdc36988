"""Per-file streaming state kept in a table partitioned by batch date.

Each micro-batch brings whole landings. For every file in it, the rows
that file contributed before (from an earlier landing) are replaced by
the contribution of its latest landing. The state lives in a Parquet
table partitioned by the file's batch date, so a micro-batch rewrites
only the few partitions its files belong to. Rewriting is idempotent: if
a micro-batch is run again after a failure, the same contributions
replace the same files and nothing is doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources import storage
from starmart.sources.landings import index_landings

PART = "batch_date"


def replace_file_contributions(
    batch: DataFrame,
    state_path: str,
    contribute: Callable[[DataFrame, DataFrame, DataFrame | None, str], DataFrame],
) -> None:
    """Merge one micro-batch into the per-file state table.

    ``contribute(batch, index, stored, state_path)`` maps the micro-batch's rows
    (all landings in it; most contributions use each file's latest), the index
    of its landings and the stored state of its batch dates (or None) to
    contribution rows, which must carry ``source_file``, ``landed_at`` and ``batch_date``.
    A stored contribution of the same file with a later ``landed_at`` wins,
    so landings that arrive out of order cannot roll a file back.
    """
    spark = batch.sparkSession
    index = index_landings(batch)
    files = index.where("latest").select("source_file", F.col("landed_at").alias("new_landed_at"), PART)
    dates = sorted({r[0] for r in files.select(PART).distinct().collect() if r[0] is not None})
    present = [d.isoformat() for d in dates if storage.table_exists(spark, f"{state_path}/{PART}={d.isoformat()}")]
    # The merge replaces the partitions it reads, so those few are copied first; new rows are written once.
    stored = storage.stored(storage.read_partitions(spark, state_path, present, by=PART), "replaced-state") if present else None
    fresh = contribute(batch, index, stored, state_path)
    if stored is not None:
        marked = stored.join(files.drop(PART), "source_file", "left")
        keep_old = marked.where(
            F.col("new_landed_at").isNull() | (F.col("landed_at") > F.col("new_landed_at"))
        ).drop("new_landed_at")
        newer_stored = stored.groupBy("source_file").agg(F.max("landed_at").alias("stored_at"))
        fresh = (
            fresh.join(newer_stored, "source_file", "left")
            .where(F.col("stored_at").isNull() | (F.col("landed_at") >= F.col("stored_at")))
            .drop("stored_at")
        )
        merged = keep_old.unionByName(fresh.select(*keep_old.columns), allowMissingColumns=False)
    else:
        merged = fresh
    storage.write_batches(merged, state_path, batches=[d.isoformat() for d in dates], by=PART)
    index.select("source_file", "landed_at", PART).write.mode("append").parquet(landings_path(state_path))


def landings_path(state_path: str) -> str:
    return f"{state_path.rstrip('/')}-landings"


def landings(spark, state_path: str) -> DataFrame:
    """Every landing seen so far, whether or not any of its rows was kept.

    A micro-batch that is repeated after a stop lists its landings again.
    """
    return spark.read.parquet(landings_path(state_path))


def run_stream(
    source: DataFrame,
    state_path: str,
    checkpoint: str,
    contribute: Callable[[DataFrame, DataFrame, DataFrame | None, str], DataFrame],
    name: str,
) -> None:
    """Process everything available in ``source`` and stop (``availableNow``).

    Progress is saved in ``checkpoint``; starting again with the same
    folder resumes after the last committed micro-batch.
    """

    def each_batch(df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            return
        replace_file_contributions(df, state_path, contribute)

    query = (
        source.writeStream.queryName(name)
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def contributions(spark, state_path: str) -> DataFrame:
    return storage.read_table(spark, state_path, by=PART)
