"""Partitioned Parquet storage for the silver and gold layers.

Tables are partitioned by processing date (``_ingestion_date``), never by
sale date, so a daily run writes one partition and the number of
partitions grows with days, not with late or malformed sale dates.

Writes are safe to repeat: a run replaces only the partitions it
carries (dynamic partition overwrite), or exactly one named batch
(``replace_batch``), which also clears a batch whose rerun has no rows.
There is no transaction log, so the fact is written last and a stopped
run is repaired by running the batch again.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

BATCH = "_ingestion_date"


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's tables, under the session's checkpoint folder.

    The checkpoint folder (``spark.checkpoint.dir``) is the shared storage
    the cluster names for durable intermediate data; the job never picks a
    machine-local folder itself.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")
    return f"{base.rstrip('/')}/starmart/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared work folder and read it back.

    The result no longer depends on the executors that computed it. Later plans
    read it instead of its sources, and know its size when they choose a join.
    """
    path = work_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(
    df: DataFrame,
    path: str,
    by: str = BATCH,
    scope: str = "partition",
    fmt: str = "parquet",
) -> None:
    """Write ``df`` partitioned by ``by``.

    ``scope="partition"`` replaces only the partitions present in ``df``;
    ``scope="table"`` replaces the whole table. Rows are rebalanced on the
    partition column first: adaptive execution splits a hot batch over
    several tasks and merges small ones, so each partition gets a few
    well-sized files instead of one file per task.
    """
    if scope not in ("partition", "table"):
        raise ValueError(f"unknown scope: {scope}")
    mode = "dynamic" if scope == "partition" else "static"
    (
        df.hint("rebalance", by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(by)
        .format(fmt)
        .save(path)
    )


def append_partitions(df: DataFrame, path: str, by: str = BATCH, fmt: str = "parquet") -> None:
    df.hint("rebalance", by).write.mode("append").partitionBy(by).format(fmt).save(path)


def replace_batch(df: DataFrame, path: str, batch_value, by: str = BATCH, fmt: str = "parquet") -> int:
    """Replace exactly one batch partition with ``df``'s rows (possibly none).

    Writing the partition folder itself clears a batch even when the new
    rows are empty, which a dynamic overwrite would leave untouched.
    Returns the rows written, counted while writing.
    """
    target = f"{path.rstrip('/')}/{by}={batch_value}"
    rows = df.drop(by) if by in df.columns else df
    seen = Observation()
    rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt).save(target)
    metrics = observed_metrics(seen)
    return metrics["rows"] if metrics else rows.count()


def write_batches(df: DataFrame, path: str, batches=None, by: str = BATCH, fmt: str = "parquet") -> int:
    """Replace the batches in ``df``, and clear listed ``batches`` it has no rows for.

    One distributed write replaces every batch present (dynamic partition
    overwrite). A batch in ``batches`` that ends up with no rows is then
    replaced by an empty partition if it is stored, so a rerun never leaves stale rows.
    The set of batches written is collected while writing (it is bounded
    by the number of processing dates). Returns the rows written.
    """
    seen = Observation()
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"), F.collect_set(F.col(by)).alias("batches"))
    write_partitions(observed, path, by, "partition", fmt)
    metrics = observed_metrics(seen)
    if metrics is None:
        counts = df.groupBy(by).count().collect()
        metrics = {"rows": sum(r[1] for r in counts), "batches": [r[0] for r in counts]}
    written = {str(b) for b in metrics["batches"]}
    for b in sorted({str(x) for x in (batches or [])} - written):
        if table_exists(df.sparkSession, f"{path.rstrip('/')}/{by}={b}"):
            replace_batch(df.limit(0), path, b, by, fmt)
    return metrics["rows"]


def observed_metrics(seen: Observation):
    """Metrics gathered while writing, or None when Spark reported none.

    Spark drops the metrics of a plan that it knows to be empty, and then fails an
    assertion when they are read.
    """
    try:
        return seen.get
    except Py4JJavaError as error:
        if "AssertionError" not in str(error.java_exception):
            raise
        return None


def read_table(spark: SparkSession, path: str, by: str = BATCH, fmt: str = "parquet", schema=None) -> DataFrame:
    """The whole stored table; the partition column comes back as a date.

    With ``schema`` (which must include the partition column) an emptied
    table reads as no rows instead of failing schema inference.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if by in df.columns:
        df = df.withColumn(by, F.col(by).cast("date"))
    return df


def read_partition(spark: SparkSession, path: str, batch_value, by: str = BATCH, fmt: str = "parquet") -> DataFrame:
    """Rows of one batch, reading only that partition's folder.

    The folder is opened directly (with ``basePath`` so the partition
    column is kept), so neither the other partitions' files nor their
    folder listing are touched. A missing batch gives no rows.
    """
    return read_partitions(spark, path, [batch_value], by, fmt)


def read_partitions(spark: SparkSession, path: str, batch_values, by: str = BATCH, fmt: str = "parquet") -> DataFrame:
    """Rows of the listed batches only, read by opening just their folders."""
    batch_values = [str(v) for v in batch_values]
    root = path.rstrip("/")
    wanted = [f"{root}/{by}={v}" for v in batch_values]
    present = [p for p in wanted if table_exists(spark, p)]
    if not present:
        full = read_table(spark, path, by, fmt)
        return full.where(F.lit(False))
    df = spark.read.format(fmt).option("basePath", root).load(present)
    return df.withColumn(by, F.col(by).cast("date"))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
