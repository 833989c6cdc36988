"""Reading input tables and keeping intermediate ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.storage import work_root
from starmart.sources.tables import read_table


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared work folder and read it back.

    The result no longer depends on the executors that computed it, and later
    steps read it instead of planning its sources again.
    """
    path = f"{work_root(df.sparkSession, 'llm')}/{name}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
