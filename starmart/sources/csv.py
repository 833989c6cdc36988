"""Headed CSV files: landing sales batches and reading them back.

Landed files are written from Spark tasks, one folder per source system
and batch date (Hive-style ``source_system=<s>/batch_date=<d>``), so
landing any number of files is one distributed write and rewriting a
batch replaces only its folder. Values keep spaces, commas, quotes, line
breaks and Unicode; an empty field is NULL and a quoted empty field is
empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from starmart.functions.money import MONEY
from starmart.sources.feed import FEED_COLUMNS, MONEY_COLUMNS, batch_date, source_system

# Options that make a CSV round trip exact.
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    # An unquoted empty field is NULL; a quoted empty field ("") is empty text.
    # Spark would turn both into NULL if the null marker were the empty text,
    # so the marker is a control-character string that never occurs in data.
    "nullValue": "\u0001null\u0001",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}

# The declared schema of a landed sales CSV: money as exact two-decimal values.
SALES_CSV_SCHEMA = StructType(
    [
        StructField("segment", StringType()),
        StructField("country", StringType()),
        StructField("product", StringType()),
        StructField("discount_band", StringType()),
        StructField("units_sold", DoubleType()),
    ]
    + [StructField(c, MONEY) for c in MONEY_COLUMNS]
    + [
        StructField("sale_date", StringType()),
        StructField("month_number", IntegerType()),
        StructField("month_name", StringType()),
        StructField("year_number", IntegerType()),
    ]
)

SNAPSHOT_SCHEMA = StructType(
    [
        StructField("country", StringType()),
        StructField("region", StringType()),
        StructField("official_language", StringType()),
        StructField("currency", StringType()),
        StructField("population", LongType()),
        StructField("gdp_billion_usd", DoubleType()),
        StructField("as_of_date", StringType()),
        StructField("month_number", IntegerType()),
        StructField("month_name", StringType()),
        StructField("year_number", IntegerType()),
        StructField("last_updated", StringType()),
    ]
)


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read headed CSV with a declared schema (a ``StructType`` or DDL text), else inferred types."""
    reader = spark.read.options(**READ_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def land_sales_files(rows: DataFrame, folder: str) -> None:
    """Write sales lines as headed CSV, one folder per source system and batch date.

    ``rows`` holds feed lines with ``source_file`` (usually each file's
    latest landing). Batches present in ``rows`` are replaced; other
    batches already landed stay.
    """
    out = rows.select(
        *FEED_COLUMNS,
        source_system("source_file").alias("source_system"),
        batch_date("source_file").alias("batch_date"),
    )
    (
        out.hint("rebalance", "source_system", "batch_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**WRITE_OPTIONS)
        .partitionBy("source_system", "batch_date")
        .csv(folder)
    )


def landed_file() -> Column:
    """The name a landed file came with, from the names of its folders."""
    return F.concat(
        F.lit("landing/sales/"),
        F.col("source_system"),
        F.lit("/sales-data-"),
        F.date_format("batch_date", "yyyy-MM-dd"),
        F.lit(".csv"),
    )


def scan_landed_sales(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """Read landed sales CSV with the declared schema, adding ``source_file``.

    ``source_file`` is rebuilt from the folder names
    (``landing/sales/<system>/sales-data-<date>.csv``). With ``run_date``
    only that batch's folders are read.
    """
    df = scan_csv(spark, folder, StructType(SALES_CSV_SCHEMA.fields + [StructField("source_system", StringType()), StructField("batch_date", DateType())]))
    if run_date is not None:
        df = df.where(F.col("batch_date") == F.lit(str(run_date)).cast("date"))
    return df.select(landed_file().alias("source_file"), *[f.name for f in SALES_CSV_SCHEMA.fields])


def write_single_csv(df: DataFrame, folder: str, order) -> None:
    """Write ``df`` as one headed CSV file in ``folder``, its rows in the given order.

    Meant for small, already aggregated results (reports): all rows are brought to
    one task and sorted there, since parts of a sorted result may arrive in any order.
    """
    df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").options(**WRITE_OPTIONS).csv(folder)


def write_snapshot_file(df: DataFrame, folder: str, name: str) -> str:
    """Write snapshot rows as a headed CSV folder named like the snapshot file."""
    path = f"{folder.rstrip('/')}/{name}"
    df.select(*[f.name for f in SNAPSHOT_SCHEMA.fields]).coalesce(1).write.mode("overwrite").options(
        **WRITE_OPTIONS
    ).csv(path)
    return path
