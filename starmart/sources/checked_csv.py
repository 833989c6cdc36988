"""Loading sales files that may hold broken lines.

Every line is parsed once, with the declared types. Sound lines are stored typed; a
broken one is stored as the text it was, with its file and the reason. Both go to one
table in one write, in folders of their own, so readers of sound lines never open the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, StringType, StructField, StructType

from starmart.functions.money import TOTAL
from starmart.sources.csv import READ_OPTIONS, SALES_CSV_SCHEMA, landed_file

SOUND, TOO_FEW, TOO_MANY, BAD_VALUE = "sound", "too_few", "too_many", "bad_value"
_RAW = "raw_line"
_FOLDERS = [StructField("source_system", StringType()), StructField("batch_date", DateType())]
_STORED = StructType([StructField("source_file", StringType()), *SALES_CSV_SCHEMA.fields, StructField(_RAW, StringType()), StructField("state", StringType())])


def field_count(line) -> Column:
    """Fields of a CSV line; commas between quotes don't count."""
    return F.size(F.split(F.regexp_replace(line, '"[^"]*"', ""), ",", -1))


def load_checked_sales(spark: SparkSession, folder: str, table: str) -> None:
    """Load landed sales CSV files into ``table``, setting broken lines aside.

    A line is broken if it has too few or too many fields, or text other than a number in
    a number column. An empty field, quoted or not, is NULL and breaks nothing. The files lie in
    folders by source system and batch date, as landed. ``table`` is replaced.
    """
    # Java reads "5d" and "NaN" as doubles; as decimals only numbers pass.
    strict = [StructField(f.name, DecimalType(38, 18)) if f.dataType == DoubleType() else f for f in SALES_CSV_SCHEMA.fields]
    options = READ_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _RAW, "emptyValue": READ_OPTIONS["nullValue"]}
    lines = spark.read.options(**options).schema(StructType([*strict, StructField(_RAW, StringType()), *_FOLDERS])).csv(folder)
    fields, raw = field_count(_RAW), F.col(_RAW)
    state = F.when(raw.isNull(), SOUND).when(fields < len(strict), TOO_FEW).when(fields > len(strict), TOO_MANY).otherwise(BAD_VALUE)
    typed = [F.when(raw.isNull(), F.col(f.name)).cast(f.dataType).alias(f.name) for f in SALES_CSV_SCHEMA.fields]
    checked = lines.select(landed_file().alias("source_file"), *typed, _RAW, state.alias("state"))
    checked.write.mode("overwrite").partitionBy("state").parquet(table)


def _read(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(table)


def sound_lines(spark: SparkSession, table: str) -> DataFrame:
    """Sound lines with their declared types and ``source_file``."""
    return _read(spark, table).where(F.col("state") == SOUND).drop(_RAW, "state")


def broken_lines(spark: SparkSession, table: str) -> DataFrame:
    """Broken lines: ``source_file``, the ``reason`` and the ``raw_line`` as it was."""
    return _read(spark, table).where(F.col("state") != SOUND).select("source_file", F.col("state").alias("reason"), _RAW)


def file_quality(spark: SparkSession, table: str) -> DataFrame:
    """Per file, its sound lines, its broken lines by reason, and the sound lines' sales."""
    count = lambda state, name: F.count_if(F.col("state") == state).alias(name)
    return _read(spark, table).groupBy("source_file").agg(
        count(SOUND, "rows_loaded"), *(count(s, s) for s in (TOO_FEW, TOO_MANY, BAD_VALUE)), F.sum("sales").cast(TOTAL).alias("total_sales")
    )
