"""The landed sales feed: files, landings and batch dates.

Each row is one line of a landed CSV file, tagged with the file's path
(``source_file``) and the time that copy landed (``landed_at``). A file
may land more than once; the latest landing replaces earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 16 columns of a landed sales CSV, in file order.
FEED_COLUMNS = (
    "segment",
    "country",
    "product",
    "discount_band",
    "units_sold",
    "manufacturing_price",
    "sale_price",
    "gross_sales",
    "discounts",
    "sales",
    "cogs",
    "profit",
    "sale_date",
    "month_number",
    "month_name",
    "year_number",
)
MONEY_COLUMNS = (
    "manufacturing_price",
    "sale_price",
    "gross_sales",
    "discounts",
    "sales",
    "cogs",
    "profit",
)
MEASURES = ("units_sold", "gross_sales", "discounts", "sales", "cogs", "profit")

FEED_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("segment", StringType()),
        StructField("country", StringType()),
        StructField("product", StringType()),
        StructField("discount_band", StringType()),
        StructField("units_sold", DoubleType()),
    ]
    + [StructField(c, DoubleType()) for c in MONEY_COLUMNS]
    + [
        StructField("sale_date", StringType()),
        StructField("month_number", IntegerType()),
        StructField("month_name", StringType()),
        StructField("year_number", IntegerType()),
    ]
)

_BATCH_NAME = r"sales-data-([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"
_SYSTEM = r"([^/]+)/[^/]+$"


def batch_date(source_file="source_file") -> Column:
    """The batch (run) date: the yyyy-MM-dd in the file name."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, _BATCH_NAME, 1).try_cast("date")


def source_system(source_file="source_file") -> Column:
    """The folder just before the file name."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, _SYSTEM, 1)
