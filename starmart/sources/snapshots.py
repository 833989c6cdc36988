"""Country reference snapshots.

Each snapshot file is a full copy of the country list, named
``countries-data-<yyyy-MM-dd>.csv``. A file whose name is not exactly that
form with a real calendar date is ignored. The snapshot in effect on a
date is the valid file dated that day, else the latest valid earlier one;
a file dated after the day is never used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import iso_date, month_name
from starmart.sources.csv import SNAPSHOT_SCHEMA, scan_csv

SNAPSHOT_COLUMNS = (
    "country",
    "region",
    "official_language",
    "currency",
    "population",
    "gdp_billion_usd",
    "as_of_date",
    "month_number",
    "month_name",
    "year_number",
    "last_updated",
)
_SNAPSHOT_NAME = r"^countries-data-([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"


def snapshot_date(source_file="source_file"):
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return iso_date(F.regexp_extract(c, _SNAPSHOT_NAME, 1))


def valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Rows of validly named snapshot files, with ``snapshot_date``."""
    return snapshots.withColumn("snapshot_date", snapshot_date()).where(
        F.col("snapshot_date").isNotNull()
    )


def snapshot_periods(snapshots: DataFrame) -> DataFrame:
    """One row per valid snapshot: the half-open range of days it covers.

    ``valid_until`` is the next snapshot's date (NULL for the latest).
    The window runs over the distinct snapshot dates only, a handful of
    rows of reference data.
    """
    dates = valid_snapshots(snapshots).select("snapshot_date").distinct()
    return dates.withColumn(
        "valid_until", F.lead("snapshot_date").over(Window.orderBy("snapshot_date"))
    )


def snapshot_for_dates(dates: DataFrame, snapshots: DataFrame, date_col: str) -> DataFrame:
    """Add ``snapshot_date``, the snapshot in effect, to each row of ``dates``.

    A range join against the small period table: each date matches at
    most one period, so no pairs are multiplied. Dates before the first
    snapshot get no match and are dropped.
    """
    periods = snapshot_periods(snapshots)
    d = F.col(date_col)
    cond = (d >= periods["snapshot_date"]) & (
        periods["valid_until"].isNull() | (d < periods["valid_until"])
    )
    return dates.join(periods, cond, "inner").drop("valid_until")


def snapshot_in_effect(snapshots: DataFrame, run_date) -> DataFrame:
    """Rows of the snapshot in effect on ``run_date``, with ``snapshot_date``.

    Fails when no valid snapshot is dated on or before ``run_date``.
    """
    run_date = _as_date(run_date)
    valid = valid_snapshots(snapshots)
    latest = (
        valid.where(F.col("snapshot_date") <= F.lit(run_date))
        .agg(F.max("snapshot_date").alias("d"))
        .first()["d"]
    )
    if latest is None:
        raise FileNotFoundError(f"no valid country snapshot on or before {run_date}")
    return valid.where(F.col("snapshot_date") == F.lit(latest)).select(
        "snapshot_date", *SNAPSHOT_COLUMNS
    )


def refresh_snapshot(
    snapshots: DataFrame,
    run_date,
    source: DataFrame | None = None,
    max_age_days: int = 180,
) -> tuple[DataFrame, bool]:
    """The snapshot in effect after a refresh check, and whether it was renewed.

    When no valid snapshot is dated on or before ``run_date``, or the latest
    is more than ``max_age_days`` old, a new snapshot dated ``run_date`` is
    made from ``source`` (by default the rows of the latest snapshot) with
    its date columns set to ``run_date``. Otherwise the stored one is reused.
    """
    run_date = _as_date(run_date)
    valid = valid_snapshots(snapshots)
    latest = (
        valid.where(F.col("snapshot_date") <= F.lit(run_date))
        .agg(F.max("snapshot_date").alias("d"))
        .first()["d"]
    )
    if latest is not None and (run_date - latest).days <= max_age_days:
        current = valid.where(F.col("snapshot_date") == F.lit(latest))
        return current.select("snapshot_date", *SNAPSHOT_COLUMNS), False
    if source is None:
        if latest is None:
            raise FileNotFoundError(f"no snapshot to refresh from on or before {run_date}")
        source = valid.where(F.col("snapshot_date") == F.lit(latest))
    return restamped(source, run_date), True


def restamped(rows: DataFrame, run_date) -> DataFrame:
    """Snapshot rows with all their dates set to ``run_date``."""
    d = F.lit(_as_date(run_date))
    text = F.date_format(d, "yyyy-MM-dd")
    return rows.select(
        d.alias("snapshot_date"),
        "country",
        "region",
        "official_language",
        "currency",
        "population",
        "gdp_billion_usd",
        text.alias("as_of_date"),
        F.month(d).alias("month_number"),
        month_name(d).alias("month_name"),
        F.year(d).alias("year_number"),
        text.alias("last_updated"),
    )


def snapshot_file_name(run_date) -> str:
    return f"countries-data-{_as_date(run_date).isoformat()}.csv"


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def read_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot files landed as headed CSV folders under ``folder``.

    Each file lives in its own folder named like the file; the name
    becomes ``source_file`` so the same validity rules apply.
    """
    df = scan_csv(spark, folder.rstrip("/") + "/*", SNAPSHOT_SCHEMA)
    return df.withColumn("source_file", F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1))
