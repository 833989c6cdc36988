"""A stored lakehouse: landed CSV, silver and gold Parquet, dated report folders.

Layout under one root folder::

    landing/sales/source_system=<s>/batch_date=<d>/   headed CSV per file
    landing/countries/countries-data-<d>.csv/          refreshed snapshots
    silver/sales, silver/countries                     partitioned by _ingestion_date
    gold/dim_*, gold/fact_sales                        partitioned by _ingestion_date
    gold/report_sums                                   each batch's part in the reports
    current/dim_*                                      one row per key, latest batch wins
    reports/<run_date>/<report>/                       one headed CSV each
    runs/_ingestion_date=<d>/                          completion ledger

Every write for a batch replaces that batch's partition only, so a run
can be repeated, backfilled or resumed after a stop without doubling or
losing rows. The run date is always an argument, never the clock. Reports
over all history add up the stored sums per batch and join them to the
current dimensions, so a daily run reads no earlier batch's facts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.operators import reports as report_ops
from starmart.operators.joins import merge_versions
from starmart.operators.model import GOLD_TABLES, gold_tables
from starmart.plans.silver import silver_countries, silver_sales
from starmart.sources import storage
from starmart.sources.csv import land_sales_files, scan_landed_sales, write_single_csv, write_snapshot_file
from starmart.sources.feed import batch_date
from starmart.sources.landings import index_landings, latest_dated, latest_landing
from starmart.sources.snapshots import read_snapshot_files, restamped, snapshot_file_name, snapshot_in_effect, valid_snapshots

DIMENSION_TABLES = GOLD_TABLES[:-1]
SILVER_TABLES = ("silver_sales", "silver_countries")


class StopRequested(RuntimeError):
    """Raised by a step hook to stop a run part-way; the run can be resumed."""


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


class Lakehouse:
    """Paths and batch operations of one stored lakehouse.

    ``gold_mode`` is ``replace_batch`` (a rerun replaces the batch) or
    ``append`` (a rerun adds its rows again, as a plain append would).
    """

    def __init__(self, spark: SparkSession, root: str, gold_mode: str = "replace_batch"):
        if gold_mode not in ("replace_batch", "append"):
            raise ValueError(f"unknown gold mode: {gold_mode}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.gold_mode = gold_mode

    @property
    def landing_sales(self) -> str:
        return f"{self.root}/landing/sales"

    @property
    def landing_countries(self) -> str:
        return f"{self.root}/landing/countries"

    def path(self, table: str) -> str:
        if table in SILVER_TABLES:
            return f"{self.root}/silver/{table.split('_', 1)[1]}"
        if table in GOLD_TABLES or table == "report_sums":
            return f"{self.root}/gold/{table}"
        if table == "runs":
            return f"{self.root}/runs"
        raise KeyError(table)

    def report_folder(self, run_date) -> str:
        return f"{self.root}/reports/{as_date(run_date).isoformat()}"

    def exists(self, table: str) -> bool:
        return storage.table_exists(self.spark, self.path(table))

    def table(self, table: str) -> DataFrame:
        return storage.read_table(self.spark, self.path(table))

    def batch(self, table: str, run_date) -> DataFrame:
        """One batch of a stored table; only that partition's files are read."""
        return storage.read_partition(self.spark, self.path(table), as_date(run_date).isoformat())

    def holds_any(self, dates) -> bool:
        """Whether gold tables of any of these batches were written before, in full or in part."""
        if not self.exists("dim_country"):
            return False
        return len(dates) > 1 or storage.table_exists(self.spark, f"{self.path('dim_country')}/{storage.BATCH}={as_date(dates[0]).isoformat()}")

    def stored_snapshots(self) -> DataFrame:
        """Country snapshots that runs have written, with ``source_file``."""
        return read_snapshot_files(self.spark, self.landing_countries)

    def refresh_snapshots(self, source: DataFrame, dates, max_age_days: int = 180) -> list[dt.date]:
        """Store a fresh country snapshot for each run date whose latest stored one is too old.

        Fresh rows come from the latest valid file in ``source`` dated on or before the
        run date, restamped with that date. Returns the run dates a snapshot was
        written for; repeating a call writes nothing.
        """
        valid = lambda snapshots: {r[0] for r in valid_snapshots(snapshots).select("snapshot_date").distinct().collect()}
        stored = valid(self.stored_snapshots()) if storage.table_exists(self.spark, self.landing_countries) else set()
        offered, written = valid(source), []
        for d in sorted(as_date(x) for x in dates):
            newest = max((s for s in stored if s <= d), default=None)
            if newest is not None and (d - newest).days <= max_age_days:
                continue
            if not any(s <= d for s in offered):
                raise FileNotFoundError(f"no valid country snapshot on or before {d}")
            rows = restamped(snapshot_in_effect(source, d), d)
            write_snapshot_file(rows, self.landing_countries, snapshot_file_name(d))
            stored.add(d)
            written.append(d)
        return written

    def scan_landed(self, run_date=None) -> DataFrame:
        """Landed sales lines read back with the declared CSV schema."""
        return scan_landed_sales(self.spark, self.landing_sales, run_date)

    def write(self, df: DataFrame, table: str, run_date=None, batches=None) -> int:
        """Store rows of one batch (``run_date``) or of many (``batches`` to clear)."""
        if run_date is not None:
            return storage.replace_batch(df, self.path(table), as_date(run_date).isoformat())
        return storage.write_batches(df, self.path(table), batches)

    def _store_one(self, name: str, df: DataFrame, run_date=None, batches=None) -> int:
        if self.gold_mode == "append":
            seen = Observation()
            storage.append_partitions(df.observe(seen, F.count(F.lit(1)).alias("rows")), self.path(name))
            metrics = storage.observed_metrics(seen)
            return metrics["rows"] if metrics else df.count()
        return self.write(df, name, run_date, batches)

    def store_gold(self, tables: dict[str, DataFrame], run_date=None, batches=None, on_step=None, sums: bool = True) -> dict[str, int]:
        """Store the dimensions given (as concurrent Spark jobs), then the fact last.

        The fact is written only after every dimension write has finished,
        so a stop in between never leaves facts without their dimensions. Its sums by
        the keys of the reports are stored just before it, from the same input, unless
        ``sums`` is unset.
        """
        counts = {}
        dims = [t for t in DIMENSION_TABLES if t in tables]
        with ThreadPoolExecutor(max_workers=max(1, len(dims))) as pool:
            futures = {name: pool.submit(self._store_one, name, tables[name], run_date, batches) for name in dims}
            for name in dims:
                counts[name] = futures[name].result()
        for name in dims:
            if on_step:
                on_step(name)
        if "fact_sales" in tables:
            if sums:
                self._store_one("report_sums", report_ops.key_sums(tables["fact_sales"], batch=storage.BATCH), run_date, batches)
            counts["fact_sales"] = self._store_one("fact_sales", tables["fact_sales"], run_date, batches)
            if on_step:
                on_step("fact_sales")
        return counts

    def damaged_batches(self) -> DataFrame:
        """Batches whose stored facts differ from the sums kept when they were written."""
        kept = self.table("report_sums").where("keys = 'date'").groupBy(F.col(storage.BATCH).alias("batch_date"))
        kept = kept.agg(F.sum("rows").alias("rows_recorded"), F.sum("s").cast("decimal(28,2)").alias("sales_recorded"))
        found = self.table("fact_sales").groupBy(F.col(storage.BATCH).alias("batch_date"))
        found = found.agg(F.count(F.lit(1)).alias("rows_found"), F.sum("sales").cast("decimal(28,2)").alias("sales_found"))
        both = kept.join(found, "batch_date", "full").fillna(0, ["rows_recorded", "rows_found"])
        same = F.col("rows_recorded").eqNullSafe(F.col("rows_found")) & F.col("sales_recorded").eqNullSafe(F.col("sales_found"))
        return both.where(~same).select("batch_date", "rows_recorded", "rows_found", "sales_recorded", "sales_found")

    def merge_dimensions(self, dims: dict[str, DataFrame], rebuild: bool) -> None:
        """Merge the dimension rows of new batches into the current tables.

        ``rebuild`` merges all stored batches anew instead, because some of the new
        ones were stored before: attributes they no longer hold have to go again.
        """

        def merge(name: str) -> None:
            path = f"{self.root}/current/{name}"
            kept = not rebuild and storage.table_exists(self.spark, path)
            merged = merge_versions(self.spark.read.parquet(path) if kept else None, self.table(name) if rebuild else dims[name], name)
            if kept:
                merged = storage.stored(merged, name)  # its old content is replaced
            merged.coalesce(1).write.mode("overwrite").parquet(path)

        with ThreadPoolExecutor(max_workers=len(DIMENSION_TABLES)) as pool:
            for job in [pool.submit(merge, name) for name in DIMENSION_TABLES]:
                job.result()

    def current_dimensions(self) -> dict[str, DataFrame]:
        """The stored current tables: one row per key, with all ``versions`` it had."""
        return {name: self.spark.read.parquet(f"{self.root}/current/{name}") for name in DIMENSION_TABLES}

    def gold(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in GOLD_TABLES}

    def reports(self) -> dict[str, DataFrame]:
        """The four reports over all stored history, from sums per batch and current dimensions."""
        sums, current = self.table("report_sums"), self.current_dimensions()
        return {name: report_ops.build_report(name, sums, current) for name in report_ops.REPORTS}

    def export_reports(self, run_date) -> dict[str, int]:
        """Write each report as one headed CSV in the run date's folder, rows in order."""
        folder = self.report_folder(run_date)

        def export(name: str, df: DataFrame) -> int:
            seen = Observation()
            write_single_csv(df.observe(seen, F.count(F.lit(1)).alias("rows")), f"{folder}/{name}", report_ops.report_order(name))
            metrics = storage.observed_metrics(seen)
            return metrics["rows"] if metrics else df.count()

        reports = self.reports()
        with ThreadPoolExecutor(max_workers=len(reports)) as pool:
            futures = {name: pool.submit(export, name, df) for name, df in reports.items()}
            return {name: f.result() for name, f in futures.items()}

    def mark_done(self, run_date) -> None:
        self.record_done([run_date])

    def record_done(self, dates) -> None:
        """Append completed batch dates to the run ledger (one small file per call).

        The ledger only grows; a date recorded twice is still one date.
        """
        rows = [(as_date(d),) for d in dates]
        if rows:
            done = self.spark.createDataFrame(rows, "run_date date").coalesce(1)
            done.write.mode("append").parquet(self.path("runs"))

    def done_dates(self) -> set[dt.date]:
        if not self.exists("runs"):
            return set()
        return {r[0] for r in self.spark.read.parquet(self.path("runs")).distinct().collect()}


def _batch_frame(spark: SparkSession, dates: Iterable) -> DataFrame:
    return spark.createDataFrame([(as_date(x),) for x in dates], "batch_date date")


def batch_rows(feed: DataFrame, run_date) -> DataFrame:
    """Lines of the files whose batch date is ``run_date``.

    The suffix filter on ``source_file`` reaches the Parquet scan; the
    strict date check then rejects look-alike names.
    """
    d = as_date(run_date).isoformat()
    return feed.where(F.col("source_file").endswith(f"sales-data-{d}.csv")).where(
        batch_date() == F.lit(d).cast("date")
    )


def run_batch(
    house: Lakehouse,
    feed: DataFrame,
    aliases: DataFrame,
    snapshots: DataFrame,
    run_date,
    on_step: Callable[[str], None] | None = None,
    export: bool = True,
    refresh: bool = False,
) -> dict[str, int]:
    """Process one batch date end to end: land, silver, gold (fact last), reports.

    Returns the rows stored for the batch per table and the rows of each
    report. Fails when no sales file has the batch date. With ``refresh`` the
    run keeps its own country snapshots: it renews a stale one from ``snapshots``
    and uses what is stored, as later runs will. ``on_step`` is
    called after each step with its name, which lets a caller stop a run
    part-way; running the batch again replaces whatever was written.
    """
    spark = house.spark
    step = on_step or (lambda name: None)
    d = as_date(run_date)
    lines = batch_rows(feed, d)
    landings = index_landings(lines)
    if landings.isEmpty():
        raise FileNotFoundError(f"no sales file for batch date {d}")
    land_sales_files(latest_landing(lines, landings), house.landing_sales)
    step("land")
    counts = {"silver_sales": house.write(silver_sales(house.scan_landed(d), aliases), "silver_sales", d)}
    step("silver_sales")
    if refresh:
        house.refresh_snapshots(snapshots, [d])
        snapshots = house.stored_snapshots()
    countries = silver_countries(_batch_frame(spark, [d]), snapshots, aliases)
    counts["silver_countries"] = house.write(countries, "silver_countries", d)
    step("silver_countries")
    tables = gold_tables(house.batch("silver_sales", d), house.batch("silver_countries", d))
    again = house.holds_any([d])
    counts.update(house.store_gold(tables, d, on_step=step))
    house.merge_dimensions(tables, rebuild=again)
    step("current_dimensions")
    if export:
        counts.update(house.export_reports(d))
        step("reports")
    house.mark_done(d)
    step("done")
    return counts


def load_batches(
    house: Lakehouse,
    feed: DataFrame,
    aliases: DataFrame,
    snapshots: DataFrame,
    dates: Iterable | None = None,
    record: bool = True,
    land: bool = True,
    tables=SILVER_TABLES + GOLD_TABLES,
    reports: bool = True,
    landings: DataFrame | None = None,
) -> list[dt.date]:
    """Process many batch dates at once through landing, silver and gold.

    The stored result equals running each batch on its own, since a batch
    depends only on its own files and the snapshot in effect, but it costs
    one distributed write per table instead of one per batch. With
    ``dates`` only those batches are processed; dates without a file are
    skipped. With ``record`` the batches are marked complete in the run
    ledger. With ``land`` the files are landed as CSV and silver is read
    from them; without it silver is cleaned straight from the feed rows.
    ``tables`` names the stored tables to write; gold is built from stored
    silver when silver is written, else from silver cleaned in the same
    plan. ``reports`` keeps the tables up to date that reports read. ``landings`` is
    the feed's index of landings, if the caller has it. Returns the batch dates
    processed.
    """
    spark = house.spark
    wanted = None if dates is None else sorted({as_date(x) for x in dates})
    if wanted == []:
        return []
    if landings is None:
        landings = index_landings(feed if wanted is None else feed.where(batch_date().isin(wanted)))
    elif wanted is not None:
        landings = landings.where(F.col("batch_date").isin(wanted))
    processed = sorted(r[0] for r in landings.where("batch_date is not null").select("batch_date").distinct().collect())
    if not processed:
        return []
    batches = _batch_frame(spark, processed)
    if land:
        land_sales_files(latest_landing(feed, landings), house.landing_sales)
        cleaned = silver_sales(house.scan_landed().where(batch_date().isin(processed)), aliases)
    else:
        cleaned = silver_sales(latest_dated(feed, landings), aliases, batch="batch_date")
    silver = {
        "silver_sales": cleaned,
        "silver_countries": silver_countries(batches, snapshots, aliases),
    }
    stored = [t for t in SILVER_TABLES if t in tables]
    # The two silver tables are independent, so they are written as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, len(stored))) as pool:
        for job in [pool.submit(house.write, silver[t], t, None, processed) for t in stored]:
            job.result()
    for t in stored:
        silver[t] = storage.read_partitions(spark, house.path(t), processed)
    sales, countries = silver["silver_sales"], silver["silver_countries"]
    gold = [t for t in GOLD_TABLES if t in tables]
    if gold:
        again = house.holds_any(processed)
        built = gold_tables(sales, countries, names=gold)
        house.store_gold(built, batches=processed, sums=reports)
        if reports and len(gold) == len(GOLD_TABLES):
            house.merge_dimensions(built, rebuild=again)
    if record:
        house.record_done(processed)
    return processed


def repair_batches(house: Lakehouse, feed: DataFrame, aliases: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Rebuild the stored facts of damaged batches, and no others; returns what was found."""
    found = storage.stored(house.damaged_batches(), "damaged-batches")
    dates = [r.batch_date for r in found.select("batch_date").collect()]
    load_batches(house, feed, aliases, snapshots, dates, record=False, land=False, tables=("fact_sales",))
    return found


def run_batches(
    house: Lakehouse,
    feed: DataFrame,
    aliases: DataFrame,
    snapshots: DataFrame,
    dates: Iterable,
    on_step: Callable[[dt.date, str], None] | None = None,
    resume: bool = False,
) -> list[dt.date]:
    """Run ``dates`` one by one in ascending order, each as ``run_batch``.

    With ``resume`` the batches already recorded as complete are skipped,
    so a stopped sequence restarts at its first incomplete batch and
    redoes that batch's partial writes.
    """
    done = house.done_dates() if resume else set()
    ran = []
    for d in sorted({as_date(x) for x in dates}):
        if d in done:
            continue
        hook = (lambda step, _d=d: on_step(_d, step)) if on_step else None
        run_batch(house, feed, aliases, snapshots, d, on_step=hook)
        ran.append(d)
    return ran
