"""Edge cases of the building blocks, on small rows built here."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date, parsed_format
from starmart.functions.keys import surrogate_key
from starmart.operators.clean import canonicalize_values, drop_incomplete, repair_by_ratio
from starmart.operators.joins import current_version, price_lookup, star_join
from starmart.operators.reports import report_from_facts, report_order
from starmart.sources.csv import SALES_CSV_SCHEMA, scan_csv, write_single_csv, WRITE_OPTIONS


def test_strict_dates(spark):
    texts = ["2024-03-05", "05/03/2024", "5/3/2024", "2024-3-5", "05/03/24", "31/02/2024",
             "03/25/2024", " 2024-03-05", "2024-03-05 10:00", "", "4 Mar 2025", "12024-03-05", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.s: (r.d, r.f) for r in df.select("s", parse_date("s").alias("d"), parsed_format("s").alias("f")).collect()}
    assert got["2024-03-05"] == (dt.date(2024, 3, 5), "iso")
    assert got["05/03/2024"] == (dt.date(2024, 3, 5), "day_first")
    for t in texts[2:]:
        assert got[t] == (None, None), t


def test_aliases_exact(spark):
    aliases = spark.createDataFrame([("Brasil", "Brazil"), ("USA", "United States")], "alias string, country string")
    df = spark.createDataFrame([("Brasil",), ("brasil",), (" Brazil",), (None,), ("USA",)], "country string")
    got = [r.country for r in canonicalize_values(df, "country", aliases).collect()]
    assert sorted(got, key=str) == sorted(["Brazil", "brasil", " Brazil", None, "United States"], key=str)


def test_drop_incomplete(spark):
    df = spark.createDataFrame([(None, "p", 1.0), ("c", None, 1.0), ("c", "p", None)], "country string, product string, units double")
    assert drop_incomplete(df).collect() == [("c", "p", None)]


def test_repair_units(spark):
    df = spark.createDataFrame([(None, 1500.0, 15.0), (7.0, 1500.0, 15.0), (7.0, 1500.0, 0.0)], "units_sold double, gross_sales double, sale_price double")
    assert [r.units_sold for r in repair_by_ratio(df).collect()] == [100.0, 100.0, None]
    assert [r.units_sold for r in repair_by_ratio(df, only_missing=True).collect()] == [100.0, 7.0, 7.0]


def test_crc32_keys(spark):
    values = ["USA", "United States", "São Paulo", "123456789", "", None, "plumless", "buckeroo"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.k for r in df.select("v", surrogate_key("v").alias("k")).collect()}
    assert got["USA"] == 91966168 and got["United States"] == 80572487
    assert got["São Paulo"] == 2474974865 and got["123456789"] == 3421780262
    assert got[""] == 0 and got[None] is None
    assert got["plumless"] == got["buckeroo"] == 1306201125


def test_star_join_never_multiplies(spark):
    fact = spark.createDataFrame([(1, 10.0), (2, 5.0), (None, 1.0), (9, 2.0)], "product_key long, sales double")
    dim = spark.createDataFrame(
        [("A", decimal.Decimal("1.00"), decimal.Decimal("2.00"), 1, dt.date(2024, 1, 1)),
         ("A", decimal.Decimal("1.50"), decimal.Decimal("2.50"), 1, dt.date(2024, 2, 1)),
         ("B", decimal.Decimal("3.00"), decimal.Decimal("4.00"), 2, dt.date(2024, 1, 1))],
        "product string, manufacturing_price decimal(18,2), sale_price decimal(18,2), product_key long, _ingestion_date date",
    )
    out = star_join(fact, {"dim_product": dim}).collect()
    assert len(out) == 4
    a = [r for r in out if r.product_key == 1][0]
    assert a.sale_price == decimal.Decimal("2.50")
    assert [r.product for r in out if r.product_key in (None, 9)] == [None, None]


def test_price_versions(spark):
    prices = spark.createDataFrame(
        [(1, "P", 1.0, 2.0, dt.date(2024, 1, 1)), (2, "P", 1.5, 2.5, dt.date(2024, 6, 1))],
        "price_id long, product string, manufacturing_price double, sale_price double, valid_from date",
    )
    sales = spark.createDataFrame(
        [("P", dt.date(2023, 12, 31)), ("P", dt.date(2024, 5, 31)), ("P", dt.date(2024, 6, 1)), ("Q", dt.date(2024, 6, 1))],
        "product string, date date",
    )
    got = {(r.product, r.date): r.price_id for r in price_lookup(sales, prices).collect()}
    assert got == {("P", dt.date(2023, 12, 31)): None, ("P", dt.date(2024, 5, 31)): 1,
                   ("P", dt.date(2024, 6, 1)): 2, ("Q", dt.date(2024, 6, 1)): None}


def test_csv_round_trip(spark, tmp_path):
    # Made-up sales lines with awkward text: quotes, commas, padding, empty text, NULLs.
    row = ("Gov ", 'A "quoted", name', None, "None", None) + (decimal.Decimal("1.10"),) * 7 + ("", 3, "März", 2025)
    df = spark.createDataFrame([row, row], SALES_CSV_SCHEMA)
    path = str(tmp_path / "csv")
    df.write.options(**WRITE_OPTIONS).csv(path)
    back = scan_csv(spark, path, SALES_CSV_SCHEMA).collect()
    assert back == [tuple(row)] * 2


def test_report_order_survives_the_file(spark, tmp_path):
    fact = spark.createDataFrame(
        [(1, 1, 5.0, 1.0, 1.0), (2, 1, 5.0, 1.0, 1.0), (3, 1, None, 1.0, 1.0), (1, 2, 7.0, 1.0, 1.0)],
        "country_key long, product_key long, sales double, profit double, units_sold double",
    ).withColumn("sales", F.col("sales").cast("decimal(18,2)")).withColumn("profit", F.col("profit").cast("decimal(18,2)"))
    countries = spark.createDataFrame(
        [(1, "B", "r", "l", "c", 1), (2, "A", "r", "l", "c", 1), (3, "C", "r", "l", "c", 1)],
        "country_key long, country string, region string, official_language string, currency string, population long",
    )
    products = spark.createDataFrame([(1, "p", None, None), (2, "q", None, None)],
                                     "product_key long, product string, manufacturing_price decimal(18,2), sale_price decimal(18,2)")
    report = report_from_facts("report_country_product", fact, {"dim_country": countries, "dim_product": products})
    expected = [(r.country, r.product) for r in report.collect()]
    assert expected == [("B", "q"), ("A", "p"), ("B", "p"), ("C", "p")]
    path = str(tmp_path / "r")
    write_single_csv(report, path, report_order("report_country_product"))
    back = spark.read.options(header="true").csv(path).collect()
    assert [(r.country, r.product) for r in back] == expected


def test_current_version_prefers_latest_then_greatest(spark):
    dim = spark.createDataFrame(
        [(1, "x", 5, dt.date(2024, 1, 2)), (1, "x", 7, dt.date(2024, 1, 2)), (1, "x", 9, dt.date(2024, 1, 1))],
        "k long, a string, b long, _ingestion_date date",
    )
    got = current_version(dim, "k", ["a", "b"]).collect()
    assert [(r.k, r.b) for r in got] == [(1, 7)]
