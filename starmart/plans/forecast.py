"""Forecasts of daily sales per country.

All countries share one weekly profile: how much each weekday sells compared with an
average day. A country's level is the median of its recent days, each divided by its
weekday's factor; the median holds against single large days and countries that
rarely buy. A forecast is the level times the weekday's factor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import TOTAL
from starmart.operators.joins import current_dimensions
from starmart.plans.landed import Landed

#: Days that a forecast is made for, and days before them that it is fitted on.
AHEAD = 28
FITTED = 20 * 7


def forecast_days(history: DataFrame, first: dt.date, days: int = AHEAD, fitted: int = FITTED) -> DataFrame:
    """Forecast ``sales`` for ``days`` from ``first`` on, for every country in ``history``.

    ``history`` has ``country``, ``date`` and ``sales``, one row per country and day
    with sales; other days count as 0. Returns ``country``, ``date`` and ``forecast``.
    """
    weekday = F.weekday("date").alias("weekday")
    between = lambda start, n: F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=n - 1))))
    start = first - dt.timedelta(days=fitted)
    countries = history.select("country").distinct()
    past = countries.select("country", between(start, fitted).alias("date")).join(history, ["country", "date"], "left")
    past = past.select("country", weekday, F.coalesce(F.col("sales").cast("double"), F.lit(0.0)).alias("sales"))
    profile = past.groupBy("weekday").agg(F.avg("sales").alias("usual"))
    profile = profile.select("weekday", F.try_divide("usual", F.avg("usual").over(Window.partitionBy())).alias("factor"))
    levels = past.join(profile, "weekday").groupBy("country").agg(F.coalesce(F.median(F.try_divide("sales", "factor")), F.lit(0.0)).alias("level"))
    ahead = levels.select("country", "level", between(first, days).alias("date")).withColumn("weekday", F.weekday("date"))
    return ahead.join(profile, "weekday").select("country", "date", (F.col("level") * F.coalesce("factor", F.lit(0.0))).alias("forecast"))


def forecast_country_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the last four weeks from the files before them, beside what was sold.

    Sales that arrive late count as sold on their own day, but only files with an
    earlier batch date shape the forecast.
    """
    landed = Landed(spark, root)
    first = landed.max_batch_date() - dt.timedelta(days=AHEAD - 1)
    earlier = F.col("_ingestion_date") < F.lit(first)
    sums = landed.fact.where("date_key is not null").groupBy("country_key", "date_key")
    sums = sums.agg(F.sum("sales").alias("s"), F.sum(F.when(earlier, F.col("sales"))).alias("e"), F.max(earlier).alias("known"))
    countries = current_dimensions(landed.dimensions(["dim_country"]))["dim_country"].where("country is not null")
    date = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("date")
    daily = sums.join(countries, "country_key").groupBy("country", date)
    daily = daily.agg(F.sum("s").alias("actual"), F.sum("e").alias("sales"), F.max("known").alias("known"))
    forecasts = forecast_days(daily.where("known").select("country", "date", "sales"), first)
    joined = forecasts.join(daily.select("country", "date", "actual"), ["country", "date"], "left")
    return joined.select("country", "date", "forecast", F.coalesce("actual", F.lit(0)).cast(TOTAL).alias("actual"))
