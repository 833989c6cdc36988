"""Repeatable defect injection, to test cleaning rules on clean data.

Each defect hits a hash sample of rows: a row is sampled when the first
eight hex digits of md5(salt|values...) modulo 100 fall under the
percentage. The choice depends only on the row's values and the salt, so
it is the same on every run, for any partitioning or row order, and equal
rows are sampled together. Each salt draws an independent sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import ISO, parse_with
from starmart.functions.sampling import hash_value, sampled

# The values that identify a sales line for sampling, in hashing order.
LINE_VALUES = ("source_file", "segment", "country", "product", "discount_band", "sale_date")


def inject_nulls(df: DataFrame, salts: dict[str, str], id_columns=LINE_VALUES, percent: int = 5) -> DataFrame:
    """Blank each column in ``salts`` (column -> salt) on its own sample.

    Adds a boolean ``<column>_blanked`` per column. The hash is taken
    from the original values, so the samples do not influence each other.
    """
    flags = {c: sampled(hash_value(salt, id_columns), percent) for c, salt in salts.items()}
    out = df.withColumns({f"{c}_blanked": flag for c, flag in flags.items()})
    return out.withColumns({c: F.when(~F.col(f"{c}_blanked"), F.col(c)) for c in salts})


def inject_variants(
    df: DataFrame,
    column: str,
    aliases: DataFrame,
    id_columns=LINE_VALUES,
    salt: str = "alias",
    percent: int = 5,
) -> DataFrame:
    """Swap a sample of canonical values for one of their known spellings.

    ``aliases`` holds (alias, country). A sampled row whose value has n
    spellings takes the one at position floor(h / 100) mod n of the
    spellings sorted in binary order; others keep their value. Adds
    ``variant`` (the new value) and keeps the original in ``column``.
    """
    spellings = aliases.groupBy(F.col("country").alias("__canonical")).agg(F.sort_array(F.collect_list("alias")).alias("__spellings"))
    h = hash_value(salt, id_columns)
    joined = df.withColumn("__h", h).join(spellings, F.col(column) == F.col("__canonical"), "left")
    pick = F.element_at("__spellings", (F.floor(F.col("__h") / 100) % F.size("__spellings")).cast("int") + 1)
    variant = F.when(sampled(F.col("__h"), percent) & F.col("__spellings").isNotNull(), pick).otherwise(F.col(column))
    return joined.withColumn("variant", variant).drop("__h", "__canonical", "__spellings")


def inject_date_drift(
    df: DataFrame,
    column: str = "sale_date",
    id_columns=LINE_VALUES,
    salt: str = "date",
    percent: int = 5,
) -> DataFrame:
    """Rewrite a sample of ISO dates as dd/MM/yyyy; adds ``rewritten``.

    Dates are first normalised to yyyy-MM-dd (the hash uses that text);
    text that is not a strict ISO date is left alone and never sampled.
    """
    d = parse_with(column, ISO)
    iso_text = F.date_format(d, "yyyy-MM-dd")
    out = df.withColumn(column, F.coalesce(iso_text, F.col(column)))
    flag = d.isNotNull() & sampled(hash_value(salt, id_columns), percent)
    out = out.withColumn("rewritten", flag)
    return out.withColumn(column, F.when(F.col("rewritten"), F.date_format(d, "dd/MM/yyyy")).otherwise(F.col(column)))
