"""Strict date parsing and calendar parts.

Sale dates arrive as text in several forms. Only two are accepted, and
each only when it covers the whole text with a four-digit year and
two-digit month and day that form a real calendar date. The regular
expression guard rejects near misses (single digits, spaces, times,
five-digit years) that a lenient parser would accept; parsing
then rejects impossible dates such as 30 February without failing the
query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted sale-date formats, in the order they are tried:
# (label, Spark datetime pattern, whole-text guard).
ISO = ("iso", "yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
DAY_FIRST = ("day_first", "dd/MM/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$")
SALE_DATE_FORMATS = (ISO, DAY_FIRST)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_with(c, fmt: tuple[str, str, str]) -> Column:
    """Date from text in one format, NULL unless the whole text fits."""
    c = _col(c)
    _, pattern, guard = fmt
    # A cast reads ISO dates several times as fast as a pattern does.
    return F.when(c.rlike(guard), c.try_cast("date") if pattern == ISO[1] else F.try_to_date(c, pattern))


def parse_date(c, formats=SALE_DATE_FORMATS) -> Column:
    """First format that parses the text; NULL when none does."""
    return F.coalesce(*[parse_with(c, f) for f in formats])


def parsed_format(c, formats=SALE_DATE_FORMATS) -> Column:
    """Label of the format that parsed the text, NULL when none did."""
    expr = None
    for f in formats:
        cond = parse_with(c, f).isNotNull()
        expr = F.when(cond, F.lit(f[0])) if expr is None else expr.when(cond, F.lit(f[0]))
    return expr


def iso_date(text) -> Column:
    """A strict ``yyyy-MM-dd`` date, used for dates inside file names."""
    return parse_with(text, ISO)


def date_key(c) -> Column:
    """The date as the integer yyyyMMdd; NULL for a NULL date."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_name(c) -> Column:
    """Full English month name, such as September."""
    return F.date_format(_col(c), "MMMM")


def calendar_parts(c) -> dict[str, Column]:
    """Calendar attributes derived from the date itself."""
    c = _col(c)
    return {
        "date_text": F.date_format(c, "yyyy-MM-dd"),
        "day": F.dayofmonth(c),
        "month_number": F.month(c),
        "month_name": month_name(c),
        "year": F.year(c),
    }
