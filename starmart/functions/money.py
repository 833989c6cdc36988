"""Money as exact two-decimal values.

Landed files carry money as floating point text. Casting to
``decimal(18,2)`` rounds each value half-up to cents once; sums then
stay exact (Spark widens a sum of ``decimal(18,2)`` to ``decimal(28,2)``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)


def to_money(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def ratio(numerator, denominator) -> Column:
    """Quotient as double; NULL for a zero or NULL denominator, never an error."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))
