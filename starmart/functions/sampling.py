"""Repeatable hash sampling.

A row's bucket depends only on its values and a salt, never on
partitioning or row order, so equal rows are sampled together and a
rerun picks the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_value(salt: str, columns) -> Column:
    """First eight hex digits of md5(salt|c1|c2|...) as an unsigned number.

    NULL parts are left out of the joined text.
    """
    parts = [F.lit(salt)] + [F.col(c) if isinstance(c, str) else c for c in columns]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def sampled(h: Column, percent: int = 5) -> Column:
    return (h % 100) < percent
