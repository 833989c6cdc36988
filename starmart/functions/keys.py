"""Surrogate keys computed from natural keys.

Dimensions and facts compute the same key from the same text, so loading
a fact needs no lookup against its dimensions. CRC-32 gives a 32-bit key
(collisions become likely near 77,000 distinct values); ``xxhash64`` is
available for large dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(c, method: str = "crc32") -> Column:
    """Key of a text column; NULL text gives a NULL key.

    ``crc32`` is the IEEE CRC-32 of the UTF-8 bytes as an unsigned number.
    """
    c = F.col(c) if isinstance(c, str) else c
    if method == "crc32":
        return F.crc32(c.cast("binary"))
    if method == "xxhash64":
        return F.when(c.isNotNull(), F.xxhash64(c))
    raise ValueError(f"unknown key method: {method}")
