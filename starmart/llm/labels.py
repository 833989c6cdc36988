"""Labelled rows to learn from, and those held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored


def held_out(id_col: str, parts: int, part: int) -> Column:
    """True for the documents whose labels must not be learned from (about 1 in ``parts``).

    A row without an id counts as held out.
    """
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(True))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts and 0/1 labels of at most ``limit`` labelled documents that are not held out.

    The documents are chosen by a hash of their ids, so every run learns from the
    same ones. The bounded list of ids is broadcast, so only chosen texts are
    shuffled. Of equal texts one stays. An id with conflicting labels counts as
    labelled 1.
    """
    usable = labels.where(F.col(label).isNotNull() & ~held_out("doc_id", 3, 1))
    chosen = usable.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))
    chosen = chosen.groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(limit)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    return stored(texts.groupBy("text").agg(F.max("label").alias("label")).select("label", "text"), "labelled")
