"""Prepares a document table for training a language model.

``run`` applies the stages in order. Each works on all that its predecessor kept,
and its result is stored before the next one starts, so a stopped run loses one
stage at most. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import document_key, find_leaks
from starmart.llm.minhash_dedup import near_duplicates
from starmart.llm.mixing import mix_sources
from starmart.llm.repeated_passages import remove_repeats
from starmart.llm.tables import documents, read_table, stored
from starmart.llm.toxicity import score_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a toxicity score under 0.7."""
    return score_documents(docs, read_table(spark, root, "labels")).where("score < 0.7").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates; documents without an id all stay."""
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    one_each = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one_each.select(*docs.columns).union(docs.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages of 35 or more words that occur elsewhere too.

    Texts without such a passage stay as they are, and ``n_chars`` follows the text.
    """
    cut = remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("document.text"))
    new = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length("kept_text").cast("long")).otherwise(F.col("document.n_chars"))}
    return cut.select(*(new.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item, edited copies included."""
    leaks = find_leaks(docs, read_table(spark, root, "benchmark")).select("id", "tag")
    keyed = docs.select(F.struct("*").alias("document"), *document_key("doc_id", "text"))
    return keyed.join(leaks, ["id", "tag"], "left_anti").select("document.*")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the mix of sources takes, and how many of their words, repeats counted.

    Documents without words give none and go. ``taken`` replaces a column of that name.
    """
    taken = mix_sources(docs).where("taken > 0").groupBy("doc_id", "tag").agg(F.max("taken").alias("taken"))
    keyed = docs.select(F.struct("*").alias("document"), F.hash("text").alias("text_tag"))
    joined = keyed.join(taken, F.col("document.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("text_tag") == F.col("tag")))
    return joined.select(*(F.col("document")[c].alias(c) for c in docs.columns if c != "taken"), "taken")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
