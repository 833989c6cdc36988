"""Held-out accuracy of language identification, and its defined odd cases."""

from starmart.llm.language_id import document_languages, identify_languages
from starmart.llm.tables import documents


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = document_languages(spark, root).where("held_out").join(documents(spark, root).select("doc_id", "lang"), "doc_id").where("lang is not null and lang_pred <> 'und'")
    right, n = got.selectExpr("sum(int(lang = lang_pred))", "count(*)").first()
    assert n > 2000 and right / n > 0.97


def test_odd_texts(spark, texts):
    known = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("the house", "en"), (None, "de"), ("x", None)])]
    known = spark.createDataFrame(known, "doc_id long, text string, lang string")
    got = identify_languages(texts([None, "", "12 !?", "und die Katze", "漢字", "the dog " * 20_000, "a"]), known).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got[:4]] == ["und", "und", "und", "de"]
    assert got[4].lang_pred in ("de", "en") and got[4].rejected
    assert got[5].lang_pred == "en" and all(0 <= r.score <= 1 for r in got)
    assert [r.lang_pred for r in identify_languages(texts(["a", None]), known.limit(0)).collect()] == ["und", "und"]
    assert identify_languages(texts(["a"]).limit(0), known).collect() == []
