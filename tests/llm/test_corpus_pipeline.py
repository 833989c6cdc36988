"""The stages one after another: what each must drop, and what it must leave."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm.tables import documents


def test_all_stages(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = documents(spark, root)
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        new = stage(spark, docs, root).cache()
        assert new.columns == docs.columns and 0.7 * docs.count() < new.count() <= docs.count(), name
        docs = new
    assert docs.count() < before
    got = corpus_pipeline.run(spark, root)
    assert got.columns == [*docs.columns, "taken"] and got.where("taken <= 0").count() == 0
    assert got.join(docs, "doc_id", "left_anti").where("doc_id is not null").count() == 0


def test_odd_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    clean = " ".join(f"w{i}" for i in range(80))
    rows = [(1, clean), (1, clean), (2, clean + " end"), (None, "no id"), (None, "no id"), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], documents(spark, root).schema).withColumn("score", F.lit("clashes"))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), root).collect() == [], name
        assert stage(spark, docs, root).count() >= 2, name
    assert sorted(r.doc_id or 0 for r in corpus_pipeline.drop_near_duplicates(spark, docs, root).collect()) == [0, 0, 1, 3, 4]


def test_what_each_stage_drops(spark, data_dir):
    """Stages on documents made up for the test, with columns named like those that stages add."""
    rng = random.Random(5)
    some = lambda n: " ".join(f"w{rng.randrange(9000)}" for _ in range(n))
    item = spark.read.parquet(f"{data_dir}/sf0.01/benchmark.parquet").where("length(text) > 100").first().text
    passage, page = some(40), some(200)
    rows = [page, f"{page} end", f"{some(30)} {passage} {some(30)}", f"{some(30)} {passage}", f"{some(20)} {item} {some(9)}", None, "", some(30_000), some(50)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, taken string, kept string, id string, tag string"
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), *"abcd") for i, t in enumerate(rows)], schema)
    root = f"{data_dir}/sf0.01"
    ids = lambda df: sorted(r.doc_id for r in df.collect())

    stages = dict(corpus_pipeline.STAGES)
    assert ids(stages["near_duplicates"](spark, docs, root)) == [0, 2, 3, 4, 5, 6, 7, 8]
    assert ids(stages["decontamination"](spark, docs, root)) == [0, 1, 2, 3, 5, 6, 7, 8]
    cut = {r.doc_id: r for r in stages["repeated_passages"](spark, docs, root).collect()}
    assert len(cut[2].text.split()) == 60 and len(cut[3].text.split()) == 30 and cut[3].n_chars == len(cut[3].text)
    assert all(cut[i].text == rows[i] for i in (4, 5, 6, 7, 8)) and list(cut[2].asDict()) == docs.columns
    mixed = stages["mixing"](spark, docs, root)
    assert mixed.columns == [*(c for c in docs.columns if c != "taken"), "taken"] and not {5, 6} & set(ids(mixed))

    toxic = {r.doc_id for r in spark.read.parquet(f"{root}/labels.parquet").where("toxic = 1").collect()}
    everything = documents(spark, root).withColumns({"score": F.lit("a"), "id": F.lit("b")})
    left = set(ids(stages["toxicity"](spark, everything, root)))
    assert len(toxic & left) <= 0.3 * len(toxic) and len(left) >= 0.9 * (everything.count() - len(toxic))
