"""Held-out accuracy of the quality and toxicity scores, and their odd cases."""

import itertools

import numpy as np

from starmart.llm.quality import _buckets, document_quality, index_vectors, score_quality, word_vectors
from starmart.llm.tables import documents, read_table
from starmart.llm.toxicity import chain_logits, document_toxicity, score_toxicity, telling_features
from starmart.llm.words import LETTER_CLASS, find_words


def held_out_rates(spark, root, job, label):
    """Shares of held-out documents of label 1, and of label 0, that are predicted right."""
    rows = job(spark, root).where("held_out").join(read_table(spark, root, "labels"), "doc_id").select("predicted", label).collect()
    return [np.mean([r.predicted == r[label] for r in rows if r[label] == value]) for value in (1, 0)]


def test_held_out_quality(spark, data_dir):
    good, bad = held_out_rates(spark, f"{data_dir}/sf0.1", document_quality, "quality")
    assert good > 0.98 and bad > 0.9


def test_held_out_toxicity(spark, data_dir):
    toxic, clean = held_out_rates(spark, f"{data_dir}/sf0.1", document_toxicity, "toxic")
    assert toxic > 0.75 and clean > 0.98  # in these texts chance syllables often look like toxic words


def test_toxic_words_are_located(spark, texts):
    # Invented chat lines; "blorg" stands for an insult.
    good = ["have a nice day. see you", "what a fool i was to walk the dog. yes", "you are fine today"]
    labelled = [(0, f"{g} {i}") for i in range(60) for g in good] + [(1, f"{g}! blorg. {g} blorgish fool. {g}") for g in good * 20]
    labelled = spark.createDataFrame(labelled, "label int, text string")
    rows = [None, "", "é: hello BLORG", "have a nice day", "12 .. !", "fine day. " * 30_000, "blorg. blorg, hi blorg"]
    got = {r.document.doc_id: r for r in score_toxicity(texts(rows), labelled).collect()}
    found = {i: [(rows[i] or "")[s.start : s.stop].lower() for s in got[i].toxic_spans] for i in got}
    assert found[2][0].endswith("blorg") and not any(found[i] for i in (0, 1, 3, 4, 5))
    assert got[6].score > got[3].score and got[0].score == got[1].score and all(0 <= r.score <= 1 for r in got.values())
    assert score_toxicity(texts(rows).limit(0), labelled).collect() == []
    assert {r.score for r in score_toxicity(texts(rows), labelled.limit(0)).collect()} == {0.0}


def test_few_toxic_labels(spark, texts, data_dir):
    # Invented chat lines; "blorg" stands for an insult.
    labelled = [(0, f"have a nice day {i}. see you there") for i in range(40)] + [(1, f"have a nice day, blorg{' ' * i}. see you") for i in range(4)]
    got = {r.document.doc_id: r.score for r in score_toxicity(texts(["hi blorg. see you", "have a nice day"]), spark.createDataFrame(labelled, "label int, text string")).collect()}
    assert got[0] > 0.7 > got[1]
    one = spark.createDataFrame(labelled[:41], "label int, text string")
    got = {r.document.doc_id: r.score for r in score_toxicity(texts(["hi blorg. see you", "have a nice day"]), one).collect()}
    assert got[0] > got[1] > 0
    toxic, clean = held_out_rates(spark, f"{data_dir}/sf0.001", document_toxicity, "toxic")
    assert toxic > 0 and clean > 0.95


def test_rare_toxic_words_are_learned():
    clean, toxic = np.array([0, 0, 9000, 170, 0]), np.array([19, 1, 1000, 19, 0])
    assert telling_features(clean, toxic, 18_000, 2000).tolist() == [True, False, False, False, False]


def test_word_vectors_sum_the_neighbours_in_all_texts(spark, texts):
    rows = ["a b c d, a b", "c a", "", None, "e", "a b c d, a b"]
    want, random = np.zeros((8192, 64)), index_vectors()
    for row in rows:
        data = np.frombuffer((row or "").encode(), dtype=np.uint8)
        own = _buckets(find_words(data, np.array([0, len(data)]), LETTER_CLASS))
        for i, word in enumerate(own):
            for j in (i - 2, i - 1, i + 1, i + 2):
                if 0 <= j < len(own):
                    want[word] += random[own[j]]
    want /= np.maximum(np.linalg.norm(want, axis=1, keepdims=True), 1e-6)
    assert np.allclose(word_vectors(texts(rows).repartition(3)), want, atol=1e-6) and want.any()


def test_quality_of_odd_texts(spark, texts):
    labelled = spark.createDataFrame([(i % 2, "good words in a line" if i % 2 else "@@ @@ !!") for i in range(50)], "label int, text string")
    got = {r.doc_id: r.score for r in score_quality(texts([None, "", "good words", "@@ !!", "a " * 100_000]), labelled).collect()}
    assert got[0] == got[1] and got[2] > got[3] and all(0 <= s <= 1 for s in got.values())
    assert {r.score for r in score_quality(texts(["a"]), labelled.limit(0)).collect()} == {0.5}
    assert score_quality(texts(["a"]).limit(0), labelled).collect() == []


def test_marginals_match_all_state_sequences():
    rng = np.random.default_rng(2)
    own, moves, size = rng.normal(size=9), rng.normal(size=(2, 2)), np.array([4, 1, 4])
    start = np.cumsum(size) - size
    got = 1 / (1 + np.exp(-sum(chain_logits(own, start, size, moves))))
    for a, n in zip(start, size):
        total, toxic = 0.0, np.zeros(n)
        for states in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(sum(own[a + i] * s for i, s in enumerate(states)) + sum(moves[p, q] for p, q in itertools.pairwise(states)))
            total, toxic = total + weight, toxic + weight * np.array(states)
        assert np.allclose(got[a : a + n], toxic / total)
