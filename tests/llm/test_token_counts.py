"""Token counts against the tokenizer library on whole texts."""

import json
import os

import pytest
from tokenizers import Tokenizer

from starmart.llm.tables import documents
from starmart.llm.token_counts import TOKENIZER, count_tokens, document_token_counts, whole_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def expected(rows, path=PATH):
    tokenizer = Tokenizer.from_file(path)
    return [len(t.ids) for t in tokenizer.encode_batch([t or "" for t in rows], add_special_tokens=False)]


def test_documents_match_the_library(spark, data_dir):
    rows = documents(spark, f"{data_dir}/sf0.01").select("doc_id", "text").collect()
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in document_token_counts(spark, f"{data_dir}/sf0.01").collect()}
    assert got == {r.doc_id: (len((r.text or "").encode()), n, n > 2048) for r, n in zip(rows, expected([r.text for r in rows]))}


def test_odd_texts(texts):
    rows = [None, "", " \n\t\v", "a", "A.", "a,,b", ".,", "don't DON'T, we'll", "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>", "é é, É. 。, 漢字。, «a», 12,5. ½.", "a b c ſ İ ΑΣ, ΑΣ", "😀😀, 👩‍👩‍👧 é, ́a", "z" * 5000, "the " * 50_000, "\x00 \x1c\x1d a\x85b"]
    got = {r.doc_id: r.n_tokens for r in count_tokens(texts(rows), PATH).collect()}
    assert got == dict(enumerate(expected(rows)))
    assert count_tokens(texts([(0, "x")]).limit(0), PATH).collect() == []


def test_tokenizers_that_keep_spaces_are_refused(texts):
    with pytest.raises(ValueError):
        count_tokens(texts(["a"]), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("change", ["cased", "punctuation joined"])
def test_other_rules_for_case_and_punctuation(texts, tmp_path, change):
    with open(PATH, encoding="utf-8") as file:
        rules = json.load(file)
    if change == "cased":
        rules["normalizer"] = None
    else:
        rules["pre_tokenizer"]["pretokenizers"][0] = {"type": "WhitespaceSplit"}
    path = str(tmp_path / "tokenizer.json")
    with open(path, "w", encoding="utf-8") as file:
        json.dump(rules, file)
    rows = ["Hello hello HELLO", "so, So. SO, a1. 1,", "Don't. stop, ok.,", "x<|endoftext|>Y, <|ENDOFTEXT|>."]
    got = {r.doc_id: r.n_tokens for r in count_tokens(texts(rows), path).collect()}
    assert got == dict(enumerate(expected(rows, path)))


def test_most_whole_words_of_the_vocabulary_are_proven():
    tokenizer = Tokenizer.from_file(PATH)
    words = [w.removesuffix("</w>") for w in tokenizer.get_vocab() if w.endswith("</w>") and w[:-4].isascii() and w[:-4].isalpha()]
    alone = sum(len(t.ids) == 1 for t in tokenizer.encode_batch(words, add_special_tokens=False))
    assert len(whole_tokens(tokenizer)) >= alone > 20_000
