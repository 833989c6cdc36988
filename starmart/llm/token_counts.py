"""Token counts of whole texts, merging only words that are not one token already.

For tokenizers that drop white space, a text's tokens are those of its words.
Before the scan, every vocabulary string is encoded alone; those that come out as
one token are proven and count as 1 wherever they stand. Any other word goes
through the tokenizer's merges once, and each task remembers recent results.
"""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from starmart.llm.tables import documents
from starmart.llm.words import LOWER, find_words, text_blocks

TOKENIZER = "word_bpe_49k.json"
#: Places for remembered words in each Python worker, 12 bytes each.
REMEMBERED = 1 << 21
_PLAIN_CHARS = string.ascii_letters + string.digits
_PLAIN = np.zeros(256, dtype=bool)
_PLAIN[[ord(c) for c in _PLAIN_CHARS]] = True


def word_hashes(words: list[str]) -> np.ndarray:
    data = [w.encode() for w in words]
    borders = np.concatenate([[0], np.cumsum([len(w) for w in data])])
    found = find_words(np.frombuffer(b"".join(data), dtype=np.uint8), borders)
    assert len(found.starts) == len(words)
    return found.hashes()


def whole_tokens(tokenizer: Tokenizer) -> np.ndarray:
    """Hashes of the words that the vocabulary holds and that encode alone as one token.

    A vocabulary may mark the ends of words and may write bytes as visible characters,
    so each entry is tried without its mark, as it stands and turned back into text.
    """
    mark = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix") or ""
    entries = [entry.removesuffix(mark) for entry in tokenizer.get_vocab()]
    as_text = ByteLevel()
    words = {w for e in entries for w in (e, as_text.decode([e])) if w.split() == [w] and "\ufffd" not in w}
    words = sorted(words)
    tokens = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    return word_hashes([w for w, t in zip(words, tokens) if len(t.ids) == 1])


def ignores_case(tokenizer: Tokenizer) -> bool:
    """Whether the letters A to Z count as a to z."""
    rule = tokenizer.normalizer
    return rule is not None and all(rule.normalize_str(c) == rule.normalize_str(c.lower()) for c in string.ascii_uppercase)


def stands_alone(tokenizer: Tokenizer, mark: str) -> bool:
    """Whether ``mark`` is split off when it ends a word, after any plain letter or digit."""
    rule = tokenizer.pre_tokenizer
    return rule is not None and all(rule.pre_tokenize_str(f"so{c}{mark}")[-1][1] == (3, 4) for c in _PLAIN_CHARS)


class Counter:
    """Counts the tokens of words; a table of fixed size holds recent results."""

    def __init__(self, definition: str, proven: bytes):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = np.zeros(REMEMBERED, dtype=np.uint64)
        self.counts = np.zeros(REMEMBERED, dtype=np.int32)
        self.remember(np.frombuffer(proven, dtype=np.uint64), 1)
        self.ignores_case = ignores_case(self.tokenizer)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.marks = np.zeros(256, dtype=np.int64)
        for mark in ",.":
            if stands_alone(self.tokenizer, mark):
                self.marks[ord(mark)] = len(self.tokenizer.encode(mark, add_special_tokens=False).ids)

    def remember(self, words: np.ndarray, counts) -> None:
        places = (words % np.uint64(REMEMBERED)).astype(np.int64)
        self.counts[places] = 0  # of two words for one place, the last stays with its own count
        self.words[places] = words
        self.counts[places] = counts

    def count(self, data: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Tokens of each text."""
        if self.ignores_case:
            lower = LOWER[data]
            text = lower.tobytes()
            if not any(s in text for s in self.special):  # else case may tell a special string from others
                data = lower
        words = find_words(data, borders)
        sizes = words.ends - words.starts
        marks = np.where((sizes > 1) & _PLAIN[data[words.ends - 2]], self.marks[data[words.ends - 1]], 0)
        words.ends = words.ends - (marks > 0)
        hashes = words.hashes()
        places = (hashes % np.uint64(REMEMBERED)).astype(np.int64)
        counts = self.counts[places].astype(np.int64)
        new = np.flatnonzero((self.words[places] != hashes) | (counts == 0))
        if len(new):
            distinct, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            texts = [data[words.starts[i] : words.ends[i]].tobytes().decode("utf-8", "replace") for i in new[first]]
            found = np.array([len(t.ids) for t in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
            counts[new] = found[which]
            self.remember(distinct, found)
        total = np.concatenate([[0], np.cumsum(counts + marks)])[words.first]
        return np.diff(total)


@lru_cache(maxsize=1)
def _counter(definition: str, proven: bytes) -> Counter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    return Counter(definition, proven)


def _count(definition: str, proven: bytes):
    def run(batches):
        counter = _counter(definition, proven)
        for batch in batches:
            counts = [counter.count(data, borders) for _, _, data, borders in text_blocks(batch.column(0).field("text"))]
            yield pa.RecordBatch.from_arrays([batch.column(0).field("id"), batch.column(0).field("n_bytes"), pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))], ["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text, exactly as the tokenizer counts them.

    ``tokenizer_path`` names a definition file of the tokenizers library, read
    where the job is built; it must drop white space, and no special string may hold any,
    else ValueError. No begin or
    end tokens are added; special strings inside texts count as the library
    handles them. Returns ``doc_id``, ``n_bytes`` and ``n_tokens``, one row per
    input row; a NULL text counts as empty.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    both, one, two = (tokenizer.encode(t, add_special_tokens=False).ids for t in ("so \n it", "so", "it"))
    if both != one + two or any(t.content.split() != [t.content] for t in tokenizer.get_added_tokens_decoder().values()):
        raise ValueError("the tokenizer must drop white space between words")
    proven = whole_tokens(tokenizer).tobytes()
    text = F.coalesce(F.col(text_col), F.lit(""))
    row = F.struct(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(row.alias("row")).mapInArrow(_count(definition, proven), f"doc_id {id_type}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return count_tokens(documents(spark, root), path).withColumn("over_limit", F.expr("n_tokens > 2048"))
