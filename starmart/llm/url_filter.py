"""Allow and block rules for URLs, matched by a bit-parallel wildcard automaton.

All patterns are packed into one row of bits, one bit per character. A URL is read
byte by byte; a shift and a mask per byte move every pattern on at once, and a
batch of URLs advances together. A pattern matches the whole canonical URL: a dot,
the host in lower case, and the path. ``*`` stands for any bytes but a slash and
``**`` for any bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table
from starmart.llm.words import text_blocks

#: Hosts with the beginnings of their paths, and what to do with them.
SITE_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: What to do with URLs that no site rule fits; the longest matching pattern decides, and others are allowed.
PATTERNS = {f"*{word}**": "block" for word in ("ads-", "adult", "bets", "casino", "pills", "porn", "spam")} | {"**.exe": "block", "**/wp-admin/**": "block"}
_ONE, _TOP = np.uint64(1), np.uint64(63)


class Automaton:
    """Glob patterns as Shift-And masks over as many 64-bit words as they need."""

    def __init__(self, patterns: list[str]):
        steps = []  # for each bit: the byte that sets it, and the wildcard that may precede the next one
        self.last = []
        starts, free = [], []
        for pattern in patterns:
            data, at = pattern.encode(), 0
            starts.append(len(steps))
            steps.append(None)  # a bit for "nothing read yet", which only a wildcard can keep
            free.append("")
            while at < len(data):
                if data[at : at + 1] == b"*":
                    both = data[at : at + 2] == b"**"
                    free[-1] = "**" if both or free[-1] == "**" else "*"
                    at += 2 if both else 1
                else:
                    steps.append(data[at])
                    free.append("")
                    at += 1
            self.last.append(len(steps) - 1)
        self.size = -(-len(steps) // 64)
        self.start = self._pack(starts)
        self.moves = np.stack([self._pack([i for i, s in enumerate(steps) if s == byte]) for byte in range(256)])
        slash, other = self._pack([i for i, f in enumerate(free) if f == "**"]), self._pack([i for i, f in enumerate(free) if f])
        self.stays = np.stack([slash if byte == ord("/") else other for byte in range(256)])

    def _pack(self, bits: list[int]) -> np.ndarray:
        out = np.zeros(self.size, dtype=np.uint64)
        for bit in bits:
            out[bit // 64] |= _ONE << np.uint64(bit % 64)
        return out

    def match(self, data: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """For each text, which patterns match the whole of it."""
        sizes = np.diff(borders)
        order = np.argsort(-sizes, kind="stable")
        at, longest = borders[:-1][order], int(sizes.max(initial=0))
        active = np.searchsorted(-sizes[order], -np.arange(longest), side="left")
        state = np.tile(self.start, (len(sizes), 1))
        for step in range(longest):
            byte, own = data[at[: active[step]] + step], state[: active[step]]
            moved = own << _ONE
            moved[:, 1:] |= own[:, :-1] >> _TOP
            state[: active[step]] = (moved & self.moves[byte]) | (own & self.stays[byte])
        out = np.zeros((len(sizes), len(self.last)), dtype=bool)
        for i, bit in enumerate(self.last):
            out[order, i] = (state[:, bit // 64] >> np.uint64(bit % 64)) & _ONE
        return out


def _longest(matched: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Index of the longest matching pattern, the first of equals; -1 if none matches."""
    return np.where(matched.any(axis=1), np.where(matched, sizes, -1).argmax(axis=1), -1) if matched.shape[1] else np.full(len(matched), -1)


def _judge(rules: dict[str, str], patterns: dict[str, str]):
    automaton = Automaton([f"*.{rule}**" for rule in rules] + list(patterns))
    names = np.array([*rules, None], dtype=object)
    rule_verdicts = np.array([*rules.values(), None], dtype=object)
    other_verdicts = np.array([*patterns.values(), "allow"], dtype=object)

    def run(batches):
        for batch in batches:
            for row, end, data, borders in text_blocks(batch.column(1)):
                matched = automaton.match(data, borders)
                rule = _longest(matched[:, : len(rules)], np.array([len(r) for r in rules]))
                other = _longest(matched[:, len(rules) :], np.array([len(p) for p in patterns]))
                verdict = np.where(rule >= 0, rule_verdicts[rule], other_verdicts[other])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(names[rule], pa.string()), pa.array(verdict, pa.string())], ["page", "rule", "verdict"])

    return run


def judge_urls(pages: DataFrame, rules: dict[str, str], patterns: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Decide for every URL whether to allow or block it.

    ``rules`` maps a host with the beginning of a path, such as ``example.com/en/``,
    to ``allow`` or ``block``; it fits that host and its subdomains, and the longest
    fitting rule decides. ``patterns`` are globs for URLs without a fitting rule.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (NULL if none fits) and
    ``verdict``. Host and path are empty if the URL is NULL or has no ``://``; such
    URLs are allowed unless a pattern matches the single dot that is left.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    rest = F.when(F.locate("://", url) > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    parts = pages.select(F.col(id_col).alias("id"), url.alias("url")).select("id", rest.alias("rest"))
    host = F.translate(F.regexp_extract("rest", "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = parts.select("id", host.alias("host"), F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path"))
    page = f"struct<id: {pages.schema[id_col].dataType.simpleString()}, host: string, path: string>"
    judged = parts.select(F.struct("id", "host", "path").alias("page"), F.concat(F.lit("."), "host", "path").alias("canonical"))
    judged = judged.mapInArrow(_judge(rules, patterns), f"page {page}, rule string, verdict string")
    return judged.select(F.col("page.id").alias("page_id"), "page.host", "page.path", "rule", "verdict")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the site rules and patterns for every page."""
    return judge_urls(read_table(spark, root, "pages"), SITE_RULES, PATTERNS)
