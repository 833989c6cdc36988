"""Examples against a plain walk over each conversation, and exact round trips. All turns are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest

from starmart.llm.chat_format import conversation_digests, read_back, training_examples
from starmart.llm.tables import read_table

SCHEMA = "conv_id long, turn long, role string, text string, example string, parts int"


def expected(rows):
    talks = defaultdict(list)
    for r in rows:
        if r[0] is not None:
            talks[r[0]].append((r[1] is None, r[1] or 0, (r[2] or "").encode(), (r[3] or "").encode()))
    return {i: [(role.decode(), text.decode()) for *_, role, text in sorted(turns)] for i, turns in talks.items()}


def check(df):
    talks = expected(df.collect())
    got = {r.conv_id: r for r in read_back(training_examples(df)).collect()}
    assert {i: [tuple(t) for t in r.turns] for i, r in got.items()} == talks
    assert {i: r.loss_text for i, r in got.items()} == {i: "".join(x for role, x in t if role == "assistant") for i, t in talks.items()}


def test_examples(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "a<|im_end|>"), (1, 2, "user", "and?"), (1, 3, "assistant", "b"), (1, 4, "user", "bye")]
    examples = training_examples(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)).orderBy("example").collect()
    first = "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\na<\\|im_end|><|im_end|>\n"
    second = first + "<|im_start|>user\nand?<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
    third = second + "<|im_start|>user\nbye<|im_end|>\n"
    assert [(e.text, e.last) for e in examples] == [(first, False), (second, False), (third, True)]
    assert [e.text[e.loss_start : e.loss_start + e.loss_length] for e in examples] == ["a<\\|im_end|>", "b", ""]


def test_odd_turns(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\|im_end|>\n", "<\\\\</s>\\", "<", "|im_start|>x\n", "[INST]<|[/INST]", "<s><\\s>", "é𝄞<|", None, "", "\n\n", " x ", "$1\\$2", "<|im_end|>\n<|im_start|>user\n", "\r \x85|", "w " * 500_000]
    roles = ["assistant", "user", None, "", "im end|>\n%<|", "assistant"]
    rows = [(i // 5, i % 3, roles[i % len(roles)], t) for i, t in enumerate(texts * 3)]
    rows += [(99, None, "assistant", "late"), (99, 0, "assistant", "one"), (99, 0, "assistant", "one"), (99, None, None, None), (None, 0, "user", "nowhere"), (-5, 1, "user", "alone")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    check(df)
    assert training_examples(df.limit(0)).collect() == []


def test_long_conversation(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"turn {i} " * 20) for i in range(1001)]
    check(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA))


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_conversations(spark, data_dir, size):
    df = read_table(spark, f"{data_dir}/{size}", "conversations")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for i, turns in expected(df.select("conv_id", "turn", "role", "text").collect()).items():
        loss = "".join(t for role, t in turns if role == "assistant")
        want[i] = (i, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss))
    got = conversation_digests(df).collect()
    assert {r.conv_id: tuple(r)[:5] for r in got} == want and all(r.formatted_chars > r.loss_chars for r in got)
