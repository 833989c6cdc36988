r"""Training examples from conversations: one for every reply, with all turns before it as context.

A turn is written as ``<|im_start|>role``, a line feed, its text and ``<|im_end|>``,
with another line feed. Control strings inside texts, those of other common templates
too, are broken up by a backslash after their first character; one more is put
where some stand there already, so that reading back restores every text exactly.
Roles are percent-encoded. All of it is done by Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: The beginning of a turn, up to its text.
HEAD = r"\A<\|im_start\|>(.*)\n"
#: What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST].
CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*+){CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*+){CONTROL}", "$1$2")


def training_examples(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """Format conversations as one example for each turn of ``trained_role``.

    Returns ``conv_id``, ``example`` (the number of turns it holds), ``last`` (true
    for the example that holds the whole conversation), ``text``, and ``loss_start``
    and ``loss_length``, the characters of the reply to train on. A conversation
    that does not end with a reply has a last example with nothing to train on, so
    that no turn is lost. Turns are ordered by number, those without one last, equal
    numbers by role and text; repeated rows stay repeated. A NULL text or role is
    written as an empty one. Turns without a conversation id belong to no
    conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    head = F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))
    turn = F.struct(
        F.col(turn_col).isNull().alias("unplaced"),
        F.col(turn_col).alias("turn"),
        role.alias("role"),
        text.alias("plain"),
        F.concat(head, escape(text), F.lit(END)).alias("text"),
        F.length(head).alias("head"),
    )
    talks = turns.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    numbers = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda n: (F.get("turns", n - 1)["role"] == trained_role) | (n == F.size("turns")))
    examples = talks.select("conv_id", "turns", F.transform("turns", lambda t: t["text"]).alias("parts"), F.explode(numbers).alias("example"))
    own = F.get("turns", F.col("example") - 1)
    examples = examples.select(
        "conv_id",
        "example",
        (F.col("example") == F.size("turns")).alias("last"),
        F.array_join(F.slice("parts", F.lit(1), F.col("example")), "").alias("text"),
        own["head"].alias("head"),
        F.length(own["text"]).alias("own"),
        (own["role"] == trained_role).alias("trained"),
    )
    reply = F.when(F.col("trained"), F.col("own") - F.col("head") - len(END)).otherwise(0)
    return examples.select("conv_id", "example", "last", "text", (F.length("text") - F.col("own") + F.col("head")).alias("loss_start"), reply.alias("loss_length"))


def read_back(examples: DataFrame) -> DataFrame:
    """Conversations as their examples hold them.

    Returns ``conv_id``, ``turns`` (an array of ``role`` and ``text``, from the last
    example), ``loss_text`` (all text to train on, in order, nothing between) and
    ``formatted_chars`` (characters of all examples).
    """
    part = F.struct(
        "example",
        unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_length"))).alias("loss"),
        F.when(F.col("last"), F.col("text")).alias("whole"),
    )
    talks = examples.groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("parts"), F.sum(F.length("text").cast("long")).alias("formatted_chars"))
    written = F.split(F.element_at("parts", -1)["whole"], r"<\|im_end\|>\n")
    turns = F.transform(
        F.slice(written, F.lit(1), F.size(written) - 1),
        lambda t: F.struct(
            F.url_decode(F.regexp_extract(t, HEAD, 1)).alias("role"),
            unescape(F.regexp_replace(t, HEAD, "")).alias("text"),
        ),
    )
    return talks.select("conv_id", turns.alias("turns"), F.array_join(F.transform("parts", lambda p: p["loss"]), "").alias("loss_text"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest their turns and the text to train on."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(training_examples(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
