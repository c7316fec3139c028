"""Chat formatting with Spark expressions only.

A conversation becomes one string. A run of turns by the same role is one block:

    ### user: first text<more>second text</turn>

Inside texts and roles, backslashes and the characters that control strings begin
with are escaped, so a text can hold any control string and still be read back.
The string comes with its pieces, each marked as counting toward the loss or
not; texts of the assistant count, everything around them does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, ROLE_END, MORE, END = "### ", ": ", "<more>", "</turn>\n"
TRAINED_ROLE = "assistant"
#: What is escaped, and how; the backslash is the first to be written and the last to be read.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), ("#", "\\h"), (":", "\\c"))


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id: ``formatted`` and its ``pieces``, an array of (text, in_loss).

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn (null
    first), then role and text; repeated rows stay. A null role or text is empty.
    A conversation is gathered in one row, as its string is one value.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        follows = (i > 0) & (F.get("turns", i - 1)["role"] == t["role"])
        goes_on = (i + 1 < F.size("turns")) & (F.get("turns", i + 1)["role"] == t["role"])
        head = F.when(follows, F.lit(MORE)).otherwise(F.concat(F.lit(START), escape(t["role"]), F.lit(ROLE_END)))
        tail = F.when(goes_on, F.lit("")).otherwise(F.lit(END))
        parts = ((head, F.lit(False)), (escape(t["text"]), t["role"] == TRAINED_ROLE), (tail, F.lit(False)))
        return F.array(*(F.struct(text.alias("text"), loss.alias("in_loss")) for text, loss in parts))

    rows = rows.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("pieces"))
    return rows.select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"), "pieces")


def read_turns(formatted: str | Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""
    blocks = F.filter(F.split(formatted, END), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, ROLE_END, 1)
        texts = F.split(F.substr(block, F.length(role) + len(ROLE_END) + 1), MORE)
        role = unescape(F.substr(role, F.lit(len(START) + 1)))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them: counts and SHA-256 digests.

    One row per conv_id: n_turns and turns_sha256 (role, newline, text, newline
    of each turn), loss_chars and loss_sha256 (all text that counts toward the
    loss, unescaped), formatted_chars.
    """
    rows = format_conversations(turns)
    loss = F.array_join(F.transform(F.filter("pieces", lambda p: p["in_loss"]), lambda p: unescape(p["text"])), "")
    rows = rows.select("conv_id", read_turns("formatted").alias("turns"), loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
