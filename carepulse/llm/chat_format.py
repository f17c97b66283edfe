r"""Chat conversations as one training string with a loss mask, checked by reading it back.

A turn is written as ``### role: text</turn>`` and a newline. Texts may hold the
template's own control strings. So every turn is first written as it is, and
reparsed. The parser takes every ``### `` and every ``</turn>`` for a mark,
wherever it stands. If it doesn't give back the same role and text, the turn is
written again with its conflicting parts escaped, so a formatted conversation
holds each mark once per turn. Escapes are two characters,
a backslash and a letter, and a backslash itself becomes one too, so that the
parser can undo them without guessing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, COLON, END = "### ", ": ", "</turn>"

#: Conflicting string and its escape. The backslash comes first here and last when undone.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), (END, "\\e"))
ROLE_ESCAPES = (*ESCAPES, (":", "\\c"))


def _escape(text: Column, pairs: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    for raw, code in pairs:
        text = F.replace(text, F.lit(raw), F.lit(code))
    return text


def unescape(text: Column, pairs: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    """The text as it was before escaping."""
    for raw, code in reversed(pairs):
        text = F.replace(text, F.lit(code), F.lit(raw))
    return text


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(COLON), text, F.lit(END + "\n"))


def split_turns(formatted: Column) -> Column:
    """The written turns of a formatted conversation, without their end marks.

    A turn goes from an opening mark to the first end mark after it. One
    without an end mark is left out.
    """
    parts = F.filter(F.split(formatted, f"(?={OPEN})"), lambda part: F.contains(part, F.lit(END)))
    return F.transform(parts, lambda part: F.substring_index(part, END, 1))


def parse_turns(formatted: Column) -> Column:
    """Role and text of every turn, read from a formatted conversation."""

    def turn(part: Column) -> Column:
        role = F.substring_index(part, COLON, 1)
        text = F.substring(part, F.length(role) + len(COLON) + 1, F.length(part))
        return F.struct(unescape(F.substring(role, F.lit(len(OPEN) + 1), F.length(role)), ROLE_ESCAPES).alias("role"),
                        unescape(text).alias("text"))

    return F.transform(split_turns(formatted), turn)


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """Every conversation as one string, with the spans that a model learns from.

    Turns go by ``turn``, nulls last, then by role and text. Repeated rows are
    repeated turns. A null role or text counts as empty. Rows with a null
    conv_id form one conversation. A conversation is one output row, so all of
    its turns meet in one task. An empty table gives no rows.

    Returns conv_id, formatted, n_turns, identical (the string parses back to
    the turns), loss (a span per turn of ``learn_role``: turn from 0, offset in
    the written turn, offset in the string, length, all in characters).
    """
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    plain = _render(F.col("role"), F.col("text"))
    same = F.coalesce(parse_turns(plain) == F.array(F.struct("role", "text")), F.lit(False))
    chosen = clean.withColumn("escape", ~same).select(
        "conv_id", "turn", "role", "text",
        F.when(F.col("escape"), _escape(F.col("role"), ROLE_ESCAPES)).otherwise(F.col("role")).alias("role_out"),
        F.when(F.col("escape"), _escape(F.col("text"))).otherwise(F.col("text")).alias("text_out"))
    written = chosen.withColumn("out", _render(F.col("role_out"), F.col("text_out")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    inner = F.length("role_out") + len(OPEN) + len(COLON)
    placed = (written.withColumn("at", F.row_number().over(order) - 1)
              .withColumn("start", F.coalesce(F.sum(F.length("out")).over(before), F.lit(0).cast("long"))))
    span = F.when(F.col("role") == learn_role, F.struct(
        F.col("at").alias("turn"), inner.alias("within"), (F.col("start") + inner).alias("start"),
        F.length("text_out").alias("length")))
    joined = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "out", "role", "text"))).alias("turns"),
        F.sort_array(F.collect_list(span)).alias("loss"), F.count(F.lit(1)).alias("n_turns"))
    formatted = joined.withColumn("formatted", F.array_join(F.transform("turns", lambda t: t["out"]), ""))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return formatted.select("conv_id", "formatted", "n_turns", (parse_turns(F.col("formatted")) == source)
                            .alias("identical"), "loss")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Lengths and digests of what the formatted strings say when read back.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, identical.
    """
    read = formatted.select("conv_id", "identical", "loss", F.length("formatted").cast("long").alias("formatted_chars"),
                            parse_turns(F.col("formatted")).alias("turns"), split_turns(F.col("formatted")).alias("parts"))
    learned = F.array_join(F.transform("loss", lambda s: unescape(
        F.substring(F.get("parts", s["turn"]), s["within"] + 1, s["length"]))), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.withColumn("learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars", "identical")
