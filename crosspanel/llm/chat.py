r"""Conversations as one marked text each, and back.

The grammar: a conversation is a sequence of turns, a turn is
``### role: text</turn>`` and a line break.  Inside roles and texts no mark may
stand as it is; a mark that does is written with a backslash before its last
character (``</turn\>``), and one that already has backslashes there gets one more.

Each turn is first written as it is and parsed again.  If that does not give
back the role and text, the turn is escaped.  The finished conversation is
parsed once more and compared with its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, SPLIT, CLOSE = "### ", ": ", "</turn>\n"
#: A mark without its last character, backslashes, the last character.
MARKS = r"(###|</turn)(\\*)([ >])"
ROLE_MARKS = r"(###|</turn|:)(\\*)([ >])"
ESCAPED = r"(###|</turn)\\(\\*)([ >])"
ROLE_ESCAPED = r"(###|</turn|:)\\(\\*)([ >])"
RAW = r"### |</turn>"


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(SPLIT), text, F.lit(CLOSE))


def escaped(text: Column, marks: str = MARKS) -> Column:
    return F.regexp_replace(text, marks, r"$1$2\\$3")


def unescaped(text: Column, marks: str = ESCAPED) -> Column:
    return F.regexp_replace(text, marks, "$1$2$3")


def parsed(formatted: Column) -> Column:
    """The turns of a marked text as an array of (role, text).

    What breaks the grammar gives nulls, so it equals no source.
    """

    def turn(piece: Column) -> Column:
        head = F.instr(piece, SPLIT)
        role = F.substring(piece, F.lit(len(OPEN) + 1), head - len(OPEN) - 1)
        text = F.substring(piece, head + len(SPLIT), F.char_length(piece))
        sound = piece.startswith(OPEN) & (head > 0) & ~F.regexp_like(role, F.lit(RAW)) & ~F.regexp_like(text, F.lit(RAW))
        return F.when(sound, F.struct(unescaped(role, ROLE_ESCAPED).alias("role"), unescaped(text).alias("text")))

    pieces = F.split(formatted, CLOSE)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def format_conversations(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    Rows are taken by turn; rows of the same turn follow each other by role
    and text, repeated ones included.  Null roles and texts are empty, rows
    without turn come first, and rows without conv_id make one conversation.
    ``loss_spans`` marks the texts of ``learned_role`` as code point offsets
    (end exclusive) in ``formatted``, in order.  One conversation must fit
    into one string.
    """
    rows = conversations.select(
        "conv_id",
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    role, text = F.col("role"), F.col("text")
    plain = rendered(role, text)
    safe = parsed(plain).eqNullSafe(F.array(F.struct("role", "text")))
    written = F.when(safe, plain).otherwise(rendered(escaped(role, ROLE_MARKS), escaped(text)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.sum(F.char_length("piece")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    head = F.char_length(F.when(safe, role).otherwise(escaped(role, ROLE_MARKS))) + len(OPEN) + len(SPLIT)
    placed = rows.withColumns({"piece": written, "head": head}).select(
        "conv_id",
        F.struct(
            F.coalesce(before, F.lit(0)).alias("at"),
            "piece",
            "head",
            (role == learned_role).alias("learned"),
            F.xxhash64("role", "text").alias("source"),
        ).alias("turn"),
    )
    turns = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    spans = F.transform(
        F.filter("turns", lambda t: t["learned"]),
        lambda t: F.struct(
            (t["at"] + t["head"]).cast("long").alias("start"),
            (t["at"] + F.char_length(t["piece"]) - len(CLOSE)).cast("long").alias("end"),
        ),
    )
    whole = turns.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        spans.alias("loss_spans"),
        F.transform("turns", lambda t: t["source"]).alias("sources"),
    )
    again = F.transform(parsed(F.col("formatted")), lambda t: F.xxhash64(t["role"], t["text"]))
    checked = F.when(again == F.col("sources"), F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("conversation does not survive its round trip: "), F.col("conv_id").cast("string")))
    )
    return whole.select("conv_id", checked.alias("formatted"), "loss_spans")


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, with its escapes undone."""
    part = lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
    return F.array_join(F.transform(loss_spans, part), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turn counts, digests and mask lengths."""
    read = formatted.select("conv_id", "formatted", parsed(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
