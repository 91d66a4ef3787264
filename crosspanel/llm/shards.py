"""Reproducible shuffle of documents into shards of equal row counts.

Every row gets a global number, a Feistel permutation turns it into another
number of the same range, and that number alone gives the shard and the slot.
Nothing depends on how the rows are dealt out to tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups in which rows are numbered; only one count per group reaches the driver.
GROUPS = 4096
ROUNDS = 8
#: Steps in which a walk surely or all but surely ends; see ``permuted``.
WALK = 64


def permuted(number: Column, rows: int, seed: int) -> Column:
    """A permutation of 0 .. rows - 1 as an expression.

    A number is split into digits (left, right) of a grid of about sqrt(rows)
    by sqrt(rows) cells.  In each round one digit is shifted by a hash of the
    other, which can be undone, so the grid is permuted.  A result beyond the
    rows is permuted again until it is inside.  The grid has fewer than
    sqrt(rows) + 1 cells too many: up to 64 of them a walk surely ends within
    ``WALK`` steps, and with more the chance of a longer one is below 1e-100.
    """
    high = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    wide = max(1, -(-rows // high))
    left, right = F.lit(high).cast("long"), F.lit(wide).cast("long")

    def one_round(cell: Column, step: Column) -> Column:
        def moved(digit: str, by: str, size: Column) -> Column:
            return F.pmod(cell[digit] + F.pmod(F.xxhash64(cell[by], step, F.lit(seed)), size), size)

        odd = step % 2 == 1
        return F.struct(
            F.when(odd, moved("l", "r", left)).otherwise(cell["l"]).alias("l"),
            F.when(odd, cell["r"]).otherwise(moved("r", "l", right)).alias("r"),
        )

    def scrambled(x: Column) -> Column:
        cell = F.struct(F.floor(x / wide).cast("long").alias("l"), (x % wide).alias("r"))
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(ROUNDS)), cell, one_round, lambda cell: cell["l"] * wide + cell["r"]
        )

    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK)),
        number.cast("long"),
        lambda x, step: F.when((step == 1) | (x >= rows), scrambled(x)).otherwise(x),
    )
    return F.when(walked < rows, walked).otherwise(F.raise_error(F.lit("the permutation's walk did not end")).cast("long"))


def assign_shards(documents: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    ``size`` is the text's UTF-8 length plus 8 bytes; a null text counts as
    empty.  Shard sizes differ by one row at most, and slots run from 0
    without gaps.  The result depends on the rows, ``shards`` and ``seed``
    only.  Repeated rows are rows of their own; a null doc_id is a value like
    any other.  Other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(GROUPS)).cast("int").alias("bin"),
    )
    counts = [0] * GROUPS
    for bin_no, n in rows.groupBy("bin").count().collect():
        counts[bin_no] = n
    before, total = [], 0
    for n in counts:
        before.append(f"{total}L")
        total += n
    in_bin = F.row_number().over(Window.partitionBy("bin").orderBy("doc_id", "text_crc32", "size"))
    number = F.element_at(F.expr(f"array({', '.join(before)})"), F.col("bin") + 1) + in_bin - 1
    place = permuted(F.col("number"), total, seed)
    return (
        rows.withColumn("number", number)
        .withColumn("place", place)
        .select(
            "doc_id",
            "size",
            "text_crc32",
            (F.col("place") % shards).cast("int").alias("shard"),
            F.floor(F.col("place") / shards).cast("long").alias("slot"),
        )
    )
