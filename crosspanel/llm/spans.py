"""Cutting marked stretches out of texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """The text with every span replaced.

    ``spans`` is an array of structs whose ``start`` and ``end`` are code point
    offsets, end exclusive, sorted and without overlaps.  Null or empty spans
    leave the text as it is.
    """

    def kept(i: Column) -> Column:
        before = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)).cast("int")
        until = F.coalesce(F.get(spans, i)["start"], F.char_length(text)).cast("int")
        return F.substring(text, before + 1, until - before)

    pieces = F.transform(F.sequence(F.lit(0), F.size(spans)), kept)
    return F.when(F.coalesce(F.size(spans), F.lit(0)) > 0, F.array_join(pieces, replacement)).otherwise(text)
