"""Shards of equal counts whose slots have no gaps, however rows are dealt out."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crosspanel.llm.shards import assign_shards, permuted


@pytest.mark.parametrize("rows", [1, 2, 3, 7, 100, 4097])
def test_permutation(spark, rows):
    got = [r[0] for r in spark.range(rows).select(permuted(F.col("id"), rows, 3)).collect()]
    assert sorted(got) == list(range(rows))
    if rows > 50:
        assert got != sorted(got)
        assert got != [r[0] for r in spark.range(rows).select(permuted(F.col("id"), rows, 4)).collect()]


def test_shards_and_slots(spark):
    rows = [(k, None if k % 9 == 0 else "é" * (k % 5), k, 1) for k in range(500)] + [(7, "éé", 0, 0), (None, "", 0, 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int, bin int")
    got = assign_shards(df, 24).collect()
    counts = Counter(r.shard for r in got)
    assert set(counts) == set(range(24)) and max(counts.values()) - min(counts.values()) <= 1
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    by_id = {r[0]: (r[1] or "").encode() for r in rows[:500]}
    assert all(r.text_crc32 == zlib.crc32(by_id[r.doc_id]) and r["size"] == 8 + len(by_id[r.doc_id]) for r in got if r.doc_id)
    again = assign_shards(df.repartition(7, "shard"), 24).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), 24).collect() == []
