"""Components of near-duplicate texts against a brute-force comparison."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from crosspanel.llm.components import connected_components
from crosspanel.llm.near_duplicates import BITS, _pairs_with_some, band_rows, near_duplicate_components


def brute_force(rows, width, percent):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
        sets[doc] = runs or ({tuple(words)} if words else set())
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(sets[d]), find(d)) for d in ids}


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_components_equal_brute_force(spark, width, percent):
    rnd = random.Random(width)
    words = [f"w{i}" for i in range(400)] + ["Ünï", "日本"]
    rows = [(900, None), (901, ""), (902, " \n\t"), (903, "One two"), (904, "one  TWO"), (905, "one")]
    for group in range(12):
        text = [rnd.choice(words) for _ in range(rnd.choice([4, 40, 150, 900]))]
        for copy in range(rnd.choice([1, 2, 8])):
            edited = list(text)
            for _ in range(rnd.choice([0, 1, 2, len(text) // 40])):
                edited[rnd.randrange(len(edited))] = rnd.choice(words)
            rows.append((group * 10 + copy, rnd.choice([" ", "\n"]).join(edited)))
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as band", "1 as component")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_components(df, width, percent).collect()}
    assert got == brute_force(rows, width, percent)


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a")], "doc_id long, text string")
    assert [tuple(r) for r in near_duplicate_components(df).collect()] == [(1, 1, 1, True)] * 2
    assert near_duplicate_components(df.limit(0)).collect() == []


def test_chain_has_one_component(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(0, 60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_band_rows_keep_misses_rare():
    assert band_rows(0.85) == 7 and band_rows(0.8) == 6


def test_dense_band_gives_no_more_pairs_than_members(spark):
    bits = F.struct(*[F.lit(0).cast("long").alias(b) for b in BITS])
    apart = spark.range(200).select(F.lit(5).alias("band"), F.col("id").alias("doc"), bits.alias("bits"), F.col("id").alias("label"))
    assert _pairs_with_some(apart, 0.8).count() == 199
