"""Benchmark passages against a search of every window in every text."""

from __future__ import annotations

import random
import re

import numpy as np

from crosspanel.llm import decontaminate
from crosspanel.llm.decontaminate import find_benchmark_passages, remove_benchmark_passages
from crosspanel.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return [(m[0], m.start(), m.end()) for m in WORD.finditer(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]


def brute_force(docs, items, window):
    out = []
    for doc, text in docs:
        own = words(text)
        hit, found = set(), set()
        for item, phrase in items:
            seq = [w for w, _, _ in words(phrase)]
            size = min(window, len(seq))
            for k in range(len(seq) - size + 1 if seq else 0):
                for at in range(len(own) - size + 1):
                    if [w for w, _, _ in own[at : at + size]] == seq[k : k + size]:
                        hit |= set(range(at, at + size))
                        found.add(str(item))
        out.append((doc, len(own), len(hit), sorted(found)))
    return out


def cases():
    rnd = random.Random(3)
    vocabulary = ["the", "a", "of", "Ære", "x1", "日本", "on"]
    items = [(k, " ".join(rnd.choice(vocabulary) for _ in range(n))) for k, n in enumerate([1, 3, 4, 9, 25, 12])]
    items += [(7, None), (8, " .. "), (3, "of THE, a"), (None, "the")]
    docs = [(1, None), (2, ""), (3, "...")]
    for k in range(40):
        text = [rnd.choice(vocabulary + ["other"]) for _ in range(rnd.choice([3, 30, 90]))]
        item = rnd.choice(items[:6])[1]
        docs.append((10 + k, " ".join(text[:9]).upper() + "; " + item.replace(" ", "\n-") + " " + " ".join(text[9:])))
    return docs + docs[-1:], items


def test_hits_equal_brute_force(spark, monkeypatch):
    docs, items = cases()
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as items", "2 as spans")
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(brute_force(docs, [i for i in items if i[0] is not None], 4))
    for bound in (decontaminate.PHRASE_BYTES, 60):
        monkeypatch.setattr(decontaminate, "PHRASE_BYTES", bound)
        rows = find_benchmark_passages(frame, bench, 4).collect()
        got = sorted((r.doc_id, r.n_words, sum(h.end - h.start for h in r.hits), r["items"]) for r in rows)
        assert got == expected
        for r in rows:
            for hit, span in zip(r.hits, r.spans):
                assert r.text[span.start : span.end].lower() == r.text.lower()[words(r.text)[hit.start][1] : words(r.text)[hit.end - 1][2]]


def test_removal_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "Été one two three! end"), (2, "one two"), (3, None), (4, "one two three")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "ONE two three")], "item_id long, text string")
    got = {r.doc_id: r.text for r in remove_benchmark_passages(docs, bench).collect()}
    assert got == {1: "Été ! end", 2: "one two", 3: None, 4: ""}
    assert {r.text for r in remove_benchmark_passages(docs, bench.limit(0)).collect()} == {r.text for r in docs.collect()}
    assert remove_benchmark_passages(docs.limit(0), bench).collect() == []


def test_items_without_words(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "..."), (2, "")], "item_id long, text string")
    row = find_benchmark_passages(docs, bench).first()
    assert (row.n_words, row.hits, row.spans, row["items"]) == (2, [], [], [])


def test_index_finds_all_positions():
    rnd = np.random.RandomState(1)
    text = np.append(rnd.randint(0, 4, 3000), 0)
    index = FMIndex(text, 2)
    for phrase in ([1], [2, 3], [1, 1, 2, 1], [3] * 6):
        low, high = index.search(np.array([phrase]), np.array([len(phrase)]))
        got = index.locate(np.arange(low[0], high[0]))
        windows = np.lib.stride_tricks.sliding_window_view(text, len(phrase))
        assert sorted(got) == np.flatnonzero((windows == phrase).all(axis=1)).tolist()
