"""Ranked search against a plain computation over all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from crosspanel.llm import lexical_search
from crosspanel.llm.lexical_search import search_documents

TERMS = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def brute_force(docs, items, k):
    count = [(doc, Counter(TERMS.findall((text or "").translate(LOWER)))) for doc, text in docs]
    sizes = [sum(c.values()) for _, c in count]
    n_docs, n_terms = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(word for _, c in count for word in c)
    words: dict = {}
    for item, text in items:
        words.setdefault(item, set()).update(TERMS.findall((text or "").translate(LOWER)))
    out = []
    for item, wanted in words.items():
        scored = []
        for (doc, c), size in zip(count, sizes):
            m = 50 + 50 * size * n_docs // n_terms if n_terms else 0
            weigh = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
            score = sum(weigh(w) * (1_000_000_000 * c[w] // (1000 * c[w] + 20 * m)) for w in wanted if w in c)
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return out


def search(spark, docs, items, k=50):
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as term", "2 as m", "3 as place")
    items = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as weight")
    return [tuple(r) for r in search_documents(docs, items, k).collect()]


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, monkeypatch, small):
    if small:  # many classes and items to a task, or few
        for name, size in (("CLASS_TERMS", 500), ("ITEM_TERMS", 40), ("MATCHES", 40)):
            monkeypatch.setattr(lexical_search, name, size)
    rnd = random.Random(1)
    words = ["The", "the", "naïve", "Éa", "x", "42", "tail", "rare", "字", "a_b", "c-d"] + [f"w{k}" for k in range(30)]
    text = lambda n: " ".join(rnd.choices(words, [9, 9, *[1] * (len(words) - 2)], k=n))
    docs = [(k, text(rnd.choice([1, 5, 40]))) for k in range(150)]
    docs += [(200 + k, docs[3][1]) for k in range(70)] + [(300, None), (301, ""), (302, " ., "), (303, "the " * 5000), (None, "rare tail")]
    docs += [docs[7], docs[7], (9, "rare rare")]
    items = [(k, text(6)) for k in range(12)] + [(20, None), (21, "nowhere"), (None, "tail w3"), (3, "rare"), (3, "rare")]
    k = 3 if small else 50
    key = lambda r: (r[0] is None, r)
    assert sorted(search(spark, docs, items, k), key=key) == sorted(brute_force(docs, items, k), key=key)


def test_nothing_to_search(spark):
    assert search(spark, [], [(1, "a")]) == []
    assert search(spark, [(1, "a")], []) == []
    assert search(spark, [(1, None), (2, "")], [(1, "a")]) == []
