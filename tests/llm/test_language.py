"""Language spans: the path against exhaustive search, the labels on held-out text."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from crosspanel.llm import language
from crosspanel.llm.language import best_path, identify_languages, learn


def test_path_equals_exhaustive_search(monkeypatch):
    monkeypatch.setattr(language, "PIECE", 3)
    rnd = np.random.RandomState(2)
    first = np.array([0, 0, 1, 8, 14, 14, 17])
    scores = rnd.normal(size=(17, 2)).astype(np.float32)
    got = best_path(scores, first, 0.7)
    for low, high in zip(first[:-1], first[1:]):
        own = scores[low:high].astype(float)
        worth = lambda path: sum(own[k, s] for k, s in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(itertools.product(range(2), repeat=high - low), key=worth)
        assert worth(best) == pytest.approx(worth(got[low:high]))


@pytest.fixture(scope="module")
def model(spark):
    rnd = random.Random(1)
    parts = {"aa": ["lo", "mi", "ta", "re"], "bb": ["kur", "sch", "ngu", "ött"], "ru": ["при", "вет", "дом"]}
    rows = [(lang, " ".join("".join(rnd.choices(p, k=3)) for _ in range(60))) for lang, p in parts.items() for _ in range(20)]
    return learn(spark.createDataFrame(rows + [(None, "x"), ("aa", None)], "lang string, text string"))


def test_spans_of_mixed_text(spark, model):
    one, two, three = "lomita remilo tarelo mimita", "kurschngu schkurött nguschkur", "дом привет ветдом домдом"
    rows = [(1, f"{one} {two} {three}"), (2, one.upper()), (3, None), (4, " 12 — !"), (5, ""), (6, three * 500)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'zz' as lang", "1 as score")
    got = {r.doc_id: r for r in identify_languages(df, model).collect()}
    assert [(rows[0][1][s.start : s.end], s.lang) for s in got[1].spans] == [(one, "aa"), (two, "bb"), (three, "ru")]
    assert (got[2].lang_pred, got[2].score) == ("aa", 1.0) and got[6].lang_pred == "ru"
    assert all((got[k].lang_pred, got[k].score) == ("und", 0.0) for k in (3, 4, 5))
    assert identify_languages(df.limit(0), model).collect() == []


def test_nothing_learned(spark):
    df = spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string")
    assert identify_languages(df, learn(df)).first().lang_pred == "und"


def test_quotes_dashes_and_emoji_tell_nothing_about_the_language(spark):
    """Only one language was learned with these signs; the others keep their texts in one span."""
    rnd = random.Random(3)
    words = lambda parts, n: ["".join(rnd.choices(parts, k=3)) for _ in range(n)]
    aa, bb = ["lo", "mi", "ta", "re"], ["kur", "sch", "ngu", "ett"]
    rows = [("aa", " ".join(words(aa, 60))) for _ in range(20)] + [("bb", " ".join(f"“{w}” – 🙂" for w in words(bb, 60))) for _ in range(20)]
    model = learn(spark.createDataFrame(rows, "lang string, text string"))
    texts = ["“" + "” “".join(words(aa, 5)) + "” …", "lomita 🙂 remilo — tarelo ❤️ «mimita»", "ª"]
    got = [identify_languages(spark.createDataFrame([(1, t)], "doc_id long, text string"), model).first() for t in texts]
    assert [(r.lang_pred, r.score, len(r.spans)) for r in got[:2]] == [("aa", 1.0, 1)] * 2
    assert got[2].lang_pred in ("aa", "bb") and 0 <= got[2].score <= 1
