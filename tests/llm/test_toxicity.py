"""The classifier chain on made-up texts: held-out accuracy, edge rows, the solver."""

from __future__ import annotations

import random

import numpy as np

from crosspanel.llm.toxicity import Rows, fit_chain, fit_logistic, predict_chain, probability


def test_held_out_accuracy(spark):
    rnd = random.Random(2)
    words = ["table", "window", "garden", "river", "stone", "paper"]
    docs, labels = [], []
    for k in range(900):
        text = [rnd.choice(words) for _ in range(30)]
        rude, threat = rnd.random() < 0.3, False
        if rude:
            text[rnd.randrange(30)] = rnd.choice(["Blockhead", "NITWIT"])  # invented rude words
            threat = rnd.random() < 0.5
            text += ["beware"] * threat
        docs.append((k, " ".join(text)))
        labels.append((k, int(rude), int(threat)))
    frame = spark.createDataFrame(docs + [(2000, None), (2001, ""), (2002, "ab")], "doc_id long, text string").selectExpr("*", "1 as p0")
    known = spark.createDataFrame([r for r in labels if r[0] % 3] + [(5000, 1, None)], "doc_id long, rude int, threat int")
    chain = fit_chain(frame, known, ["rude", "threat"])
    got = {r.doc_id: r for r in predict_chain(frame, chain, ["rude", "threat"]).collect()}
    held = [r for r in labels if r[0] % 3 == 0]
    assert np.mean([(got[k].rude, got[k].threat) == (bool(a), bool(b)) for k, a, b in held]) > 0.98
    assert len(got) == 903 and not got[2000].rude and got[2000].rude_score == got[2001].rude_score


def test_nothing_labelled(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [tuple(r) for r in predict_chain(docs, fit_chain(docs, labels, ["toxic"]), ["toxic"]).collect()] == [(1, False, None)]


def test_solver_reaches_zero_gradient():
    rnd = np.random.RandomState(1)
    rows = Rows([np.flatnonzero(rnd.rand(20) < 0.3) for _ in range(300)], 20, rnd.rand(300, 1))
    y = (rnd.rand(300) < 0.4).astype(float)
    w = fit_logistic(rows, y)
    gradient = rows.transposed_times(probability(rows.times(w)) - y) + np.append(np.ones(21), 1e-3) * w
    assert np.abs(gradient).max() < 0.05
