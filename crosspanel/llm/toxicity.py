"""Toxicity categories by a chain of linear classifiers.

Categories are predicted one after the other.  Each model is a logistic
regression over the letter sequences of a text and the probabilities of the
earlier categories.  For training, those probabilities come from models that
have not seen the row, so later models learn to trust them as far as they
hold on new texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosspanel.llm.text_blocks import LOWER, byte_set, mix, text_blocks

BUCKETS = 1 << 18
LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
FOLD = np.where(LETTERS, LOWER, 0x20).astype(np.uint8)
FIVE = np.uint64((1 << 40) - 1)

#: Labelled rows a chain is fitted on at most, and letter sequences it uses per category.
TRAINING_ROWS = 20_000
SEQUENCES = 1000
FOLDS = 3


def sequences(column: pa.Array):
    """Per block: its first row, its texts' bounds and the bucket of the five bytes from each place (-1 at a text's end)."""
    for block in text_blocks(column, 1 << 20):
        n = len(block.data)
        padded = np.full(n + 8, 0x20, dtype=np.uint8)
        padded[:n] = FOLD[block.data]
        fives = np.ndarray((n,), dtype="<u8", buffer=padded, strides=(1,)) & FIVE
        bucket = (mix(fives) & np.uint64(BUCKETS - 1)).astype(np.int64)
        for back in range(1, 5):
            last = block.bounds[1:] - back
            bucket[last[last >= block.bounds[:-1]]] = -1
        yield block, bucket


def _present(block, bucket, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and chosen sequence; ``chosen`` numbers the buckets in use and is -1 elsewhere."""
    number = np.where(bucket >= 0, chosen[bucket], -1)
    at = np.flatnonzero(number >= 0)
    text = np.searchsorted(block.bounds, at, side="right") - 1
    pair = np.unique(text * BUCKETS + number[at])
    return pair // BUCKETS, pair % BUCKETS


def _count(labels: int):
    """Task function: in how many texts each sequence occurs, in all and per positive label."""

    def run(batches):
        total = np.zeros((labels + 1, BUCKETS), dtype=np.int64)
        every = np.arange(BUCKETS)
        for batch in batches:
            marks = np.stack([np.ones(batch.num_rows, bool)] + [batch.column(k + 1).to_numpy() > 0 for k in range(labels)])
            for block, bucket in sequences(batch.column(0)):
                text, number = _present(block, bucket, every)
                for k in range(labels + 1):
                    total[k] += np.bincount(number[marks[k][block.first + text]], minlength=BUCKETS)
        at = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(at, pa.int32()), *(pa.array(row[at]) for row in total)], names=["bucket", *(f"n{k}" for k in range(labels + 1))]
        )

    return run


def _rows(chosen: np.ndarray, labels: int):
    """Task function: the chosen sequences of each labelled text."""

    def run(batches):
        for batch in batches:
            found = []
            for block, bucket in sequences(batch.column(0)):
                text, number = _present(block, bucket, chosen)
                found.extend(np.split(number, np.searchsorted(text, np.arange(1, block.rows))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.int32())), *(batch.column(k + 1) for k in range(labels))],
                names=["found", *(f"y{k}" for k in range(labels))],
            )

    return run


class Rows:
    """Sparse 0/1 rows with some dense columns and a constant."""

    def __init__(self, found: list[np.ndarray], width: int, dense: np.ndarray):
        self.column = np.concatenate([*found, np.zeros(0)]).astype(np.int64)
        self.row = np.repeat(np.arange(len(found)), [len(x) for x in found])
        self.width, self.dense = width, np.hstack([dense, np.ones((len(found), 1))])

    def times(self, weights: np.ndarray) -> np.ndarray:
        sparse = np.bincount(self.row, weights[self.column], minlength=len(self.dense))
        return sparse + self.dense @ weights[self.width :]

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(self.column, values[self.row], minlength=self.width), values @ self.dense])


def probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_logistic(rows: Rows, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton steps solved with conjugate gradients."""
    ridge = np.full(rows.width + rows.dense.shape[1], penalty)
    ridge[-1] = 1e-3
    loss = lambda w: np.logaddexp(0, (1 - 2 * y) * rows.times(w)).sum() + (ridge * w * w).sum() / 2
    weights = np.zeros(len(ridge))
    now = loss(weights)
    for _ in range(steps):
        p = probability(rows.times(weights))
        rest = gradient = rows.transposed_times(p - y) + ridge * weights
        step, way, curve = np.zeros_like(weights), gradient, np.maximum(p * (1 - p), 1e-6)
        for _ in range(30):
            turned = rows.transposed_times(curve * rows.times(way)) + ridge * way
            size = (rest @ rest) / max(way @ turned, 1e-300)
            step, left = step + size * way, rest - size * turned
            if left @ left < 1e-8 * (gradient @ gradient):
                break
            way, rest = left + way * (left @ left) / (rest @ rest), left
        while (then := loss(weights - step)) > now and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
        if now - then < 1e-6 * now:
            break
        now = then
    return weights


def best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The probability from which on marking rows gives the highest F1; halfway to the next lower one."""
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(y[order])
    score = 2 * hits / (np.arange(1, len(y) + 1) + max(y.sum(), 1))
    last = int(score.argmax())
    below = p[order[last + 1]] if last + 1 < len(y) else 0.0
    return float((p[order[last]] + below) / 2)


class Chain:
    """Fitted weights and thresholds of each category, in order."""

    def __init__(self, found: list[np.ndarray], labels: np.ndarray, width: int, buckets: np.ndarray):
        self.chosen = np.full(BUCKETS, -1, dtype=np.int64)
        self.chosen[buckets] = np.arange(width)
        self.width, self.weights, self.thresholds = width, [], []
        fold = np.arange(len(found)) % FOLDS
        earlier = np.zeros((len(found), 0))
        for y in labels.T.astype(float):
            unseen = np.zeros(len(found))
            for k in range(FOLDS):
                seen, other = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
                weights = fit_logistic(Rows([found[i] for i in seen], width, earlier[seen]), y[seen])
                unseen[other] = probability(Rows([found[i] for i in other], width, earlier[other]).times(weights))
            self.weights.append(fit_logistic(Rows(found, width, earlier), y))
            self.thresholds.append(best_threshold(unseen, y))
            earlier = np.hstack([earlier, unseen[:, None]])

    def probabilities(self, found: list[np.ndarray]) -> np.ndarray:
        earlier = np.zeros((len(found), 0))
        for weights in self.weights:
            p = probability(Rows(found, self.width, earlier).times(weights))
            earlier = np.hstack([earlier, p[:, None]])
        return earlier


def fit_chain(documents: DataFrame, labels: DataFrame, categories: list[str], limit: int = TRAINING_ROWS) -> Chain | None:
    """Fit a chain on at most ``limit`` labelled documents, chosen by a hash of doc_id.

    ``labels`` has ``doc_id`` and a 0/1 column per category; rows with a null
    are left out.  Returns None if no labelled document remains.
    """
    names = [f"y{k}" for k in range(len(categories))]
    marks = labels.select("doc_id", *(F.col(c).cast("int").alias(n) for c, n in zip(categories, names))).dropna().distinct()
    sample = marks.orderBy(F.xxhash64("doc_id"), "doc_id", *names).limit(limit)
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
    rows = rows.join(F.broadcast(sample), "doc_id").select("text", *names)
    counted = rows.mapInArrow(_count(len(names)), "bucket int, " + ", ".join(f"n{k} long" for k in range(len(names) + 1)))
    counts = counted.groupBy("bucket").agg(*(F.sum(f"n{k}").alias(f"n{k}") for k in range(len(names) + 1))).toArrow()
    n = [counts.column(k).to_numpy().astype(float) for k in range(len(names) + 2)]
    totals = rows.agg(F.count("*"), *(F.sum(F.when(F.col(c) > 0, 1).otherwise(0)) for c in names)).first()
    if not totals[0]:
        return None
    picked = set()
    for positive, hits in zip(totals[1:], n[2:]):
        rate = positive / totals[0]
        surprise = (hits - n[1] * rate) ** 2 / (n[1] * max(rate * (1 - rate), 1e-9) * np.maximum(1 - n[1] / totals[0], 1e-3))
        surprise[n[1] < 3] = 0
        picked |= set(n[0][np.lexsort((n[0], -surprise))[:SEQUENCES]].astype(int).tolist())
    buckets = np.array(sorted(picked), dtype=np.int64)
    chosen = np.full(BUCKETS, -1, dtype=np.int64)
    chosen[buckets] = np.arange(len(buckets))
    fitted = rows.mapInArrow(_rows(chosen, len(names)), "found array<int>, " + ", ".join(f"{c} int" for c in names)).toArrow()
    found = [np.array(x, dtype=np.int64) for x in fitted.column("found").to_pylist()]
    y = np.stack([fitted.column(c).to_numpy() > 0 for c in names], axis=1)
    order = sorted(range(len(found)), key=lambda i: (found[i].tolist(), y[i].tolist()))
    return Chain([found[i] for i in order], y[order], len(buckets), buckets)


def _predict(chain: Chain):
    def run(batches):
        for batch in batches:
            scores = [np.zeros((0, len(chain.weights)))]
            for block, bucket in sequences(batch.column(1)):
                text, number = _present(block, bucket, chain.chosen)
                scores.append(chain.probabilities(np.split(number, np.searchsorted(text, np.arange(1, block.rows)))))
            p = np.concatenate(scores)
            columns = [c for k, least in enumerate(chain.thresholds) for c in (pa.array(p[:, k]), pa.array(p[:, k] >= least))]
            names = [c for k in range(len(chain.weights)) for c in (f"p{k}", f"is{k}")]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *names])

    return run


def predict_chain(documents: DataFrame, chain: Chain | None, categories: list[str]) -> DataFrame:
    """``doc_id`` and, for each category, ``<name>`` (boolean) and ``<name>_score`` (its probability).

    Null and empty texts are scored by what holds for all texts.  Without a
    fitted chain scores are null and nothing is marked.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    if chain is None:
        nothing = [c for name in categories for c in (F.lit(False).alias(name), F.lit(None).cast("double").alias(f"{name}_score"))]
        return docs.select("doc_id", *nothing)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
    schema += ", ".join(f"p{k} double, is{k} boolean" for k in range(len(categories)))
    scored = docs.mapInArrow(_predict(chain), schema)
    return scored.select("doc_id", *(c for k, name in enumerate(categories) for c in (F.col(f"is{k}").alias(name), F.col(f"p{k}").alias(f"{name}_score"))))
