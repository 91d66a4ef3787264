"""Hard negatives of anchor vectors, found on lists that clusters of anchors share.

Anchors that point the same way form a cluster.  The angle between a candidate
and the cluster's centre, less the widest angle of a member, bounds the inner
product of the candidate with every member.  Candidates are sorted by that bound
once for the cluster, and each member walks down the list until the bound proves
that nothing further on can be among its results.  So results are exact, and how
soon a walk ends depends on how well the vectors cluster.

Anchors and candidates are dealt over tasks in blocks of bounded size, and the
best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosspanel.llm.ranking import LOWEST, Best
from crosspanel.llm.tables import stored

#: Anchors and candidates that meet in one task.
ANCHORS, CANDIDATES = 4096, 16384
#: Anchors to a cluster, and candidates that a walk takes at once.
CLUSTER, STEP = 64, 1024
#: Above this, double precision no longer holds every integer.
EXACT = 1 << 53


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors."""
    size = lambda x: float(np.abs(x.astype(np.float64)).max(initial=0))
    if size(a) * size(b) * a.shape[1] < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length one (zero ones stay) and the lengths they had."""
    vectors = vectors.astype(np.float64)
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def clusters(units: np.ndarray, size: int = CLUSTER) -> np.ndarray:
    """A cluster number for each vector, by a few rounds of k-means on angles."""
    count = -(-len(units) // size)
    centres = units[np.arange(count) * len(units) // count]
    for _ in range(4):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = _units(sums)[0]
    return nearest


def _bounds(members: np.ndarray, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each candidate, the most that its inner product with a member of length one can be."""
    centre = members.sum(axis=0)
    if not np.linalg.norm(centre) > 1e-9:
        centre = np.eye(1, members.shape[1])[0]
    centre = centre / np.linalg.norm(centre)
    angle = lambda x: np.arccos(np.clip(x @ centre, -1, 1))
    return lengths * np.cos(np.maximum(0, angle(units) - angle(members).max()))


def walk(anchors: np.ndarray, anchor_ids, anchor_labels, wishes, candidates: np.ndarray, ids, labels, same: bool, k: int) -> Best:
    """The k best candidates of each wish.

    ``wishes`` has the anchor, the lowest and the highest score of each wish.
    ``same`` asks for candidates with the anchor's label instead of any other.
    """
    of, low, high = wishes
    best = Best(len(of), k)
    if anchors.shape[1] == 0 or len(candidates) == 0 or len(anchors) == 0:
        return best
    member_units, member_lengths = _units(anchors)
    units, lengths = _units(candidates)
    cluster = clusters(member_units)
    for number in np.unique(cluster):
        wish = np.flatnonzero(cluster[of] == number)
        bound = _bounds(member_units[cluster == number], units, lengths)
        order = np.argsort(-bound, kind="stable")
        for at in range(0, len(order), STEP):
            # Rounding must never end a walk too early.
            reach = member_lengths[of[wish]] * bound[order[at]]
            reach = reach + np.abs(reach) * 1e-9 + 1e-6 * (1 + member_lengths[of[wish]])
            wish = wish[(reach >= best.least[wish]) & (reach >= low[wish])]
            if len(wish) == 0:
                break
            some = order[at : at + STEP]
            asked, row = np.unique(of[wish], return_inverse=True)
            score = _products(anchors[asked], candidates[some])
            fits = (anchor_labels[asked][:, None] == labels[some]) == same
            score[~fits | (anchor_ids[asked][:, None] == ids[some])] = LOWEST
            score = score[row]
            score[(score < low[wish][:, None]) | (score > high[wish][:, None])] = LOWEST
            best.add(wish, ids[some], score)
    return best


def _search(same: bool, k: int):
    """Group function over anchors with the score ranges they ask for, and candidates."""

    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        anchors = anchors.sort_by("vec_id")
        ids = anchors.column("vec_id").to_numpy()
        ranges = anchors.column("ranges").combine_chunks()
        sizes, flat = np.diff(ranges.offsets.to_numpy()), ranges.flatten()
        of = np.repeat(np.arange(len(ids)), sizes)
        place = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        low, high = (flat.field(k).to_numpy() if len(flat) else np.zeros(0, np.int64) for k in (0, 1))
        columns = [_matrix(candidates.column("vector")), candidates.column("vec_id").to_numpy(), candidates.column("label").to_numpy()]
        best = walk(_matrix(anchors.column("vector")), ids, anchors.column("label").to_numpy(), (of, low, high), *columns, same, k)
        wish = best.ranking
        return pa.table(
            [pa.array(ids[of[wish]]), pa.array(place[wish]), pa.array(best.id), pa.array(best.score)],
            names=["anchor_id", "wish", "vec_id", "score"],
        )

    return run


def _best(rows: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """``anchor_id``, ``wish`` (its place in the anchor's ranges), ``rank``, ``vec_id`` and ``score``."""
    lots, parts = 1 + anchors.count() // ANCHORS, 1 + rows.count() // CANDIDATES
    one = lambda n: F.pmod(F.xxhash64("vec_id", "label"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = [F.size("vector").alias("dim"), "lot", "part"]
    asked = anchors.withColumn("lot", one(lots)).withColumn("part", every(parts)).groupBy(*place)
    # New names for the columns, as both sides come from one table.
    found = rows.select(*(F.col(c).alias(c) for c in rows.columns), one(parts).alias("part")).withColumn("lot", every(lots)).groupBy(*place)
    found = asked.cogroup(found).applyInArrow(_search(same, k), "anchor_id long, wish long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "wish").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
) -> DataFrame:
    """Vectors of another label that score almost as high for an anchor as one of its positives.

    Reads ``vec_id``, ``embedding`` and ``label``.  Components become
    ``floor(scale * x)``, and scores are integer inner products.  An anchor's
    positives are the best-scored other rows of its label.  For each of them the
    best-scored rows of other labels are listed whose score lies between
    ``low`` and ``high`` percent of the positive's.  Equal scores go by the
    smaller vec_id.  Gives ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without vec_id, label or vector, and vectors with null or non-finite
    components take no part, vectors of different lengths do not meet, and a row
    with the anchor's own vec_id is no candidate.  A vec_id should not repeat;
    exact repeats of a row count once.  Scores must stay below 9e16.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.where(F.coalesce(sound, F.lit(False)) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long"))
    anchor = F.coalesce(is_anchor, F.lit(False)).alias("anchor")
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"), anchor)
    rows = stored(rows.distinct(), "vectors")
    anchors = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")

    any_score = F.array(F.struct(F.lit(LOWEST + 1).alias("low"), F.lit(-LOWEST - 1).alias("high")))
    liked = stored(_best(rows, anchors.withColumn("ranges", any_score), True, positives), "positives")
    # Whole numbers between the given shares of the positive's score.
    score = F.col("score")
    percent = lambda p: F.expr(f"({p} * score - pmod({p} * score, 100)) div 100")
    least, most = -percent(-low), percent(high)
    ranges = F.array_sort(F.collect_list(F.struct("rank", least.alias("low"), most.alias("high"))))
    ranges = F.transform(ranges, lambda r: F.struct(r["low"].alias("low"), r["high"].alias("high")))
    asked = anchors.join(liked.groupBy(F.col("anchor_id").alias("vec_id")).agg(ranges.alias("ranges")), "vec_id")
    hard = _best(rows, asked, False, negatives).withColumnRenamed("vec_id", "negative_id").withColumnRenamed("score", "negative_score")
    liked = liked.select("anchor_id", (F.col("rank") - 1).cast("long").alias("wish"), F.col("vec_id").alias("positive_id"), score.alias("positive_score"))
    hard = hard.join(liked, ["anchor_id", "wish"])
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
