"""Exact quantiles with linear interpolation, without gathering a large group in one task.

Spark's ``percentile`` merges every distinct value of a group into one buffer,
so a group holding a large share of the rows lands whole in one task.  Here
the work is split so that nothing larger than a bounded bracket meets:

1. per group, a mergeable quantile sketch (``percentile_approx``) gives
   values L ≤ x(lo) and U ≥ x(hi) around each target rank, where the exact
   quantile at p interpolates x(lo) and x(hi), lo = ⌊p·(n−1)⌋, hi = ⌈p·(n−1)⌉;
2. one aggregation with map-side combining builds, per target, a histogram
   of the distinct values inside [L, U] plus one bucket counting the values
   below L (copies of a hot value collapse to one row);
3. a window over each bracket's histogram (about 20·n / accuracy values, or
   the whole group when it has at most accuracy / 4 values) finds the exact
   order statistics, which are interpolated as ``percentile`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other, as grouping treats them."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """``(*group_cols, n, q_0, q_1, ...)``: exact quantiles of non-null values per group.

    ``q_i`` is the value at position probs[i]·(n−1) of the sorted values,
    interpolated linearly between neighbours (the ``percentile`` rule).
    Groups without values do not appear.
    """
    g = list(group_cols)
    probs = [float(p) for p in probs]
    k = len(probs)
    vals = df.select(*g, F.col(value_col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    # The sketch's rank error is at most n / accuracy; a margin of
    # 10 / accuracy leaves 9·n / accuracy ranks of slack, which covers the
    # rounding of the target positions once n ≥ accuracy / 4.5.  Smaller
    # groups are bracketed whole.
    small = accuracy // 4
    margin = 10.0 / accuracy
    targets = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    stats = vals.groupBy(*g).agg(
        F.count("*").alias("_n"),
        F.min("_v").alias("_mn"),
        F.max("_v").alias("_mx"),
        F.percentile_approx("_v", F.array(*[F.lit(t) for t in targets]), accuracy).alias("_ap"),
    )
    whole = F.col("_n") <= small
    bounds = []
    for i in range(k):
        bounds.append(F.when(whole, F.col("_mn")).otherwise(F.col("_ap")[i]).alias(f"_L{i}"))
        bounds.append(F.when(whole, F.col("_mx")).otherwise(F.col("_ap")[k + i]).alias(f"_U{i}"))
    stats = stats.select(*g, "_n", *bounds)

    joined = join_on_keys(vals, stats, g)
    v = F.col("_v")
    # Per target: values below L count as one bucket, values in [L, U] keep
    # their value; values above U are not needed.
    tags = F.array(*[
        F.when(v < F.col(f"_L{i}"), F.struct(F.lit(i).alias("k"), F.lit(True).alias("below")))
        .when(v <= F.col(f"_U{i}"), F.struct(F.lit(i).alias("k"), F.lit(False).alias("below")))
        for i in range(k)
    ])
    tagged = joined.select(*g, "_n", "_v", F.explode(tags).alias("_t")).filter(F.col("_t").isNotNull())
    hist = tagged.groupBy(
        *g, "_n", F.col("_t.k").alias("_k"), F.col("_t.below").alias("_below"),
        F.when(~F.col("_t.below"), v).alias("_v"),
    ).agg(F.count("*").alias("_c"))

    # Rank interval [start, start + count) of each distinct bracket value;
    # the below bucket sorts first.
    w = Window.partitionBy(*g, "_k").orderBy(F.desc("_below"), "_v").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_start", F.coalesce(F.sum("_c").over(w), F.lit(0))).filter(~F.col("_below"))

    def at(i: int, rank):
        inside = (F.col("_k") == i) & (F.col("_start") <= rank) & (rank < F.col("_start") + F.col("_c"))
        return F.max(F.when(inside, F.col("_v")))

    picks, out = [], []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        picks += [at(i, F.floor(pos)).alias(f"_lo{i}"), at(i, F.ceil(pos)).alias(f"_hi{i}")]
        lo, hi = F.floor(pos), F.ceil(pos)
        between = (hi - pos) * F.col(f"_lo{i}") + (pos - lo) * F.col(f"_hi{i}")
        out.append(F.when(lo == hi, F.col(f"_lo{i}")).otherwise(between).alias(f"q_{i}"))
    return hist.groupBy(*g, "_n").agg(*picks).select(*g, F.col("_n").alias("n"), *out)
