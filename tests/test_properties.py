"""Properties that must hold for any input: folds, decimal text, splits, gates."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crosspanel.functions import decimal_or_null
from crosspanel.operators import features, quality
from crosspanel.plans import jobs

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(n=st.integers(min_value=5, max_value=40), k=st.integers(min_value=2, max_value=5))
def test_folds_are_contiguous_and_balanced(spark, n, k):
    names = [f"name {i:03d}" for i in range(n)]
    df = spark.createDataFrame([(x,) for x in reversed(names)], "country_name string").repartition(3)
    folds = dict((r["country_name"], r["fold"]) for r in features.kfold_assign(df, k).collect())
    assert sorted(folds) == names
    seq = [folds[x] for x in names]
    assert seq == sorted(seq)
    sizes = [seq.count(f) for f in range(k)]
    assert sizes == [n // k + (1 if f < n % k else 0) for f in range(k)]


@SETTINGS
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=1, max_size=20))
def test_decimal_text_reads_back_written_numbers(spark, values):
    df = spark.createDataFrame([(repr(v),) for v in values], "t string")
    got = [r["x"] for r in df.select(decimal_or_null("t").alias("x")).collect()]
    assert got == values


@SETTINGS
@given(st.lists(st.text(min_size=1, max_size=12), min_size=1, max_size=30, unique=True),
       st.integers(min_value=0, max_value=1000))
def test_split_depends_only_on_seed_and_name(spark, names, seed):
    df = spark.createDataFrame([(x,) for x in names], "country_name string")
    a = {r["country_name"]: r["is_test"] for r in features.train_test_split(df, seed).collect()}
    b = {r["country_name"]: r["is_test"] for r in features.train_test_split(df.repartition(5), seed).collect()}
    assert a == b


def test_gate_raises_over_limit(spark, odd):
    checks = jobs.validate_value_records(spark, odd)
    counts = {r["check"]: r["n"] for r in checks.collect()}
    assert set(counts) == set(quality.VALUE_CHECKS)
    with pytest.raises(quality.CheckFailed):
        jobs.validate_value_records(spark, odd, limits={"null_value": counts["null_value"] - 1})
    flagged = jobs.validate_value_records(spark, odd, limits={"null_value": counts["null_value"]}, fail=False)
    assert not any(r["exceeded"] for r in flagged.collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    sizes=st.lists(st.integers(min_value=1, max_value=400), min_size=1, max_size=4),
    distinct=st.integers(min_value=1, max_value=50),
    seed=st.integers(min_value=0, max_value=10_000),
    accuracy=st.sampled_from([40, 200]),
)
def test_bracketed_quantiles_equal_percentile(spark, sizes, distinct, seed, accuracy):
    import random

    from pyspark.sql import functions as F

    from crosspanel.operators.quantiles import exact_quantiles

    rnd = random.Random(seed)
    rows = [(f"g{i}", float(rnd.randrange(distinct)) + rnd.random() * (distinct > 25))
            for i, n in enumerate(sizes) for _ in range(n)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    probs = [0.0, 0.1, 0.5, 0.9, 1.0]
    got = {r["g"]: [r[f"q_{i}"] for i in range(5)]
           for r in exact_quantiles(df, ["g"], "v", probs, accuracy=accuracy).collect()}
    ref = {r["g"]: r["q"] for r in df.groupBy("g").agg(
        F.percentile("v", F.array(*[F.lit(p) for p in probs])).alias("q")).collect()}
    assert set(got) == set(ref)
    for g in ref:
        assert got[g] == pytest.approx(ref[g], rel=1e-12, abs=1e-12)
