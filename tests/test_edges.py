"""Edge rules of the operators, on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from crosspanel.functions import decimal_or_null, nan_to_null, safe_ln
from crosspanel.operators import charts, clean, features, models, stats
from crosspanel.sources import sdmx, survey

SERIES_SCHEMA = (
    "request_id bigint, retrieved_at timestamp, freq string, ref_area string, indicator string, "
    "obs_time_period array<string>, obs_value array<string>"
)


def _ts(spark, s):
    return spark.sql(f"SELECT timestamp'{s}' AS t").first()["t"]


def test_nan_is_missing_in_statistics(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", float("nan")), ("x", 3.0)], "indicator_name string, value double")
    out = stats.describe_columns(df.withColumn("value", nan_to_null("value"))).first()
    assert out["count"] == 2 and out["mean"] == 2.0


def test_describe_quartiles_interpolate(spark):
    df = spark.createDataFrame([("x", float(v)) for v in [1, 2, 3, 10]], "indicator_name string, value double")
    r = stats.describe_columns(df).first()
    assert r["mean"] == 4.0
    assert r["stddev"] == pytest.approx(4.082483, abs=1e-6)
    assert (r["q25"], r["median"], r["q75"]) == pytest.approx((1.75, 2.5, 4.75))


def test_describe_single_value_has_no_deviation(spark):
    df = spark.createDataFrame([("x", 5.0)], "indicator_name string, value double")
    assert stats.describe_columns(df).first()["stddev"] is None


def test_box_stats_whiskers_and_outliers(spark):
    rows = [("c%d" % i, "s", "Account x", float(v), 1.0) for i, v in enumerate([1, 2, 3, 4, 100])]
    cs = spark.createDataFrame(rows, "country_name string, source string, indicator_name string, value double, "
                                     "gdp_per_capita double")
    r = charts.box_stats(cs, ["Account"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (1.0, 4.0, 1)
    assert r["log_axis"] is True and r["median_rank"] == 1


def test_null_names_never_match(spark):
    panel = spark.createDataFrame([("a", 2017, "i", 1.0), (None, 2017, "i", 2.0)],
                                  "country_name string, date int, indicator_name string, value double")
    econ = spark.createDataFrame([("A1", "a"), ("A2", "a"), ("N", None)], "iso2code string, name string")
    out = clean.conform_by_name(panel, econ).collect()
    assert [r["country_name"] for r in out] == ["a"]


def test_decimal_text(spark):
    vals = ["1", " 2.5 ", "-3e2", ".5", "1.", "", "n.a.", "-", "NaN", None, "1e", "+4E-1"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r["x"] for r in df.select(decimal_or_null("v").alias("x")).collect()]
    assert got == [1.0, 2.5, -300.0, 0.5, 1.0, None, None, None, None, None, None, 0.4]


def test_flatten_skips_series_without_observations(spark):
    t = _ts(spark, "2024-01-01 00:00:00")
    rows = [
        (1, t, "A", "X", "I1", ["2017", "2018"], ["1.5", "2"]),
        (1, t, "A", "Y", "I1", None, None),
        (1, t, "A", "Z", "I1", ["2017"], [None]),
        (1, t, "A", "W", "I1", ["2017", "2018"], ["n.a.", "4"]),
    ]
    obs = sdmx.flatten_observations(spark.createDataFrame(rows, SERIES_SCHEMA)).collect()
    assert sorted((r["ref_area"], r["time_period"], r["value"]) for r in obs) == [
        ("W", "2018", 4.0), ("X", "2017", 1.5), ("X", "2018", 2.0)]


def test_latest_landing_wins_and_later_position_wins(spark):
    t1, t2 = _ts(spark, "2024-01-01 00:00:00"), _ts(spark, "2024-02-01 00:00:00")
    rows = [
        (1, t1, "A", "X", "I1", ["2017", "2018"], ["1", "2"]),
        (2, t2, "A", "X", "I1", ["2017", "2017"], ["5", "6"]),
        (3, t2, "A", "V", "I1", ["2017"], ["7"]),
        (2, t2, "A", "V", "I1", ["2017"], ["8"]),
    ]
    obs = sdmx.flatten_observations(spark.createDataFrame(rows, SERIES_SCHEMA)).collect()
    assert sorted((r["ref_area"], r["time_period"], r["value"]) for r in obs) == [
        ("V", "2017", 7.0), ("X", "2017", 6.0)]


def test_pivot_sum_casts_and_drops_unlabelled(spark):
    obs = spark.createDataFrame(
        [("X", 2017, "d", "1"), ("X", 2017, "d", "2"), ("X", 2017, None, "5")],
        "ref_area string, year int, description string, value string",
    )
    labelled = obs.filter(F.col("description").isNotNull()).withColumn("value", decimal_or_null("value"))
    wide = labelled.groupBy("ref_area", "year").pivot("description", ["d"]).agg(F.sum("value")).first()
    assert wide["d"] == 3.0


def test_drop_sparse_rows_counts_name_and_year(spark):
    rec = spark.createDataFrame(
        [("a", "2017", "i1", None), ("a", "2017", "i2", None), ("b", "2017", "i1", 1.0), ("b", "2017", "i2", None)],
        "country_value string, date string, indicator_value string, value double",
    )
    out = clean.drop_sparse_rows(rec, 3).collect()
    assert [(r["country_name"], r["n_values"]) for r in out] == [("b", 1)]
    assert clean.drop_sparse_rows(rec, 2).count() == 2


def test_pattern_is_case_sensitive(spark):
    cs = spark.createDataFrame([("c", "Account (% age 15+)", 1.0), ("c", "No account", 2.0)],
                               "country_name string, indicator_name string, value double")
    assert [r["indicator_name"] for r in stats.select_by_pattern(cs, "Account").collect()] == ["Account (% age 15+)"]


def test_representative_ties_and_missing_family(spark):
    cs = spark.createDataFrame(
        [("c1", "Account b", 1.0), ("c1", "Account a", 1.0), ("c2", "Other", 3.0)],
        "country_name string, indicator_name string, value double",
    )
    reps = stats.select_representatives(cs, ["Account"]).collect()
    assert reps[0]["indicator_name"] == "Account a"
    with pytest.raises(Exception, match="no members"):
        stats.select_representatives(cs, ["Account", "Missing family"]).collect()


def test_impute_then_log_level(spark):
    cs = spark.createDataFrame(
        [("a", "s", "Lvl", 10.0, 1.0), ("b", "s", "Lvl", None, 1.0), ("c", "s", "Lvl", 1000.0, 1.0),
         ("b", "s", "Other", 1.0, 1.0)],
        "country_name string, source string, indicator_name string, value double, gdp_per_capita double",
    )
    reps = spark.createDataFrame([("F", "Lvl", 505.0)], "family string, indicator_name string, median double")
    imp = features.impute_mean(cs.filter(F.col("value").isNotNull() | (F.col("indicator_name") == "Lvl")), reps, ["F"])
    logged = {r["country_name"]: r["feature"] for r in features.log_levels(imp, reps).collect()}
    assert logged["a"] == pytest.approx(2.302585, abs=1e-6)
    assert logged["b"] == pytest.approx(math.log(505), abs=1e-9)
    assert logged["c"] == pytest.approx(6.907755, abs=1e-6)
    means = imp.agg(F.avg("raw").alias("r"), F.avg("imputed").alias("i")).first()
    assert means["r"] == pytest.approx(means["i"])


def test_log_of_non_positive_is_null(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-1.0,), (None,)], "x double")
    assert [r["y"] for r in df.select(safe_ln("x").alias("y")).collect()] == [0.0, None, None, None]


def test_kfold_sizes(spark):
    df = spark.createDataFrame([(f"n{i:02d}",) for i in range(12)], "country_name string").repartition(4)
    folds = features.kfold_assign(df, 5).collect()
    sizes = [sum(1 for r in folds if r["fold"] == k) for k in range(5)]
    assert sizes == [3, 3, 2, 2, 2]
    by_name = sorted((r["country_name"], r["fold"]) for r in folds)
    assert [f for _, f in by_name] == sorted(f for _, f in by_name)


def test_standardize_population_scale(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 2.0, 5.0), ("c", 3.0, 5.0)], "country_name string, x double, k double")
    out = {r["country_name"]: (r["x"], r["k"]) for r in features.standardize(df, ["x", "k"]).collect()}
    assert out["a"][0] == pytest.approx(-1.224745, abs=1e-6) and out["b"][0] == pytest.approx(0.0)
    assert out["c"] == (pytest.approx(1.224745, abs=1e-6), 0.0)


def test_pca_scores_on_a_line(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0)], "a double, b double")
    r = models.qr_factors(df, [F.lit(1.0), F.col("a"), F.col("b")])[0]
    mean, vals, vecs = models.pca_from_factor(r, 2)
    scores = [float(((p - mean) @ vecs[:, 0])) for p in [(1, 1), (2, 2), (3, 3)]]
    assert scores == pytest.approx([-1.414214, 0.0, 1.414214], abs=1e-6)


def test_least_squares_recovers_exact_models(spark):
    rows = [(float(a), float(b), float(1 + 2 * a - 3 * b), float(1 + a * b)) for a in range(5) for b in range(5)]
    df = spark.createDataFrame(rows, "a double, b double, y double, z double").repartition(3)
    r = models.qr_factors(df, [F.lit(1.0), F.col("a"), F.col("b"), F.col("y")])[0]
    fit = models.fit_ols(r, ["a", "b"], [F.col("a"), F.col("b")])
    assert fit.intercept == pytest.approx(1.0) and list(fit.coef) == pytest.approx([2.0, -3.0])
    terms = features.polynomial_terms(["a", "b"])
    rp = models.qr_factors(df, [e for _, e in terms] + [F.col("z")])[0]
    poly = models.fit_polynomial(rp, [n for n, _ in terms], [e for _, e in terms])
    resid = df.select((F.col("z") - poly.predict()).alias("e")).agg(F.max(F.abs("e"))).first()[0]
    assert resid < 1e-9


def test_choropleth_log_scale_and_missing(spark):
    shapes = spark.createDataFrame(
        [("AAA", "A", "Asia", b"\x00"), ("BBB", "B", "Asia", b"\x00"), ("CCC", "C", "Asia", b"\x00"),
         ("DDD", "D", "Asia", b"\x00"), ("EEE", "E", "Antarctica", b"\x00")],
        "iso_a3 string, name string, continent string, geometry binary",
    )
    econ = spark.createDataFrame([("AAA", "a"), ("BBB", "b"), ("CCC", "c"), ("DDD", "d")], "id string, name string")
    cs = spark.createDataFrame(
        [("a", "Lvl", 1.0, 5.0), ("b", "Lvl", 10.0, 5.0), ("c", "Lvl", 100.0, 5.0)],
        "country_name string, indicator_name string, value double, gdp_per_capita double",
    )
    out = {r["iso_a3"]: r for r in charts.choropleth_values(shapes, econ, cs, ["Lvl"]).collect()}
    assert "EEE" not in out
    assert [out[k]["position"] for k in ["AAA", "BBB", "CCC"]] == pytest.approx([0.0, 0.5, 1.0])
    assert out["DDD"]["missing"] is True and out["DDD"]["position"] is None


def test_regression_metrics(spark):
    df = spark.createDataFrame([("m", 1.0, 1.0), ("m", 2.0, 2.0), ("m", 3.0, 4.0), ("m", 4.0, 2.0)],
                               "model string, actual double, predicted double")
    r = models.regression_metrics(df).first()
    assert (r["mae"], r["mse"]) == (0.75, 1.25)
    assert r["rmse"] == pytest.approx(1.118034, abs=1e-6) and r["r2"] == pytest.approx(0.0)


def test_capital_filter_does_not_trim(spark):
    econ = spark.createDataFrame(
        [(str(i), str(i), "n", c, "g", "r") for i, c in enumerate(["x", "", " ", None])],
        "id string, iso2code string, name string, capitalcity string, incomelevel_value string, region_value string",
    )
    assert sorted(r["capitalcity"] for r in survey.economy_dimension(econ).collect()) == [" ", "x"]


def test_exclude_category_keeps_nulls(spark):
    df = spark.createDataFrame([("Antarctica",), ("Asia",), (None,)], "continent string")
    got = [r["continent"] for r in clean.exclude_category(df).collect()]
    assert sorted(got, key=str) == ["Asia", None]


def test_split_is_repeatable_and_order_free(spark):
    names = spark.createDataFrame([(f"name {i}",) for i in range(200)], "country_name string")
    a = {r["country_name"]: r["is_test"] for r in features.train_test_split(names, 10).collect()}
    b = {r["country_name"]: r["is_test"] for r in features.train_test_split(names.repartition(7), 10).collect()}
    assert a == b and 20 < sum(a.values()) < 60


def test_exact_quantiles_match_percentile_on_hot_groups(spark):
    import random

    from crosspanel.operators.quantiles import exact_quantiles

    rnd = random.Random(5)
    rows = [("big", rnd.gauss(0, 1)) for _ in range(3000)] + [("big", 0.5)] * 2000
    rows += [("dups", float(i % 3)) for i in range(500)] + [("one", 7.0), (None, 1.0), (None, 4.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    bracketed = exact_quantiles(df, ["g"], "v", probs, accuracy=400)
    gathered = exact_quantiles(df, ["g"], "v", probs)
    got = {r["g"]: [r[f"q_{i}"] for i in range(5)] for r in bracketed.collect()}
    other = {r["g"]: [r[f"q_{i}"] for i in range(5)] for r in gathered.collect()}
    assert set(other) == set(got) and all(other[g] == pytest.approx(got[g], rel=1e-12) for g in got)
    ref = {r["g"]: r["q"] for r in df.groupBy("g").agg(
        F.percentile("v", F.array(*[F.lit(p) for p in probs])).alias("q")).collect() if r["q"] is not None}
    assert set(got) == set(ref)
    for g, q in ref.items():
        assert got[g] == pytest.approx(q, rel=1e-12, abs=1e-12)
