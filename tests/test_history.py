"""Views over time and checks on the study, against brute force on small or landed rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosspanel import defaults
from crosspanel.operators import features, models
from crosspanel.plans import cross_section, jobs
from crosspanel.plans.analysis import Analysis

CURRENT = "indicator_id string, country_id string, date string, value double"
ECONOMIES = "id string, iso2code string, name string, capitalcity string, incomelevel_value string, region_value string"


def economies(spark):
    rows = [
        ("AAA", "NA", "Aland", "A", "High income", "North"),
        ("BBB", "B", "Beland", "B", None, "North"),
        ("CCC", "C", "Group", "", "Aggregates", "North"),
    ]
    return spark.createDataFrame(rows, ECONOMIES)


def test_target_correlations_match_numpy(spark, sf001):
    waves = jobs.wave_cross_sections(spark, sf001).toPandas()
    got = {(r.year, r.source, r.indicator_name): r for r in jobs.target_correlations(spark, sf001).collect()}
    groups = waves.groupby(["year", "source", "indicator_name"])
    assert len(got) == groups.ngroups
    for key, rows in groups:
        x, y = rows["value"].to_numpy(float), rows["gdp_per_capita"].to_numpy(float)
        level = "%" not in key[2]
        used = ~np.isnan(x) & (y > 0) & ((x > 0) | (not level))
        x, y = np.log(x[used]) if level else x[used], np.log(y[used])
        assert got[key].economies == len(x)
        if len(x) < 2 or x.min() == x.max():
            assert got[key].correlation is None and got[key].slope is None
        else:
            assert got[key].correlation == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
            assert got[key].slope == pytest.approx(np.polyfit(x, y, 1)[0], rel=1e-6, abs=1e-9)


@pytest.mark.parametrize("year", [2014, 2017])
def test_kept_economies_are_those_of_the_cross_section(spark, sf001, year):
    rows = jobs.cross_section_losses(spark, sf001, year).collect()
    waves = jobs.wave_cross_sections(spark, sf001, [year])
    assert {r.name for r in rows if r.kept} == {r.country_name for r in waves.select("country_name").distinct().collect()}
    assert not any(r.kept and r.lost_by_spelling for r in rows)


def test_misspelled_economy_is_lost_by_spelling(spark):
    record = "indicator_id string, indicator_value string, country_id string, country_value string, date string, value double, retrieved_at timestamp"
    landed = [("s", "S", "B", "beland ", "2017", 1.0), (defaults.TARGET_INDICATOR, "T", "B", "Beland", "2017", 2.0)]
    values = spark.createDataFrame([(*r, None) for r in landed], record).withColumn("retrieved_at", F.current_timestamp())
    panel = spark.createDataFrame([("beland ", 2017, "S", 1.0)], "country_name string, date int, indicator_name string, value double")
    sdmx = spark.createDataFrame([("B", 2017, "d", 1.0)], "ref_area string, year int, description string, value double")
    got = cross_section.cross_section_losses(values.where("indicator_id = 's'"), panel, sdmx, economies(spark), values)
    assert {r.economy_id: tuple(r)[2:] for r in got.collect()} == {
        "AAA": (False,) * 5, "BBB": (False, True, True, False, True), "CCC": (False,) * 5
    }


def test_training_means_ignore_test_names(spark):
    rows = [("a", "I", 1.0, 1.0), ("b", "I", 5.0, 1.0), ("c", "other", 1.0, 1.0)]
    cs = spark.createDataFrame(rows, "country_name string, indicator_name string, value double, gdp_per_capita double")
    reps = spark.createDataFrame([("F", "I")], "family string, indicator_name string")
    got = features.impute_mean(cs, reps, ["F"], learn_from=F.col("country_name") != "b")
    assert {r.country_name: r.imputed for r in got.collect()} == {"a": 1.0, "b": 5.0, "c": 1.0}


def test_leak_check_equals_the_comparison_for_all(spark, sf001):
    rows = jobs.imputation_leak_check(spark, sf001).collect()
    known = {r.model: (r.mae, r.mse, r.rmse) for r in jobs.holdout_model_comparison(spark, sf001).collect()}
    found = {r.model: (r.mae, r.mse, r.rmse) for r in rows if r.imputed_from == "all"}
    assert len(rows) == 6 and found.keys() == known.keys()
    assert all(np.allclose(found[m], known[m], atol=0.00501) for m in known)


def test_estimates_follow_the_model_of_the_cross_section(spark, sf001):
    got = {r.country_name: r for r in jobs.missing_target_estimates(spark, sf001).collect()}
    losses = jobs.cross_section_losses(spark, sf001).where("in_survey and in_sdmx and not has_target")
    assert got.keys() == {r.name for r in losses.collect()} and got

    a = Analysis.stored(spark, sf001)
    reps = {r.family: r.indicator_name for r in a.representatives().collect()}
    means = a.imputed().where("raw is not null").groupBy("family").agg(F.avg("raw")).collect()
    means = {r[0]: r[1] for r in means}
    t = a.tables
    rows = cross_section.rows_without_target(a.survey_panel(), a.sdmx_panel(2017, 2017), t.economies, t.indicator_values)
    values = {(r.country_name, r.indicator_name): r.value for r in rows.where("value is not null").collect()}
    train = a.model_rows().toPandas()
    x = train[a.feature_columns()].to_numpy(float)
    y = train[defaults.LABEL_COLUMN].to_numpy(float)
    coef = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=None)[0]
    for name, row in got.items():
        raw = [values.get((name, reps[f])) for f in a.families]
        assert row.filled_features == sum(v is None for v in raw)
        full = [means[f] if v is None else v for f, v in zip(a.families, raw)]
        own = np.array([v if "%" in reps[f] else np.log(v) for f, v in zip(a.families, full)])
        assert row.estimated_gdp_per_capita == pytest.approx(np.exp(y.mean() + (own - x.mean(axis=0)) @ coef), rel=1e-6)


def test_smallest_of_equal_fits():
    x = np.array([[1.0, 1.0], [2.0, 2.0], [4.0, 4.0]])
    factor = np.linalg.qr(np.column_stack([np.ones(3), x, 10 + 2 * x[:, 0]]), mode="r")
    fit = models.fit_smallest(factor, ["a", "b"], [])
    assert fit.coef == pytest.approx([1, 1]) and fit.intercept == pytest.approx(10)
    single = models.fit_smallest(np.array([[1.0, 3.0, 3.0, 7.0]]), ["a", "b"], [])
    assert list(single.coef) == [0, 0] and single.intercept == 7
