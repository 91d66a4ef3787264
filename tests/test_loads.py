"""Stored loads: upserts in any batch order, streams, stage reuse, approximate aggregates and plans."""

from __future__ import annotations

import datetime as dt
import inspect
import tempfile

import pytest
from pyspark.sql import functions as F

from crosspanel.operators import stats
from crosspanel.operators.upsert import CurrentValues
from crosspanel.plans import jobs
from crosspanel.plans.analysis import Analysis
from crosspanel.sources.csv import read_csv, write_csv
from crosspanel.sources.tables import TABLES, table_path
from tests.compare import compare, duckdb_frame


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_order_free_and_idempotent(spark, odd):
    values = spark.read.parquet(table_path(odd, "indicator_values"))
    parts = values.randomSplit([0.3, 0.3, 0.4], seed=7)
    whole = CurrentValues(spark, "t_whole").merge(values, "all")
    forward = CurrentValues(spark, "t_forward")
    for i, p in enumerate(parts):
        forward.merge(p, f"b{i}")
    backward = CurrentValues(spark, "t_backward")
    for i, p in reversed(list(enumerate(parts))):
        backward.merge(p, f"b{i}")
    again = backward.merge(parts[0], "b0")
    assert _rows(whole) == _rows(forward.read()) == _rows(backward.read()) == _rows(again)
    before = backward.table.batches()
    backward.merge(parts[1], "b1")
    assert backward.table.batches() == before and len(before) == 3


def test_stream_equals_upsert(spark, odd):
    streamed = jobs.survey_values_stream(spark, odd)
    upserted = jobs.survey_values_upsert(spark, odd)
    assert _rows(streamed) == _rows(upserted)


def test_stage_is_reused(spark, sf0001):
    first = Analysis.stored(spark, sf0001).cross_section()
    second = Analysis.stored(spark, sf0001).cross_section()
    assert first.inputFiles() == second.inputFiles()


def test_csv_round_trip_keeps_text_and_precision(spark, sf001):
    back = jobs.csv_export_cross_section(spark, sf001)
    assert compare(back, jobs.clean_cross_section(spark, sf001).toPandas(), rel=0.0) is None


def test_approx_distinct_within_bounds(spark, sf001):
    approx = jobs.approx_distinct_reporters(spark, sf001).toPandas().set_index(["indicator_id", "date"])
    exact = duckdb_frame(sf001, """SELECT indicator_id, date, count(DISTINCT country_id) AS n FROM indicator_values
                                  WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2""")
    exact = exact.set_index(["indicator_id", "date"])
    rel = (approx.approx_economies - exact.n).abs() / exact.n
    assert (rel <= 0.05).mean() >= 0.95 and (rel <= 0.10).all()


def test_approx_median_rank(spark, odd):
    got = jobs.approx_median_by_indicator(spark, odd).toPandas()
    cur = CurrentValues(spark, "median_check").merge(spark.read.parquet(table_path(odd, "indicator_values")), "x")
    vals = cur.filter(F.col("value").isNotNull()).toPandas()
    for _, r in got.iterrows():
        v = vals[(vals.indicator_id == r.indicator_id) & (vals.date == r.date)].value.sort_values().to_numpy()
        assert len(v) == r.n
        ranks = [i + 1 for i, x in enumerate(v) if x == r.approx_median]
        assert any(abs(k - r.n / 2) <= 0.001 * r.n + 1 for k in ranks)


JOB_NAMES = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_plans_have_no_cross_join_or_row_python(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, f"{name}: {node}"


def test_results_do_not_depend_on_partitioning(spark, sf001):
    cs = jobs.clean_cross_section(spark, sf001)
    a = stats.describe_columns(cs)
    b = stats.describe_columns(cs.repartition(13))
    assert compare(a, b.toPandas()) is None


def test_wide_panel_round_trips_to_long(spark, sf001):
    wide = jobs.survey_indicator_panel(spark, sf001)
    assert wide.count() == wide.select("country_name", "date").distinct().count()
    names = [c for c in wide.columns if c not in ("country_name", "date")]
    long = wide.unpivot(["country_name", "date"], names, "indicator_name", "value").filter(F.col("value").isNotNull())
    panel = jobs.survey_panel_load(spark, sf001)
    assert _rows(long.select(*panel.columns)) == _rows(panel)


def test_full_run_resumes_from_stored_steps(spark, sf0001):
    first = {r["step"]: r for r in jobs.full_analysis_run(spark, sf0001).collect()}
    second = {r["step"]: r for r in jobs.full_analysis_run(spark, sf0001).collect()}
    assert set(first) == set(second)
    assert all(r["reused"] for r in second.values())
    assert all(first[s]["rows"] == second[s]["rows"] for s in first)


def test_density_curves_integrate_to_one(spark, sf001):
    import numpy as np

    curves = jobs.group_density(spark, sf001).toPandas()
    assert len(curves) > 0
    for _, c in curves.groupby(["variable", "income_group"]):
        c = c.sort_values("point_index")
        assert len(c) == 200
        area = float(np.sum((c.density.to_numpy()[1:] + c.density.to_numpy()[:-1]) / 2 * np.diff(c.x.to_numpy())))
        assert 0.98 < area < 1.001


def test_stored_results_follow_the_data(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        if name != "indicator_values":
            spark.read.parquet(table_path(sf0001, name)).write.parquet(table_path(landing, name))
    values = spark.read.parquet(table_path(sf0001, "indicator_values"))
    half = F.pmod(F.xxhash64("country_id", "date"), F.lit(2)) == 0
    used = (jobs.survey_values_upsert, jobs.survey_panel_load, jobs.indicator_coverage)
    values.where(half).write.parquet(table_path(landing, "indicator_values"))
    early = [_rows(job(spark, landing)) for job in used]
    files = jobs.survey_panel_load(spark, landing).inputFiles()
    assert jobs.survey_panel_load(spark, landing).inputFiles() == files
    values.where(~half).write.mode("append").parquet(table_path(landing, "indicator_values"))
    for job, before in zip(used, early):
        late = _rows(job(spark, landing))
        assert late != before and late == _rows(job(spark, sf0001))


def test_second_batch_writes_only_its_rows(spark):
    schema = "indicator_id string, country_id string, date string, country_value string, value double, retrieved_at timestamp"
    moment = dt.datetime(2020, 1, 1)
    table = CurrentValues(spark, "small_batches")
    table.append(spark.createDataFrame([("i", str(k), "2017", "x", 1.0, moment) for k in range(500)], schema), "one")
    known = set(table.table.batches())
    table.append(spark.createDataFrame([("i", "3", "2017", "x", 2.0, moment + dt.timedelta(1))], schema), "two")
    (new,) = set(table.table.batches()) - known
    assert spark.read.parquet(table.table.batches()[new]).count() == 1
    assert table.read().count() == 500 and table.read().where("value = 2").count() == 1


def test_csv_keeps_edge_spaces_and_marks(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    names = [" Lead", "trail ", 'quote " and, comma', "line\nbreak", "NA", " ", None]
    df = spark.createDataFrame([(n, 0.1) for n in names], "name string, value double")
    write_csv(df, path)
    assert _rows(read_csv(spark, path, df.schema).na.fill("-")) == _rows(df.na.fill("-"))


def test_job_parameters(spark, sf001):
    codes = jobs.search_indicators(spark, sf001, terms=["Number of Branches"]).toPandas()
    assert len(codes) and codes.description.str.contains("number of branches", case=False).all()
    quarterly = jobs.observation_slice(spark, sf001, freq="Q", first_year=2010, last_year=2011).toPandas()
    assert set(quarterly.freq) == {"Q"} and set(quarterly.time_period.str[:4]) <= {"2010", "2011"}
    area = quarterly.ref_area.iloc[0]
    one = jobs.observation_slice(spark, sf001, "Q", areas=[area], first_year=2010, last_year=2011)
    assert one.count() == (quarterly.ref_area == area).sum()
    years = {r.year for r in jobs.sdmx_panel_load(spark, sf001, first_year=2012, last_year=2012).collect()}
    assert years == {2012} and jobs.survey_panel_load(spark, sf001, "no such dataset").count() == 0
    only = jobs.choropleth_values(spark, sf001, indicators=["gdp_per_capita"]).select("indicator_name").distinct()
    assert _rows(only) == [("gdp_per_capita",)]
    names = {r.name for r in jobs.log_columns(spark, sf001, families=["Account"]).select("name").distinct().collect()}
    assert names == {"Account", "gdp_per_capita"}


def test_wide_panel_keeps_empty_years_and_catalogue_names(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def land(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(table_path(landing, name))

    land("data_sources", [("7", "Inclusive Finance Survey")], "id string, name string")
    land("indicator_catalog", [("a", "Account", "7"), ("b", "Loans", "7")], "id string, name string, source_id string")
    moment = dt.datetime(2020, 1, 1)
    values = [("a", "Accounts (old name)", "X", "Xland", "2017", 4.0, moment), ("b", "Loans", "X", "Xland", "2014", None, moment)]
    land("indicator_values", values, "indicator_id string, indicator_value string, country_id string, country_value string, date string, value double, retrieved_at timestamp")
    wide = jobs.survey_indicator_panel(spark, landing)
    assert wide.columns == ["country_name", "date", "Account", "Loans"]
    assert sorted(map(tuple, wide.collect())) == [("Xland", 2014, None, None), ("Xland", 2017, 4.0, None)]
