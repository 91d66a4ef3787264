"""Landed records are dealt out by key before anything sorts or groups them."""

from __future__ import annotations

import pytest

from crosspanel.operators import quality
from crosspanel.operators.upsert import latest_current, latest_landing_rows
from crosspanel.sources import sdmx, survey

RECORDS = (
    "indicator_id string, indicator_value string, country_id string, country_value string, date string, "
    "value double, obs_status string, retrieved_at timestamp"
)
SERIES = (
    "request_id bigint, retrieved_at timestamp, freq string, ref_area string, indicator string, "
    "obs_time_period array<string>, obs_value array<string>"
)


def steps_of_reading_tasks(df) -> str:
    """The part of the plan below its lowest shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" in plan
    return plan.rpartition("Exchange hashpartitioning")[2]


@pytest.mark.parametrize("step", [
    survey.latest_values,
    survey.current_records,
    lambda rows: latest_current(rows.withColumnRenamed("country_value", "country_name")),
    lambda rows: quality.validate_value_records(
        rows, rows.sparkSession.createDataFrame([], "id string"), rows.sparkSession.createDataFrame([], "iso2code string, name string")
    ),
])
def test_tasks_that_read_value_records_hold_none(spark, step):
    # The catalogue and the country list are grouped too; only the side of the records counts.
    plan = step(spark.createDataFrame([], RECORDS))._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [indicator_id" in plan
    below = plan.partition("RepartitionByExpression [indicator_id")[2]
    assert "Aggregate [indicator_id" not in below and "Window" not in below


@pytest.mark.parametrize("step", [sdmx.latest_landings, latest_landing_rows])
def test_tasks_that_read_series_hold_none(spark, step):
    below = steps_of_reading_tasks(step(spark.createDataFrame([], SERIES)))
    assert "Aggregate" not in below and "Sort" not in below
