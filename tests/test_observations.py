"""Numeric observations from the lists of a series."""

from __future__ import annotations

from crosspanel.sources.sdmx import observations_from_landings

SCHEMA = "freq string, ref_area string, indicator string, obs_time_period array<string>, obs_value array<string>"
# Invented lists: periods listed twice, texts that are no numbers, lists of different lengths.
LISTS = {
    "plain": (["2004", "2005"], ["1", "2.5E+01"]),
    "twice": (["2005", "2004", "2005", "2005"], ["1", "2", "3", "n.a."]),
    "no period": ([None, "2004", None], ["1", "2", "3"]),
    "short": (["2004"], ["1", "2", "3"]),
    "long": (["2004", "2005"], ["1"]),
    "one-sided": (["2004"], None),
    "none": (None, None),
    "empty": ([], []),
    "many": ([str(k % 7) for k in range(50)], [str(k) if k % 3 else "-" for k in range(50)]),
}


def test_last_number_of_a_period_counts(spark):
    rows = [("A", "X", name, *lists) for name, lists in LISTS.items()]
    want = set()
    for name, (periods, values) in LISTS.items():
        if periods is None or values is None:
            continue
        size = max(len(periods), len(values))
        pairs = zip(periods + [None] * (size - len(periods)), values + [None] * (size - len(values)))
        last = {period: float(value) for period, value in pairs if value not in (None, "n.a.", "-")}
        want |= {("A", "X", name, period, value) for period, value in last.items()}
    found = observations_from_landings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_observations_are_not_gathered(spark):
    """Each series row gives its observations by itself, without a table of them in the task."""
    plan = observations_from_landings(spark.createDataFrame([], SCHEMA))._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan
