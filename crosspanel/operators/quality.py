"""Landing checks and quarantine of unreadable observations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosspanel.functions import is_decimal_text
from crosspanel.sources.sdmx import SERIES_KEY
from crosspanel.sources.survey import by_value_key

VALUE_CHECKS = (
    "null_value",
    "nan_value",
    "non_positive",
    "unknown_indicator",
    "unknown_economy",
    "name_mismatch",
    "repeated_row",
)


def validate_value_records(
    indicator_values: DataFrame, indicator_catalog: DataFrame, economies: DataFrame
) -> DataFrame:
    """``(check, n)``: rows failing each landing check; always all seven checks.

    Records are shuffled once, by their key, and sorted there, so that copies
    stand together and no task keeps a table of all its records.
    """
    copies = Window.partitionBy(*indicator_values.columns).orderBy(indicator_values.columns[0])
    rows = by_value_key(indicator_values).withColumn("_copy", F.row_number().over(copies))
    ids = indicator_catalog.select(F.col("id").alias("_iid")).distinct().withColumn("_known_ind", F.lit(True))
    codes = economies.groupBy(F.col("iso2code").alias("_code")).agg(F.collect_set("name").alias("_names"))
    rec = rows.join(ids, rows.indicator_id == ids._iid, "left")
    rec = rec.join(codes, rec.country_id == codes._code, "left")
    v = F.col("value")
    known_econ = F.col("_code").isNotNull()
    counts = rec.agg(
        F.count_if(v.isNull()).alias("null_value"),
        F.count_if(F.isnan(v)).alias("nan_value"),
        F.count_if(v <= 0).alias("non_positive"),
        F.count_if(F.col("_known_ind").isNull()).alias("unknown_indicator"),
        F.count_if(~known_econ).alias("unknown_economy"),
        F.count_if(known_econ & ~F.array_contains(F.col("_names"), F.col("country_value"))).alias("name_mismatch"),
        F.count_if(F.col("_copy") > 1).alias("repeated_row"),
    )
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).alias("n")) for c in VALUE_CHECKS
    ])))


class CheckFailed(RuntimeError):
    """A landing check exceeded its configured limit."""


def gate_value_records(checks: DataFrame, limits: Mapping[str, int], fail: bool = True) -> dict[str, bool]:
    """Compare check counts with limits; raise (or only report) when any limit is exceeded.

    Brings the seven counts to the driver and returns ``{check: exceeded}``.
    """
    return gate_counts({r["check"]: r["n"] for r in checks.collect()}, limits, fail)


def gate_counts(counts: Mapping[str, int], limits: Mapping[str, int], fail: bool = True) -> dict[str, bool]:
    """``{check: exceeded}`` for collected counts; raises ``CheckFailed`` when asked to fail."""
    exceeded = {c: counts.get(c, 0) > lim for c, lim in limits.items()}
    if fail and any(exceeded.values()):
        bad = ", ".join(f"{c}={counts.get(c, 0)} > {limits[c]}" for c, e in exceeded.items() if e)
        raise CheckFailed(f"landing checks over their limits: {bad}")
    return exceeded


def _nulls_like(other):
    """A list of null strings as long as ``other``."""
    return F.array_repeat(F.lit(None).cast("string"), F.size(other))


QUARANTINE_COLUMNS = ["request_id", "freq", "ref_area", "indicator", "time_period", "obs_value", "reason"]


def quarantine_bad_observations(sdmx_series: DataFrame) -> DataFrame:
    """Series without observation lists and observations that are not numbers, with a reason.

    Every landing is checked (repeated landings give repeated rows), so a
    quarantine table tells exactly what each response held.
    """
    empty = sdmx_series.filter(F.col("obs_value").isNull() & F.col("obs_time_period").isNull()).select(
        "request_id", *SERIES_KEY,
        F.lit(None).cast("string").alias("time_period"),
        F.lit(None).cast("string").alias("obs_value"),
        F.lit("no observations").alias("reason"),
    )
    listed = sdmx_series.filter(F.col("obs_value").isNotNull() | F.col("obs_time_period").isNotNull())
    # A landing can carry one list without the other; the missing one is read
    # as a list of nulls of the other's length, so every position is checked.
    tp, ov = F.col("obs_time_period"), F.col("obs_value")
    obs = listed.select(
        "request_id", *SERIES_KEY,
        F.inline(F.arrays_zip(
            F.coalesce(tp, _nulls_like(ov)).alias("obs_time_period"), F.coalesce(ov, _nulls_like(tp)).alias("obs_value")
        )),
    )
    reason = F.when(F.col("obs_value").isNull(), F.lit("missing value")).when(
        ~is_decimal_text("obs_value"), F.lit("not a number")
    )
    bad = obs.select(
        "request_id", *SERIES_KEY, F.col("obs_time_period").alias("time_period"), "obs_value",
        reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())
    return empty.unionByName(bad).select(*QUARANTINE_COLUMNS)
