"""As-of joins: for each moment, the record in force at that moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosspanel import defaults
from crosspanel.functions import nan_to_null
from crosspanel.sources.sdmx import SERIES_KEY


def as_of_join(moments: DataFrame, records: DataFrame, keys: Sequence[str], at: str, days: int = 30) -> DataFrame:
    """``moments`` with ``record``: the struct in force for the same keys at time ``at``, or null.

    ``records`` has the keys, ``at`` and one struct column ``record``.  A record
    is in force from its own time until the next one of its keys; of several at
    one time the greatest counts.  A null key or time has no record.

    Time is cut into stretches of ``days`` days.  Within a stretch a window
    looks back; what a stretch begins with is the last record of the stretches
    before it, found on one row for each.  So a key with many rows is spread over
    as many tasks as it has stretches.
    """
    stretch = F.floor(F.unix_date(F.to_date(at)) / days).alias("_stretch")
    place = [*keys, "_stretch"]
    records = records.groupBy(*keys, at).agg(F.max("record").alias("record")).dropna(subset=[*keys, at])
    rows = moments.select(*keys, at, F.struct(*(c for c in moments.columns)).alias("_row")).withColumn("record", F.lit(None))
    events = rows.unionByName(records.withColumn("_row", F.lit(None))).withColumn("_stretch", stretch)

    latest = F.max(F.when(F.col("record").isNotNull(), F.struct(at, "record")))
    ends = events.groupBy(*place).agg(latest["record"].alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    begins = ends.select(*place, F.last("_last", ignorenulls=True).over(earlier).alias("_begin")).where("_begin is not null")

    # At equal times the record comes first, so it counts as known.
    so_far = Window.partitionBy(*place).orderBy(at, F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("record", F.last("record", ignorenulls=True).over(so_far)).where("_row is not null")
    found = found.select(*place, "_row", F.when(F.col(at).isNotNull(), F.col("record")).alias("record"))
    known = F.coalesce("record", "_begin").alias("record")
    return found.join(begins, place, "left").select("_row.*", known)


def values_as_of(
    sdmx_series: DataFrame,
    indicator_values: DataFrame,
    indicator_id: str = defaults.TARGET_INDICATOR,
    year: int = defaults.ANALYSIS_YEAR,
) -> DataFrame:
    """For each landed SDMX series, the value of one indicator and year that its area had at that moment.

    A record in force without a value hides earlier ones.  Value and time are
    null where nothing had landed yet.
    """
    landed = sdmx_series.select("request_id", *SERIES_KEY, F.col("retrieved_at").alias("landed_at")).distinct()
    target = indicator_values.where((F.col("indicator_id") == indicator_id) & (F.col("date") == str(year)))
    record = F.struct("country_value", nan_to_null("value").alias("value"), F.col("retrieved_at").alias("landed_at"))
    target = target.select(F.col("country_id").alias("ref_area"), F.col("retrieved_at").alias("landed_at"), record.alias("record"))
    found = as_of_join(landed, target, ["ref_area"], "landed_at")
    return found.select(
        "request_id", "freq", "ref_area", "indicator", "landed_at", "record.value", F.col("record.landed_at").alias("value_landed_at")
    )
