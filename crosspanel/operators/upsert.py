"""Current-value tables: merge landed records so a later retrieval replaces an earlier one.

A merge writes the batch's latest record per (indicator_id, country_id, date)
and nothing else; readers take the latest over all batches.  Taking a maximum
is associative, commutative and idempotent, so batches can be merged in any
number, in any order and more than once with the same result, and an older
record can never replace a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosspanel.sources.sdmx import SERIES_KEY
from crosspanel.sources.store import BatchTable
from crosspanel.sources.survey import VALUE_KEY, by_value_key, latest_values

CURRENT_COLUMNS = [*VALUE_KEY, "country_name", "value", "retrieved_at"]


def latest_current(rows: DataFrame) -> DataFrame:
    """The latest record of each key over the rows of several batches."""
    best = by_value_key(rows).groupBy(*VALUE_KEY).agg(F.max(F.struct("retrieved_at", "country_name", "value")).alias("r"))
    return best.select(*VALUE_KEY, "r.country_name", "r.value", "r.retrieved_at")


class CurrentValues:
    """Stored table of current survey values, merged batch by batch."""

    def __init__(self, spark: SparkSession, name: str = "current_values", root: str | None = None):
        self.table = BatchTable(spark, name, root)

    def merge(self, records: DataFrame, batch_id: str) -> DataFrame:
        """Merge raw value records and return the table; a batch id already merged changes nothing."""
        self.append(records, batch_id)
        return self.read()

    def append(self, records: DataFrame, batch_id: str) -> None:
        self.table.append(latest_values(records).select(*CURRENT_COLUMNS), batch_id)

    def read(self) -> DataFrame | None:
        rows = self.table.read()
        return None if rows is None else latest_current(rows)


def latest_landing_rows(rows: DataFrame) -> DataFrame:
    """Latest landing per SDMX series, with its request and its observation lists.

    A landing without observations is kept too: it replaces an earlier one.
    """
    landing = F.struct("retrieved_at", "request_id", "obs_time_period", "obs_value")
    best = rows.repartition(*SERIES_KEY).groupBy(*SERIES_KEY).agg(F.max(landing).alias("l"))
    return best.select(*SERIES_KEY, "l.request_id", "l.retrieved_at", "l.obs_time_period", "l.obs_value")
