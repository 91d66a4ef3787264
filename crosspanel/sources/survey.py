"""The survey and development-indicator service: catalogues, country list, values.

Value records are landed pages; the same (indicator, economy, year) can be
landed several times.  A record is *current* when no record of the same key
was retrieved later; exact repeats count once and NaN means missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosspanel import defaults
from crosspanel.functions import nan_to_null

VALUE_KEY = ["indicator_id", "country_id", "date"]


def by_value_key(records: DataFrame) -> DataFrame:
    """The records dealt out by (indicator, economy, year), for steps that work within each of these.

    Few records share a key, so combining them in the tasks that read them would
    save little and make each of those hold all that it reads.  Dealt out first,
    all such steps share this one shuffle.
    """
    return records.repartition(*VALUE_KEY)


def dataset_lookup(data_sources: DataFrame, dataset_name: str = defaults.SURVEY_DATASET) -> DataFrame:
    """One row ``dataset_id``: the catalogue entry whose lower-cased name equals the argument.

    Several entries can share a lower-cased name; the one with the largest
    numeric id wins.  With no match the id is ``''``.  The result is a single
    row, so joins against it are broadcast by size.
    """
    matches = data_sources.filter(F.lower("name") == F.lit(dataset_name))
    best = matches.agg(F.max_by("id", F.col("id").try_cast("decimal(38,0)")).alias("dataset_id"))
    return best.select(F.coalesce("dataset_id", F.lit("")).alias("dataset_id"))


def survey_indicator_list(
    data_sources: DataFrame, indicator_catalog: DataFrame, dataset_name: str = defaults.SURVEY_DATASET
) -> DataFrame:
    """Distinct ``(id, name)`` of the catalogue's indicators of one dataset (none when no dataset matches)."""
    ds = dataset_lookup(data_sources, dataset_name).filter(F.col("dataset_id") != "")
    cat = indicator_catalog.select("id", "name", "source_id")
    return cat.join(ds, cat.source_id == ds.dataset_id, "left_semi").select("id", "name").distinct()


def current_records(indicator_values: DataFrame) -> DataFrame:
    """Current value records: per key, the records with the key's latest ``retrieved_at``.

    One shuffle: the records of each key and pair of names are reduced to the
    latest one, and a rank over the few rows left per key drops the names whose
    last landing is older.  Among records landed at
    the same time the largest value stands, as every consumer takes it.
    """
    names = [*VALUE_KEY, "indicator_value", "country_value"]
    record = F.struct("retrieved_at", nan_to_null("value").alias("value"))
    latest = by_value_key(indicator_values).groupBy(*names).agg(F.max(record).alias("r")).select(*names, "r.value", "r.retrieved_at")
    newest = Window.partitionBy(*VALUE_KEY).orderBy(F.desc("retrieved_at"))
    return latest.withColumn("_rank", F.rank().over(newest)).where("_rank = 1").drop("_rank")


def latest_values(indicator_values: DataFrame) -> DataFrame:
    """One row per (indicator_id, country_id, date): the record retrieved last."""
    rec = F.struct(
        "retrieved_at",
        F.col("country_value").alias("country_name"),
        nan_to_null("value").alias("value"),
    )
    best = by_value_key(indicator_values).groupBy(*VALUE_KEY).agg(F.max(rec).alias("r"))
    return best.select(*VALUE_KEY, "r.country_name", "r.value", "r.retrieved_at")


def survey_records(
    data_sources: DataFrame,
    indicator_catalog: DataFrame,
    indicator_values: DataFrame,
    dataset_name: str = defaults.SURVEY_DATASET,
) -> DataFrame:
    """Current value records of one dataset's indicators, null values included.

    The dataset's indicator ids restrict the records before the current-record
    step; the restriction is on a key column, so it commutes with it.
    """
    ids = survey_indicator_list(data_sources, indicator_catalog, dataset_name).select("id").distinct()
    records = indicator_values.join(ids, indicator_values.indicator_id == ids.id, "left_semi")
    return current_records(records)


def panel_from_records(records: DataFrame) -> DataFrame:
    """Long panel ``(country_name, date, indicator_name, value)`` from current records.

    Display names may repeat across ids and economies; the value is the
    maximum of the non-null current values behind a name.
    """
    cur = records.filter(F.col("value").isNotNull())
    return cur.groupBy(
        F.col("country_value").alias("country_name"),
        F.col("date").try_cast("int").alias("date"),
        F.col("indicator_value").alias("indicator_name"),
    ).agg(F.max("value").alias("value"))


def survey_panel(
    data_sources: DataFrame,
    indicator_catalog: DataFrame,
    indicator_values: DataFrame,
    dataset_name: str = defaults.SURVEY_DATASET,
) -> DataFrame:
    """Long survey panel ``(country_name, date, indicator_name, value)`` of one dataset."""
    return panel_from_records(survey_records(data_sources, indicator_catalog, indicator_values, dataset_name))


def target_series(
    indicator_values: DataFrame,
    indicator_id: str = defaults.TARGET_INDICATOR,
    year: int = defaults.ANALYSIS_YEAR,
) -> DataFrame:
    """``(country_code, country_name, value)`` of one indicator in one year, current record per economy."""
    rows = indicator_values.filter((F.col("indicator_id") == indicator_id) & (F.col("date") == str(year)))
    latest = latest_values(rows)
    return latest.select(
        F.col("country_id").alias("country_code"), "country_name", "value"
    )


def target_by_name(
    indicator_values: DataFrame,
    indicator_id: str = defaults.TARGET_INDICATOR,
    year: int = defaults.ANALYSIS_YEAR,
) -> DataFrame:
    """``(country_name, gdp_per_capita)``: the largest non-null current target per display name."""
    rows = indicator_values.filter((F.col("indicator_id") == indicator_id) & (F.col("date") == str(year)))
    cur = current_records(rows).filter(F.col("value").isNotNull())
    return cur.groupBy(F.col("country_value").alias("country_name")).agg(F.max("value").alias("gdp_per_capita"))


def economy_dimension(economies: DataFrame) -> DataFrame:
    """Real economies: entries with a non-empty capital (aggregates have none); no trimming."""
    return economies.filter(F.length("capitalcity") > 0).select(
        "id",
        "iso2code",
        "name",
        "capitalcity",
        F.col("incomelevel_value").alias("income_group"),
        F.col("region_value").alias("region_name"),
    )


def expand_income_group(economies: DataFrame) -> DataFrame:
    """Income-level record of every economy as plain columns keyed by name (names may repeat)."""
    return economies.select(
        F.col("name").alias("country_name"),
        F.col("incomelevel_value").alias("income_group"),
        F.col("incomelevel_id").alias("income_id"),
    )
