"""The SDMX service: code lists and series of observations.

A series is identified by (freq, ref_area, indicator).  It may be landed
several times (repeated responses, later re-requests); only its landing with
the latest ``retrieved_at`` counts, ties going to the larger ``request_id``.
Observations are three position-aligned lists (period, value, status).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosspanel import defaults
from crosspanel.functions import decimal_or_null, period_year

SERIES_KEY = ["freq", "ref_area", "indicator"]
OBSERVATION_COLUMNS = ["freq", "ref_area", "indicator", "time_period", "value"]


def sdmx_codelist(sdmx_codes: DataFrame, codelist: str = defaults.INDICATOR_CODELIST) -> DataFrame:
    """Codes and descriptions of one code list; the language tag is dropped."""
    return sdmx_codes.filter(F.col("codelist") == codelist).select(
        F.col("code").alias("indicator_id"), F.col("description_text").alias("description")
    )


def search_pattern(terms: Sequence[str]) -> str:
    """One case-insensitive regular expression with the terms, unescaped, as alternatives."""
    return "(?i)(" + "|".join(terms) + ")"


def search_indicators(
    sdmx_codes: DataFrame,
    terms: Sequence[str] = defaults.SDMX_TERMS,
    codelist: str = defaults.INDICATOR_CODELIST,
) -> DataFrame:
    """Indicator codes whose description matches any term, ignoring case; null text never matches."""
    codes = sdmx_codelist(sdmx_codes, codelist)
    return codes.filter(F.col("description").rlike(search_pattern(terms)))


def latest_landings(sdmx_series: DataFrame) -> DataFrame:
    """One row per series: the observation lists of its latest landing.

    Most series land once, so their rows are dealt out before they are compared:
    no task then sorts all the lists that it reads.
    """
    landing = F.struct("obs_time_period", "obs_value")
    order = F.struct("retrieved_at", "request_id")
    best = sdmx_series.repartition(*SERIES_KEY).groupBy(*SERIES_KEY).agg(F.max_by(landing, order).alias("obs"))
    return best.select(*SERIES_KEY, "obs.obs_time_period", "obs.obs_value")


def last_of_each_period(series: DataFrame) -> DataFrame:
    """Series rows with ``obs``, their (time_period, obs_value) pairs; of a period's numbers only the last is kept.

    Few series list a period twice.  Only their lists are sorted, by period and
    position, which puts the number that counts before another period.
    """
    pairs = F.arrays_zip(F.col("obs_time_period").alias("time_period"), F.col("obs_value").alias("obs_value"))
    placed = F.transform(pairs, lambda o, at: F.struct(o["time_period"].alias("time_period"), at.alias("pos"), o["obs_value"].alias("obs_value")))
    numbers = F.array_sort(F.filter(placed, lambda o: decimal_or_null(o["obs_value"]).isNotNull()))
    repeats = F.size(F.array_distinct("obs_time_period")) < F.size(pairs)
    rows = series.select(*SERIES_KEY, pairs.alias("pairs"), F.when(repeats, numbers).alias("numbers"))

    def last(o, at):
        following = F.get("numbers", at + 1)
        return following.isNull() | ~following["time_period"].eqNullSafe(o["time_period"])

    kept = F.transform(F.filter("numbers", last), lambda o: F.struct(o["time_period"].alias("time_period"), o["obs_value"].alias("obs_value")))
    return rows.select(*SERIES_KEY, F.coalesce(kept, "pairs").alias("obs"))


def observations_from_landings(landings: DataFrame) -> DataFrame:
    """Numeric observations of one landing per series (see ``flatten_observations``)."""
    obs = last_of_each_period(landings).select(*SERIES_KEY, F.inline("obs"))
    return obs.withColumn("value", decimal_or_null("obs_value")).where("value is not null").select(*OBSERVATION_COLUMNS)


def flatten_observations(sdmx_series: DataFrame) -> DataFrame:
    """``(freq, ref_area, indicator, time_period, value)``: numeric observations of current landings.

    Unparseable values ('', 'n.a.', '-', 'NaN', null) give no row; unit
    multipliers are not applied.  When a series lists a period twice the later
    position wins.  That is settled within each series' own lists, so no task
    keeps a table of all its observations.
    """
    return observations_from_landings(latest_landings(sdmx_series))


def observation_slice(
    observations: DataFrame,
    freq: str = defaults.SDMX_FREQ,
    areas: Sequence[str] | DataFrame | None = None,
    indicators: Sequence[str] | DataFrame | None = None,
    first_year: int = defaults.SDMX_FIRST_YEAR,
    last_year: int = defaults.SDMX_LAST_YEAR,
) -> DataFrame:
    """Observations of one frequency, area set, indicator set and inclusive year range.

    Sets may be lists (literal ``IN`` filters) or DataFrames of one column
    (semi joins, broadcast when small).
    """
    out = observations.filter(
        (F.col("freq") == freq) & period_year("time_period").between(first_year, last_year)
    )
    for column, chosen in (("ref_area", areas), ("indicator", indicators)):
        if chosen is None:
            continue
        if isinstance(chosen, DataFrame):
            keys = chosen.select(F.col(chosen.columns[0]).alias("_k")).distinct()
            out = out.join(keys, out[column] == keys["_k"], "left_semi")
        else:
            out = out.filter(F.col(column).isin(list(chosen)))
    return out


def label_observations(
    observations: DataFrame, sdmx_codes: DataFrame, freq: str = defaults.SDMX_FREQ,
    codelist: str = defaults.INDICATOR_CODELIST,
) -> DataFrame:
    """``(ref_area, year, description, value)``: the code's description replaces the code.

    Left join: an unknown code, or a code without text, gives a null description.
    """
    codes = sdmx_codelist(sdmx_codes, codelist).select(
        F.col("indicator_id").alias("code"), "description"
    ).dropDuplicates(["code"])
    obs = observations.filter(F.col("freq") == freq)
    joined = obs.join(codes, obs.indicator == codes.code, "left")
    return joined.select("ref_area", period_year("time_period").alias("year"), "description", "value")


def sdmx_panel(
    sdmx_codes: DataFrame,
    sdmx_series: DataFrame,
    terms: Sequence[str] = defaults.SDMX_TERMS,
    freq: str = defaults.SDMX_FREQ,
    first_year: int = defaults.SDMX_FIRST_YEAR,
    last_year: int = defaults.SDMX_LAST_YEAR,
    codelist: str = defaults.INDICATOR_CODELIST,
) -> DataFrame:
    """Long SDMX panel ``(ref_area, year, description, value)`` summed per area, year and description.

    The searched codes and the frequency restrict the series before the
    latest-landing step; both are series-key columns, so the restriction
    commutes with it and the big table is cut at the scan.
    """
    found = search_indicators(sdmx_codes, terms, codelist).dropDuplicates(["indicator_id"])
    series = sdmx_series.filter(F.col("freq") == freq)
    series = series.join(found, series.indicator == found.indicator_id, "left_semi")
    obs = observation_slice(flatten_observations(series), freq, None, None, first_year, last_year)
    labelled = obs.join(found, obs.indicator == found.indicator_id, "inner")
    return labelled.groupBy(
        "ref_area", period_year("time_period").alias("year"), "description"
    ).agg(F.sum("value").alias("value"))


def sdmx_dimensions(sdmx_codes: DataFrame, sdmx_series: DataFrame) -> DataFrame:
    """Dimensions of the series' data structure with their code lists.

    ``(position, dimension, codelist, listed_codes, used_codes, unknown_codes)``:
    codes the list defines, distinct codes the landed series use, and used
    codes missing from the list.
    """
    dims = [
        (1, "FREQ", "freq", "CL_FREQ"),
        (2, "REF_AREA", "ref_area", "CL_AREA_BKA"),
        (3, "INDICATOR", "indicator", defaults.INDICATOR_CODELIST),
    ]
    used = sdmx_series.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("code")) for _, d, c, _ in dims])
        ).alias("u")
    ).select("u.*").distinct()
    mapping = F.create_map(*[x for _, d, _, cl in dims for x in (F.lit(d), F.lit(cl))])
    positions = F.create_map(*[x for p, d, _, _ in dims for x in (F.lit(d), F.lit(p))])
    used = used.withColumn("codelist", mapping[F.col("dimension")])
    listed = sdmx_codes.select("codelist", "code").distinct()
    flagged = used.join(listed.withColumn("_listed", F.lit(True)), ["codelist", "code"], "left")
    per_dim = flagged.groupBy("dimension", "codelist").agg(
        F.count("*").alias("used_codes"),
        F.count_if(F.col("_listed").isNull()).alias("unknown_codes"),
    )
    listed_counts = listed.groupBy("codelist").agg(F.count("*").alias("listed_codes"))
    out = per_dim.join(listed_counts, "codelist", "left")
    return out.select(
        positions[F.col("dimension")].alias("position"),
        "dimension",
        "codelist",
        F.coalesce("listed_codes", F.lit(0)).alias("listed_codes"),
        "used_codes",
        "unknown_codes",
    )
