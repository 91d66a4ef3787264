"""The clean cross-section: one row per economy name, source and indicator.

Both panels are conformed to the country list, cut to the analysis year(s)
and kept only for names that have a survey row, an SDMX row and a target.
All years are built in one plan: every join is keyed by (year, country_name),
so Spark shuffles each input once on that key and the joins reuse the
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosspanel import defaults
from crosspanel.sources.survey import current_records

CROSS_SECTION_COLUMNS = ["country_name", "source", "indicator_name", "value", "gdp_per_capita"]


def survey_rows(survey_panel: DataFrame, economies: DataFrame, years: Sequence[int]) -> DataFrame:
    """``(year, country_name, indicator_name, value)`` of survey rows with a known economy name."""
    names = economies.select(F.col("name").alias("_name"))
    rows = survey_panel.filter(F.col("date").isin(list(years)))
    rows = rows.join(names, rows.country_name == names._name, "left_semi")
    return rows.select(F.col("date").alias("year"), "country_name", "indicator_name", "value")


def sdmx_rows(sdmx_panel: DataFrame, economies: DataFrame, years: Sequence[int]) -> DataFrame:
    """``(year, country_name, indicator_name, value)`` of SDMX rows named by their economy.

    Several economies can share a name; the value is then the maximum.
    """
    codes = economies.select(F.col("iso2code").alias("_code"), F.col("name").alias("country_name"))
    rows = sdmx_panel.filter(F.col("year").isin(list(years)))
    rows = rows.join(codes, rows.ref_area == codes._code, "inner")
    return rows.groupBy("year", "country_name", F.col("description").alias("indicator_name")).agg(
        F.max("value").alias("value")
    )


def target_rows(
    indicator_values: DataFrame, years: Sequence[int], indicator_id: str = defaults.TARGET_INDICATOR
) -> DataFrame:
    """``(year, country_name, gdp_per_capita)``: largest non-null current target per name and year."""
    rows = indicator_values.filter(
        (F.col("indicator_id") == indicator_id) & F.col("date").isin([str(y) for y in years])
    )
    cur = current_records(rows).filter(F.col("value").isNotNull())
    return cur.groupBy(F.col("date").try_cast("int").alias("year"), F.col("country_value").alias("country_name")).agg(
        F.max("value").alias("gdp_per_capita")
    )


def wave_cross_sections(
    survey_panel: DataFrame,
    sdmx_panel: DataFrame,
    economies: DataFrame,
    indicator_values: DataFrame,
    years: Sequence[int] = defaults.SURVEY_YEARS,
    target_indicator: str = defaults.TARGET_INDICATOR,
) -> DataFrame:
    """Cross-sections of several years at once, with a ``year`` column; years are independent."""
    years = [int(y) for y in years]
    survey = survey_rows(survey_panel, economies, years).withColumn("source", F.lit("survey"))
    sdmx = sdmx_rows(sdmx_panel, economies, years).withColumn("source", F.lit("sdmx"))
    target = target_rows(indicator_values, years, target_indicator)
    keep = (
        survey.select("year", "country_name").distinct()
        .join(sdmx.select("year", "country_name").distinct(), ["year", "country_name"], "inner")
        .join(target, ["year", "country_name"], "inner")
    )
    rows = survey.unionByName(sdmx)
    out = rows.join(keep, ["year", "country_name"], "inner")
    return out.select("year", *CROSS_SECTION_COLUMNS)


def clean_cross_section(
    survey_panel: DataFrame,
    sdmx_panel: DataFrame,
    economies: DataFrame,
    indicator_values: DataFrame,
    year: int = defaults.ANALYSIS_YEAR,
    target_indicator: str = defaults.TARGET_INDICATOR,
) -> DataFrame:
    """``(country_name, source, indicator_name, value, gdp_per_capita)`` of one year."""
    waves = wave_cross_sections(survey_panel, sdmx_panel, economies, indicator_values, [year], target_indicator)
    return waves.drop("year")


def rows_without_target(
    survey_panel: DataFrame,
    sdmx_panel: DataFrame,
    economies: DataFrame,
    indicator_values: DataFrame,
    year: int = defaults.ANALYSIS_YEAR,
    target_indicator: str = defaults.TARGET_INDICATOR,
) -> DataFrame:
    """``(country_name, indicator_name, value)`` of names that only a missing target keeps out of the cross-section."""
    survey = survey_rows(survey_panel, economies, [year]).drop("year")
    sdmx = sdmx_rows(sdmx_panel, economies, [year]).drop("year")
    names = survey.select("country_name").distinct().join(sdmx.select("country_name").distinct(), "country_name")
    names = names.join(target_rows(indicator_values, [year], target_indicator), "country_name", "left_anti")
    return survey.unionByName(sdmx).join(names, "country_name", "left_semi")


def cross_section_losses(
    survey_records: DataFrame,
    survey_panel: DataFrame,
    sdmx_panel: DataFrame,
    economies: DataFrame,
    indicator_values: DataFrame,
    year: int = defaults.ANALYSIS_YEAR,
    target_indicator: str = defaults.TARGET_INDICATOR,
) -> DataFrame:
    """For every listed economy, which sources have its name and whether it is kept.

    ``lost_by_spelling`` marks economies that only their display name keeps
    out: the values missing by name are there under the economy's code.
    """
    target = indicator_values.filter((F.col("indicator_id") == target_indicator) & (F.col("date") == str(year)))
    found = {
        "in_survey": ("name", survey_rows(survey_panel, economies, [year]).select("country_name")),
        "in_sdmx": ("name", sdmx_rows(sdmx_panel, economies, [year]).select("country_name")),
        "has_target": ("name", target_rows(indicator_values, [year], target_indicator).select("country_name")),
        "survey_code": ("iso2code", survey_records.where(
            F.col("value").isNotNull() & (F.col("date").try_cast("int") == year)).select("country_id")),
        "target_code": ("iso2code", current_records(target).where("value is not null").select("country_id")),
    }
    out = economies.select(F.col("id").alias("economy_id"), "name", "iso2code")
    for flag, (key, present) in found.items():
        present = present.toDF(f"_{flag}").distinct()
        out = out.join(present, out[key] == present[f"_{flag}"], "left")
        out = out.withColumn(flag, F.col(f"_{flag}").isNotNull()).drop(f"_{flag}")
    kept = F.expr("in_survey and in_sdmx and has_target")
    by_code = F.expr("in_sdmx and (in_survey or survey_code) and (has_target or target_code)")
    return out.select(
        "economy_id", "name", "in_survey", "in_sdmx", "has_target", kept.alias("kept"),
        (~kept & by_code).alias("lost_by_spelling"),
    )
