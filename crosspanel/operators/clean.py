"""Cleaning and conforming steps of the cross-section.

Sources name economies differently: the survey by display name, the SDMX
service by short code.  Both are conformed to the country list by exact
matching (case, spaces and accents count; null never matches), then kept only
where both sources and the target agree on a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosspanel import defaults


def filter_period(panel: DataFrame, year: int = defaults.ANALYSIS_YEAR, column: str = "date") -> DataFrame:
    """Rows whose period, read as an integer, equals the year."""
    return panel.filter(F.col(column).try_cast("int") == year)


def drop_sparse_rows(records: DataFrame, thresh: int = 3) -> DataFrame:
    """``(country_name, date, n_values)`` of economy-years with at least ``thresh`` non-null cells.

    ``records`` are current survey records (nulls included).  A row of the
    wide panel has the name and the year plus one cell per indicator name, so
    cells = 2 + distinct indicator names with a value.
    """
    per_row = records.groupBy(
        F.col("country_value").alias("country_name"), F.col("date").try_cast("int").alias("date")
    ).agg(F.count_distinct(F.when(F.col("value").isNotNull(), F.col("indicator_value"))).alias("n_values"))
    return per_row.filter(F.col("n_values") + 2 >= thresh)


def drop_empty_indicators(panel: DataFrame, thresh: int = 1) -> DataFrame:
    """``(indicator_name, n)`` of indicators with at least ``thresh`` non-null values."""
    counts = panel.groupBy("indicator_name").agg(F.count("value").alias("n"))
    return counts.filter(F.col("n") >= thresh)


def conform_by_name(panel: DataFrame, economies: DataFrame) -> DataFrame:
    """Panel rows whose name is a known economy name; a shared name keeps a row once (semi join)."""
    names = economies.select(F.col("name").alias("_name"))
    return panel.join(names, panel.country_name == names._name, "left_semi")


def conform_by_code(panel: DataFrame, economies: DataFrame) -> DataFrame:
    """``(country_name, year, description, value)``: area codes translated to economy names.

    Inner join on the short code (the text ``NA`` is a code like any other);
    unknown codes drop out.
    """
    codes = economies.select(F.col("iso2code").alias("_code"), F.col("name").alias("country_name"))
    joined = panel.join(codes, panel.ref_area == codes._code, "inner")
    return joined.select("country_name", "year", "description", "value")


def merge_sources(
    survey: DataFrame, sdmx: DataFrame, year: int = defaults.ANALYSIS_YEAR
) -> DataFrame:
    """``(country_name, survey_values, sdmx_values)`` for names present in both conformed sources."""
    s = survey.filter(F.col("date") == year).groupBy("country_name").agg(
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("indicator_name"))).alias("survey_values")
    )
    d = sdmx.filter(F.col("year") == year).groupBy("country_name").agg(
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("description"))).alias("sdmx_values")
    )
    return s.join(d, "country_name", "inner").select("country_name", "survey_values", "sdmx_values")


def attach_target(merged: DataFrame, target: DataFrame) -> DataFrame:
    """``(country_name, gdp_per_capita)`` of merged names that have a non-null target."""
    t = target.filter(F.col("value").isNotNull()).groupBy("country_name").agg(
        F.max("value").alias("gdp_per_capita")
    )
    return merged.select("country_name").join(t, "country_name", "inner")


def attach_group(cross_section: DataFrame, income_groups: DataFrame) -> DataFrame:
    """``(country_name, income_group)``: every cross-section name, with a null group when unknown."""
    names = cross_section.select("country_name").distinct()
    groups = income_groups.select("country_name", "income_group")
    return names.join(groups, "country_name", "left")


def attach_geometry(world_shapes: DataFrame, economies: DataFrame, cross_section: DataFrame) -> DataFrame:
    """Every shape with the economy of its code when that economy has cross-section data.

    ``(iso_a3, continent, country_name, has_data, geometry)``; shapes without
    such an economy keep one row with a null name.  This is an attribute join
    on the code; no spatial predicate is involved.
    """
    names = cross_section.select(F.col("country_name").alias("_n")).distinct()
    econ = economies.select(F.col("id").alias("_id"), F.col("name").alias("country_name"))
    econ = econ.join(names, econ.country_name == names._n, "left_semi")
    joined = world_shapes.join(econ, world_shapes.iso_a3 == econ._id, "left")
    return joined.select(
        "iso_a3",
        "continent",
        "country_name",
        F.col("country_name").isNotNull().alias("has_data"),
        "geometry",
    )


def exclude_category(
    df: DataFrame, value: str = defaults.EXCLUDED_CONTINENT, column: str = "continent"
) -> DataFrame:
    """Rows whose column is not equal to the value; nulls stay."""
    return df.filter(~F.col(column).eqNullSafe(F.lit(value)))
