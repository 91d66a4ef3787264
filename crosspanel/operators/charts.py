"""Tables behind the figures: box plots, maps, pair plots, densities, trend lines.

Nothing is drawn; each function returns the numbers a plotting tool needs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosspanel import defaults
from crosspanel.operators.quantiles import exact_quantiles
from crosspanel.operators.stats import QUARTILES, family_members


def box_stats(cross_section: DataFrame, families: Sequence[str] = defaults.FAMILIES) -> DataFrame:
    """Box-plot numbers per (family, member) over raw non-null values.

    Quartiles by linear interpolation, whiskers at the furthest values inside
    1.5 × IQR of the quartiles, the count of values outside, the member's
    median rank in its family and whether the family's axis is logarithmic
    (no member name with '%').  The fences are joined back by member key.
    """
    members = family_members(cross_section.select("indicator_name", "value"), families)
    log_axis = members.groupBy("family").agg(
        F.bool_and(~F.col("indicator_name").contains("%")).alias("log_axis")
    )
    vals = members.filter(F.col("value").isNotNull())
    q = exact_quantiles(vals, ["family", "indicator_name"], "value", QUARTILES).select(
        "family", "indicator_name", "n",
        F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(
        "family", "indicator_name",
        (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"),
    )
    v = F.col("value")
    whisk = vals.join(fences, ["family", "indicator_name"], "inner").groupBy("family", "indicator_name").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"),
    )
    rank = F.row_number().over(Window.partitionBy("family").orderBy(F.desc("median"), "indicator_name"))
    out = q.join(whisk, ["family", "indicator_name"], "inner").join(F.broadcast(log_axis), "family", "inner")
    return out.select(
        "family", "indicator_name", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        "outliers", rank.alias("median_rank"), "log_axis",
    )


def choropleth_values(
    world_shapes: DataFrame,
    economies: DataFrame,
    cross_section: DataFrame,
    indicators: Sequence[str] = defaults.MAP_INDICATORS,
    excluded_continent: str = defaults.EXCLUDED_CONTINENT,
    target_name: str = "gdp_per_capita",
) -> DataFrame:
    """Per map shape and indicator: value, missing flag and 0–1 colour-scale position.

    Indicators whose name contains '%' use a linear scale; others a log scale
    over positive values.  The scale ends are aggregated per indicator (one
    row each, a bound set by the indicator list) and broadcast back.
    """
    chosen = [i for i in indicators if i != target_name]
    vals = cross_section.filter(F.col("indicator_name").isin(chosen)).select(
        "country_name", "indicator_name", "value"
    )
    if target_name in indicators:
        tgt = cross_section.groupBy("country_name").agg(F.max("gdp_per_capita").alias("value"))
        tgt = tgt.select("country_name", F.lit(target_name).alias("indicator_name"), "value")
        vals = vals.unionByName(tgt)
    econ = economies.select(F.col("id").alias("_id"), F.col("name").alias("country_name"))
    by_id = econ.join(vals, "country_name", "inner").groupBy("_id", "indicator_name").agg(
        F.max("value").alias("value")
    )
    shapes = world_shapes.filter(~F.col("continent").eqNullSafe(F.lit(excluded_continent))).select(
        "iso_a3", F.col("name").alias("shape_name"), "continent",
        F.explode(F.array(*[F.lit(i) for i in indicators])).alias("indicator_name"),
    )
    rows = shapes.join(by_id, (shapes.iso_a3 == by_id._id) & (shapes.indicator_name == by_id.indicator_name), "left")
    rows = rows.select("iso_a3", "shape_name", "continent", shapes.indicator_name, "value")
    is_pct = F.col("indicator_name").contains("%")
    v = F.col("value")
    ends = rows.groupBy("indicator_name").agg(
        F.min(F.when(is_pct | (v > 0), v)).alias("_lo"), F.max(F.when(is_pct | (v > 0), v)).alias("_hi")
    )
    rows = rows.join(F.broadcast(ends), "indicator_name", "left")
    lo, hi = F.col("_lo"), F.col("_hi")
    linear = F.when(hi > lo, (v - lo) / (hi - lo))
    logpos = F.when((hi > lo) & (v > 0) & (lo > 0), (F.ln(v) - F.ln(lo)) / (F.ln(hi) - F.ln(lo)))
    position = F.when(v.isNotNull(), F.when(is_pct, linear).otherwise(logpos))
    return rows.select(
        "iso_a3", "shape_name", "continent", "indicator_name", "value",
        v.isNull().alias("missing"), position.alias("position"),
    )


def plotted_variables(features: Sequence[str] = defaults.FEATURE_COLUMNS) -> list[str]:
    return [*features, defaults.LABEL_COLUMN]


def pair_plot_data(feature_rows: DataFrame, variables: Sequence[str] | None = None) -> DataFrame:
    """Points of every ordered pair of distinct variables per row, both values non-null."""
    variables = list(variables or plotted_variables())
    pairs = [
        F.struct(F.lit(a).alias("x_name"), F.lit(b).alias("y_name"), F.col(a).alias("x"), F.col(b).alias("y"))
        for a in variables for b in variables if a != b
    ]
    out = feature_rows.select("country_name", "income_group", F.inline(F.array(*pairs)))
    return out.filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def group_density(
    feature_rows: DataFrame, variables: Sequence[str] | None = None, points: int = defaults.DENSITY_POINTS
) -> DataFrame:
    """Gaussian kernel density per variable and income group on an evenly spaced grid.

    Bandwidth h = s·n^(−1/5) (Scott's rule with the sample deviation); the
    grid spans min − 3h to max + 3h.  Each value contributes to every grid
    point of its group: the per-group parameters (one row per variable and
    group, joined back and broadcast when Spark finds them small) go with
    each row, every row emits ``points`` kernel terms, and the terms are
    summed with a map-side combined aggregation, so a large group is spread
    over all tasks.
    """
    variables = list(variables or plotted_variables())
    long = feature_rows.filter(F.col("income_group").isNotNull()).select(
        "income_group", F.inline(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("x"))
                                           for v in variables]))
    ).filter(F.col("x").isNotNull())
    params = long.groupBy("variable", "income_group").agg(
        F.count("*").alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("mn"), F.max("x").alias("mx")
    ).filter((F.col("n") >= 2) & (F.col("s") > 0))
    params = params.withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
    params = params.withColumn("lo", F.col("mn") - 3 * F.col("h")).withColumn(
        "step", (F.col("mx") - F.col("mn") + 6 * F.col("h")) / (points - 1)
    )
    joined = long.join(params.select("variable", "income_group", "n", "h", "lo", "step"),
                       ["variable", "income_group"], "inner")
    grid = joined.select(
        "variable", "income_group", "n", "h", "lo", "step", "x",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index"),
    )
    gx = F.col("lo") + F.col("point_index") * F.col("step")
    u = (gx - F.col("x")) / F.col("h")
    kernel = F.exp(-0.5 * u * u) / F.lit(math.sqrt(2 * math.pi)) / (F.col("n") * F.col("h"))
    summed = grid.groupBy("variable", "income_group", "point_index").agg(
        F.first(gx).alias("x"), F.sum(kernel).alias("density")
    )
    return summed.select("variable", "income_group", F.col("point_index").cast("int"), "x", "density")


def prediction_trend(preds: DataFrame) -> DataFrame:
    """Per model: n, slope and intercept of predicted = intercept + slope·actual (null if degenerate)."""
    agg = preds.groupBy("model").agg(
        F.count("*").alias("n"),
        F.var_pop("actual").alias("_v"),
        F.regr_slope("predicted", "actual").alias("_slope"),
        F.regr_intercept("predicted", "actual").alias("_icpt"),
    )
    ok = (F.col("n") >= 2) & (F.col("_v") > 0)
    return agg.select("model", "n", F.when(ok, F.col("_slope")).alias("slope"),
                      F.when(ok, F.col("_icpt")).alias("intercept"))

