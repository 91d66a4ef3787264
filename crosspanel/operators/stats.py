"""Summary statistics, medians, ranks and indicator families.

Exact quartiles and medians (linear interpolation between order statistics
at position p·(n−1)) come from ``exact_quantiles``, which brackets the ranks
with a mergeable sketch and only gathers the bracket, so a group holding a
large share of the rows never lands whole in one task.  The approximate
operators stop at the sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosspanel import defaults
from crosspanel.functions import family_matches, nan_to_null
from crosspanel.operators.quantiles import exact_quantiles, join_on_keys

QUARTILES = [0.25, 0.5, 0.75]


def describe_long(df: DataFrame, group_cols: Sequence[str], value_col: str = "value") -> DataFrame:
    """Per group: count, mean, sample deviation, min, q25, median, q75 and max of non-null values.

    Moments come from one combined aggregation; the quartiles from
    ``exact_quantiles``, which never gathers a whole group in one task.
    A group without values keeps its row with count 0 and nulls elsewhere.
    """
    v = F.col(value_col)
    moments = df.groupBy(*group_cols).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    q = exact_quantiles(df, group_cols, value_col, QUARTILES).drop("n")
    out = join_on_keys(moments, q, group_cols, "left")
    return out.select(
        *group_cols,
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"),
        "min",
        F.col("q_0").alias("q25"),
        F.col("q_1").alias("median"),
        F.col("q_2").alias("q75"),
        "max",
    )


def describe_columns(cross_section: DataFrame) -> DataFrame:
    """Summary statistics of every cross-section indicator over its non-null values."""
    return describe_long(cross_section, ["indicator_name"])


def describe_wide(df: DataFrame, columns: Sequence[str], name: str = "variable") -> DataFrame:
    """Summary statistics of named columns of a wide table, one row per column.

    The columns are stacked with ``unpivot`` (nulls kept, so a column without
    values still gives a row with count 0) and described in one grouped pass.
    """
    long = df.unpivot([], list(columns), name, "value")
    return describe_long(long, [name])


def median_by_indicator(panel: DataFrame) -> DataFrame:
    """``(indicator_name, date, n, median)``: exact median per indicator and year."""
    counts = panel.groupBy("indicator_name", "date").agg(F.count("*").alias("n"))
    med = exact_quantiles(panel, ["indicator_name", "date"], "value", [0.5]).select(
        "indicator_name", "date", F.col("q_0").alias("median"))
    return join_on_keys(counts, med, ["indicator_name", "date"], "left")


def approx_median_by_indicator(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(indicator_id, date, n, approx_median)`` over non-null, non-NaN values.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, built
    inside each task and merged after the shuffle, so a group holding a third
    of all rows costs one small sketch per task.  The rank error is at most
    n / accuracy.
    """
    vals = records.withColumn("value", nan_to_null("value")).filter(F.col("value").isNotNull())
    return vals.groupBy("indicator_id", "date").agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", 0.5, accuracy).alias("approx_median"),
    )


def approx_distinct_reporters(indicator_values: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(indicator_id, date, approx_economies)``: HyperLogLog++ count of reporting economies."""
    vals = indicator_values.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return vals.groupBy("indicator_id", "date").agg(
        F.approx_count_distinct("country_id", rsd).alias("approx_economies")
    )


def indicator_coverage(latest: DataFrame) -> DataFrame:
    """``(indicator_id, date, records, with_value, economies)`` over current records, one per economy."""
    return latest.groupBy("indicator_id", "date").agg(
        F.count("*").alias("records"),
        F.count("value").alias("with_value"),
        F.count("value").alias("economies"),
    )


def value_range(cross_section: DataFrame) -> DataFrame:
    """``(indicator_name, min_value, max_value, min_positive)`` over non-null values."""
    v = F.col("value")
    return cross_section.groupBy("indicator_name").agg(
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.min(F.when(v > 0, v)).alias("min_positive"),
    ).filter(F.col("max_value").isNotNull())


def select_by_pattern(cross_section: DataFrame, pattern: str = "Account") -> DataFrame:
    """``(indicator_name, n)``: indicators whose name contains the case-sensitive pattern."""
    rows = cross_section.filter(F.col("indicator_name").rlike(pattern))
    return rows.groupBy("indicator_name").agg(F.count("value").alias("n"))


def family_members(df: DataFrame, families: Sequence[str] = defaults.FAMILIES) -> DataFrame:
    """Rows of ``df`` tagged with each family whose pattern occurs in ``indicator_name``.

    A row matching two families appears twice; a row matching none drops out.
    """
    return df.withColumn("family", F.explode(family_matches("indicator_name", families)))


def member_medians(cross_section: DataFrame, families: Sequence[str] = defaults.FAMILIES) -> DataFrame:
    """``(family, indicator_name, median)`` of every member with at least one non-null value."""
    rows = family_members(cross_section.filter(F.col("value").isNotNull()), families)
    med = exact_quantiles(rows, ["family", "indicator_name"], "value", [0.5])
    return med.select("family", "indicator_name", F.col("q_0").alias("median"))


def rank_by_median(cross_section: DataFrame, families: Sequence[str] = defaults.FAMILIES) -> DataFrame:
    """``(family, indicator_name, median, rank)``: rank 1 is the highest median, ties by name.

    The window runs on one row per member, partitioned by family.
    """
    med = member_medians(cross_section, families)
    w = Window.partitionBy("family").orderBy(F.desc("median"), F.asc("indicator_name"))
    return med.withColumn("rank", F.row_number().over(w))


def families_frame(spark: SparkSession, families: Sequence[str]) -> DataFrame:
    """The family parameter as a small DataFrame ``(family, family_order)``."""
    schema = T.StructType([T.StructField("family", T.StringType()), T.StructField("family_order", T.IntegerType())])
    return spark.createDataFrame([(f, i) for i, f in enumerate(families)], schema)


def select_representatives(cross_section: DataFrame, families: Sequence[str] = defaults.FAMILIES) -> DataFrame:
    """``(family, indicator_name, median)``: per family the member with the highest median.

    Ties go to the smallest name.  ``min_by`` on (−median, name) is an
    ordinary aggregate, combined before the shuffle.  A family without members
    raises an error when the result is computed.
    """
    med = member_medians(cross_section, families)
    best = med.groupBy("family").agg(
        F.min_by(F.struct("indicator_name", "median"), F.struct(-F.col("median"), F.col("indicator_name"))).alias("b")
    )
    fam = families_frame(cross_section.sparkSession, families)
    out = fam.join(F.broadcast(best), "family", "left")
    checked = F.when(
        F.col("b").isNull(), F.raise_error(F.concat(F.lit("indicator family has no members: "), F.col("family")))
    ).otherwise(F.col("b.indicator_name"))
    return out.select("family", checked.cast("string").alias("indicator_name"), F.col("b.median").alias("median"))
