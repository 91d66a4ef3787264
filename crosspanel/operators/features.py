"""Feature engineering: representative values, imputation, logs, scaling, expansion, splits.

Features are kept long, ``(country_name, family, ...)``, until the feature
table pivots them with explicit family values, so no job is spent discovering
pivot columns and nothing depends on column positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosspanel import defaults
from crosspanel.functions import safe_ln, split_bucket


def representative_values(cross_section: DataFrame, representatives: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, country_name, family, value)``: each economy's value of each family's representative.

    The representatives hold one row per family, a bound set by the family
    parameter, so they are broadcast.
    """
    reps = F.broadcast(representatives.select("family", F.col("indicator_name").alias("_rep")))
    rows = cross_section.join(reps, cross_section.indicator_name == reps._rep, "inner")
    return rows.groupBy(*by, "country_name", "family").agg(F.max("value").alias("value"))


def impute_mean(
    cross_section: DataFrame, representatives: DataFrame, families: Sequence[str] = defaults.FAMILIES,
    by: Sequence[str] = (), learn_from: Column | None = None, means_of: DataFrame | None = None,
) -> DataFrame:
    """``(*by, country_name, family, raw, imputed)`` for every cross-section name and family.

    A missing value takes the mean of the representative's non-null values
    over all cross-section names, or over those that meet ``learn_from``, or
    over the names of another cross-section ``means_of``.
    With ``by`` (such as the year) each group has its own means.  The grid of
    names × families is generated with ``explode`` over the family list, and
    the per-family means (one row per family) are broadcast; there is no cross
    join.
    """
    names = cross_section.select(*by, "country_name").distinct()
    grid = names.withColumn("family", F.explode(F.array(*[F.lit(f) for f in families])))
    vals = representative_values(cross_section, representatives, by)
    known = vals if means_of is None else representative_values(means_of, representatives, by)
    known = known if learn_from is None else known.where(learn_from)
    means = F.broadcast(known.groupBy(*by, "family").agg(F.avg("value").alias("_mean")))
    out = grid.join(vals, [*by, "country_name", "family"], "left").join(means, [*by, "family"], "left")
    return out.select(
        *by, "country_name", "family", F.col("value").alias("raw"), F.coalesce("value", "_mean").alias("imputed")
    )


def log_levels(imputed: DataFrame, representatives: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, country_name, family, feature)``: ln of levels, percentages unchanged.

    A representative whose name contains '%' is a percentage; any other is a
    level and is logged (a value ≤ 0 gives null).
    """
    reps = F.broadcast(representatives.select("family", F.col("indicator_name").alias("_rep")))
    out = imputed.join(reps, "family", "inner")
    feature = F.when(F.col("_rep").contains("%"), F.col("imputed")).otherwise(safe_ln("imputed"))
    return out.select(*by, "country_name", "family", feature.alias("feature"))


def log_columns(
    imputed: DataFrame, cross_section: DataFrame, families: Sequence[str] = defaults.LOG_FAMILIES
) -> DataFrame:
    """``(country_name, name, value)``: ln of chosen imputed features and of the target, taken once."""
    feats = imputed.filter(F.col("family").isin(list(families))).select(
        "country_name", F.col("family").alias("name"), safe_ln("imputed").alias("value")
    )
    target = cross_section.groupBy("country_name").agg(F.max("gdp_per_capita").alias("g")).select(
        "country_name", F.lit("gdp_per_capita").alias("name"), safe_ln("g").alias("value")
    )
    return feats.unionByName(target)


def feature_table(
    features_long: DataFrame,
    cross_section: DataFrame,
    economies: DataFrame,
    families: Sequence[str] = defaults.FAMILIES,
) -> DataFrame:
    """Wide feature table: one row per cross-section economy and matching income group.

    ``(country_name, income_group, <one column per family>, log_gdp_per_capita)``.
    The pivot lists its values, so Spark plans it without a discovery job.
    """
    cols = [defaults.feature_column(f) for f in families]
    wide = features_long.groupBy("country_name").pivot("family", list(families)).agg(F.first("feature"))
    wide = wide.select("country_name", *[F.col(f"`{f}`").alias(c) for f, c in zip(families, cols)])
    target = cross_section.groupBy("country_name").agg(
        safe_ln(F.max("gdp_per_capita")).alias(defaults.LABEL_COLUMN)
    )
    groups = economies.select(F.col("name").alias("country_name"), F.col("incomelevel_value").alias("income_group"))
    out = wide.join(target, "country_name", "inner").join(groups, "country_name", "left")
    return out.select("country_name", "income_group", *cols, defaults.LABEL_COLUMN)


def model_rows(features: DataFrame, columns: Sequence[str] = defaults.FEATURE_COLUMNS) -> DataFrame:
    """One row per name with all features and the label non-null (group repeats removed)."""
    cols = list(columns) + [defaults.LABEL_COLUMN]
    rows = features.select("country_name", *cols).dropDuplicates(["country_name"])
    return rows.dropna(subset=cols)


def in_test(seed: int = defaults.SPLIT_SEED, test_percent: int = defaults.TEST_PERCENT, key: str = "country_name") -> Column:
    """Whether a row belongs to the test part of the split."""
    return split_bucket(seed, key) < test_percent


def train_test_split(
    df: DataFrame, seed: int = defaults.SPLIT_SEED, test_percent: int = defaults.TEST_PERCENT,
    key: str = "country_name",
) -> DataFrame:
    """Adds ``is_test``: a repeatable hash rule on the key, independent of order and partitioning."""
    return df.withColumn("is_test", in_test(seed, test_percent, key))


def standardize(df: DataFrame, columns: Sequence[str] = defaults.FEATURE_COLUMNS) -> DataFrame:
    """Each column becomes (x − mean) / population deviation; a constant column becomes 0.

    The means and deviations (two numbers per column) are computed in one
    aggregation and brought to the driver as literals.
    """
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    st = df.agg(*aggs).first()
    out = []
    for c in columns:
        m, s = st[f"m_{c}"], st[f"s_{c}"]
        if s is None or s == 0:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, *out)


def polynomial_terms(columns: Sequence[str] = defaults.FEATURE_COLUMNS) -> list[tuple[str, F.Column]]:
    """Degree-two terms: '1', each feature, 'a^2' per feature, 'a*b' for a before b."""
    terms: list[tuple[str, F.Column]] = [("1", F.lit(1.0))]
    terms += [(c, F.col(c)) for c in columns]
    terms += [(f"{c}^2", F.col(c) * F.col(c)) for c in columns]
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            terms.append((f"{a}*{b}", F.col(a) * F.col(b)))
    return terms


def polynomial_features(df: DataFrame, columns: Sequence[str] = defaults.FEATURE_COLUMNS) -> DataFrame:
    """``(country_name, term, value)``: 28 terms per row for six features."""
    terms = polynomial_terms(columns)
    arr = F.array(*[F.struct(F.lit(n).alias("term"), e.cast("double").alias("value")) for n, e in terms])
    return df.select("country_name", F.inline(arr))


def ordered_rank(df: DataFrame, order_col: str, ranges: int = 64) -> DataFrame:
    """Adds ``_rank`` (0-based) and ``_n`` in ``order_col`` order without a single-partition window.

    A bounded sample of the keys gives the ends of up to ``ranges`` key ranges.
    Each row's range follows from its key alone, so counting the ranges and
    numbering the rows inside them always agree, however rows are dealt out.
    """
    key = F.col(order_col)
    sample = df.select(key.alias("k")).orderBy(F.xxhash64("k"), "k").limit(20 * ranges).collect()
    ends = sorted({r["k"] for r in sample if r["k"] is not None})[19::20]
    range_no = F.lit(0)
    for end in ends:
        range_no = range_no + F.when(key > end, 1).otherwise(0)
    tagged = df.withColumn("_range", range_no)
    counts = {r["_range"]: r["count"] for r in tagged.groupBy("_range").count().collect()}
    offsets, total = [], 0
    for tag in range(len(ends) + 1):
        offsets.append(F.lit(total).cast("long"))
        total += counts.get(tag, 0)
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(key)) - 1
    rank = F.element_at(F.array(*offsets), F.col("_range") + 1) + inside
    return tagged.withColumn("_rank", rank).withColumn("_n", F.lit(total)).drop("_range")


def kfold_assign(df: DataFrame, k: int = defaults.FOLDS, key: str = "country_name") -> DataFrame:
    """Adds ``fold``: k contiguous blocks in key order, the first n mod k one row longer."""
    ranked = ordered_rank(df, key)
    r, n = F.col("_rank"), F.col("_n")
    base = F.floor(n / k)
    extra = n - base * k
    big = extra * (base + 1)
    fold = F.when(r < big, F.floor(r / (base + 1))).otherwise(extra + F.floor((r - big) / base))
    return ranked.withColumn("fold", fold.cast("int")).drop("_rank", "_n")
