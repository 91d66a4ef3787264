"""Named jobs: each takes a session and a source folder and returns a DataFrame.

The source folder holds the landed tables (``<name>.parquet``).  Jobs that
need stored stages keep them in the session's shared folder
(``spark.checkpoint.dir``), so reruns reuse finished stages.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosspanel import defaults
from crosspanel.operators import as_of, charts, clean, features, history, models, names, quality, sessions, shapes, stats
from crosspanel.operators.upsert import CurrentValues
from crosspanel.plans import cross_section as cs_plan
from crosspanel.plans.analysis import Analysis
from crosspanel.sources import sdmx, survey
from crosspanel.sources.store import StageStore, optional_store, shared_dir
from crosspanel.sources.tables import Tables, data_digest, read_table, table_path
from crosspanel.streaming import loads


def _analysis(spark: SparkSession, source_dir: str, **params) -> Analysis:
    return Analysis.stored(spark, source_dir, **params)


def _tables(spark: SparkSession, source_dir: str) -> Tables:
    return Tables(spark, source_dir)


def _source_tag(source_dir: str) -> str:
    """Stable short tag of a source folder, naming the persistent tables fed from it."""
    return hashlib.sha256(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


# -- survey service -------------------------------------------------------------


def dataset_lookup(spark: SparkSession, source_dir: str, dataset_name: str = defaults.SURVEY_DATASET) -> DataFrame:
    """Id of the dataset whose lower-cased name equals ``dataset_name`` ('' if none)."""
    return survey.dataset_lookup(_tables(spark, source_dir).data_sources, dataset_name)


def survey_indicator_list(spark: SparkSession, source_dir: str,
                          dataset_name: str = defaults.SURVEY_DATASET) -> DataFrame:
    """Id and name of every indicator of one dataset."""
    t = _tables(spark, source_dir)
    return survey.survey_indicator_list(t.data_sources, t.indicator_catalog, dataset_name)


def economy_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Real economies: country-list entries with a non-empty capital."""
    return survey.economy_dimension(_tables(spark, source_dir).economies)


def expand_income_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income group of every economy, keyed by name."""
    return survey.expand_income_group(_tables(spark, source_dir).economies)


def target_series(spark: SparkSession, source_dir: str, indicator_id: str = defaults.TARGET_INDICATOR,
                  year: int = defaults.ANALYSIS_YEAR) -> DataFrame:
    """Current value of one indicator in one year per economy code."""
    return survey.target_series(_tables(spark, source_dir).indicator_values, indicator_id, year)


def survey_panel_load(spark: SparkSession, source_dir: str,
                      dataset_name: str = defaults.SURVEY_DATASET) -> DataFrame:
    """Long survey panel of one dataset (stored; reused while the landed files stay the same)."""
    return _analysis(spark, source_dir, dataset_name=dataset_name).survey_panel()


def survey_indicator_panel(spark: SparkSession, source_dir: str,
                           dataset_name: str = defaults.SURVEY_DATASET) -> DataFrame:
    """Wide survey panel: one row per economy name and year, one column per indicator name.

    Economy-years without any value stay, as rows of nulls.  A record's column
    is its indicator's name in the catalogue, whatever name the record bears.
    The names (bounded by the catalogue) are looked up first, so the pivot
    needs no discovery pass over the values.
    """
    t = _tables(spark, source_dir)
    listed = survey.survey_indicator_list(t.data_sources, t.indicator_catalog, dataset_name)
    names = sorted({r["name"] for r in listed.select("name").distinct().collect()})
    records = _analysis(spark, source_dir, dataset_name=dataset_name).survey_records()
    named = records.join(listed, records.indicator_id == listed.id).select(
        F.col("country_value").alias("country_name"), F.col("date").try_cast("int").alias("date"), "name", "value"
    )
    return named.groupBy("country_name", "date").pivot("name", names).agg(F.max("value"))


def filter_period(spark: SparkSession, source_dir: str, year: int = defaults.ANALYSIS_YEAR) -> DataFrame:
    """Survey panel rows of one year."""
    return clean.filter_period(_analysis(spark, source_dir).survey_panel(), year)


def drop_sparse_rows(spark: SparkSession, source_dir: str, thresh: int = 3) -> DataFrame:
    """Economy-years of the survey with at least ``thresh`` non-null cells (name and year count)."""
    return clean.drop_sparse_rows(_analysis(spark, source_dir).survey_records(), thresh)


def drop_empty_indicators(spark: SparkSession, source_dir: str, thresh: int = 1,
                          year: int = defaults.ANALYSIS_YEAR) -> DataFrame:
    """Survey indicators with at least ``thresh`` values in the year."""
    panel = clean.filter_period(_analysis(spark, source_dir).survey_panel(), year)
    return clean.drop_empty_indicators(panel, thresh)


def conform_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey panel rows whose economy name is in the country list."""
    return clean.conform_by_name(_analysis(spark, source_dir).survey_panel(), _tables(spark, source_dir).economies)


def median_by_indicator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median of every survey indicator in every year."""
    return stats.median_by_indicator(_analysis(spark, source_dir).survey_panel())


# -- value records: currency, quality, coverage ---------------------------------


def survey_values_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all landed value records into the stored current-value table."""
    values = _tables(spark, source_dir).indicator_values
    table = CurrentValues(spark, f"current_values_{_source_tag(source_dir)}")
    return table.merge(values, f"batch:{data_digest(spark, source_dir, 'indicator_values')}")


def survey_values_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed value records into the stored current-value table."""
    return loads.survey_values_stream(
        spark, table_path(source_dir, "indicator_values"), name=f"survey_values_{_source_tag(source_dir)}"
    )


def sdmx_observations_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream landed SDMX series into the stored observation and quarantine tables."""
    return loads.sdmx_observations_stream(
        spark, table_path(source_dir, "sdmx_series"), name=f"sdmx_observations_{_source_tag(source_dir)}"
    )


def validate_value_records(spark: SparkSession, source_dir: str, limits: dict[str, int] | None = None,
                           fail: bool = True) -> DataFrame:
    """Count of value records failing each of the seven landing checks.

    With ``limits`` ({check: largest allowed count}) the counts are computed
    at once and a check over its limit raises ``CheckFailed`` (or, with
    ``fail=False``, the result gains an ``exceeded`` flag per check), so a
    load can be gated before the panels are built.
    """
    t = _tables(spark, source_dir)
    checks = quality.validate_value_records(t.indicator_values, t.indicator_catalog, t.economies)
    if limits is None:
        return checks
    counts = {r["check"]: r["n"] for r in checks.collect()}
    exceeded = quality.gate_counts(counts, limits, fail)
    rows = [(c, counts[c], exceeded.get(c, False)) for c in quality.VALUE_CHECKS]
    return spark.createDataFrame(rows, "check string, n bigint, exceeded boolean")


def indicator_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per indicator and year: current records, records with a value, reporting economies."""
    return stats.indicator_coverage(_analysis(spark, source_dir).latest_values())


def approx_distinct_reporters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate count of economies reporting each indicator in each year."""
    return stats.approx_distinct_reporters(_tables(spark, source_dir).indicator_values)


def approx_median_by_indicator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median of each indicator and year over current records."""
    return stats.approx_median_by_indicator(_analysis(spark, source_dir).latest_values())


# -- SDMX service ---------------------------------------------------------------


def sdmx_codelist(spark: SparkSession, source_dir: str, codelist: str = defaults.INDICATOR_CODELIST) -> DataFrame:
    """Codes and descriptions of one SDMX code list."""
    return sdmx.sdmx_codelist(_tables(spark, source_dir).sdmx_codes, codelist)


def search_indicators(spark: SparkSession, source_dir: str,
                      terms: Sequence[str] = defaults.SDMX_TERMS) -> DataFrame:
    """Indicator codes whose description matches a search term, ignoring case."""
    return sdmx.search_indicators(_tables(spark, source_dir).sdmx_codes, terms)


def sdmx_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimensions of the SDMX series with their code lists and code usage."""
    t = _tables(spark, source_dir)
    return sdmx.sdmx_dimensions(t.sdmx_codes, t.sdmx_series)


def flatten_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric observations of the latest landing of every series."""
    return sdmx.flatten_observations(_tables(spark, source_dir).sdmx_series)


def observation_slice(
    spark: SparkSession, source_dir: str, freq: str = defaults.SDMX_FREQ,
    areas: Sequence[str] | DataFrame | None = None, indicators: Sequence[str] | DataFrame | None = None,
    first_year: int = defaults.SDMX_FIRST_YEAR, last_year: int = defaults.SDMX_LAST_YEAR,
) -> DataFrame:
    """Observations of one frequency and a range of years, by default of all areas and indicators."""
    observations = sdmx.flatten_observations(_tables(spark, source_dir).sdmx_series)
    return sdmx.observation_slice(observations, freq, areas, indicators, first_year, last_year)


def label_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual observations with the indicator description in place of the code."""
    t = _tables(spark, source_dir)
    return sdmx.label_observations(sdmx.flatten_observations(t.sdmx_series), t.sdmx_codes)


def sdmx_panel_load(
    spark: SparkSession, source_dir: str, terms: Sequence[str] = defaults.SDMX_TERMS, freq: str = defaults.SDMX_FREQ,
    first_year: int = defaults.SDMX_FIRST_YEAR, last_year: int = defaults.SDMX_LAST_YEAR,
) -> DataFrame:
    """Long SDMX panel of the searched indicators (stored; reused while the landed files stay the same)."""
    return _analysis(spark, source_dir, terms=terms, freq=freq).sdmx_panel(first_year, last_year)


def pivot_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide SDMX panel: one row per area and year, one summed column per description.

    Columns are the descriptions of the searched codes, sorted; Spark finds
    them with one small distinct query over the code list.
    """
    t = _tables(spark, source_dir)
    found = sdmx.search_indicators(t.sdmx_codes)
    names = sorted({r["description"] for r in found.select("description").distinct().collect()})
    panel = _analysis(spark, source_dir).sdmx_panel()
    return panel.groupBy("ref_area", "year").pivot("description", names).agg(F.sum("value"))


def quarantine_bad_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unreadable SDMX observations and empty series with their reason (stored)."""
    store = optional_store(spark)
    series = _tables(spark, source_dir).sdmx_series
    if store is None:
        return quality.quarantine_bad_observations(series)
    return store.materialize("quarantine", lambda: quality.quarantine_bad_observations(series),
                             source=source_dir, data=data_digest(spark, source_dir, "sdmx_series"))


def conform_by_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """SDMX panel rows named by the economy of their area code."""
    return clean.conform_by_code(_analysis(spark, source_dir).sdmx_panel(), _tables(spark, source_dir).economies)


def merge_sources(spark: SparkSession, source_dir: str, year: int = defaults.ANALYSIS_YEAR) -> DataFrame:
    """Economy names present in both conformed sources, with value counts."""
    a = _analysis(spark, source_dir)
    econ = _tables(spark, source_dir).economies
    return clean.merge_sources(
        clean.conform_by_name(a.survey_panel(), econ), clean.conform_by_code(a.sdmx_panel(), econ), year
    )


def attach_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged economy names with their target value."""
    target = survey.target_series(_tables(spark, source_dir).indicator_values)
    return clean.attach_target(merge_sources(spark, source_dir), target)


# -- the cross-section ----------------------------------------------------------


def clean_cross_section(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean 2017 cross-section (stored; reused on a rerun)."""
    return _analysis(spark, source_dir).cross_section()


def wave_cross_sections(spark: SparkSession, source_dir: str, years=defaults.SURVEY_YEARS) -> DataFrame:
    """Clean cross-sections of every survey wave at once."""
    return _analysis(spark, source_dir).wave_cross_sections(list(years))


CROSS_SECTION_SCHEMA = T.StructType([
    T.StructField("country_name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("indicator_name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("gdp_per_capita", T.DoubleType()),
])


def csv_export_cross_section(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cross-section as a headed CSV folder (once) and read it back with its schema."""
    a = _analysis(spark, source_dir)
    store = a.store or StageStore(spark, shared_dir(spark))
    return store.materialize_csv(
        "clean_cross_section_csv",
        lambda: a.cross_section().select(*CROSS_SECTION_SCHEMA.fieldNames()),
        CROSS_SECTION_SCHEMA,
        source=source_dir,
        data=a.data,
        year=a.year,
    )


def select_by_pattern(spark: SparkSession, source_dir: str, pattern: str = "Account") -> DataFrame:
    """Cross-section indicators whose name contains the pattern, with value counts."""
    return stats.select_by_pattern(_analysis(spark, source_dir).cross_section(), pattern)


def attach_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-section names with their income group."""
    cs = _analysis(spark, source_dir).cross_section()
    return clean.attach_group(cs, survey.expand_income_group(_tables(spark, source_dir).economies))


def attach_geometry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every map shape with its economy's name when that economy has cross-section data."""
    t = _tables(spark, source_dir)
    return clean.attach_geometry(t.world_shapes, t.economies, _analysis(spark, source_dir).cross_section())


def exclude_category(spark: SparkSession, source_dir: str,
                     continent: str = defaults.EXCLUDED_CONTINENT) -> DataFrame:
    """Map shapes outside one continent (shapes without a continent stay)."""
    shapes = _tables(spark, source_dir).world_shapes
    return clean.exclude_category(shapes, continent).select("iso_a3", "name", "continent")


def describe_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of every cross-section indicator."""
    return stats.describe_columns(_analysis(spark, source_dir).cross_section())


def rank_by_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Family members ordered by descending median."""
    return stats.rank_by_median(_analysis(spark, source_dir).cross_section())


def value_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minimum, maximum and smallest positive value of every cross-section indicator."""
    return stats.value_range(_analysis(spark, source_dir).cross_section())


def unpivot_family(spark: SparkSession, source_dir: str, family: str = "Geographical Outreach") -> DataFrame:
    """One family's cross-section values as long (country, indicator, value) rows."""
    cs = _analysis(spark, source_dir).cross_section()
    rows = cs.filter(F.col("indicator_name").rlike(family) & F.col("value").isNotNull())
    return rows.select("country_name", "indicator_name", "value")


def box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot numbers of every family member over the raw cross-section."""
    return charts.box_stats(_analysis(spark, source_dir).cross_section())


def choropleth_values(spark: SparkSession, source_dir: str,
                      indicators: Sequence[str] = defaults.MAP_INDICATORS) -> DataFrame:
    """Value, missing flag and colour-scale position per map shape and mapped indicator."""
    t = _tables(spark, source_dir)
    values = _analysis(spark, source_dir).cross_section()
    return charts.choropleth_values(t.world_shapes, t.economies, values, indicators)


# -- features -------------------------------------------------------------------


def select_representatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per family, the member indicator with the highest median."""
    return _analysis(spark, source_dir).representatives()


def impute_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Representative values per economy and family, missing ones filled with the mean."""
    return _analysis(spark, source_dir).imputed()


def log_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imputed features, logged where the representative is a level."""
    a = _analysis(spark, source_dir)
    return features.log_levels(a.imputed(), a.representatives())


def log_columns(spark: SparkSession, source_dir: str,
                families: Sequence[str] = defaults.LOG_FAMILIES) -> DataFrame:
    """Log of chosen imputed family features and of the target."""
    a = _analysis(spark, source_dir)
    return features.log_columns(a.imputed(), a.cross_section(), families)


def prepare_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table (stored): six features, income group and log target per economy."""
    return _analysis(spark, source_dir).features()


def summary_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of the six features and the log target."""
    a = _analysis(spark, source_dir)
    rows = a.features().dropDuplicates(["country_name"])
    return stats.describe_wide(rows, [*a.feature_columns(), defaults.LABEL_COLUMN])


def standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features centred and scaled to unit population variance."""
    a = _analysis(spark, source_dir)
    cols = a.feature_columns()
    return features.standardize(a.model_rows(), cols).select("country_name", *cols)


def polynomial_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """All degree-two terms of the six features, long."""
    a = _analysis(spark, source_dir)
    return features.polynomial_features(a.model_rows(), a.feature_columns())


def train_test_split(spark: SparkSession, source_dir: str, seed: int = defaults.SPLIT_SEED) -> DataFrame:
    """Seeded, repeatable 80/20 assignment of feature-table names."""
    names = _analysis(spark, source_dir).features().select("country_name").distinct()
    return features.train_test_split(names, seed).select("country_name", "is_test")


def kfold_assign(spark: SparkSession, source_dir: str, k: int = defaults.FOLDS) -> DataFrame:
    """Contiguous cross-validation folds in name order."""
    return features.kfold_assign(_analysis(spark, source_dir).model_rows(), k).select("country_name", "fold")


def pair_plot_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair-plot points for every ordered pair of plotted variables."""
    return charts.pair_plot_data(_analysis(spark, source_dir).features())


def group_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kernel density curves per plotted variable and income group."""
    return charts.group_density(_analysis(spark, source_dir).features())


# -- PCA ------------------------------------------------------------------------


def pca_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loadings and explained variance of the first two principal components."""
    a = _analysis(spark, source_dir)
    mean, vals, vecs = a.pca(2)
    rows = [
        (j + 1, c, float(vecs[i, j]), float(vals[j]))
        for j in range(vecs.shape[1]) for i, c in enumerate(a.feature_columns())
    ]
    schema = "component int, feature string, loading double, explained_variance double"
    return spark.createDataFrame(rows, schema)


def pca_scatter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training economies projected onto the first two principal components."""
    a = _analysis(spark, source_dir)
    mean, vals, vecs = a.pca(2)
    cols = a.feature_columns()
    train = a.pca_rows().filter(~F.col("is_test"))
    scores = []
    for j in range(vecs.shape[1]):
        e = F.lit(0.0)
        for i, c in enumerate(cols):
            e = e + (F.col(c) - F.lit(float(mean[i]))) * F.lit(float(vecs[i, j]))
        scores.append(e.alias(f"pc{j + 1}"))
    return train.select("country_name", "income_group", *scores)


# -- models ---------------------------------------------------------------------


def model_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout predictions of the three models."""
    return _analysis(spark, source_dir).holdout_predictions()


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """MAE, MSE, RMSE and R² of the holdout predictions per model."""
    return models.regression_metrics(_analysis(spark, source_dir).holdout_predictions())


def holdout_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout errors per model, rounded half-even to two decimals."""
    m = models.regression_metrics(_analysis(spark, source_dir).holdout_predictions())
    return m.select(
        "model", F.bround("mae", 2).alias("mae"), F.bround("mse", 2).alias("mse"), F.bround("rmse", 2).alias("rmse")
    )


def prediction_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares line of predicted on actual per model."""
    return charts.prediction_trend(_analysis(spark, source_dir).holdout_predictions())


def _coefficients(spark: SparkSession, fit: models.LinearFit, name: str, intercept: bool) -> DataFrame:
    rows = [(n, float(c)) for n, c in zip(fit.names, fit.coef)]
    if intercept:
        rows.append(("(intercept)", float(fit.intercept)))
    return spark.createDataFrame(rows, f"{name} string, coef double")


def ols_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares coefficients on the training split, plus the intercept."""
    fits = _analysis(spark, source_dir).holdout_fits()
    return _coefficients(spark, fits[defaults.MODEL_LINEAR], "variable", True)


def polynomial_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minimum-norm least-squares coefficients of the 28 degree-two terms."""
    fits = _analysis(spark, source_dir).holdout_fits()
    return _coefficients(spark, fits[defaults.MODEL_POLY], "term", False)


def ridge_regression(spark: SparkSession, source_dir: str, alpha: float = defaults.RIDGE_ALPHA) -> DataFrame:
    """L2-penalised coefficients on standardised training features, plus the intercept."""
    a = _analysis(spark, source_dir)
    lin, _ = a.holdout_factors()
    cols = a.feature_columns()
    _, w, b = models.fit_ridge(lin, cols, [F.col(c) for c in cols], alpha)
    rows = [(c, float(x)) for c, x in zip(cols, w)] + [("(intercept)", float(b))]
    return spark.createDataFrame(rows, "variable string, coef double")


def cross_validate_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-fold cross-validated negative MSE and R² per model, rounded to two decimals."""
    per_fold = _analysis(spark, source_dir).cross_validation()
    return per_fold.groupBy("model").agg(
        F.bround(-F.avg("mse"), 2).alias("neg_mse"), F.bround(F.avg("r2"), 2).alias("r2")
    )


# -- checks on the study and views over time ----------------------------------


def value_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every later change of an already landed value: why a rerun gives other results."""
    return history.value_revisions(_tables(spark, source_dir).indicator_values)


def latest_available_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each economy's most recent value of every indicator of both services."""
    t = _tables(spark, source_dir)
    current = _analysis(spark, source_dir).latest_values()
    return history.latest_available_values(current, sdmx.flatten_observations(t.sdmx_series), t.economies)


def income_group_trends(spark: SparkSession, source_dir: str,
                        dataset_name: str = defaults.SURVEY_DATASET) -> DataFrame:
    """Survey indicators across the waves by income group, by region and over all economies."""
    t = _tables(spark, source_dir)
    listed = survey.survey_indicator_list(t.data_sources, t.indicator_catalog, dataset_name)
    return history.income_group_trends(_analysis(spark, source_dir).latest_values(), listed, t.economies)


def inclusion_gaps(spark: SparkSession, source_dir: str, dataset_name: str = defaults.SURVEY_DATASET) -> DataFrame:
    """Gaps in inclusion between men and women, rich and poor, older and younger adults, wave by wave."""
    t = _tables(spark, source_dir)
    listed = survey.survey_indicator_list(t.data_sources, t.indicator_catalog, dataset_name)
    return history.inclusion_gaps(survey.latest_values(t.indicator_values), listed, t.economies)


def missing_target_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """GDP per person estimated for the economies that the cross-section drops only because they report none."""
    return _analysis(spark, source_dir).missing_target_estimates()


def target_correlations(spark: SparkSession, source_dir: str, years=defaults.SURVEY_YEARS) -> DataFrame:
    """How closely every indicator goes with GDP per person in each survey wave."""
    return history.target_correlations(wave_cross_sections(spark, source_dir, years))


def cross_section_losses(spark: SparkSession, source_dir: str, year: int = defaults.ANALYSIS_YEAR) -> DataFrame:
    """Which listed economies the cross-section loses, and where only a name's spelling is to blame."""
    a, t = _analysis(spark, source_dir), _tables(spark, source_dir)
    return cs_plan.cross_section_losses(
        a.survey_records(), a.survey_panel(), a.sdmx_panel(year, year), t.economies, t.indicator_values, year
    )


def imputation_leak_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout errors with missing features filled from all economies and from training ones only.

    Without a training or a test name there is nothing to score and no row.
    """
    scores = spark.createDataFrame([], "model string, imputed_from string, mae double, mse double, rmse double")
    for imputed_from, only_training in (("all", False), ("training", True)):
        a = _analysis(spark, source_dir, impute_from_training=only_training)
        if a.split_rows().where("not is_test").isEmpty():
            continue
        errors = models.regression_metrics(a.holdout_predictions())
        scores = scores.unionByName(errors.select("model", F.lit(imputed_from).alias("imputed_from"), "mae", "mse", "rmse"))
    return scores


def inclusion_panel_regression(spark: SparkSession, source_dir: str, years=defaults.SURVEY_YEARS) -> DataFrame:
    """How changes in the features go with changes in GDP per person within the same economy."""
    a = _analysis(spark, source_dir)
    rows = history.wave_features(a.wave_cross_sections(list(years)), a.representatives(), a.families)
    size = rows.agg(F.count("*").alias("n"), F.count_distinct("country_name").alias("economies")).first()
    found = []
    if size["n"]:
        coefs = history.within_economy_effects(rows, a.feature_columns(), list(years))
        found = [(c, float(x), size["n"], size["economies"]) for c, x in zip(a.feature_columns(), coefs)]
    return spark.createDataFrame(found, "variable string, coef double, n bigint, economies bigint")


def values_as_of(spark: SparkSession, source_dir: str, indicator_id: str = defaults.TARGET_INDICATOR,
                 year: int = defaults.ANALYSIS_YEAR) -> DataFrame:
    """The target value that was known for its economy when each SDMX series landed."""
    t = _tables(spark, source_dir)
    return as_of.values_as_of(t.sdmx_series, t.indicator_values, indicator_id, year)


def misspelt_economies(spark: SparkSession, source_dir: str, max_distance: int = 2) -> DataFrame:
    """Economy names that the country list lacks, with the closest names in it."""
    t = _tables(spark, source_dir)
    return names.misspelt_economies(t.indicator_values, t.economies, max_distance)


def neighbouring_economies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of economies whose map shapes touch or overlap."""
    t = _tables(spark, source_dir)
    return shapes.neighbouring_economies(t.world_shapes, t.economies)


def gap_filled_panel(spark: SparkSession, source_dir: str, dataset_name: str = defaults.SURVEY_DATASET) -> DataFrame:
    """Yearly values of the survey indicators, interpolated between the waves."""
    t = _tables(spark, source_dir)
    listed = survey.survey_indicator_list(t.data_sources, t.indicator_catalog, dataset_name)
    return history.gap_filled_panel(survey.latest_values(t.indicator_values), listed)


def landing_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is new and what is gone in the value records of each landing day."""
    return history.landing_differences(_tables(spark, source_dir).indicator_values)


def coverage_totals(spark: SparkSession, source_dir: str, dataset_name: str = defaults.SURVEY_DATASET) -> DataFrame:
    """How many economies take part in the survey, by region, income group and year, with subtotals."""
    t = _tables(spark, source_dir)
    listed = survey.survey_indicator_list(t.data_sources, t.indicator_catalog, dataset_name)
    return history.coverage_totals(survey.latest_values(t.indicator_values), listed, t.economies)


def frequent_values(spark: SparkSession, source_dir: str, min_share: float = 0.001) -> DataFrame:
    """Values that suspiciously many economies report for one indicator and year."""
    return history.frequent_values(survey.latest_values(_tables(spark, source_dir).indicator_values), min_share)


# -- user events ------------------------------------------------------------------


def event_sessions_stream(spark: SparkSession, source_dir: str, gap: str = sessions.GAP, lateness: str | None = None) -> DataFrame:
    """Stream user events into the stored table of sessions."""
    name = f"event_sessions_{_source_tag(f'{source_dir}|{gap}|{lateness}')}"
    return loads.event_sessions_stream(spark, table_path(source_dir, "events"), name=name, gap=gap, lateness=lateness)


def concurrent_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many user sessions are open in each minute."""
    events = read_table(spark, source_dir, "events").distinct()
    return sessions.concurrent_sessions(sessions.merge_sessions(sessions.partial_sessions(events)))


# -- the whole run --------------------------------------------------------------


#: Steps that ``Analysis`` itself stores under the same name.
STORED_STAGES = ("survey_panel", "sdmx_panel", "clean_cross_section", "representatives", "feature_table")


def full_analysis_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every step in order and report ``(step, rows, seconds, reused)``.

    Cleaning, features, summary, chart tables, PCA, cross-validation and
    holdout scoring share one ``Analysis``.  With a shared folder every
    step's result is stored as it finishes, so a run that stops part way
    resumes at the first unfinished step and reads the others back.
    """
    a = _analysis(spark, source_dir)
    t = _tables(spark, source_dir)
    store = a.store
    steps = [
        ("survey_panel", a.survey_panel),
        ("sdmx_panel", a.sdmx_panel),
        ("clean_cross_section", a.cross_section),
        ("representatives", a.representatives),
        ("feature_table", a.features),
        ("summary_statistics", lambda: stats.describe_wide(
            a.features().dropDuplicates(["country_name"]), [*a.feature_columns(), defaults.LABEL_COLUMN])),
        ("box_stats", lambda: charts.box_stats(a.cross_section())),
        ("choropleth_values", lambda: charts.choropleth_values(t.world_shapes, t.economies, a.cross_section())),
        ("pair_plot_data", lambda: charts.pair_plot_data(a.features())),
        ("group_density", lambda: charts.group_density(a.features())),
        ("pca_scatter", lambda: pca_scatter(spark, source_dir)),
        ("cross_validation", a.cross_validation),
        ("holdout_predictions", a.holdout_predictions),
        ("holdout_model_comparison", lambda: holdout_model_comparison(spark, source_dir)),
    ]
    report = []
    for name, step in steps:
        start = time.time()
        if store is None or name in STORED_STAGES:
            rows = step().count()
            reused = name in a.reused
        else:
            given = {"source": source_dir, "data": a.data}
            reused = store.find(f"run_{name}", **given) is not None
            rows = store.materialize(f"run_{name}", step, **given).count()
        report.append((name, int(rows), float(time.time() - start), reused))
    return spark.createDataFrame(report, "step string, rows bigint, seconds double, reused boolean")
