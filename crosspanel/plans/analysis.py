"""The analysis as a chain of stored stages.

``Analysis`` binds a session, a source folder, the parameters and (optionally)
a stage store.  Each stage is built once per object; with a store it is also
written to the shared folder and read back, which cuts the lineage, lets a
stopped run resume from its last finished stage and lets later jobs share it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosspanel import defaults
from crosspanel.operators import features, models, stats
from crosspanel.plans import cross_section as cs_plan
from crosspanel.sources import sdmx, survey
from crosspanel.sources.store import StageStore, optional_store, stage_key
from crosspanel.sources.tables import Tables, data_digest


@dataclass
class Analysis:
    """One run of the analysis over one source folder.

    Parameters (year, dataset, target, SDMX terms and years, families, seed,
    folds) default to the study's settings.  With ``impute_from_training``
    missing features are filled from training names only.  Stage methods (``survey_panel``,
    ``sdmx_panel``, ``cross_section``, ``representatives``, ``features``, ...)
    return DataFrames; with a ``store`` they are written once to the shared
    folder and read back.  Model methods bring only small factors and
    coefficients to the driver.
    """

    spark: SparkSession
    source_dir: str
    store: StageStore | None = None
    year: int = defaults.ANALYSIS_YEAR
    dataset_name: str = defaults.SURVEY_DATASET
    target_indicator: str = defaults.TARGET_INDICATOR
    terms: Sequence[str] = defaults.SDMX_TERMS
    freq: str = defaults.SDMX_FREQ
    first_year: int = defaults.SDMX_FIRST_YEAR
    last_year: int = defaults.SDMX_LAST_YEAR
    families: Sequence[str] = defaults.FAMILIES
    seed: int = defaults.SPLIT_SEED
    folds: int = defaults.FOLDS
    impute_from_training: bool = False
    reused: set = field(default_factory=set, repr=False)
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def stored(cls, spark: SparkSession, source_dir: str, **params) -> "Analysis":
        """An analysis whose stages are stored in the session's shared folder, when it names one."""
        return cls(spark, source_dir, optional_store(spark), **params)

    @property
    def tables(self) -> Tables:
        return Tables(self.spark, self.source_dir)

    @cached_property
    def data(self) -> str:
        """Digest of the landed files, so that stages follow the data."""
        return data_digest(self.spark, self.source_dir)

    def _stage(self, name: str, build, **params) -> DataFrame:
        key = (name, stage_key(**params))
        if key not in self._cache:
            if self.store is None:
                self._cache[key] = build()
            else:
                params |= {"source": self.source_dir, "data": self.data}
                if self.store.find(name, **params) is not None:
                    self.reused.add(name)
                self._cache[key] = self.store.materialize(name, build, **params)
        return self._cache[key]

    # -- loads ---------------------------------------------------------------

    def latest_values(self) -> DataFrame:
        """The current record of every (indicator, economy, year) over all landed values (stored)."""
        return self._stage("latest_values", lambda: survey.latest_values(self.tables.indicator_values))

    def survey_records(self) -> DataFrame:
        """Current value records of the survey dataset, null values included (stored)."""
        t = self.tables
        return self._stage(
            "survey_records",
            lambda: survey.survey_records(t.data_sources, t.indicator_catalog, t.indicator_values, self.dataset_name),
            dataset=self.dataset_name,
        )

    def survey_panel(self) -> DataFrame:
        """Long survey panel of the dataset, all years (stored)."""
        return self._stage(
            "survey_panel",
            lambda: survey.panel_from_records(self.survey_records()),
            dataset=self.dataset_name,
        )

    def sdmx_panel(self, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
        """Long SDMX panel of the searched indicators; all years are stored once and cut here."""
        t = self.tables
        a = self.first_year if first_year is None else first_year
        b = self.last_year if last_year is None else last_year
        panel = self._stage(
            "sdmx_panel",
            lambda: sdmx.sdmx_panel(t.sdmx_codes, t.sdmx_series, list(self.terms), self.freq, 0, 9999),
            terms=list(self.terms),
            freq=self.freq,
        )
        return panel.filter(F.col("year").between(a, b))

    # -- cross-section -------------------------------------------------------

    def wave_cross_sections(self, years: Sequence[int]) -> DataFrame:
        years = sorted(int(y) for y in years)
        t = self.tables
        sd = self.sdmx_panel(min(years + [self.first_year]), max(years + [self.last_year]))
        return self._stage(
            "wave_cross_sections",
            lambda: cs_plan.wave_cross_sections(
                self.survey_panel(), sd, t.economies, t.indicator_values, years, self.target_indicator
            ),
            years=years,
            dataset=self.dataset_name,
            terms=list(self.terms),
            freq=self.freq,
            target=self.target_indicator,
        )

    def cross_section(self) -> DataFrame:
        """The clean cross-section of the analysis year (stored)."""
        t = self.tables
        sd = self.sdmx_panel(min(self.year, self.first_year), max(self.year, self.last_year))
        return self._stage(
            "clean_cross_section",
            lambda: cs_plan.clean_cross_section(
                self.survey_panel(), sd, t.economies, t.indicator_values, self.year, self.target_indicator
            ),
            year=self.year,
            dataset=self.dataset_name,
            terms=list(self.terms),
            freq=self.freq,
            target=self.target_indicator,
        )

    # -- features --------------------------------------------------------------

    def missing_target_estimates(self) -> DataFrame:
        """``(country_name, filled_features, estimated_gdp_per_capita)`` of names that lack only a target.

        Their features are made with the representatives and means of the
        cross-section, on whose complete rows the model is fitted.
        """
        t, cols = self.tables, self.feature_columns()
        sd = self.sdmx_panel(self.year, self.year)
        rows = cs_plan.rows_without_target(
            self.survey_panel(), sd, t.economies, t.indicator_values, self.year, self.target_indicator
        )
        reps, families = self.representatives(), list(self.families)
        imputed = features.impute_mean(rows, reps, families, means_of=self.cross_section())
        filled = imputed.groupBy("country_name").agg(
            F.count_if(F.col("raw").isNull() & F.col("imputed").isNotNull()).cast("int").alias("filled_features")
        )
        wide = features.log_levels(imputed, reps).groupBy("country_name").pivot("family", families).agg(F.first("feature"))
        wide = wide.select("country_name", *[F.col(f"`{f}`").alias(c) for f, c in zip(families, cols)])
        x = [F.col(c) for c in cols]
        factor = models.qr_factors(self.model_rows(), [F.lit(1.0), *x, F.col(defaults.LABEL_COLUMN)]).get(0)
        estimate = F.lit(None).cast("double") if factor is None else F.exp(models.fit_smallest(factor, cols, x).predict())
        return filled.join(wide, "country_name", "left").select(
            "country_name", "filled_features", estimate.alias("estimated_gdp_per_capita")
        )

    def representatives(self) -> DataFrame:
        """Per family, the member with the highest median in the cross-section."""
        return self._stage(
            "representatives",
            lambda: stats.select_representatives(self.cross_section(), list(self.families)),
            **self._cs_params(),
            families=list(self.families),
        )

    def imputed(self) -> DataFrame:
        learn_from = ~features.in_test(self.seed) if self.impute_from_training else None
        return features.impute_mean(
            self.cross_section(), self.representatives(), list(self.families), learn_from=learn_from
        )

    def features(self) -> DataFrame:
        """The feature table (stored): six family features, income group and log target."""
        t = self.tables
        return self._stage(
            "feature_table",
            lambda: features.feature_table(
                features.log_levels(self.imputed(), self.representatives()),
                self.cross_section(),
                t.economies,
                list(self.families),
            ),
            **self._cs_params(),
            families=list(self.families),
            imputed_from=self.seed if self.impute_from_training else "all",
        )

    def feature_columns(self) -> list[str]:
        return [defaults.feature_column(f) for f in self.families]

    def model_rows(self) -> DataFrame:
        """One row per name with every feature and the label non-null."""
        return features.model_rows(self.features(), self.feature_columns())

    def split_rows(self) -> DataFrame:
        return features.train_test_split(self.model_rows(), self.seed)

    def _cs_params(self) -> dict:
        return dict(
            year=self.year,
            dataset=self.dataset_name,
            terms=list(self.terms),
            freq=self.freq,
            target=self.target_indicator,
        )

    # -- models ----------------------------------------------------------------

    def holdout_factors(self) -> tuple:
        """R factors of the linear and the polynomial design over the training rows."""
        if "holdout_factors" not in self._cache:
            train = self.split_rows().filter(~F.col("is_test"))
            lin, poly = models.training_factors(train, self.feature_columns())
            self._cache["holdout_factors"] = (lin[0], poly[0])
        return self._cache["holdout_factors"]

    def holdout_fits(self) -> dict:
        """The three models fitted on the training rows of the split."""
        if "holdout_fits" not in self._cache:
            lin, poly = self.holdout_factors()
            self._cache["holdout_fits"] = models.fit_models(lin, poly, self.feature_columns())
        return self._cache["holdout_fits"]

    def holdout_predictions(self) -> DataFrame:
        """``(model, country_name, actual, predicted)`` over the test rows."""
        fits = self.holdout_fits()
        test = self.split_rows().filter(F.col("is_test")).withColumn("actual", F.col(defaults.LABEL_COLUMN))
        preds = models.predictions(test, fits, ["country_name", "actual"])
        return preds.select("model", "country_name", "actual", "predicted")

    def pca_rows(self) -> DataFrame:
        """Feature-table rows (group repeats kept) with all six features non-null, plus the split."""
        cols = self.feature_columns()
        rows = self.features().dropna(subset=cols)
        return features.train_test_split(rows, self.seed)

    def pca(self, k: int = 2):
        """Training means, eigenvalues and loadings of the first k components."""
        key = f"pca{k}"
        if key not in self._cache:
            cols = self.feature_columns()
            train = self.pca_rows().filter(~F.col("is_test"))
            r = models.qr_factors(train, [F.lit(1.0), *[F.col(c) for c in cols]])[0]
            self._cache[key] = models.pca_from_factor(r, k)
        return self._cache[key]

    def cross_validation(self) -> DataFrame:
        """Per model and fold: n, MSE and R² of k-fold cross-validation in name order.

        One pass over the rows computes an R factor per fold; each fold's
        training factor is the stack of the other folds' factors, so all
        3 × k fits need no further pass.  Scoring is one grouped aggregation.
        """
        cols = self.feature_columns()
        rows = features.kfold_assign(self.model_rows(), self.folds)
        lin, poly = models.training_factors(rows, cols, F.col("fold"))
        fits = {}
        for k in sorted(lin):
            fits[k] = models.fit_models(
                models.combine([lin[j] for j in lin if j != k], lin[k].shape[1]),
                models.combine([poly[j] for j in poly if j != k], poly[k].shape[1]),
                cols,
            )
        structs = []
        for m in defaults.MODELS:
            pred = None
            for k, f in fits.items():
                pred = (F.when(F.col("fold") == k, f[m].predict()) if pred is None
                        else pred.when(F.col("fold") == k, f[m].predict()))
            structs.append(F.struct(F.lit(m).alias("model"), pred.alias("predicted")))
        preds = rows.select(
            "fold", F.col(defaults.LABEL_COLUMN).alias("actual"), F.inline(F.array(*structs))
        )
        return models.regression_metrics(preds, group=("model", "fold"))
