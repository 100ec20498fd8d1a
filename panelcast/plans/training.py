"""Training, scoring and selection of the regressors on the feature panel.

One global model covers all series.  The panel is written once; the training
rows are read back, assembled into vectors and persisted, and every candidate
fits that same stored set.  Each candidate is a two-stage pipeline (vector
assembler, regressor), so a saved model predicts straight from the 24
feature columns.  Fitting is distributed: least squares (MLlib) aggregates one small Gram
matrix, the tree learners (:mod:`panelcast.operators.trees`) aggregate sums per
node, feature and bin across partitions; no rows but a bounded sample for the
bin limits reach the driver.

Candidates, in registration order:

* ``LinearRegression``: ordinary least squares with an intercept.  Some
  features are exact combinations of others (``rolling_mean_3`` is the mean
  of the first three lags), so coefficients are not unique and the normal
  equations are singular; a Cholesky factorisation of them is then
  numerically unstable.  A vanishing ridge term (1e-8 on standardised
  features) makes the factorisation stable and converges to the minimum-norm
  least-squares fit: its predictions agree with an SVD least-squares solve
  to about 1e-11 relative.  Predictions are unique and are what is compared.
* ``RandomForest``: 100 bootstrapped regression trees, all features at every
  split, variance splits, seed 0; depth is a parameter (default 10).
* ``BoostedTreesDeep``: squared-error boosting, 100 rounds, effective
  learning rate 0.3, depth 6.
* ``BoostedTreesLight``: squared-error boosting, 100 rounds, effective
  learning rate 0.1, at most 31 leaves (depth 4 gives at most 16), at least
  20 rows per leaf.

Seeded tree learners sample rows per partition, so the training set is given
a deterministic layout before fitting: hash-partitioned by series into a
count fixed by the data size, and sorted by key within each partition.  The
same data and seed then give the same model whatever the upstream plan.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param.shared import HasSeed
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from panelcast.config import FEATURES, PREDICTION, TARGET
from panelcast.operators.current import current_sales
from panelcast.operators.metrics import rmse_column
from panelcast.operators.split import EmptySplitError, cutoff_days, last_train_date, split_counts, time_split
from panelcast.operators.trees import TreesRegressor
from panelcast.plans.output import run_folder, write_table
from panelcast.plans.panel import write_panel
from panelcast.session import checkpoint_dir, work_dir
from panelcast.sources.tables import input_version, load_inputs, load_table

log = logging.getLogger("panelcast")

KEY_COLUMNS = ("Store", "Dept", "Date")

# Seeded learners sample per partition, so the number of partitions depends on the rows alone, not
# on the cores.  For every tree level each partition sends split statistics of all open nodes,
# however few rows it holds, so beyond the usual number partitions grow rather than multiply.
ROWS_PER_TRAINING_PARTITION = 25_000
USUAL_TRAINING_PARTITIONS = 24
MOST_ROWS_PER_TRAINING_PARTITION = 2_500_000
SCORED_COLUMNS = (*KEY_COLUMNS, TARGET, PREDICTION)


# Ridge term used only to stabilise the normal equations of the
# rank-deficient design; its effect on predictions is below 1e-10 relative.
LEAST_SQUARES_STABILISER = 1e-8


def linear_regression() -> LinearRegression:
    return LinearRegression(featuresCol="features", labelCol=TARGET, predictionCol=PREDICTION,
                            regParam=LEAST_SQUARES_STABILISER, elasticNetParam=0.0, solver="normal",
                            standardization=True, fitIntercept=True)


def random_forest(depth: int = 10, trees: int = 100, seed: int = 0) -> TreesRegressor:
    return TreesRegressor(featuresCol="features", labelCol=TARGET, predictionCol=PREDICTION,
                          trees=trees, depth=depth, seed=seed)


def boosted_trees_deep(rounds: int = 100, seed: int = 0) -> TreesRegressor:
    return TreesRegressor(featuresCol="features", labelCol=TARGET, predictionCol=PREDICTION,
                          trees=rounds, depth=6, rate=0.3, seed=seed)


def boosted_trees_light(rounds: int = 100, seed: int = 0) -> TreesRegressor:
    return TreesRegressor(featuresCol="features", labelCol=TARGET, predictionCol=PREDICTION,
                          trees=rounds, depth=4, rate=0.1, minRows=20, seed=seed)


def candidate_estimators(forest_depth: int = 10) -> list[tuple[str, Callable[[], object]]]:
    """Candidates in registration order, as factories of unfitted estimators."""
    return [
        ("LinearRegression", linear_regression),
        ("RandomForest", lambda: random_forest(forest_depth)),
        ("BoostedTreesDeep", boosted_trees_deep),
        ("BoostedTreesLight", boosted_trees_light),
    ]


def pipeline_for(estimator) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="error")
    return Pipeline(stages=[assembler, estimator])


@dataclass
class CandidateResult:
    position: int
    model: str
    rmse: float | None
    error: str | None
    fitted: PipelineModel | None = None


@dataclass
class TrainingRun:
    """Everything one run produced; only small values live on the driver."""

    panel_path: str
    cutoff: float
    panel_rows_before_drop: int
    panel_rows: int
    train_rows: int
    test_rows: int
    test: DataFrame
    results: list[CandidateResult] = field(default_factory=list)

    @property
    def trained(self) -> list[CandidateResult]:
        return [r for r in self.results if r.error is None]

    @property
    def best(self) -> CandidateResult:
        """Lowest test RMSE; a tie goes to the earlier registered candidate."""
        return min(self.trained, key=lambda r: (r.rmse, r.position))

    def scored(self, result: CandidateResult) -> DataFrame:
        return result.fitted.transform(self.test).select(*SCORED_COLUMNS)

    def leaderboard(self, spark: SparkSession) -> DataFrame:
        rows = [(r.position, r.model, r.rmse, r.error) for r in self.results]
        return spark.createDataFrame(rows, "position int, model string, rmse double, error string")


class NoModelTrainedError(RuntimeError):
    """Every candidate failed to train."""


# Panels and fitted candidates of this process, reused by later reports on the
# same inputs in the same Spark application (fits are deterministic given the
# data, the split and the seeds).
_PANELS: dict[tuple, tuple] = {}
_FITS: dict[tuple, CandidateResult] = {}


def training_partitions(rows: int) -> int:
    """Number of partitions for a training set of so many rows."""
    small = min(math.ceil(rows / ROWS_PER_TRAINING_PARTITION), USUAL_TRAINING_PARTITIONS)
    return max(1, small, math.ceil(rows / MOST_ROWS_PER_TRAINING_PARTITION))


def training_layout(spark: SparkSession, train: DataFrame, rows: int) -> DataFrame:
    """Partitioning and row order of a training set, fixed by its rows alone."""
    return train.repartition(training_partitions(rows), "Store", "Dept").sortWithinPartitions(*KEY_COLUMNS)


def is_seeded(factory: Callable[[], object]) -> bool:
    """Whether a candidate draws rows, so that its model depends on their layout."""
    try:
        return isinstance(factory(), HasSeed)
    except Exception:  # reported when the candidate is fitted
        return False


def _params_key(estimator) -> str:
    return repr(sorted((p.name, repr(v)) for p, v in estimator.extractParamMap().items()))


def fit_candidates(spark: SparkSession, train: DataFrame, test: DataFrame, train_rows: int,
                   candidates: Sequence[tuple[str, Callable[[], object]]],
                   reuse_key: tuple | None = None) -> list[CandidateResult]:
    """Fit and evaluate every candidate on one stored training set, side by side.

    A small training set has few partitions, so fits submitted together keep
    the cores busy.  Without a seeded candidate there is one pass over the rows,
    so they are read from the written panel and neither shuffled nor stored again.
    ``reuse_key`` identifies the split; earlier fits for it are reused.
    """
    train = train.select(*KEY_COLUMNS, TARGET, *FEATURES)
    if any(is_seeded(factory) for _, factory in candidates):
        train = training_layout(spark, train, train_rows).persist(StorageLevel.MEMORY_AND_DISK)

    def fit(position: int, name: str, factory: Callable[[], object]) -> CandidateResult:
        try:
            estimator = factory()
            key = (reuse_key, train_rows, name, _params_key(estimator))
            if reuse_key and key in _FITS:
                return replace(_FITS[key], position=position)
            fitted = pipeline_for(estimator).fit(train)
            value = fitted.transform(test).agg(rmse_column(TARGET, PREDICTION).alias("rmse")).first()["rmse"]
            log.info("%s test RMSE %.4f", name, value)
            result = CandidateResult(position, name, float(value), None, fitted)
        except Exception as exc:  # a failing candidate is reported and skipped
            log.warning("candidate %s failed: %s", name, exc)
            return CandidateResult(position, name, None, f"{type(exc).__name__}: {exc}")
        if reuse_key:
            _FITS[key] = result
        return result

    try:
        with ThreadPoolExecutor(len(candidates)) as pool:
            jobs = [pool.submit(fit, k, name, factory) for k, (name, factory) in enumerate(candidates, start=1)]
            return [job.result() for job in jobs]
    finally:
        train.unpersist()


def train_candidates(spark: SparkSession, sales: DataFrame, features: DataFrame, stores: DataFrame,
                     candidates: Sequence[tuple[str, Callable[[], object]]] | None = None,
                     out_dir: str | None = None, reuse_key: tuple | None = None) -> TrainingRun:
    """Build the panel, split it, fit and evaluate every candidate.

    A candidate that raises is recorded with its error and skipped; if all
    fail, :class:`NoModelTrainedError` is raised.  With ``reuse_key`` the
    panel and fits already made in this application for the same key are
    reused instead of recomputed.
    """
    checkpoint_dir(spark)
    candidates = list(candidates or candidate_estimators())
    cached = _PANELS.get(reuse_key) if reuse_key else None
    if cached is None:
        panel_path, before, after = write_panel(spark, sales, features, stores, out_dir)
        panel = spark.read.parquet(panel_path)
        cutoff = cutoff_days(panel)
        n_train, n_test = split_counts(panel, cutoff)
        cached = (panel_path, before, after, cutoff, n_train, n_test)
        if reuse_key:
            _PANELS[reuse_key] = cached
    panel_path, before, after, cutoff, n_train, n_test = cached
    log.info("split at %.3f epoch days: %d train rows, %d test rows", cutoff, n_train, n_test)
    panel = spark.read.parquet(panel_path)
    train, test = time_split(panel, cutoff)
    run = TrainingRun(panel_path, cutoff, before, after, n_train, n_test,
                      test.select(*KEY_COLUMNS, TARGET, *FEATURES))
    run.results = fit_candidates(spark, train, run.test, n_train, candidates, reuse_key)
    if not run.trained:
        raise NoModelTrainedError("no candidate model trained: " +
                                  "; ".join(f"{r.model}: {r.error}" for r in run.results))
    return run


def panel_table(spark: SparkSession, data_dir: str) -> str:
    """Path of the panel written for ``data_dir`` in this application, writing it if needed."""
    sales, features, stores = load_inputs(spark, data_dir)
    key = (spark.sparkContext.applicationId, None, input_version(sales, features, stores))
    if key not in _PANELS:
        path, before, after = write_panel(spark, sales, features, stores)
        panel = spark.read.parquet(path)
        cutoff = cutoff_days(panel)
        _PANELS[key] = (path, before, after, cutoff, *split_counts(panel, cutoff))
    return _PANELS[key][0]


def training_run(spark: SparkSession, data_dir: str, candidates=None, out_dir: str | None = None,
                 reuse: bool = True) -> TrainingRun:
    """Train on a folder of input tables, reusing this application's earlier fits."""
    sales, features, stores = load_inputs(spark, data_dir)
    key = (spark.sparkContext.applicationId, out_dir, input_version(sales, features, stores)) if reuse else None
    return train_candidates(spark, sales, features, stores, candidates, out_dir, key)


def _single(name: str, factory) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        run = training_run(spark, data_dir, [(name, factory)])
        return run.scored(run.trained[0])
    job.__name__ = f"{name}_predictions"
    job.__doc__ = f"Job: fit {name} on the training rows and predict every test row."
    return job


def linear_regression_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: least squares with intercept; predictions for every test row."""
    return _single("LinearRegression", linear_regression)(spark, data_dir)


def random_forest_model(spark: SparkSession, data_dir: str, depth: int = 10) -> DataFrame:
    """Job: the 100-tree random forest; predictions for every test row."""
    return _single("RandomForest", lambda: random_forest(depth))(spark, data_dir)


def boosted_trees_deep_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: boosting with depth-6 trees and rate 0.3; predictions for every test row."""
    return _single("BoostedTreesDeep", boosted_trees_deep)(spark, data_dir)


def boosted_trees_light_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: boosting with small trees and rate 0.1; predictions for every test row."""
    return _single("BoostedTreesLight", boosted_trees_light)(spark, data_dir)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: leaderboard of all candidates on one split; failed ones carry their error."""
    return training_run(spark, data_dir).leaderboard(spark)


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: name and test RMSE of the winning candidate."""
    run = training_run(spark, data_dir)
    best = run.best
    return spark.createDataFrame([(best.model, best.rmse)], "model string, rmse double")


def score_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the best model's prediction beside every test row."""
    run = training_run(spark, data_dir)
    best = run.best
    return run.scored(best).select(*KEY_COLUMNS, TARGET, F.lit(best.model).alias("model"), PREDICTION)


def totals_per_date(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Actual and predicted sums per test date (and group), with the row count."""
    return scored.groupBy(*by, "Date").agg(
        F.sum(TARGET).alias("actual"), F.sum(PREDICTION).alias("predicted"), F.count(F.lit(1)).alias("rows"))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: actual and best-model predicted sales summed per test date."""
    run = training_run(spark, data_dir)
    return totals_per_date(run.scored(run.best))


def per_store_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the best model's test RMSE per store."""
    run = training_run(spark, data_dir)
    return run.scored(run.best).groupBy("Store").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(TARGET).alias("actual_total"),
        rmse_column(TARGET, PREDICTION).alias("rmse"))


def per_dept_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the best model's test RMSE per department code."""
    run = training_run(spark, data_dir)
    return run.scored(run.best).groupBy("Dept").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("Store").alias("stores"),
        rmse_column(TARGET, PREDICTION).alias("rmse"))


def series_level_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: per series, test RMSE of the best model, of last year's week and of the series' mean.

    The mean is over the series' current sales up to the cutoff, so it also covers rows that
    the panel's null drop removed.
    """
    run = training_run(spark, data_dir)
    year_ago = run.test.select(*KEY_COLUMNS, "lag_52")
    sales = current_sales(load_table(spark, data_dir, "store_sales"), columns=(TARGET,))
    means = time_split(sales, run.cutoff)[0].groupBy("Store", "Dept").agg(F.avg(TARGET).alias("mean"))
    scored = run.scored(run.best).join(year_ago, list(KEY_COLUMNS)).join(means, ["Store", "Dept"], "left")
    return scored.groupBy("Store", "Dept").agg(
        F.count(F.lit(1)).alias("rows"), rmse_column(TARGET, PREDICTION).alias("rmse_model"),
        rmse_column(TARGET, "lag_52").alias("rmse_seasonal_naive"), rmse_column(TARGET, "mean").alias("rmse_mean"))


def save_model(spark: SparkSession, result: CandidateResult, base: str | None = None) -> tuple[str, bool]:
    """Save a fitted candidate as ``best_model_<name>`` in a fresh folder.

    A failed write is logged and reported as ``False``; it never fails the job.
    """
    folder = run_folder(spark, "models", base)
    path = f"{folder}/best_model_{result.model}"
    try:
        result.fitted.write().save(path)
        return path, True
    except Exception as exc:  # saving is best effort, as the job reports
        log.warning("could not save %s: %s", result.model, exc)
        return path, False


def save_best_model(spark: SparkSession, data_dir: str, model_base: str | None = None) -> DataFrame:
    """Job: train, then persist the winner without refitting.

    The model's path is logged and recorded, so :func:`reload_and_score` finds it.
    """
    run = training_run(spark, data_dir)
    best = run.best
    path, saved = save_model(spark, best, model_base)
    if saved:
        log.info("saved %s to %s", best.model, path)
        record = spark.createDataFrame([(data_dir, best.model, path)], "data_dir string, model string, path string")
        record.withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(saved_models_path(spark, model_base))
    return spark.createDataFrame([(best.model, best.rmse, saved)], "model string, rmse double, saved boolean")


class MissingModelError(FileNotFoundError):
    """No saved model exists at the given location."""


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    try:
        return PipelineModel.load(path)
    except Exception as exc:
        raise MissingModelError(f"no saved model at {path}") from exc


def saved_models_path(spark: SparkSession, model_base: str | None = None) -> str:
    """Table of the models saved so far: data_dir, model, path and saved_at."""
    return f"{model_base.rstrip('/')}/saved" if model_base else work_dir(spark, "saved_models")


def last_saved_model(spark: SparkSession, data_dir: str, model_base: str | None = None) -> str:
    """Path of the model that :func:`save_best_model` saved last for ``data_dir``."""
    where = saved_models_path(spark, model_base)
    try:
        saved = spark.read.parquet(where).where(F.col("data_dir") == data_dir).orderBy(F.desc("saved_at")).first()
    except AnalysisException as exc:
        raise MissingModelError(f"no model has been saved: {where} doesn't exist") from exc
    if saved is None:
        raise MissingModelError(f"no model has been saved for {data_dir}")
    return saved["path"]


def reload_and_score(spark: SparkSession, data_dir: str, model_path: str | None = None,
                     model_base: str | None = None) -> DataFrame:
    """Job: load a saved best model and predict the panel's test rows.

    Without ``model_path`` it is the model saved last for ``data_dir``;
    :class:`MissingModelError` is raised if there is none.
    """
    model = load_model(spark, model_path or last_saved_model(spark, data_dir, model_base))
    panel = spark.read.parquet(panel_table(spark, data_dir))
    return model.transform(time_split(panel, cutoff_days(panel))[1]).select(*SCORED_COLUMNS)


def forecast_training_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: the whole batch flow, writing every artefact, returning the leaderboard.

    Writes the feature panel, the best model (``best_model_<name>``), the
    scored test rows, actual and predicted totals per test date and the
    national seasonal decomposition; logs the row counts of every stage.
    """
    from panelcast.operators.decompose import seasonal_decompose
    from panelcast.operators.current import current_sales
    from panelcast.operators.resample import weekly_totals

    sales, features, stores = load_inputs(spark, data_dir)
    key = (spark.sparkContext.applicationId, out_dir, input_version(sales, features, stores))
    run = train_candidates(spark, sales, features, stores, out_dir=out_dir, reuse_key=key)
    best = run.best
    save_model(spark, best, out_dir and f"{out_dir}/models")
    scored = run.scored(best)
    write_table(spark, scored, "scored_test_rows", out_dir and f"{out_dir}/scored_test_rows")
    write_table(spark, totals_per_date(scored), "actual_vs_predicted",
                out_dir and f"{out_dir}/actual_vs_predicted")
    national = seasonal_decompose(weekly_totals(current_sales(sales, columns=(TARGET,))))
    write_table(spark, national, "national_decomposition", out_dir and f"{out_dir}/national_decomposition")
    log.info("rows: %d landed, %d current, %d dropped, %d train, %d test", sales.count(), run.panel_rows_before_drop,
             run.panel_rows_before_drop - run.panel_rows, run.train_rows, run.test_rows)
    rows = [(r.position, r.model, r.rmse, r.position == best.position, run.train_rows, run.test_rows)
            for r in run.trained]
    return spark.createDataFrame(rows, "position int, model string, rmse double, is_best boolean, "
                                       "train_rows bigint, test_rows bigint")


def dashboard_model_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: per trained model and test date, actual and predicted sums beside its RMSE.

    Like the interactive dashboard, every run retrains every candidate; it also
    saves the best model and writes the national decomposition it shows.
    """
    from panelcast.operators.decompose import seasonal_decompose
    from panelcast.operators.current import current_sales
    from panelcast.operators.resample import weekly_totals

    sales, features, stores = load_inputs(spark, data_dir)
    run = train_candidates(spark, sales, features, stores, out_dir=out_dir)  # always retrains
    save_model(spark, run.best, out_dir and f"{out_dir}/models")
    national = seasonal_decompose(weekly_totals(current_sales(sales, columns=(TARGET,))))
    write_table(spark, national, "national_decomposition", out_dir and f"{out_dir}/national_decomposition")
    parts = None
    for r in run.trained:
        s = run.scored(r).withColumn("model", F.lit(r.model)).withColumn("rmse", F.lit(r.rmse))
        parts = s if parts is None else parts.unionByName(s)
    return parts.groupBy("model", "Date").agg(
        F.sum(TARGET).alias("actual"), F.sum(PREDICTION).alias("predicted"), F.first("rmse").alias("rmse"))


# Origins of the rolling backtest, as quantiles of panel dates.
BACKTEST_ORIGINS = (0.6, 0.7, 0.8)


def rolling_origin_backtest(spark: SparkSession, data_dir: str,
                            origins: Sequence[float] = BACKTEST_ORIGINS,
                            horizon_weeks: int | None = None,
                            candidates=None) -> DataFrame:
    """Job: repeat train, score and select at several cutoffs.

    For each origin (a quantile of panel dates, interpolated like the main
    cutoff), every candidate trains on rows up to the cutoff and is scored on
    all later rows, or on the following ``horizon_weeks`` weeks.  One row per
    origin and trained candidate: origin (1..), cutoff_date, model, position,
    train_rows, test_rows, rmse and rank within the origin (1 = lowest rmse,
    ties to the earlier candidate).  A stable ranking across origins means the
    choice of model does not hinge on one split.

    Origins run side by side.  An origin at the main split reuses its fits.
    """
    checkpoint_dir(spark)
    path = panel_table(spark, data_dir)
    panel = spark.read.parquet(path)
    days = F.percentile(F.unix_date("Date").cast("double"), F.array(*[F.lit(float(q)) for q in origins]))
    cutoffs = panel.agg(days.alias("c")).first()["c"]
    candidates = list(candidates or candidate_estimators())
    key = next(k for k, v in _PANELS.items() if v[0] == path)

    def at_origin(origin: int, cutoff: float) -> list[tuple]:
        last = last_train_date(cutoff)
        later = F.col("Date") > F.lit(last)
        if horizon_weeks is not None:
            later &= F.col("Date") <= F.lit(last + dt.timedelta(weeks=horizon_weeks))
        train, test = panel.where(F.col("Date") <= F.lit(last)), panel.where(later)
        train_rows, test_rows = train.count(), test.count()
        if not train_rows or not test_rows:
            raise EmptySplitError(f"origin {origin} ({last}) has {train_rows} training and {test_rows} test rows")
        results = fit_candidates(spark, train, test, train_rows, candidates, key if horizon_weeks is None else None)
        ranked = sorted((r for r in results if r.error is None), key=lambda r: (r.rmse, r.position))
        return [(origin, last, r.model, r.position, train_rows, test_rows, r.rmse, rank)
                for rank, r in enumerate(ranked, start=1)]

    with ThreadPoolExecutor(len(cutoffs)) as pool:
        rows = [row for found in pool.map(at_origin, range(1, len(cutoffs) + 1), cutoffs) for row in found]
    return spark.createDataFrame(rows, "origin int, cutoff_date date, model string, position int, "
                                       "train_rows bigint, test_rows bigint, rmse double, rank int")


# Feature groups compared by the lag-feature ablation.
BASE_FEATURES = FEATURES[:12]
SERIES_FEATURES = FEATURES[12:]


def lag_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: what the lag and rolling features add to the least-squares model.

    Fits least squares on the same split with the 12 calendar, holiday and
    covariate features only, and with all 24 features.  One row per feature
    set: feature_set, features, rmse, and gain = 1 - rmse / rmse without the
    series features.
    """
    checkpoint_dir(spark)
    panel = spark.read.parquet(panel_table(spark, data_dir))
    cutoff = cutoff_days(panel)
    n_train, _ = split_counts(panel, cutoff)
    train, test = time_split(panel, cutoff)
    train = training_layout(spark, train.select(*KEY_COLUMNS, TARGET, *FEATURES), n_train)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for name, cols in (("calendar_and_covariates", BASE_FEATURES), ("all_features", FEATURES)):
            assembler = VectorAssembler(inputCols=list(cols), outputCol="features")
            fitted = Pipeline(stages=[assembler, linear_regression()]).fit(train)
            value = fitted.transform(test).agg(rmse_column(TARGET, PREDICTION).alias("r")).first()["r"]
            rows.append((name, len(cols), float(value)))
    finally:
        train.unpersist()
    base = rows[0][2]
    return spark.createDataFrame([(n, k, r, 1.0 - r / base if base else None) for n, k, r in rows],
                                 "feature_set string, features int, rmse double, gain double")


def forest_feature_importance(spark: SparkSession, data_dir: str, depth: int = 10) -> DataFrame:
    """Job: impurity importance of each feature in the fitted random forest.

    One row per feature: feature, importance (summing to 1 over features) and
    rank (1 = most important, ties to the earlier feature).
    """
    run = training_run(spark, data_dir, [("RandomForest", lambda: random_forest(depth))])
    forest = run.trained[0].fitted.stages[-1]
    weights = forest.featureImportances.toArray().tolist()
    order = sorted(range(len(FEATURES)), key=lambda i: (-weights[i], i))
    rank = {i: r for r, i in enumerate(order, start=1)}
    return spark.createDataFrame([(FEATURES[i], float(weights[i]), rank[i]) for i in range(len(FEATURES))],
                                 "feature string, importance double, rank int")
