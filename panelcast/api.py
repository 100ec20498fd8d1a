"""The workflow's steps as DataFrame-level functions, in pipeline order.

Jobs in :mod:`panelcast.plans` read a folder of tables; these functions take
and return DataFrames, so the steps can be composed in a notebook or another
pipeline.  Each delegates to the operator that implements it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DATE, FEATURES, LAGS, PREDICTION, ROLLING_WINDOWS, SERIES_KEYS, SPLIT_QUANTILE, TARGET
from panelcast.functions.calendar import calendar_columns
from panelcast.functions.flags import covariate_flag, sales_flag
from panelcast.operators.current import current_sales
from panelcast.operators.decompose import seasonal_decompose
from panelcast.operators.impute import column_medians, impute_median
from panelcast.operators.joins import join_covariates, join_stores, reconcile_flag
from panelcast.operators.metrics import rmse
from panelcast.operators.resample import cents, weekly_totals
from panelcast.operators.split import cutoff_days, date_cutoff, split_counts, time_split
from panelcast.operators.windows import lag_columns, rolling_columns, row_in_series
from panelcast.plans.panel import build_panel, drop_incomplete
from panelcast.plans.training import (
    TrainingRun, boosted_trees_deep, boosted_trees_light, linear_regression, random_forest, save_model,
    totals_per_date, train_candidates,
)
from panelcast.sources.tables import ensure_columns, normalize_columns, read_table

__all__ = [
    "scan_csv", "save_best_model", "normalize_columns", "ensure_columns", "reconcile_flag", "coerce_flag",
    "impute_median", "drop_incomplete", "assemble_features", "time_split", "join_covariates", "join_stores",
    "column_medians", "date_cutoff", "row_counts", "total_by_date", "resample_weekly", "actual_vs_predicted",
    "rmse", "lag_features", "rolling_mean", "rolling_std", "sort_panel", "select_best", "calendar_features",
    "linear_regression", "random_forest", "boosted_trees_deep", "boosted_trees_light", "score",
    "compare_models", "seasonal_decompose", "forecast_pipeline", "current_sales", "build_panel", "panel_cutoff",
]


def scan_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an exported CSV table (``store_sales``, ``store_features`` or ``store_info``)."""
    return read_table(spark, path, name, fmt="csv")


def coerce_flag(df: DataFrame, col: str = "IsHoliday") -> DataFrame:
    """Holiday flag to 0/1: text by the lower-cased true/1/yes rule, booleans as is."""
    is_text = dict(df.dtypes)[col] == "string"
    return df.withColumn(col, sales_flag(col) if is_text else F.coalesce(covariate_flag(col), F.lit(0)))


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET) -> DataFrame:
    """The feature vector of the listed columns that exist, beside the label."""
    present = [c for c in features if c in df.columns]
    return VectorAssembler(inputCols=present, outputCol="features").transform(df).select("features", target)


def row_counts(landed: DataFrame, panel: DataFrame, cutoff: float, date: str = DATE) -> dict[str, int]:
    """Landed, panel, train and test row counts."""
    train, test = split_counts(panel, cutoff, date)
    return {"landed_rows": landed.count(), "panel_rows": train + test, "train_rows": train, "test_rows": test}


def total_by_date(sales: DataFrame, by: Sequence[str] = (), date: str = DATE, target: str = TARGET) -> DataFrame:
    """Exact sum of the target per date (and group); nulls count 0."""
    return sales.groupBy(*by, date).agg(
        (F.coalesce(F.sum(cents(target)), F.lit(0)) / F.lit(100.0)).alias("total_sales"),
        F.count(F.lit(1)).alias("rows"))


def resample_weekly(df: DataFrame, by: Sequence[str] = (), date: str = DATE, value: str = TARGET) -> DataFrame:
    """Regular Monday-labelled weekly sums, empty weeks zero."""
    return weekly_totals(df, by=by, date=date, value=value)


def actual_vs_predicted(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Actual and predicted sums per test date (and group)."""
    return totals_per_date(scored, by)


def lag_features(df: DataFrame, lags: Sequence[int] = LAGS, keys: Sequence[str] = SERIES_KEYS,
                 date: str = DATE, target: str = TARGET) -> DataFrame:
    return df.withColumns(lag_columns(keys, date, target, lags))


def rolling_mean(df: DataFrame, windows: Sequence[int] = ROLLING_WINDOWS, keys: Sequence[str] = SERIES_KEYS,
                 date: str = DATE, target: str = TARGET) -> DataFrame:
    return df.withColumns(rolling_columns(keys, date, target, windows, mean=True, std=False))


def rolling_std(df: DataFrame, windows: Sequence[int] = ROLLING_WINDOWS, keys: Sequence[str] = SERIES_KEYS,
                date: str = DATE, target: str = TARGET) -> DataFrame:
    return df.withColumns(rolling_columns(keys, date, target, windows, mean=False, std=True))


def sort_panel(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, date: str = DATE) -> DataFrame:
    """Row numbers in date order within each series (the order all features follow)."""
    return row_in_series(df, keys, date)


def select_best(leaderboard: DataFrame) -> DataFrame:
    """The trained candidate with the lowest RMSE, ties to the earlier position."""
    return leaderboard.where(F.col("rmse").isNotNull()).orderBy("rmse", "position").limit(1)


def calendar_features(df: DataFrame, date: str = DATE) -> DataFrame:
    return df.withColumns(calendar_columns(date))


def score(model: PipelineModel, test: DataFrame, keys: Sequence[str] = ("Store", "Dept", "Date")) -> DataFrame:
    """Each test row's prediction beside its date and actual value."""
    return model.transform(test).select(*keys, TARGET, PREDICTION)


def compare_models(spark: SparkSession, sales: DataFrame, features: DataFrame, stores: DataFrame,
                   candidates=None) -> DataFrame:
    """Leaderboard of the candidates on one time split of the panel."""
    return train_candidates(spark, sales, features, stores, candidates).leaderboard(spark)


def forecast_pipeline(spark: SparkSession, sales: DataFrame, features: DataFrame, stores: DataFrame,
                      candidates=None, out_dir: str | None = None) -> TrainingRun:
    """Panel, split, fits and evaluation; the run gives the best model and scored rows."""
    return train_candidates(spark, sales, features, stores, candidates, out_dir)


def save_best_model(spark: SparkSession, run: TrainingRun, base: str | None = None) -> tuple[str, bool]:
    """Persist the run's best model as ``best_model_<name>``; returns (path, saved)."""
    return save_model(spark, run.best, base)


def panel_cutoff(panel: DataFrame, q: float = SPLIT_QUANTILE) -> float:
    return cutoff_days(panel, q=q)
