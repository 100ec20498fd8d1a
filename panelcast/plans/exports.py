"""The training run from a folder of CSV exports: ``train.csv``, ``features.csv`` and ``stores.csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.config import SALES_KEYS
from panelcast.operators.current import with_keys
from panelcast.plans.ingest import quarantine
from panelcast.plans.output import stored_table, write_table
from panelcast.plans.training import save_model, train_candidates
from panelcast.sources.tables import read_features, read_sales, read_stores


def csv_forecast_run(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: train all candidates from CSV exports, save the best and tell where it is.

    Sales lines without a readable store, department or date go to the table
    ``sales_quarantine`` and take no further part.  One row per trained model: position, model,
    rmse, is_best, train_rows, test_rows, quarantined_rows (lines, repeats counted) and
    model_path, which is null for all but the best model.
    """
    root = export_dir.rstrip("/")
    sales = read_sales(spark, f"{root}/train.csv", "csv")
    features = read_features(spark, f"{root}/features.csv", "csv")
    stores = read_stores(spark, f"{root}/stores.csv", "csv")
    sales = stored_table(sales, "typed_sales")  # the text is parsed once
    unread = spark.read.parquet(write_table(spark, quarantine(sales, SALES_KEYS), "sales_quarantine", out_dir and f"{out_dir}/sales_quarantine"))
    run = train_candidates(spark, with_keys(sales), features, stores, out_dir=out_dir)
    best = run.best
    path, saved = save_model(spark, best, out_dir and f"{out_dir}/models")
    lines = unread.count()
    rows = [(r.position, r.model, r.rmse, r is best, run.train_rows, run.test_rows, lines, path if saved and r is best else None)
            for r in run.trained]
    return spark.createDataFrame(rows, "position int, model string, rmse double, is_best boolean, train_rows bigint, "
                                       "test_rows bigint, quarantined_rows bigint, model_path string")
