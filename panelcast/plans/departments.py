"""Separate models for the departments, beside the one global model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import FEATURES, PREDICTION, TARGET
from panelcast.operators.grouped_regression import grouped_regression, group_prediction
from panelcast.operators.metrics import rmse_column
from panelcast.operators.split import time_split
from panelcast.plans.training import training_run


def department_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: per department, test error of its own linear model and of the best global model.

    A department's model is fitted on its training rows in all stores; a department without any
    has 0 ``train_rows`` and a null ``rmse_own``.
    """
    run = training_run(spark, data_dir)
    train, _ = time_split(spark.read.parquet(run.panel_path), run.cutoff)
    models = grouped_regression(train, "Dept", FEATURES, TARGET)
    scored = run.best.fitted.transform(run.test).select("Dept", TARGET, PREDICTION, *FEATURES)
    scored = scored.join(models, "Dept", "left").withColumn("own", group_prediction("model", FEATURES))
    return scored.groupBy("Dept").agg(
        F.coalesce(F.max("train_rows"), F.lit(0)).alias("train_rows"), F.count(F.lit(1)).alias("test_rows"),
        rmse_column(TARGET, "own").alias("rmse_own"), rmse_column(TARGET, PREDICTION).alias("rmse_global"))
