"""The time split of the panel and the fixed yardsticks around it.

One cutoff serves every series: the 0.8 quantile of panel dates (row
weighted, interpolated).  Rows on the cutoff date train.  Features are built
before the split, so test rows see true earlier sales: evaluation is one step
ahead, and the same test rows both rank models and report their error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import TARGET
from panelcast.operators.metrics import rmse_column
from panelcast.operators.split import approx_date_cutoff as approx_cutoff_of
from panelcast.operators.split import cutoff_days, date_cutoff as cutoff_of, split_column, split_counts, time_split as split_of
from panelcast.plans.output import stored_table
from panelcast.plans.panel import PANEL_CTE_SQL, build_panel, write_panel
from panelcast.sources.tables import load_inputs

# Panel columns used as naive predictions of weekly sales.
CARRY_FORWARD_PREDICTORS = ("lag_1", "lag_52", "rolling_mean_13")


def panel_of(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, features, stores = load_inputs(spark, data_dir)
    return build_panel(sales, features, stores)


def date_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: rows of the panel and the interpolated 0.8 quantile of their dates."""
    return cutoff_of(panel_of(spark, data_dir))


def approx_date_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the cutoff from a fixed-memory quantile sketch, for very large panels."""
    return approx_cutoff_of(panel_of(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: every panel row labelled train or test; fails if a side is empty."""
    panel = stored_table(panel_of(spark, data_dir).select("Store", "Dept", "Date"), "panel_keys")
    cutoff = cutoff_days(panel)
    split_counts(panel, cutoff)
    return panel.select("Store", "Dept", "Date", split_column(cutoff).alias("split"))


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: row counts at each stage from landed rows to the train/test split."""
    sales, features, stores = load_inputs(spark, data_dir)
    landed = sales.agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(F.col("Store").isNull() | F.col("Dept").isNull() | F.col("Date").isNull()).alias("bad_key_rows"),
    ).first()
    path, current_rows, panel_rows = write_panel(spark, sales, features, stores)
    panel = spark.read.parquet(path)
    cutoff = cutoff_days(panel)
    train, test = split_counts(panel, cutoff)
    row = (int(landed["landed_rows"]), int(landed["bad_key_rows"]), current_rows, panel_rows,
           current_rows - panel_rows, train, test)
    return spark.createDataFrame(
        [row], "landed_rows bigint, bad_key_rows bigint, current_rows bigint, panel_rows bigint, "
               "dropped_rows bigint, train_rows bigint, test_rows bigint")


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: test RMSE of carry-forward predictions (lag_1, lag_52, rolling_mean_13)."""
    panel = panel_of(spark, data_dir).select("Date", TARGET, *CARRY_FORWARD_PREDICTORS)
    panel = stored_table(panel, "carry_forward_panel")
    _, test = split_of(panel, cutoff_days(panel))
    per = [F.struct(F.lit(p).alias("predictor"), rmse_column(TARGET, p).alias("rmse"))
           for p in CARRY_FORWARD_PREDICTORS]
    agg = test.agg(F.count(F.lit(1)).alias("rows"), F.array(*per).alias("_r"))
    return agg.select(F.inline("_r"), "rows").select("predictor", "rows", "rmse")


DATE_CUTOFF_SQL = PANEL_CTE_SQL + """
SELECT count(*) AS rows, quantile_cont(CAST(Date - DATE '1970-01-01' AS DOUBLE), 0.8) AS cutoff_days,
  DATE '1970-01-01' + CAST(floor(quantile_cont(CAST(Date - DATE '1970-01-01' AS DOUBLE), 0.8)) AS INTEGER)
    AS cutoff_date
FROM panel"""

CUTOFF_SQL = """,
cut AS (SELECT quantile_cont(CAST(Date - DATE '1970-01-01' AS DOUBLE), 0.8) AS c FROM panel)"""

TIME_SPLIT_SQL = PANEL_CTE_SQL + CUTOFF_SQL + """
SELECT Store, Dept, Date,
  CASE WHEN CAST(Date - DATE '1970-01-01' AS DOUBLE) <= c THEN 'train' ELSE 'test' END AS split
FROM panel CROSS JOIN cut"""

HOLDOUT_RMSE_SQL = PANEL_CTE_SQL + CUTOFF_SQL + """,
test AS (SELECT * FROM panel CROSS JOIN cut WHERE CAST(Date - DATE '1970-01-01' AS DOUBLE) > c)
SELECT 'lag_1' AS predictor, count(*) AS rows, sqrt(avg(pow(Weekly_Sales - lag_1, 2))) AS rmse FROM test
UNION ALL
SELECT 'lag_52', count(*), sqrt(avg(pow(Weekly_Sales - lag_52, 2))) FROM test
UNION ALL
SELECT 'rolling_mean_13', count(*), sqrt(avg(pow(Weekly_Sales - rolling_mean_13, 2))) FROM test"""

ROW_AUDIT_SQL = PANEL_CTE_SQL + CUTOFF_SQL + """
SELECT
  (SELECT count(*) FROM store_sales) AS landed_rows,
  (SELECT count(*) FROM store_sales WHERE Store IS NULL OR Dept IS NULL OR Date IS NULL) AS bad_key_rows,
  (SELECT count(*) FROM current_sales) AS current_rows,
  (SELECT count(*) FROM panel) AS panel_rows,
  (SELECT count(*) FROM current_sales) - (SELECT count(*) FROM panel) AS dropped_rows,
  (SELECT count(*) FROM panel, cut WHERE CAST(Date - DATE '1970-01-01' AS DOUBLE) <= c) AS train_rows,
  (SELECT count(*) FROM panel, cut WHERE CAST(Date - DATE '1970-01-01' AS DOUBLE) > c) AS test_rows"""
