"""The weekly store-department feature panel.

Order of work (each step changes results if moved):

1. current sales: one row per (Store, Dept, Date), the latest load;
2. calendar, lag and rolling features per series (one exchange by series,
   shared with step 1);
3. left joins of the current covariate row and the current store row, both
   attached first to a store-week table and then to the sales rows in one
   join on (Store, Date);
4. holiday flag merged from sales text and covariate flag;
5. covariate nulls filled with medians over all joined rows (weighted by
   sales rows, test period included);
6. rows with a null in any column dropped: the first 52 rows of every
   series, rows without covariates or store, rows with missing markdowns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelcast.config import CALENDAR_FEATURES, COVARIATES, FEATURES, LAGS, MARKDOWNS, ROLLING_WINDOWS, TARGET
from panelcast.functions.calendar import calendar_columns
from panelcast.functions.flags import sales_flag
from panelcast.operators.current import current_features, current_sales, current_stores
from panelcast.operators.impute import column_medians, impute_median
from panelcast.operators.windows import add_series_features
from panelcast.plans.output import stored_table, write_table
from panelcast.sources.tables import load_inputs

log = logging.getLogger("panelcast")

PANEL_COLUMNS = (
    "Store", "Dept", "Date", TARGET, "IsHoliday", *COVARIATES, *MARKDOWNS, "Type", "Size",
    *CALENDAR_FEATURES,
    *[f"lag_{k}" for k in LAGS],
    *[f"rolling_mean_{n}" for n in ROLLING_WINDOWS],
    *[f"rolling_std_{n}" for n in ROLLING_WINDOWS],
)

# Columns that come from a series' own sales.
SERIES_VALUES = (TARGET, *[c for c in PANEL_COLUMNS if c.startswith(("lag_", "rolling_"))])


def series_panel(cur: DataFrame) -> DataFrame:
    """Current sales with sales flag, calendar and series features."""
    cur = cur.select("Store", "Dept", "Date", TARGET, sales_flag("IsHoliday").alias("_sales_flag"))
    cur = cur.withColumns(calendar_columns("Date"))
    return add_series_features(cur)


def store_week_covariates(cur: DataFrame, features: DataFrame) -> DataFrame:
    """One row per store-week that has current sales: its row count and covariates."""
    weights = cur.groupBy("Store", "Date").agg(F.count(F.lit(1)).alias("_rows"))
    cov = current_features(features).withColumnRenamed("IsHoliday", "_cov_flag")
    return weights.join(cov, ["Store", "Date"], "left")


def store_week_attributes(cur: DataFrame, features: DataFrame, stores: DataFrame) -> DataFrame:
    """The store-weeks of :func:`store_week_covariates` with their store's description.

    The store dimension is joined here, to at most one row per store and
    week, so the sales rows themselves are never shuffled by store alone
    (where one large store would land in a single task).
    """
    store = current_stores(stores).select("Store", "Type", "Size")
    return store_week_covariates(cur, features).join(store, ["Store"], "left")


def weighted_medians(attrs: DataFrame) -> DataFrame:
    """Medians of the covariates over sales rows, from store-week rows and their counts.

    Each store-week value counts once per current sales row of that week, so
    this equals the median over the joined sales rows while reading one row
    per store-week.  Exact medians use :func:`exact_weighted_quantile`, whose
    memory per task stays bounded however many distinct values a covariate
    has.  Returns one row with a column per covariate (null without values).
    """
    return column_medians(attrs, COVARIATES, weight="_rows")


def complete_panel(series: DataFrame, attrs: DataFrame) -> DataFrame:
    """Series rows with their store-week attributes, merged holiday flag and filled covariates."""
    medians = weighted_medians(attrs)
    panel = series.join(attrs.drop("_rows"), ["Store", "Date"], "left")
    panel = panel.withColumn("IsHoliday", F.greatest(F.col("_sales_flag"), F.col("_cov_flag")).cast("int"))
    panel = impute_median(panel, COVARIATES, 0.0, medians)
    return panel.select(*PANEL_COLUMNS)


def panel_parts(sales: DataFrame, features: DataFrame, stores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Series rows and store-week attributes; the latter are stored, as medians and joins both read them."""
    attrs = store_week_attributes(current_sales(sales, columns=()), features, stores)
    return series_panel(current_sales(sales, columns=(TARGET, "IsHoliday"))), stored_table(attrs, "store_weeks")


def panel_before_drop(sales: DataFrame, features: DataFrame, stores: DataFrame) -> DataFrame:
    """Every current sales key with joined, imputed covariates and all features."""
    return complete_panel(*panel_parts(sales, features, stores))


def drop_incomplete(df: DataFrame, subset: tuple[str, ...] | None = None) -> DataFrame:
    """Drop rows with a null in any column, or in ``subset`` when given."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def complete_rows(series: DataFrame, attrs: DataFrame) -> DataFrame:
    """The rows of :func:`complete_panel` without a null.

    No join fills sales, lags or rolling features, so rows that lack one are dropped before they
    are shuffled for the join.
    """
    return drop_incomplete(complete_panel(drop_incomplete(series, SERIES_VALUES), attrs))


def build_panel(sales: DataFrame, features: DataFrame, stores: DataFrame) -> DataFrame:
    """The training panel: every complete row of :func:`panel_before_drop`."""
    return complete_rows(*panel_parts(sales, features, stores))


def write_panel(spark: SparkSession, sales: DataFrame, features: DataFrame, stores: DataFrame,
                out_dir: str | None = None) -> tuple[str, int, int]:
    """Write the panel once; return its path and the rows before and after the drop.

    The rows before the drop are the current sales counted per store-week; those after it are
    observed while the table is written.
    """
    after = Observation("panel_after_drop")
    series, attrs = panel_parts(sales, features, stores)
    panel = complete_rows(series, attrs).observe(after, F.count(F.lit(1)).alias("rows"))
    path = write_table(spark, panel, "feature_panel", out_dir)
    n_before, n_after = int(attrs.agg(F.sum("_rows")).first()[0] or 0), int(after.get["rows"])
    log.info("feature panel: %d rows before the null drop, %d after (%d dropped)",
             n_before, n_after, n_before - n_after)
    return path, n_before, n_after


def build_training_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: build, write and return the feature panel of a folder of input tables."""
    sales, features, stores = load_inputs(spark, data_dir)
    path, _, _ = write_panel(spark, sales, features, stores, out_dir)
    return spark.read.parquet(path)


def complete_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: keys of pre-drop panel rows complete in the label and the 24 features.

    Nulls in markdowns or store attributes do not remove a row here, unlike
    the full null drop of the panel.
    """
    sales, features, stores = load_inputs(spark, data_dir)
    pre = panel_before_drop(sales, features, stores)
    return drop_incomplete(pre, (TARGET, *FEATURES)).select("Store", "Dept", "Date", TARGET)


# SQL (DuckDB) stating the panel, over views store_sales, store_features
# and store_info.  The fragments are shared by the other result statements.
CURRENT_SALES_SQL = """
current_sales AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday, loaded_at, source_file
  FROM (
    SELECT *, row_number() OVER (PARTITION BY Store, Dept, Date
      ORDER BY loaded_at DESC NULLS LAST, Weekly_Sales DESC NULLS LAST,
               IsHoliday DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM store_sales
    WHERE Store IS NOT NULL AND Dept IS NOT NULL AND Date IS NOT NULL)
  WHERE rn = 1)"""

PARSED_FEATURES_SQL = """
parsed_features AS (
  SELECT Store, Date,
    CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END AS Temperature,
    CASE WHEN isnan(Fuel_Price) THEN NULL ELSE Fuel_Price END AS Fuel_Price,
    CASE WHEN isnan(MarkDown1) THEN NULL ELSE MarkDown1 END AS MarkDown1,
    CASE WHEN isnan(MarkDown2) THEN NULL ELSE MarkDown2 END AS MarkDown2,
    CASE WHEN isnan(MarkDown3) THEN NULL ELSE MarkDown3 END AS MarkDown3,
    CASE WHEN isnan(MarkDown4) THEN NULL ELSE MarkDown4 END AS MarkDown4,
    CASE WHEN isnan(MarkDown5) THEN NULL ELSE MarkDown5 END AS MarkDown5,
    CASE WHEN regexp_matches(regexp_replace(CPI, '^\\s+|\\s+$', '', 'g'),
           '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(regexp_replace(CPI, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS CPI,
    CASE WHEN regexp_matches(regexp_replace(Unemployment, '^\\s+|\\s+$', '', 'g'),
           '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(regexp_replace(Unemployment, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS Unemployment,
    CAST(IsHoliday AS INTEGER) AS IsHoliday
  FROM store_features)"""

CURRENT_FEATURES_SQL = PARSED_FEATURES_SQL + """,
current_features AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Store, Date ORDER BY
      Temperature DESC NULLS LAST, Fuel_Price DESC NULLS LAST, MarkDown1 DESC NULLS LAST,
      MarkDown2 DESC NULLS LAST, MarkDown3 DESC NULLS LAST, MarkDown4 DESC NULLS LAST,
      MarkDown5 DESC NULLS LAST, CPI DESC NULLS LAST, Unemployment DESC NULLS LAST,
      IsHoliday DESC NULLS LAST) AS rn
    FROM parsed_features)
  WHERE rn = 1)"""

CURRENT_STORES_SQL = """
current_stores AS (
  SELECT Store, Type, Size, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY Store ORDER BY updated_at DESC NULLS LAST,
      Type DESC NULLS LAST, Size DESC NULLS LAST) AS rn
    FROM store_info)
  WHERE rn = 1)"""

SALES_FLAG_SQL = "COALESCE(CAST(lower(s.IsHoliday) IN ('true', '1', 'yes') AS INTEGER), 0)"

PANEL_BEFORE_DROP_SQL = "WITH " + CURRENT_SALES_SQL + "," + CURRENT_FEATURES_SQL + "," + CURRENT_STORES_SQL + """,
joined AS (
  SELECT s.Store, s.Dept, s.Date, s.Weekly_Sales,
    greatest(""" + SALES_FLAG_SQL + """, f.IsHoliday) AS IsHoliday,
    f.Temperature, f.Fuel_Price, f.CPI, f.Unemployment,
    f.MarkDown1, f.MarkDown2, f.MarkDown3, f.MarkDown4, f.MarkDown5, st.Type, st.Size
  FROM current_sales s
  LEFT JOIN current_features f ON s.Store = f.Store AND s.Date = f.Date
  LEFT JOIN current_stores st ON s.Store = st.Store),
medians AS (
  SELECT COALESCE(median(Temperature), 0.0) AS mt, COALESCE(median(Fuel_Price), 0.0) AS mf,
         COALESCE(median(CPI), 0.0) AS mc, COALESCE(median(Unemployment), 0.0) AS mu
  FROM joined),
pre_drop AS (
  SELECT j.Store, j.Dept, j.Date, j.Weekly_Sales, j.IsHoliday,
    COALESCE(j.Temperature, m.mt) AS Temperature, COALESCE(j.Fuel_Price, m.mf) AS Fuel_Price,
    COALESCE(j.CPI, m.mc) AS CPI, COALESCE(j.Unemployment, m.mu) AS Unemployment,
    j.MarkDown1, j.MarkDown2, j.MarkDown3, j.MarkDown4, j.MarkDown5, j.Type, j.Size,
    year(j.Date) AS year, month(j.Date) AS month, weekofyear(j.Date) AS weekofyear,
    isodow(j.Date) - 1 AS dayofweek, CAST(day(j.Date) = 1 AS INTEGER) AS is_month_start,
    CAST(j.Date = last_day(j.Date) AS INTEGER) AS is_month_end, quarter(j.Date) AS quarter,
    lag(j.Weekly_Sales, 1) OVER w AS lag_1, lag(j.Weekly_Sales, 2) OVER w AS lag_2,
    lag(j.Weekly_Sales, 3) OVER w AS lag_3, lag(j.Weekly_Sales, 4) OVER w AS lag_4,
    lag(j.Weekly_Sales, 12) OVER w AS lag_12, lag(j.Weekly_Sales, 52) OVER w AS lag_52,
    CASE WHEN count(j.Weekly_Sales) OVER w3 = 3 THEN avg(j.Weekly_Sales) OVER w3 END AS rolling_mean_3,
    CASE WHEN count(j.Weekly_Sales) OVER w7 = 7 THEN avg(j.Weekly_Sales) OVER w7 END AS rolling_mean_7,
    CASE WHEN count(j.Weekly_Sales) OVER w13 = 13 THEN avg(j.Weekly_Sales) OVER w13 END AS rolling_mean_13,
    CASE WHEN count(j.Weekly_Sales) OVER w3 = 3 THEN stddev_samp(j.Weekly_Sales) OVER w3 END AS rolling_std_3,
    CASE WHEN count(j.Weekly_Sales) OVER w7 = 7 THEN stddev_samp(j.Weekly_Sales) OVER w7 END AS rolling_std_7,
    CASE WHEN count(j.Weekly_Sales) OVER w13 = 13 THEN stddev_samp(j.Weekly_Sales) OVER w13 END AS rolling_std_13
  FROM joined j CROSS JOIN medians m
  WINDOW w AS (PARTITION BY j.Store, j.Dept ORDER BY j.Date),
    w3 AS (PARTITION BY j.Store, j.Dept ORDER BY j.Date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    w7 AS (PARTITION BY j.Store, j.Dept ORDER BY j.Date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    w13 AS (PARTITION BY j.Store, j.Dept ORDER BY j.Date ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING))
"""

PANEL_CTE_SQL = PANEL_BEFORE_DROP_SQL + """,
panel AS (
  SELECT * FROM pre_drop WHERE COLUMNS(*) IS NOT NULL)"""

FEATURE_PANEL_SQL = PANEL_CTE_SQL + """
SELECT * FROM panel"""

COMPLETE_MODEL_ROWS_SQL = PANEL_BEFORE_DROP_SQL + """
SELECT Store, Dept, Date, Weekly_Sales FROM pre_drop
WHERE Weekly_Sales IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
  AND weekofyear IS NOT NULL AND dayofweek IS NOT NULL AND is_month_start IS NOT NULL
  AND is_month_end IS NOT NULL AND quarter IS NOT NULL AND IsHoliday IS NOT NULL
  AND Temperature IS NOT NULL AND Fuel_Price IS NOT NULL AND CPI IS NOT NULL
  AND Unemployment IS NOT NULL AND lag_1 IS NOT NULL AND lag_2 IS NOT NULL
  AND lag_3 IS NOT NULL AND lag_4 IS NOT NULL AND lag_12 IS NOT NULL AND lag_52 IS NOT NULL
  AND rolling_mean_3 IS NOT NULL AND rolling_mean_7 IS NOT NULL AND rolling_mean_13 IS NOT NULL
  AND rolling_std_3 IS NOT NULL AND rolling_std_7 IS NOT NULL AND rolling_std_13 IS NOT NULL"""
