"""Single steps of panel preparation, each exposed as a job over the input tables.

These are the building blocks of :mod:`panelcast.plans.panel`, runnable on
their own to inspect or test one rule at a time: text parsing, flag rules,
joins, medians and imputation, calendar parts and series features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import COVARIATES, MARKDOWNS, TARGET
from panelcast.functions.calendar import calendar_columns
from panelcast.functions.flags import covariate_flag, sales_flag
from panelcast.functions.numbers import parse_decimal
from panelcast.operators.current import by_store_week, current_features, current_sales
from panelcast.operators.impute import approx_column_medians, impute_median
from panelcast.operators.joins import join_covariates as left_join_covariates
from panelcast.operators.joins import join_stores as left_join_stores
from panelcast.operators.windows import lag_columns, rolling_columns, row_in_series
from panelcast.plans.panel import (CURRENT_FEATURES_SQL, CURRENT_SALES_SQL, SALES_FLAG_SQL,
                                   store_week_covariates, weighted_medians)
from panelcast.sources.tables import load_table


def parse_missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPI and Unemployment text of every covariate row as numbers, markers as null."""
    features = load_table(spark, data_dir, "store_features")
    return features.select("Store", "Date", parse_decimal("CPI").alias("CPI"),
                           parse_decimal("Unemployment").alias("Unemployment"))


def coerce_holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales holiday text of every row beside its 0/1 value."""
    sales = load_table(spark, data_dir, "store_sales")
    return sales.select("Store", "Dept", "Date", "loaded_at", F.col("IsHoliday").alias("raw"),
                        sales_flag("IsHoliday").alias("IsHoliday"))


def covariate_flags(features: DataFrame) -> DataFrame:
    """Per (Store, Date): 1 if any row flags a holiday, 0 if only false, null if none."""
    return features.groupBy("Store", "Date").agg(F.max(covariate_flag("IsHoliday")).alias("covariate_flag"))


def reconciled_flags(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Current sales keys with sales, covariate and merged holiday flags."""
    cur = current_sales(sales, columns=(TARGET, "IsHoliday")).select("Store", "Dept", "Date", TARGET, F.col("IsHoliday").alias("raw"),
                                      sales_flag("IsHoliday").alias("sales_flag"))
    out = cur.join(covariate_flags(features), ["Store", "Date"], "left")
    return out.withColumn("IsHoliday", F.greatest("sales_flag", "covariate_flag").cast("int"))


def reconcile_holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: one merged 0/1 holiday flag per current sales key."""
    sales = load_table(spark, data_dir, "store_sales")
    features = load_table(spark, data_dir, "store_features")
    return reconciled_flags(sales, features).select(
        "Store", "Dept", "Date", "sales_flag", "covariate_flag", "IsHoliday")


def sales_with_covariates(sales: DataFrame, features: DataFrame, bounded: bool = True) -> DataFrame:
    """Current sales keys, each with its current typed covariate row (or nulls).

    ``bounded`` limits the rows of a partition, which makes more partitions of large inputs.
    """
    cur = current_sales(sales, columns=()).select("Store", "Dept", "Date")
    if bounded:
        cur, features = by_store_week(sales, cur, features)
    cov = current_features(features).select("Store", "Date", *COVARIATES)
    return cur.join(cov, ["Store", "Date"], "left")


def covariate_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: exact medians of the four covariates over the sales rows they join.

    Computed from one row per store-week weighted by its current sales rows.
    """
    sales = load_table(spark, data_dir, "store_sales")
    features = load_table(spark, data_dir, "store_features")
    return weighted_medians(store_week_covariates(current_sales(sales, columns=()), features))


def approx_covariate_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: approximate medians (fixed-memory sketches) for very large panels."""
    sales = load_table(spark, data_dir, "store_sales")
    features = load_table(spark, data_dir, "store_features")
    # one task merges a sketch of every partition, so few large partitions are faster
    return approx_column_medians(sales_with_covariates(sales, features, bounded=False), COVARIATES)


def impute_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: covariates of each current sales key with nulls filled by medians."""
    sales = load_table(spark, data_dir, "store_sales")
    features = load_table(spark, data_dir, "store_features")
    medians = weighted_medians(store_week_covariates(current_sales(sales, columns=()), features))
    out = impute_median(sales_with_covariates(sales, features), COVARIATES, 0.0, medians)
    return out.select("Store", "Dept", "Date", *COVARIATES)


def join_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: current sales left-joined to every raw covariate row of the store-week."""
    sales = load_table(spark, data_dir, "store_sales")
    features = load_table(spark, data_dir, "store_features")
    cur = current_sales(sales, columns=(TARGET, "IsHoliday")).select("Store", "Dept", "Date", TARGET, "IsHoliday")
    out = left_join_covariates(cur, features)
    return out.select("Store", "Dept", "Date", TARGET, "IsHoliday_x", "Temperature", "Fuel_Price",
                      *MARKDOWNS, "CPI", "Unemployment", "IsHoliday_y")


def join_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: current sales left-joined to every raw row of their store."""
    sales = load_table(spark, data_dir, "store_sales")
    stores = load_table(spark, data_dir, "store_info")
    cur = current_sales(sales, columns=(TARGET,)).select("Store", "Dept", "Date", TARGET)
    return left_join_stores(cur, stores).select("Store", "Dept", "Date", TARGET, "Type", "Size", "updated_at")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the seven calendar parts of every distinct sales date."""
    sales = load_table(spark, data_dir, "store_sales")
    dates = sales.select("Date").where(F.col("Date").isNotNull()).distinct()
    return dates.withColumns(calendar_columns("Date"))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: sales 1, 2, 3, 4, 12 and 52 rows earlier in each series."""
    sales = load_table(spark, data_dir, "store_sales")
    cur = current_sales(sales, columns=(TARGET,)).select("Store", "Dept", "Date", TARGET)
    return cur.withColumns(lag_columns())


def rolling_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: mean of the previous 3, 7 and 13 rows of each series."""
    sales = load_table(spark, data_dir, "store_sales")
    cur = current_sales(sales, columns=(TARGET,)).select("Store", "Dept", "Date", TARGET)
    return cur.withColumns(rolling_columns(std=False)).drop(TARGET)


def rolling_std_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: sample deviation of the previous 3, 7 and 13 rows of each series."""
    sales = load_table(spark, data_dir, "store_sales")
    cur = current_sales(sales, columns=(TARGET,)).select("Store", "Dept", "Date", TARGET)
    return cur.withColumns(rolling_columns(mean=False)).drop(TARGET)


def series_row_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: position of each current row within its series, in date order."""
    sales = load_table(spark, data_dir, "store_sales")
    return row_in_series(current_sales(sales, columns=()).select("Store", "Dept", "Date"))


# SQL (DuckDB) stating the results of the jobs above.
_NUM = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _parse_sql(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"CASE WHEN regexp_matches({t}, {_NUM}) THEN CAST({t} AS DOUBLE) END"


PARSE_MISSING_TOKENS_SQL = (
    "SELECT Store, Date, " + _parse_sql("CPI") + " AS CPI, " + _parse_sql("Unemployment")
    + " AS Unemployment FROM store_features")

COERCE_HOLIDAY_FLAG_SQL = """
SELECT Store, Dept, Date, loaded_at, IsHoliday AS raw,
  """ + SALES_FLAG_SQL.replace("s.", "") + """ AS IsHoliday
FROM store_sales"""

COVARIATE_FLAGS_SQL = """
covariate_flags AS (
  SELECT Store, Date, max(CAST(IsHoliday AS INTEGER)) AS covariate_flag
  FROM store_features GROUP BY Store, Date)"""

RECONCILED_HOLIDAY_FLAG_SQL = "WITH " + CURRENT_SALES_SQL + "," + COVARIATE_FLAGS_SQL + """
SELECT s.Store, s.Dept, s.Date, """ + SALES_FLAG_SQL + """ AS sales_flag, c.covariate_flag,
  greatest(""" + SALES_FLAG_SQL + """, c.covariate_flag) AS IsHoliday
FROM current_sales s LEFT JOIN covariate_flags c ON s.Store = c.Store AND s.Date = c.Date"""

_SALES_COVARIATES_SQL = "WITH " + CURRENT_SALES_SQL + "," + CURRENT_FEATURES_SQL + """,
sales_covariates AS (
  SELECT s.Store, s.Dept, s.Date, f.Temperature, f.Fuel_Price, f.CPI, f.Unemployment
  FROM current_sales s LEFT JOIN current_features f ON s.Store = f.Store AND s.Date = f.Date)"""

COVARIATE_MEDIANS_SQL = _SALES_COVARIATES_SQL + """
SELECT median(Temperature) AS Temperature, median(Fuel_Price) AS Fuel_Price,
  median(CPI) AS CPI, median(Unemployment) AS Unemployment FROM sales_covariates"""

IMPUTED_COVARIATES_SQL = _SALES_COVARIATES_SQL + """,
m AS (SELECT COALESCE(median(Temperature), 0.0) AS t, COALESCE(median(Fuel_Price), 0.0) AS f,
        COALESCE(median(CPI), 0.0) AS c, COALESCE(median(Unemployment), 0.0) AS u FROM sales_covariates)
SELECT Store, Dept, Date, COALESCE(Temperature, t) AS Temperature, COALESCE(Fuel_Price, f) AS Fuel_Price,
  COALESCE(CPI, c) AS CPI, COALESCE(Unemployment, u) AS Unemployment
FROM sales_covariates CROSS JOIN m"""

JOINED_COVARIATES_SQL = "WITH " + CURRENT_SALES_SQL + """
SELECT s.Store, s.Dept, s.Date, s.Weekly_Sales, s.IsHoliday AS IsHoliday_x, f.Temperature, f.Fuel_Price,
  f.MarkDown1, f.MarkDown2, f.MarkDown3, f.MarkDown4, f.MarkDown5, f.CPI, f.Unemployment,
  f.IsHoliday AS IsHoliday_y
FROM current_sales s LEFT JOIN store_features f ON s.Store = f.Store AND s.Date = f.Date"""

JOINED_STORES_SQL = "WITH " + CURRENT_SALES_SQL + """
SELECT s.Store, s.Dept, s.Date, s.Weekly_Sales, i.Type, i.Size, i.updated_at
FROM current_sales s LEFT JOIN store_info i ON s.Store = i.Store"""

CALENDAR_FEATURES_SQL = """
SELECT Date, year(Date) AS year, month(Date) AS month, weekofyear(Date) AS weekofyear,
  isodow(Date) - 1 AS dayofweek, CAST(day(Date) = 1 AS INTEGER) AS is_month_start,
  CAST(Date = last_day(Date) AS INTEGER) AS is_month_end, quarter(Date) AS quarter
FROM (SELECT DISTINCT Date FROM store_sales WHERE Date IS NOT NULL)"""

_SERIES_WINDOWS_SQL = """
WINDOW w AS (PARTITION BY Store, Dept ORDER BY Date),
  w3 AS (PARTITION BY Store, Dept ORDER BY Date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
  w7 AS (PARTITION BY Store, Dept ORDER BY Date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
  w13 AS (PARTITION BY Store, Dept ORDER BY Date ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING)"""

LAG_FEATURES_SQL = "WITH " + CURRENT_SALES_SQL + """
SELECT Store, Dept, Date, Weekly_Sales,
  lag(Weekly_Sales, 1) OVER w AS lag_1, lag(Weekly_Sales, 2) OVER w AS lag_2,
  lag(Weekly_Sales, 3) OVER w AS lag_3, lag(Weekly_Sales, 4) OVER w AS lag_4,
  lag(Weekly_Sales, 12) OVER w AS lag_12, lag(Weekly_Sales, 52) OVER w AS lag_52
FROM current_sales""" + _SERIES_WINDOWS_SQL

ROLLING_MEAN_FEATURES_SQL = "WITH " + CURRENT_SALES_SQL + """
SELECT Store, Dept, Date,
  CASE WHEN count(Weekly_Sales) OVER w3 = 3 THEN avg(Weekly_Sales) OVER w3 END AS rolling_mean_3,
  CASE WHEN count(Weekly_Sales) OVER w7 = 7 THEN avg(Weekly_Sales) OVER w7 END AS rolling_mean_7,
  CASE WHEN count(Weekly_Sales) OVER w13 = 13 THEN avg(Weekly_Sales) OVER w13 END AS rolling_mean_13
FROM current_sales""" + _SERIES_WINDOWS_SQL

ROLLING_STD_FEATURES_SQL = "WITH " + CURRENT_SALES_SQL + """
SELECT Store, Dept, Date,
  CASE WHEN count(Weekly_Sales) OVER w3 = 3 THEN stddev_samp(Weekly_Sales) OVER w3 END AS rolling_std_3,
  CASE WHEN count(Weekly_Sales) OVER w7 = 7 THEN stddev_samp(Weekly_Sales) OVER w7 END AS rolling_std_7,
  CASE WHEN count(Weekly_Sales) OVER w13 = 13 THEN stddev_samp(Weekly_Sales) OVER w13 END AS rolling_std_13
FROM current_sales""" + _SERIES_WINDOWS_SQL

SERIES_ROW_ORDER_SQL = "WITH " + CURRENT_SALES_SQL + """
SELECT Store, Dept, Date, CAST(row_number() OVER w AS INTEGER) AS row_in_series,
  CAST(count(*) OVER (PARTITION BY Store, Dept) AS INTEGER) AS series_rows
FROM current_sales WINDOW w AS (PARTITION BY Store, Dept ORDER BY Date)"""
