"""Landing jobs: typed current tables from raw exports, with quarantine.

Each job reads with the declared schema (failing clearly on a missing file
or required column), sends rows without a full key to a quarantine table
with the reason, reduces copies and restatements to one current row per key
and writes the result into a fresh folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import MARKDOWNS, SALES_KEYS, TEXT_COVARIATES
from panelcast.functions.flags import sales_flag
from panelcast.functions.numbers import nan_to_null, parse_decimal
from panelcast.operators.current import clean_store_type, current_sales, latest_per_key
from panelcast.operators.merge import merge_current
from panelcast.plans.output import write_table
from panelcast.sources.tables import load_table


def missing_key_reason(keys: tuple[str, ...]) -> Column:
    """Text naming the key columns that are null, e.g. 'null Dept, null Date'."""
    return F.concat_ws(", ", *[F.when(F.col(k).isNull(), F.lit(f"null {k}")) for k in keys])


def quarantine(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    cond = None
    for k in keys:
        e = F.col(k).isNull()
        cond = e if cond is None else cond | e
    return df.where(cond).withColumn("reason", missing_key_reason(keys))


def current_sales_table(sales: DataFrame) -> DataFrame:
    """One typed row per sales key with the number of distinct loads."""
    cur = current_sales(sales, versions=True)
    return cur.select(*SALES_KEYS, "Weekly_Sales", sales_flag("IsHoliday").alias("IsHoliday"),
                      "loaded_at", "source_file", F.col("versions").cast("int").alias("versions"))


def ingest_sales_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: land the sales exports as the current sales table; quarantine bad keys."""
    sales = load_table(spark, data_dir, "store_sales")
    write_table(spark, quarantine(sales, SALES_KEYS), "sales_quarantine",
                out_dir and f"{out_dir}/sales_quarantine")
    path = write_table(spark, current_sales_table(sales), "current_sales", out_dir and f"{out_dir}/current_sales")
    return spark.read.parquet(path)


def typed_covariate_rows(features: DataFrame) -> DataFrame:
    cols = {c: nan_to_null(c) for c in ("Temperature", "Fuel_Price", *MARKDOWNS)}
    cols.update({c: nan_to_null(parse_decimal(c)) for c in TEXT_COVARIATES})
    cols["IsHoliday"] = F.coalesce(F.col("IsHoliday").cast("int"), F.lit(0))
    return features.withColumns(cols)


def current_covariate_table(features: DataFrame) -> DataFrame:
    """One typed row per (Store, Date), the greatest after typing, with its copies."""
    typed = typed_covariate_rows(features).where(F.col("Store").isNotNull() & F.col("Date").isNotNull())
    out = latest_per_key(typed, ("Store", "Date"), (), [F.count(F.lit(1)).cast("int").alias("copies")])
    return out.select("Store", "Date", "Temperature", "Fuel_Price", *MARKDOWNS, *TEXT_COVARIATES,
                      "IsHoliday", "copies")


def ingest_feature_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: land the covariate exports as a typed table, one row per store-week."""
    features = load_table(spark, data_dir, "store_features")
    write_table(spark, quarantine(features, ("Store", "Date")), "features_quarantine",
                out_dir and f"{out_dir}/features_quarantine")
    path = write_table(spark, current_covariate_table(features), "current_features",
                       out_dir and f"{out_dir}/current_features")
    return spark.read.parquet(path)


def current_store_table(stores: DataFrame) -> DataFrame:
    latest = latest_per_key(stores.where(F.col("Store").isNotNull()), ("Store",), ("updated_at",),
                            [F.count(F.lit(1)).cast("int").alias("versions")])
    return latest.select("Store", clean_store_type("Type").alias("Type"), "Size", "updated_at", "versions")


def ingest_store_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: land the store dimension as one current row per store."""
    stores = load_table(spark, data_dir, "store_info")
    path = write_table(spark, current_store_table(stores), "current_stores", out_dir and f"{out_dir}/current_stores")
    return spark.read.parquet(path)


def corrections_view(current: DataFrame) -> DataFrame:
    return current.select(*SALES_KEYS, "Weekly_Sales", "loaded_at", (F.size("loads") > 1).alias("restated"))


def merge_sales_corrections(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                            existing: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Job: upsert landed rows (up to ``as_of``) into the current sales table.

    ``existing`` names a current table written by an earlier merge; the new
    version is written to a fresh folder, so re-running a batch only
    produces an identical table.
    """
    sales = load_table(spark, data_dir, "store_sales")
    if as_of is not None:
        sales = sales.where(F.col("loaded_at") <= F.lit(as_of))
    base = spark.read.parquet(existing) if existing else None
    path = write_table(spark, merge_current(base, sales), "merged_sales", out_dir)
    return corrections_view(spark.read.parquet(path))


_FLAG = "COALESCE(CAST(lower(IsHoliday) IN ('true', '1', 'yes') AS INTEGER), 0)"

INGESTED_SALES_SQL = """
WITH keyed AS (SELECT * FROM store_sales WHERE Store IS NOT NULL AND Dept IS NOT NULL AND Date IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC NULLS LAST,
      Weekly_Sales DESC NULLS LAST, IsHoliday DESC NULLS LAST, source_file DESC NULLS LAST) AS rn,
    CAST(count(DISTINCT loaded_at) OVER (PARTITION BY Store, Dept, Date) AS INTEGER) AS versions
  FROM keyed)
SELECT Store, Dept, Date, Weekly_Sales, """ + _FLAG + """ AS IsHoliday, loaded_at, source_file, versions
FROM ranked WHERE rn = 1"""

_TYPED_FEATURES = """
typed AS (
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
    COALESCE(CAST(IsHoliday AS INTEGER), 0) AS IsHoliday
  FROM store_features WHERE Store IS NOT NULL AND Date IS NOT NULL)"""

INGESTED_FEATURES_SQL = "WITH " + _TYPED_FEATURES + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Store, Date ORDER BY Temperature DESC NULLS LAST,
      Fuel_Price DESC NULLS LAST, MarkDown1 DESC NULLS LAST, MarkDown2 DESC NULLS LAST,
      MarkDown3 DESC NULLS LAST, MarkDown4 DESC NULLS LAST, MarkDown5 DESC NULLS LAST,
      CPI DESC NULLS LAST, Unemployment DESC NULLS LAST, IsHoliday DESC NULLS LAST) AS rn,
    CAST(count(*) OVER (PARTITION BY Store, Date) AS INTEGER) AS copies
  FROM typed)
WHERE rn = 1"""

INGESTED_STORES_SQL = """
SELECT Store, CASE WHEN upper(trim(Type)) IN ('A', 'B', 'C') THEN upper(trim(Type)) END AS Type, Size,
  updated_at, versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY Store ORDER BY updated_at DESC NULLS LAST, Type DESC NULLS LAST,
      Size DESC NULLS LAST) AS rn, CAST(count(*) OVER (PARTITION BY Store) AS INTEGER) AS versions
  FROM store_info WHERE Store IS NOT NULL)
WHERE rn = 1"""

MERGED_SALES_SQL = """
WITH keyed AS (SELECT * FROM store_sales WHERE Store IS NOT NULL AND Dept IS NOT NULL AND Date IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC NULLS LAST,
      Weekly_Sales DESC NULLS LAST, IsHoliday DESC NULLS LAST, source_file DESC NULLS LAST) AS rn,
    count(DISTINCT loaded_at) OVER (PARTITION BY Store, Dept, Date) AS loads
  FROM keyed)
SELECT Store, Dept, Date, Weekly_Sales, loaded_at, loads > 1 AS restated FROM ranked WHERE rn = 1"""
