"""Diagnostics of the landed tables: copies, restatements, late loads, gaps,
unmatched keys, suspect covariate values and disagreeing holiday flags.

Each job is one or two aggregations.  Per-key sets (``collect_set``) are only
taken over a single sales key or a single series, whose size is bounded by
its loads or its weeks, never by the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import MARKDOWNS, SALES_KEYS, SERIES_KEYS, TARGET, TEXT_COVARIATES
from panelcast.functions.calendar import monday_week
from panelcast.functions.numbers import is_missing_token, parse_decimal
from panelcast.operators.current import current_sales, latest_per_key, with_keys
from panelcast.plans.panel import CURRENT_SALES_SQL, SALES_FLAG_SQL
from panelcast.plans.preparation import COVARIATE_FLAGS_SQL, reconciled_flags
from panelcast.sources.tables import load_inputs, load_table


def duplicate_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: sales keys landed more than once, copies apart from restatements.

    Identical rows are counted first (grouping by every column, nulls equal),
    then each key is reduced over its distinct rows.  Both aggregations
    group by supersets of the key, so one exchange by key serves both.
    """
    sales = load_table(spark, data_dir, "store_sales")
    distinct_rows = (with_keys(sales).repartition(*SALES_KEYS)
                     .groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("_copies")))
    per_key = distinct_rows.groupBy(*SALES_KEYS).agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.size(F.collect_set("loaded_at")).cast("long").alias("loads"),
        F.size(F.collect_set(TARGET)).cast("long").alias("sales_values"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return per_key.where(F.col("rows") > 1).select(
        *SALES_KEYS, "rows", (F.col("rows") - F.col("_distinct")).alias("exact_copies"),
        "loads", "sales_values", "first_loaded", "last_loaded")


def delay_days(loaded_at: str = "loaded_at", date: str = "Date") -> Column:
    """Days from midnight UTC of the week's date to the load time."""
    return (F.unix_micros(F.col(loaded_at)) - F.unix_date(F.col(date)).cast("long") * 86_400_000_000) \
        / F.lit(86_400_000_000.0)


def late_rows(sales: DataFrame, max_delay_days: float) -> DataFrame:
    d = delay_days()
    return sales.where(F.col("Date").isNotNull() & (d > max_delay_days)).select(
        "Store", "Dept", "Date", "loaded_at", d.alias("delay_days"), "source_file")


def late_arrivals(spark: SparkSession, data_dir: str, max_delay_days: float = 7) -> DataFrame:
    """Job: every landed row that arrived more than ``max_delay_days`` after its week."""
    sales = load_table(spark, data_dir, "store_sales")
    return late_rows(sales, max_delay_days)


def unmatched_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: per store, current rows without a covariate row, and whether it is described."""
    sales, features, stores = load_inputs(spark, data_dir)
    weeks = current_sales(sales, columns=()).groupBy("Store", "Date").agg(F.count(F.lit(1)).alias("_rows"))
    cov_keys = features.select("Store", "Date").distinct().withColumn("_has", F.lit(True))
    per_store = (weeks.join(cov_keys, ["Store", "Date"], "left")
                 .groupBy("Store").agg(F.sum("_rows").alias("rows"),
                                       F.sum(F.when(F.col("_has").isNull(), F.col("_rows")).otherwise(0)).alias("no_covariate_rows")))
    described = stores.select("Store").distinct().withColumn("in_store_info", F.lit(True))
    return (per_store.join(described, ["Store"], "left")
            .select("Store", "rows", "no_covariate_rows",
                    F.coalesce("in_store_info", F.lit(False)).alias("in_store_info")))


NUMERIC_COVARIATE_COLUMNS = ("Temperature", "Fuel_Price", *MARKDOWNS)


def covariate_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: per covariate column, counts of nulls, NaN, missing markers, padding, negatives."""
    features = load_table(spark, data_dir, "store_features")
    zero = F.lit(0).cast("long")
    parts = []
    for c in NUMERIC_COVARIATE_COLUMNS:
        x = F.col(c)
        parts.append(F.struct(
            F.lit(c).alias("column"), F.count(F.lit(1)).alias("rows"),
            F.count_if(x.isNull()).alias("nulls"), F.count_if(F.isnan(x)).alias("nan"),
            zero.alias("tokens"), zero.alias("padded"), F.count_if(x < 0).alias("negative")))
    for c in TEXT_COVARIATES:
        x = F.col(c)
        parts.append(F.struct(
            F.lit(c).alias("column"), F.count(F.lit(1)).alias("rows"),
            F.count_if(x.isNull()).alias("nulls"), zero.alias("nan"),
            F.count_if(is_missing_token(x)).alias("tokens"),
            F.count_if(x.rlike(r"^\s|\s$")).alias("padded"),
            F.count_if(parse_decimal(x) < 0).alias("negative")))
    return features.agg(F.array(*parts).alias("_p")).select(F.inline("_p"))


def holiday_flag_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: current sales rows whose holiday flag differs from the covariate flag."""
    sales = load_table(spark, data_dir, "store_sales")
    features = load_table(spark, data_dir, "store_features")
    flags = reconciled_flags(sales, features)
    return flags.where(F.col("covariate_flag").isNotNull() & (F.col("covariate_flag") != F.col("sales_flag"))) \
        .select("Store", "Dept", "Date", "raw", "sales_flag", "covariate_flag")


def duplicate_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: stores described more than once, with the size of the latest description."""
    stores = load_table(spark, data_dir, "store_info")
    latest = latest_per_key(stores.where(F.col("Store").isNotNull()), ("Store",), ("updated_at",), [
        F.count(F.lit(1)).alias("versions"),
        F.size(F.collect_set("Size")).cast("long").alias("sizes"),
        F.min("updated_at").alias("first_updated"),
        F.max("updated_at").alias("last_updated"),
    ])
    return latest.where(F.col("versions") > 1).select(
        "Store", "versions", "sizes", "first_updated", "last_updated", F.col("Size").alias("current_size"))


def _series_weeks(sales: DataFrame) -> DataFrame:
    cur = current_sales(sales, columns=(TARGET,)).select(*SERIES_KEYS, "Date", TARGET)
    return cur.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.count_if(F.col(TARGET).isNull()).cast("int").alias("null_sales"),
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date"),
        F.collect_set(monday_week("Date")).alias("_weeks"))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: span, rows, missing weeks and usability of every series."""
    sales = load_table(spark, data_dir, "store_sales")
    s = _series_weeks(sales)
    spanned = (F.datediff(monday_week("last_date"), monday_week("first_date")) / 7 + 1).cast("int")
    return s.select(
        *SERIES_KEYS, "rows", "null_sales", "first_date", "last_date",
        spanned.alias("weeks_spanned"),
        (spanned - F.size("_weeks")).cast("int").alias("missing_weeks"),
        (F.col("rows") >= 53).alias("has_lag_52"),
        (spanned >= 104).alias("decomposable"))


def series_gap_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: every week strictly inside a series that holds none of its rows."""
    sales = load_table(spark, data_dir, "store_sales")
    s = _series_weeks(sales)
    grid = F.sequence(monday_week("first_date"), monday_week("last_date"), F.expr("INTERVAL 7 DAYS"))
    return s.select(*SERIES_KEYS, F.explode(F.array_except(grid, F.col("_weeks"))).alias("week"))


_MONDAY_SQL = "({d} + CAST((8 - isodow({d})) % 7 AS INTEGER))"

DUPLICATE_SALES_KEYS_SQL = """
WITH keyed AS (SELECT * FROM store_sales WHERE Store IS NOT NULL AND Dept IS NOT NULL AND Date IS NOT NULL),
d AS (SELECT Store, Dept, Date, count(*) AS n FROM (SELECT DISTINCT * FROM keyed) GROUP BY ALL)
SELECT k.Store, k.Dept, k.Date, count(*) AS rows, count(*) - any_value(d.n) AS exact_copies,
  count(DISTINCT loaded_at) AS loads, count(DISTINCT Weekly_Sales) AS sales_values,
  min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM keyed k JOIN d USING (Store, Dept, Date)
GROUP BY k.Store, k.Dept, k.Date HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = """
SELECT Store, Dept, Date, loaded_at,
  (epoch_us(loaded_at) - CAST(Date - DATE '1970-01-01' AS BIGINT) * 86400000000) / 86400000000.0 AS delay_days,
  source_file
FROM store_sales
WHERE Date IS NOT NULL
  AND (epoch_us(loaded_at) - CAST(Date - DATE '1970-01-01' AS BIGINT) * 86400000000) / 86400000000.0 > 7"""

UNMATCHED_JOIN_KEYS_SQL = "WITH " + CURRENT_SALES_SQL + """
SELECT s.Store, count(*) AS rows,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM store_features f WHERE f.Store = s.Store AND f.Date = s.Date))
    AS no_covariate_rows,
  EXISTS (SELECT 1 FROM store_info i WHERE i.Store = s.Store) AS in_store_info
FROM current_sales s GROUP BY s.Store"""

_NUMERIC_PROFILE_SQL = """
SELECT '{c}' AS "column", count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
  count(*) FILTER (WHERE isnan({c})) AS nan, 0::BIGINT AS tokens, 0::BIGINT AS padded,
  count(*) FILTER (WHERE {c} < 0 AND NOT isnan({c})) AS negative FROM store_features"""

_TEXT_PROFILE_SQL = """
SELECT '{c}' AS "column", count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, 0::BIGINT AS nan,
  count(*) FILTER (WHERE regexp_replace({c}, '^\\s+|\\s+$', '', 'g') IN
    ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A',
     '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS tokens,
  count(*) FILTER (WHERE regexp_matches({c}, '^\\s|\\s$')) AS padded,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'),
      '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
    THEN CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END) < 0) AS negative
FROM store_features"""

COVARIATE_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    [_NUMERIC_PROFILE_SQL.format(c=c) for c in NUMERIC_COVARIATE_COLUMNS]
    + [_TEXT_PROFILE_SQL.format(c=c) for c in TEXT_COVARIATES])

HOLIDAY_FLAG_DISAGREEMENTS_SQL = "WITH " + CURRENT_SALES_SQL + "," + COVARIATE_FLAGS_SQL + """
SELECT s.Store, s.Dept, s.Date, s.IsHoliday AS raw, """ + SALES_FLAG_SQL + """ AS sales_flag, c.covariate_flag
FROM current_sales s JOIN covariate_flags c ON s.Store = c.Store AND s.Date = c.Date
WHERE c.covariate_flag IS NOT NULL AND c.covariate_flag <> """ + SALES_FLAG_SQL

DUPLICATE_STORE_ROWS_SQL = """
SELECT Store, count(*) AS versions, count(DISTINCT Size) AS sizes, min(updated_at) AS first_updated,
  max(updated_at) AS last_updated,
  arg_max(Size, updated_at) AS current_size
FROM store_info GROUP BY Store HAVING count(*) > 1"""

_SERIES_SQL = "WITH " + CURRENT_SALES_SQL + """,
series AS (
  SELECT Store, Dept, CAST(count(*) AS INTEGER) AS rows,
    CAST(count(*) FILTER (WHERE Weekly_Sales IS NULL) AS INTEGER) AS null_sales,
    min(Date) AS first_date, max(Date) AS last_date,
    count(DISTINCT """ + _MONDAY_SQL.format(d="Date") + """) AS weeks_held
  FROM current_sales GROUP BY Store, Dept)"""

SERIES_PROFILE_SQL = _SERIES_SQL + """
SELECT Store, Dept, rows, null_sales, first_date, last_date,
  CAST((""" + _MONDAY_SQL.format(d="last_date") + " - " + _MONDAY_SQL.format(d="first_date") + """) / 7 + 1 AS INTEGER)
    AS weeks_spanned,
  CAST((""" + _MONDAY_SQL.format(d="last_date") + " - " + _MONDAY_SQL.format(d="first_date") + """) / 7 + 1
    - weeks_held AS INTEGER) AS missing_weeks,
  rows >= 53 AS has_lag_52,
  (""" + _MONDAY_SQL.format(d="last_date") + " - " + _MONDAY_SQL.format(d="first_date") + """) / 7 + 1 >= 104
    AS decomposable
FROM series"""

SERIES_GAP_WEEKS_SQL = _SERIES_SQL + """,
grid AS (
  SELECT Store, Dept, CAST(unnest(generate_series(CAST(""" + _MONDAY_SQL.format(d="first_date") + """ AS TIMESTAMP),
    CAST(""" + _MONDAY_SQL.format(d="last_date") + """ AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS week
  FROM series)
SELECT g.Store, g.Dept, g.week FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM current_sales s WHERE s.Store = g.Store AND s.Dept = g.Dept
  AND """ + _MONDAY_SQL.format(d="s.Date") + """ = g.week)"""
