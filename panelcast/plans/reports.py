"""Sales reports and decompositions over current sales.

Totals per date and per Monday-labelled week (for the chain, each store,
department and store format), classical decompositions of those series,
department lift in holiday weeks, top departments per store, residual
anomalies and sizing statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.config import SERIES_KEYS, TARGET
from panelcast.functions.calendar import monday_week
from panelcast.operators.current import clean_store_type, current_sales, current_stores
from panelcast.operators.decompose import seasonal_decompose
from panelcast.operators.resample import cents, weekly_totals
from panelcast.plans.panel import CURRENT_SALES_SQL, CURRENT_STORES_SQL, SALES_FLAG_SQL
from panelcast.plans.preparation import COVARIATE_FLAGS_SQL, reconciled_flags
from panelcast.sources.tables import load_table


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = load_table(spark, data_dir, "store_sales")
    return current_sales(sales, columns=(TARGET,)).select("Store", "Dept", "Date", TARGET)


def total_sales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: chain sales per sales date (nulls count 0) and keys on that date."""
    cur = _current(spark, data_dir)
    return cur.groupBy("Date").agg(
        (F.coalesce(F.sum(cents(TARGET)), F.lit(0)) / F.lit(100.0)).alias("total_sales"),
        F.count(F.lit(1)).alias("rows"))


def monday_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: regular weekly chain totals, weeks ending Monday, empty weeks 0."""
    return weekly_totals(_current(spark, data_dir))


def national_sales_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: trend, 52-week season and residual of weekly chain sales."""
    weekly = weekly_totals(_current(spark, data_dir))
    return seasonal_decompose(weekly)


def series_weekly_totals(cur: DataFrame) -> DataFrame:
    return weekly_totals(cur, by=SERIES_KEYS)


def seasonal_decomposition_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: decomposition of every store-department series of 104 weeks or more."""
    return seasonal_decompose(series_weekly_totals(_current(spark, data_dir)), by=SERIES_KEYS)


def store_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: regular weekly totals and row counts per store."""
    return weekly_totals(_current(spark, data_dir), by=("Store",), rows="rows")


def store_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: decomposition of each store's weekly totals."""
    weekly = weekly_totals(_current(spark, data_dir), by=("Store",))
    return seasonal_decompose(weekly, by=("Store",))


def dept_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: regular weekly totals per department code over all stores."""
    return weekly_totals(_current(spark, data_dir), by=("Dept",), distinct=("Store", "stores"))


def store_type_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: weekly totals per store format; unknown formats as 'UNKNOWN'.

    Sales are reduced to store-weeks before the store dimension is joined,
    so the join sees one row per store and week.
    """
    sales = load_table(spark, data_dir, "store_sales")
    stores = load_table(spark, data_dir, "store_info")
    cur = current_sales(sales, columns=(TARGET,))
    per_store = cur.groupBy("Store", monday_week("Date").alias("week")).agg(F.sum(cents(TARGET)).alias("_c"))
    fmt = current_stores(stores).select("Store", F.coalesce(clean_store_type("Type"), F.lit("UNKNOWN"))
                                        .alias("store_type"))
    per_store = per_store.join(fmt, ["Store"], "left").withColumn(
        "store_type", F.coalesce("store_type", F.lit("UNKNOWN")))
    return per_store.groupBy("store_type", "week").agg(
        (F.coalesce(F.sum("_c"), F.lit(0)) / F.lit(100.0)).alias("total_sales"),
        F.count(F.lit(1)).alias("stores"))


def holiday_week_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: per department, mean sales in holiday weeks against other weeks."""
    sales = load_table(spark, data_dir, "store_sales")
    features = load_table(spark, data_dir, "store_features")
    flags = reconciled_flags(sales, features)
    sold = F.col(TARGET).isNotNull()
    hol = (F.col("IsHoliday") == 1) & sold
    other = (F.col("IsHoliday") != 1) & sold
    agg = flags.groupBy("Dept").agg(
        F.count_if(hol).alias("holiday_rows"), F.count_if(other).alias("other_rows"),
        F.sum(F.when(hol, cents(TARGET))).alias("_hc"), F.sum(F.when(other, cents(TARGET))).alias("_oc"))
    hm = F.col("_hc") / F.lit(100.0) / F.col("holiday_rows")
    om = F.col("_oc") / F.lit(100.0) / F.col("other_rows")
    agg = agg.withColumns({"holiday_mean": F.when(F.col("holiday_rows") > 0, hm),
                           "other_mean": F.when(F.col("other_rows") > 0, om)})
    lift = F.when(F.col("other_mean") != 0, F.col("holiday_mean") / F.col("other_mean") - 1)
    return agg.select("Dept", "holiday_rows", "other_rows", "holiday_mean", "other_mean", lift.alias("lift"))


def top_departments(cur: DataFrame, k: int = 5, salt_buckets: int = 64) -> DataFrame:
    """Top ``k`` departments per store by total sales, ties to the lower Dept.

    A store may hold a large share of all departments, so ranking runs in two
    stages: first within (store, hash bucket of Dept), keeping ``k`` per
    bucket, then within the store over at most ``k * salt_buckets``
    candidates.  The union of per-bucket leaders always holds the store's
    leaders, so the result is exact.
    """
    totals = cur.groupBy("Store", "Dept").agg(
        (F.coalesce(F.sum(cents(TARGET)), F.lit(0)) / F.lit(100.0)).alias("total_sales"))
    order = [F.col("total_sales").desc(), F.col("Dept").asc()]
    bucket = F.pmod(F.hash("Dept"), F.lit(salt_buckets))
    w1 = Window.partitionBy("Store", "_b").orderBy(*order)
    cand = totals.withColumn("_b", bucket).withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy("Store").orderBy(*order)
    ranked = cand.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
    return ranked.select("Store", "rank", "Dept", "total_sales")


def top_departments_per_store(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Job: the ``k`` departments with the largest total sales in each store."""
    return top_departments(_current(spark, data_dir), k)


def residual_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Job: series weeks whose residual exceeds ``threshold`` sample deviations."""
    dec = seasonal_decomposition_by_series(spark, data_dir)
    s = F.stddev_samp("residual").over(Window.partitionBy(*SERIES_KEYS))
    x = dec.withColumn("_s", s)
    return x.where((F.col("_s") > 0) & (F.abs("residual") > threshold * F.col("_s"))).select(
        *SERIES_KEYS, "week", "observed", "residual", (F.col("residual") / F.col("_s")).alias("z"))


def departments_per_store(sales: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per store: exact rows, and distinct departments and dates from HLL sketches.

    The sketches are mergeable and fixed in size, so a store holding a large
    share of the table costs no more memory than a small one.  Small
    cardinalities are counted exactly by the sketch's list mode.
    """
    keyed = sales.where(F.col("Store").isNotNull() & F.col("Dept").isNotNull())
    agg = keyed.groupBy("Store").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("Dept", lg_k).alias("_d"),
        F.hll_sketch_agg(F.unix_date("Date"), lg_k).alias("_t"))
    return agg.select("Store", "rows", F.hll_sketch_estimate("_d").alias("departments"),
                      F.hll_sketch_estimate("_t").alias("dates"))


def approx_departments_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: rows, departments and weeks per store, for sizing the panel."""
    sales = load_table(spark, data_dir, "store_sales")
    return departments_per_store(sales)


def approx_sales_quantiles_by_dept(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Job: approximate 10th, 50th and 90th percentiles of weekly sales per department."""
    cur = _current(spark, data_dir).where(F.col(TARGET).isNotNull())
    q = F.percentile_approx(TARGET, [0.1, 0.5, 0.9], accuracy)
    agg = cur.groupBy("Dept").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select("Dept", "rows", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p90"))


_CENTS = "CAST(round(Weekly_Sales * 100) AS BIGINT)"
_MONDAY = "(Date + CAST((8 - isodow(Date)) % 7 AS INTEGER))"

TOTAL_SALES_BY_DATE_SQL = "WITH " + CURRENT_SALES_SQL + """
SELECT Date, COALESCE(sum(""" + _CENTS + """), 0) / 100.0 AS total_sales, count(*) AS rows
FROM current_sales GROUP BY Date"""


def _weekly_sql(by: tuple[str, ...], extra_select: str = "", extra_agg: str = "") -> str:
    keys = ", ".join(by)
    kc = (keys + ", ") if by else ""
    on = " AND ".join([f"g.{k} = s.{k}" for k in by] + ["g.week = s.week"])
    gk = ", ".join(f"g.{k}" for k in by)
    gkc = (gk + ", ") if by else ""
    return "WITH " + CURRENT_SALES_SQL + f""",
sums AS (
  SELECT {kc}{_MONDAY} AS week, sum({_CENTS}) AS c, count(*) AS n{extra_agg}
  FROM current_sales GROUP BY ALL),
span AS (SELECT {kc}min(week) AS lo, max(week) AS hi FROM sums {"GROUP BY " + keys if by else ""}),
grid AS (
  SELECT {kc}CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE)
    AS week FROM span)
SELECT {gkc}g.week, COALESCE(s.c, 0) / 100.0 AS total_sales{extra_select}
FROM grid g LEFT JOIN sums s ON {on}"""


MONDAY_WEEKLY_TOTALS_SQL = _weekly_sql(())
STORE_WEEKLY_TOTALS_SQL = _weekly_sql(("Store",), ", COALESCE(s.n, 0) AS rows")
DEPT_WEEKLY_TOTALS_SQL = _weekly_sql(("Dept",), ", COALESCE(s.stores, 0) AS stores",
                                     ", count(DISTINCT Store) AS stores")

STORE_TYPE_WEEKLY_TOTALS_SQL = "WITH " + CURRENT_SALES_SQL + "," + CURRENT_STORES_SQL + """
SELECT COALESCE(CASE WHEN upper(trim(st.Type)) IN ('A', 'B', 'C') THEN upper(trim(st.Type)) END, 'UNKNOWN')
    AS store_type,
  (s.Date + CAST((8 - isodow(s.Date)) % 7 AS INTEGER)) AS week,
  COALESCE(sum(CAST(round(s.Weekly_Sales * 100) AS BIGINT)), 0) / 100.0 AS total_sales,
  count(DISTINCT s.Store) AS stores
FROM current_sales s LEFT JOIN current_stores st ON s.Store = st.Store
GROUP BY ALL"""

HOLIDAY_WEEK_LIFT_SQL = "WITH " + CURRENT_SALES_SQL + "," + COVARIATE_FLAGS_SQL + """,
flagged AS (
  SELECT s.Dept, s.Weekly_Sales, greatest(""" + SALES_FLAG_SQL + """, c.covariate_flag) AS h
  FROM current_sales s LEFT JOIN covariate_flags c ON s.Store = c.Store AND s.Date = c.Date),
agg AS (
  SELECT Dept, count(Weekly_Sales) FILTER (WHERE h = 1) AS holiday_rows, count(Weekly_Sales) FILTER (WHERE h = 0) AS other_rows,
    sum(CAST(round(Weekly_Sales * 100) AS BIGINT)) FILTER (WHERE h = 1) / 100.0
      / NULLIF(count(Weekly_Sales) FILTER (WHERE h = 1), 0) AS holiday_mean,
    sum(CAST(round(Weekly_Sales * 100) AS BIGINT)) FILTER (WHERE h = 0) / 100.0
      / NULLIF(count(Weekly_Sales) FILTER (WHERE h = 0), 0) AS other_mean
  FROM flagged GROUP BY Dept)
SELECT *, CASE WHEN other_mean <> 0 THEN holiday_mean / other_mean - 1 END AS lift FROM agg"""

TOP_DEPARTMENTS_PER_STORE_SQL = "WITH " + CURRENT_SALES_SQL + """,
t AS (SELECT Store, Dept, COALESCE(sum(""" + _CENTS + """), 0) / 100.0 AS total_sales
      FROM current_sales GROUP BY Store, Dept),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Store ORDER BY total_sales DESC, Dept ASC) AS INTEGER)
        AS rank FROM t)
SELECT Store, rank, Dept, total_sales FROM r WHERE rank <= 5"""


def _decompose_sql(source: str, by: tuple[str, ...]) -> str:
    """SQL (DuckDB) of the classical decomposition over a weekly series CTE."""
    p = ", ".join(by) if by else "1"
    sel = (", ".join(by) + ", ") if by else ""
    return source + f""",
idx AS (
  SELECT {sel}week, total_sales AS y, row_number() OVER (PARTITION BY {p} ORDER BY week) - 1 AS i,
    count(*) OVER (PARTITION BY {p}) AS n
  FROM weekly),
tc AS (
  SELECT *, CASE WHEN i >= 26 AND i <= n - 27 THEN
      (sum(y) OVER (PARTITION BY {p} ORDER BY i ROWS BETWEEN 26 PRECEDING AND 26 FOLLOWING)
       - (lag(y, 26) OVER (PARTITION BY {p} ORDER BY i) + lead(y, 26) OVER (PARTITION BY {p} ORDER BY i)) / 2) / 52
    END AS t
  FROM idx WHERE n >= 104),
fit AS (
  SELECT {sel}
    regr_slope(t, i) FILTER (WHERE i >= 26 AND i < least(78, n - 27)) AS hs,
    regr_intercept(t, i) FILTER (WHERE i >= 26 AND i < least(78, n - 27)) AS hi,
    regr_slope(t, i) FILTER (WHERE i >= greatest(26, n - 79) AND i < n - 27) AS ts,
    regr_intercept(t, i) FILTER (WHERE i >= greatest(26, n - 79) AND i < n - 27) AS ti
  FROM tc {"GROUP BY " + ", ".join(by) if by else ""}),
tr AS (
  SELECT tc.*, COALESCE(t, CASE WHEN i < 26 THEN hi + hs * i END, CASE WHEN i > n - 27 THEN ti + ts * i END)
    AS trend
  FROM tc {"JOIN fit USING (" + ", ".join(by) + ")" if by else "CROSS JOIN fit"}),
ph AS (
  SELECT *, avg(y - trend) OVER (PARTITION BY {p}, i % 52) AS pm FROM tr),
mm AS (SELECT {sel}avg(pm) AS m FROM (SELECT DISTINCT {sel}i % 52 AS k, pm FROM ph)
       {"GROUP BY " + ", ".join(by) if by else ""})
SELECT {sel}week, y AS observed, trend, pm - m AS seasonal, y - trend - (pm - m) AS residual
FROM ph {"JOIN mm USING (" + ", ".join(by) + ")" if by else "CROSS JOIN mm"}"""


NATIONAL_SALES_DECOMPOSITION_SQL = _decompose_sql(
    MONDAY_WEEKLY_TOTALS_SQL.replace("SELECT g.week, COALESCE", "SELECT g.week, COALESCE", 1)
    .replace("\nSELECT g.week", ",\nweekly AS (SELECT g.week", 1) + ")", ())

STORE_DECOMPOSITION_SQL = _decompose_sql(
    _weekly_sql(("Store",)).replace("\nSELECT g.Store, g.week", ",\nweekly AS (SELECT g.Store, g.week", 1) + ")",
    ("Store",))

SEASONAL_DECOMPOSITION_BY_SERIES_SQL = _decompose_sql(
    _weekly_sql(("Store", "Dept")).replace(
        "\nSELECT g.Store, g.Dept, g.week", ",\nweekly AS (SELECT g.Store, g.Dept, g.week", 1) + ")",
    ("Store", "Dept"))

RESIDUAL_ANOMALIES_SQL = SEASONAL_DECOMPOSITION_BY_SERIES_SQL.replace(
    "\nSELECT Store, Dept, week, y AS observed", ",\ndec AS (SELECT Store, Dept, week, y AS observed", 1) + """),
sd AS (SELECT *, stddev_samp(residual) OVER (PARTITION BY Store, Dept) AS s FROM dec)
SELECT Store, Dept, week, observed, residual, residual / s AS z FROM sd WHERE s > 0 AND abs(residual) > 3 * s"""
