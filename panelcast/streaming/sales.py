"""Streaming jobs that keep sales tables current as export files land.

The source is a folder of landed sales files (or one file), read with the
declared sales schema by Spark's file stream source; progress (which files
each micro-batch took) is checkpointed by Structured Streaming in the
checkpoint folder, and every output is committed per batch id through
:mod:`panelcast.streaming.tables`, so a stop, restart or replay neither loses
nor double-counts a landed row.  Because merging the current sales table is
a per-key maximum plus a set union, results do not depend on how rows are
cut into batches or in which order files arrive; no row is dropped for
being late.

Each job runs its stream to completion over what has landed
(``availableNow``) and returns the resulting table; the same functions run
continuously when given a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import SALES_KEYS, SERIES_KEYS, TARGET
from panelcast.functions.calendar import monday_week
from panelcast.functions.flags import sales_flag
from panelcast.operators.current import latest_per_key
from panelcast.operators.merge import CURRENT_COLUMNS
from panelcast.operators.resample import cents
from panelcast.plans.ingest import quarantine
from panelcast.plans.output import run_folder
from panelcast.plans.panel import CURRENT_SALES_SQL
from panelcast.plans.quality import delay_days
from panelcast.sources.tables import SALES_SCHEMA, load_inputs, table_path
from panelcast.streaming.series_features import SERIES_FEATURES, SeriesFeatureTable
from panelcast.streaming.tables import AppendTable, ChangelogTable, SnapshotTable, keyed, stream_source_path

log = logging.getLogger("panelcast")


def sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed sales files as a stream with the declared schema."""
    reader = spark.readStream.schema(SALES_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_source_path(source))


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               trigger: dict | None = None):
    """Run ``handler`` per micro-batch with durable progress in ``checkpoint``.

    By default the stream processes everything landed so far and stops.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if "availableNow" in (trigger or {"availableNow": True}):
        query.awaitTermination()
    return query


def _source(data_dir: str, source: str | None) -> str:
    return source or table_path(data_dir, "store_sales")


def current_sales_updates(stream: DataFrame) -> DataFrame:
    """Streaming current sales: per key the latest load and the set of load times.

    Spark's state store keeps one row per key between micro-batches
    (checkpointed with the query); in update mode each batch emits only the
    keys it changed, with their new full value.
    """
    rows = keyed(stream, SALES_KEYS)
    agg = rows.groupBy(*SALES_KEYS).agg(
        F.max(F.struct("loaded_at", TARGET, "IsHoliday", "source_file")).alias("_row"),
        F.array_sort(F.collect_set("loaded_at")).alias("loads"))
    return agg.select(*SALES_KEYS, "_row.Weekly_Sales", "_row.IsHoliday", "_row.loaded_at",
                      "_row.source_file", "loads")


CURRENT_SCHEMA = ("Store bigint, Dept int, Date date, Weekly_Sales double, IsHoliday string, "
                  "loaded_at timestamp, source_file string, loads array<timestamp>, batch_id bigint, week date")


# Current sales in the state store lie on disk and in memory of a fixed size, not on the heap.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def maintain_current_sales(spark: SparkSession, stream: DataFrame, changes: ChangelogTable,
                           checkpoint: str, on_batch: Callable[[DataFrame, int], None] | None = None):
    """Run the stateful current-sales stream, committing each batch's changed keys."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*CURRENT_COLUMNS).withColumns({"batch_id": F.lit(batch_id), "week": monday_week("Date")})
        if changes.partition_by:
            # stateful batches aren't rebalanced, so every task would write a file for every week
            rows = rows.repartition(*changes.partition_by)
        changes.commit(batch_id, rows)
        if on_batch is not None:
            on_batch(batch, batch_id)

    writer = (current_sales_updates(stream).writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        query = writer.start()  # takes a copy of the settings
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()


def sales_changelog(spark: SparkSession, root: str, by_week: bool = False) -> ChangelogTable:
    """Changed current-sales rows per batch, optionally partitioned by Monday week.

    Week partitions let a reader of a few weeks skip the rest of the log, at
    the price of more files per batch.
    """
    return ChangelogTable(spark, f"{root}/current_sales", partition_by=("week",) if by_week else ())


def read_current(changes: ChangelogTable) -> DataFrame:
    return changes.current(SALES_KEYS, CURRENT_SCHEMA).drop("week")


class SalesStreamJob:
    """Folders of one streaming job: checkpoint plus its output tables."""

    def __init__(self, spark: SparkSession, name: str, out_dir: str | None):
        self.spark = spark
        self.root = out_dir.rstrip("/") if out_dir else run_folder(spark, name)
        self.checkpoint = f"{self.root}/_checkpoint"

    def snapshot(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/{name}")

    def append(self, name: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/{name}")


def current_sales_view(current: DataFrame) -> DataFrame:
    return current.select(*SALES_KEYS, TARGET, sales_flag("IsHoliday").alias("IsHoliday"), "loaded_at",
                          "source_file", F.size("loads").cast("int").alias("versions"))


def stream_sales_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Job: land sales files continuously into the current sales table.

    Rows without a full key go only to the quarantine table (with the
    reason); the others are upserted by key, the latest load winning.  Two
    queries read the same landing folder, each with its own checkpoint: a
    stateless one for quarantine and a stateful one for the current table.
    """
    job = SalesStreamJob(spark, "stream_sales_ingest", out_dir)
    bad, changes = job.append("quarantine"), sales_changelog(spark, job.root)
    src = _source(data_dir, source)

    def quarantine_batch(batch: DataFrame, batch_id: int) -> None:
        bad.commit(batch_id, quarantine(batch, SALES_KEYS))

    run_stream(sales_stream(spark, src, max_files_per_trigger), quarantine_batch, job.checkpoint + "/quarantine")
    maintain_current_sales(spark, sales_stream(spark, src, max_files_per_trigger), changes,
                           job.checkpoint + "/current")
    return current_sales_view(read_current(changes))


def stream_latest_sales_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               source: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Job: upsert each micro-batch into the current sales table by key.

    The state store holds each key's current row; every batch commits only
    the keys it changed, and the table reads each key's newest change.
    """
    job = SalesStreamJob(spark, "stream_latest_sales_upsert", out_dir)
    changes = sales_changelog(spark, job.root)
    maintain_current_sales(spark, sales_stream(spark, _source(data_dir, source), max_files_per_trigger),
                           changes, job.checkpoint)
    return read_current(changes).select(*SALES_KEYS, TARGET, "loaded_at",
                                        (F.size("loads") > 1).alias("restated"))


LATE_SCHEMA = "Store bigint, Dept int, Date date, loaded_at timestamp, delay_days double, source_file string"


def stream_late_row_quarantine(spark: SparkSession, data_dir: str, max_delay_days: float = 28,
                               out_dir: str | None = None, source: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Job: route rows landing more than ``max_delay_days`` after their week to review.

    Late rows go to the quarantine table; every other row passes unchanged
    to the main output.  Returns the quarantined rows.
    """
    job = SalesStreamJob(spark, "stream_late_row_quarantine", out_dir)
    late_t, main_t = job.append("late_rows"), job.append("on_time_rows")

    def handle(batch: DataFrame, batch_id: int) -> None:
        d = delay_days()
        is_late = F.col("Date").isNotNull() & (d > max_delay_days)
        late_t.commit(batch_id, batch.where(is_late).select(
            "Store", "Dept", "Date", "loaded_at", d.alias("delay_days"), "source_file"))
        main_t.commit(batch_id, batch.where(~is_late | is_late.isNull()))

    run_stream(sales_stream(spark, _source(data_dir, source), max_files_per_trigger), handle, job.checkpoint)
    return late_t.read(LATE_SCHEMA)


def store_week_totals(current: DataFrame) -> DataFrame:
    cur = current.withColumn("week", monday_week("Date"))
    return cur.groupBy("Store", "week").agg(
        (F.coalesce(F.sum(cents(TARGET)), F.lit(0)) / F.lit(100.0)).alias("total_sales"),
        F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("last_loaded"))


def stream_store_week_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             source: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Job: weekly totals per store of current figures, restatements replacing.

    Each batch recomputes only the store-weeks whose keys it changed, from the
    current rows of those store-weeks, and replaces those rows of the totals
    table (one row per store and week).
    """
    job = SalesStreamJob(spark, "stream_store_week_totals", out_dir)
    changes = sales_changelog(spark, job.root, by_week=True)
    totals = job.snapshot("store_week_totals")

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        if totals.is_committed(batch_id):
            return
        # read from the log, as another action on the batch would merge it into the state again
        log_rows = changes.read(CURRENT_SCHEMA)
        touched = log_rows.where(F.col("batch_id") == batch_id).select("Store", "week").distinct().persist()
        # the weeks a batch touches are bounded by the calendar, not by the data;
        # filtering on them prunes the changelog to those weeks' files
        weeks = [r["week"] for r in touched.select("week").distinct().collect()]
        in_touched = log_rows.where(F.col("week").isin(weeks)).join(touched, ["Store", "week"], "left_semi").drop("week")
        fresh = store_week_totals(changes_current(in_touched))
        old = totals.latest(before=batch_id)
        new = fresh if old is None else old.join(touched, ["Store", "week"], "left_anti").unionByName(fresh)
        totals.commit(batch_id, new)
        touched.unpersist()

    maintain_current_sales(spark, sales_stream(spark, _source(data_dir, source), max_files_per_trigger),
                           changes, job.checkpoint, update_totals)
    return totals.latest()


def changes_current(change_rows: DataFrame) -> DataFrame:
    """Newest change per key among the given changelog rows."""
    values = [c for c in change_rows.columns if c not in (*SALES_KEYS, "batch_id")]
    newest = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in values])).alias("_v")
    return change_rows.groupBy(*SALES_KEYS).agg(newest).select(
        *SALES_KEYS, *[F.col(f"_v.{c}").alias(c) for c in values])


def stream_series_latest_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  source: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Job: for every series, its newest week with current lag and rolling features.

    A batch reads the series it touches and writes their rows from the first changed week on (see
    :class:`SeriesFeatureTable`); a restated older week changes that series' features.  Merging a
    batch a second time changes nothing.
    """
    job = SalesStreamJob(spark, "stream_series_latest_features", out_dir)
    series = SeriesFeatureTable(spark, f"{job.root}/series_features")

    def update_series(batch: DataFrame, batch_id: int) -> None:
        done = series.last_info()
        if done is None or done["stream_batch"] < batch_id:
            series.add(batch, stream_batch=batch_id)

    run_stream(sales_stream(spark, _source(data_dir, source), max_files_per_trigger), update_series, job.checkpoint)
    rows = series.current().select(*SERIES_KEYS, "Date", TARGET, *SERIES_FEATURES)
    return latest_per_key(rows, SERIES_KEYS, ("Date",))


def resume_panel_build(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       boundaries: list[dt.datetime] | None = None,
                       stop_after: int | None = None) -> DataFrame:
    """Job: keep the feature panel current as sales files land, resumably.

    Each run takes the sales loaded after the last committed batch: all of them
    as one batch, or in batches of increasing ``loaded_at`` ending at
    ``boundaries``.  A batch computes features only for the series it changes
    (see :class:`SeriesFeatureTable`), then the panel is written.  A restart with
    the same ``out_dir`` resumes after the last completed batch, and repeating a
    batch changes nothing.  After batch k the panel equals the panel built from
    all rows loaded up to its end.  ``stop_after`` stops after that many new
    batches (to pause a long backfill).
    """
    sales, features, stores = load_inputs(spark, data_dir)
    job = SalesStreamJob(spark, "resume_panel_build", out_dir)
    series, panel_t = SeriesFeatureTable(spark, f"{job.root}/series_features"), job.snapshot("feature_panel")

    def extend_panel() -> None:
        panel_t.commit(series.last_batch(), series.panel(features, stores))

    if series.last_batch() >= 0 and not panel_t.is_committed(series.last_batch()):
        extend_panel()  # an earlier run stopped between the two
    info = series.last_info()
    since = dt.datetime.fromisoformat(info["loaded_until"]) if info else None
    latest = sales.agg(F.max("loaded_at")).first()[0]
    ends = sorted({min(end, latest) for end in boundaries or [latest]}) if latest else []
    for end in [end for end in ends if since is None or end > since][:stop_after]:
        rows = sales.where(F.col("loaded_at") <= F.lit(end))
        if since is not None:
            rows = rows.where(F.col("loaded_at") > F.lit(since))
        series.add(rows, loaded_until=end.isoformat())
        extend_panel()
        since = end
        log.info("panel batch up to %s committed", end)
    return panel_t.latest()


# SQL (DuckDB) stating the final tables, once every landed row is read.

LATE_ROWS_SQL = """
SELECT Store, Dept, Date, loaded_at,
  (epoch_us(loaded_at) - CAST(Date - DATE '1970-01-01' AS BIGINT) * 86400000000) / 86400000000.0 AS delay_days,
  source_file
FROM store_sales
WHERE Date IS NOT NULL
  AND (epoch_us(loaded_at) - CAST(Date - DATE '1970-01-01' AS BIGINT) * 86400000000) / 86400000000.0 > 28"""

STORE_WEEK_TOTALS_SQL = "WITH " + CURRENT_SALES_SQL + """
SELECT Store, (Date + CAST((8 - isodow(Date)) % 7 AS INTEGER)) AS week,
  COALESCE(sum(CAST(round(Weekly_Sales * 100) AS BIGINT)), 0) / 100.0 AS total_sales, count(*) AS rows,
  max(loaded_at) AS last_loaded
FROM current_sales GROUP BY ALL"""

SERIES_LATEST_FEATURES_SQL = "WITH " + CURRENT_SALES_SQL + """,
f AS (
  SELECT Store, Dept, Date, Weekly_Sales,
    lag(Weekly_Sales, 1) OVER w AS lag_1, lag(Weekly_Sales, 2) OVER w AS lag_2,
    lag(Weekly_Sales, 3) OVER w AS lag_3, lag(Weekly_Sales, 4) OVER w AS lag_4,
    lag(Weekly_Sales, 12) OVER w AS lag_12, lag(Weekly_Sales, 52) OVER w AS lag_52,
    CASE WHEN count(Weekly_Sales) OVER w3 = 3 THEN avg(Weekly_Sales) OVER w3 END AS rolling_mean_3,
    CASE WHEN count(Weekly_Sales) OVER w7 = 7 THEN avg(Weekly_Sales) OVER w7 END AS rolling_mean_7,
    CASE WHEN count(Weekly_Sales) OVER w13 = 13 THEN avg(Weekly_Sales) OVER w13 END AS rolling_mean_13,
    CASE WHEN count(Weekly_Sales) OVER w3 = 3 THEN stddev_samp(Weekly_Sales) OVER w3 END AS rolling_std_3,
    CASE WHEN count(Weekly_Sales) OVER w7 = 7 THEN stddev_samp(Weekly_Sales) OVER w7 END AS rolling_std_7,
    CASE WHEN count(Weekly_Sales) OVER w13 = 13 THEN stddev_samp(Weekly_Sales) OVER w13 END AS rolling_std_13,
    row_number() OVER (PARTITION BY Store, Dept ORDER BY Date DESC) AS newest
  FROM current_sales
  WINDOW w AS (PARTITION BY Store, Dept ORDER BY Date),
    w3 AS (PARTITION BY Store, Dept ORDER BY Date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    w7 AS (PARTITION BY Store, Dept ORDER BY Date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    w13 AS (PARTITION BY Store, Dept ORDER BY Date ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING))
SELECT * EXCLUDE (newest) FROM f WHERE newest = 1"""
