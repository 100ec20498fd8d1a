"""Streaming jobs over several landed files, with stops, restarts and replays."""

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import assert_same, duck
from panelcast.plans import panel
from panelcast.sources.tables import read_sales
from panelcast.streaming import sales as streams


def _land(spark, data_root, landing, years):
    """Copy rows of the given load years into the landing folder as new files."""
    sales = read_sales(spark, os.path.join(data_root, "sf0.001", "store_sales.parquet"))
    for y in years:
        sales.where(F.year("loaded_at") == y).coalesce(1).write.parquet(os.path.join(landing, f"loaded_year={y}"))


def test_store_week_totals_and_series_features_over_many_batches(spark, data_root, scratch):
    landing = os.path.join(scratch, "landing")
    d = os.path.join(data_root, "sf0.001")
    _land(spark, data_root, landing, [2021, 2022, 2023, 2024])
    totals = streams.stream_store_week_totals(spark, d, out_dir=os.path.join(scratch, "t"), source=landing,
                                              max_files_per_trigger=1)
    assert_same(totals, duck(streams.STORE_WEEK_TOTALS_SQL, d), rel=1e-9)
    latest = streams.stream_series_latest_features(spark, d, out_dir=os.path.join(scratch, "s"), source=landing,
                                                   max_files_per_trigger=2)
    assert_same(latest, duck(streams.SERIES_LATEST_FEATURES_SQL, d), rel=1e-7)


def test_late_rows_split_without_loss(spark, data_root, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "late")
    d = os.path.join(data_root, "sf0.001")
    _land(spark, data_root, landing, [2021, 2022, 2023, 2024])
    late = streams.stream_late_row_quarantine(spark, d, out_dir=out, source=landing, max_files_per_trigger=1)
    assert_same(late, duck(streams.LATE_ROWS_SQL, d), rel=1e-12)
    main = streams.SalesStreamJob(spark, "x", out).append("on_time_rows").read()
    assert late.count() + main.count() == duck("SELECT count(*) AS n FROM store_sales", d)["n"][0]


def test_panel_build_resumes_after_a_stop(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "panel")
    ends = [dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1), dt.datetime(2030, 1, 1)]
    part = streams.resume_panel_build(spark, d, out_dir=out, boundaries=ends, stop_after=1)
    sales = read_sales(spark, os.path.join(d, "store_sales.parquet"))
    expected_first = panel.build_panel(sales.where(F.col("loaded_at") <= ends[0]),
                                       *[panel.load_inputs(spark, d)[i] for i in (1, 2)])
    assert_same(part, expected_first.toPandas(), rel=1e-9)
    final = streams.resume_panel_build(spark, d, out_dir=out, boundaries=ends)
    again = streams.resume_panel_build(spark, d, out_dir=out, boundaries=ends)
    expected = duck(panel.FEATURE_PANEL_SQL, d)
    assert_same(final, expected, rel=1e-7)
    assert_same(again, expected, rel=1e-7)


def test_panel_build_takes_files_that_land_later(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    folder, out = os.path.join(scratch, "landing"), os.path.join(scratch, "landed_panel")
    for name in ("store_sales", "store_features", "store_info"):
        rows = spark.read.parquet(os.path.join(d, f"{name}.parquet"))
        early = rows.where("loaded_at < '2023-03-01'") if name == "store_sales" else rows
        early.write.parquet(os.path.join(folder, f"{name}.parquet"))
    streams.resume_panel_build(spark, folder, out_dir=out)
    late = spark.read.parquet(os.path.join(d, "store_sales.parquet")).where("loaded_at >= '2023-03-01'")
    late.write.mode("append").parquet(os.path.join(folder, "store_sales.parquet"))
    assert_same(streams.resume_panel_build(spark, folder, out_dir=out), duck(panel.FEATURE_PANEL_SQL, d), rel=1e-7)


def test_store_week_totals_write_one_file_per_week(spark, data_root, scratch):
    d, out = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "files")
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    assert_same(streams.stream_store_week_totals(spark, d, out_dir=out), duck(streams.STORE_WEEK_TOTALS_SQL, d), rel=1e-9)
    changes = streams.sales_changelog(spark, out, by_week=True).read()
    assert len(changes.inputFiles()) == changes.select("week").distinct().count()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider
