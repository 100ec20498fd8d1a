"""Plans that decide how jobs behave on large inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from panelcast.operators import current
from panelcast.operators.joins import join_stores
from panelcast.plans import panel, preparation, reports
from panelcast.sources.tables import load_inputs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.monday_weekly_totals, reports.seasonal_decomposition_by_series])
def test_weekly_series_read_sales_once_and_join_nothing(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == 1
    assert "Join" not in plan


def test_a_hot_store_is_joined_in_many_tasks(spark):
    # made-up sales: store 7 holds nine of ten rows; it is described twice
    day = dt.date(2023, 1, 6)
    sales = spark.range(2000).select(F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id")).cast("long").alias("Store"),
                                     F.col("id").alias("Dept"), F.lit(day).alias("Date"))
    stores = spark.createDataFrame([(7, "A"), (7, "B"), (10, "C")], "Store long, Type string")
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = join_stores(sales, stores)
        assert "Broadcast" not in _plan(joined)
        tasks = joined.where("Store = 7").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert len(tasks) >= 4
    assert sum(t["count"] for t in tasks) == 2 * 1800
    assert joined.count() == 2 * 1800 + 200
    assert joined.columns == ["Store", "Dept", "Date", "Type"]


def test_series_partitions_of_large_inputs_hold_a_fixed_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(current, "SERIES_PARTITION_ROWS", 50)
    sales = load_inputs(spark, data_dir("sf0.001"))[0].limit(1000).localCheckpoint()
    assert current.current_sales(sales, columns=()).rdd.getNumPartitions() == sales.count() // 50


def test_large_inputs_are_joined_to_covariates_in_partitions_of_a_bounded_number_of_rows(spark, monkeypatch):
    sales, features, _ = load_inputs(spark, data_dir("sf0.001"))
    sales = sales.localCheckpoint()
    expected = sorted(map(repr, preparation.sales_with_covariates(sales, features).collect()))
    monkeypatch.setattr(current, "SERIES_PARTITION_ROWS", sales.count() // 20)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = preparation.sales_with_covariates(sales, features)
        assert joined.rdd.getNumPartitions() >= 20
        assert sorted(map(repr, joined.collect())) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_rows_without_enough_history_are_dropped_before_the_join(spark, monkeypatch):
    inputs = load_inputs(spark, data_dir("sf0.001"))
    expected = panel.drop_incomplete(panel.panel_before_drop(*inputs))
    joined, complete = [], panel.complete_panel
    monkeypatch.setattr(panel, "complete_panel", lambda series, attrs: joined.append(series) or complete(series, attrs))
    built = panel.build_panel(*inputs)
    assert joined[0].where("lag_52 IS NULL OR Weekly_Sales IS NULL").isEmpty()
    keys = ["Store", "Dept", "Date"]
    assert sorted(built.select(keys).collect()) == sorted(expected.select(keys).collect())
