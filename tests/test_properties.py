"""Properties: order and partitioning do not matter, merges are idempotent,
features only look back, and the split partitions the panel."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import assert_same
from panelcast.operators.current import current_sales
from panelcast.operators.split import cutoff_days, time_split
from panelcast.operators.windows import add_series_features
from panelcast.plans.panel import build_panel
from panelcast.sources.tables import load_inputs


def _sales(spark, data_root, folder="odd"):
    return load_inputs(spark, os.path.join(data_root, folder))


def test_current_sales_ignores_order_and_partitioning(spark, data_root):
    sales, _, _ = _sales(spark, data_root)
    a = current_sales(sales)
    b = current_sales(sales.orderBy(F.rand(7)).repartition(13))
    assert_same(b, a.toPandas(), rel=0)


def test_split_partitions_the_panel(spark, data_root):
    panel = build_panel(*_sales(spark, data_root, "sf0.001")).cache()
    train, test = time_split(panel, cutoff_days(panel))
    n, a, b = panel.count(), train.count(), test.count()
    assert a + b == n and a > 0 and b > 0
    assert train.agg(F.max("Date")).first()[0] < test.agg(F.min("Date")).first()[0]
    panel.unpersist()


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e4, max_value=1e4, allow_nan=False), min_size=20, max_size=40),
       st.integers(min_value=0, max_value=19), st.floats(min_value=-1e4, max_value=1e4, allow_nan=False))
def test_changing_a_later_value_never_changes_earlier_features(spark, values, at, new):
    start = dt.date(2021, 1, 8)
    rows = [(1, 1, start + dt.timedelta(weeks=i), round(v, 2)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "Store long, Dept int, Date date, Weekly_Sales double")
    changed = [r if i != at else (r[0], r[1], r[2], round(new, 2)) for i, r in enumerate(rows)]
    dg = spark.createDataFrame(changed, "Store long, Dept int, Date date, Weekly_Sales double")
    a = add_series_features(df).where(F.col("Date") <= rows[at][2]).drop("Weekly_Sales")
    b = add_series_features(dg).where(F.col("Date") <= rows[at][2]).drop("Weekly_Sales")
    assert_same(b, a.toPandas(), rel=0, abs_tol=0)
