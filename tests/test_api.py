"""The DataFrame-level step functions compose into the same panel as the job."""

import os

from compare import assert_same
from panelcast import api
from panelcast.sources.tables import load_inputs


def test_steps_compose(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    sales, features, stores = load_inputs(spark, d)
    panel = api.build_panel(sales, features, stores)
    cur = api.current_sales(sales, columns=("Weekly_Sales",)).select("Store", "Dept", "Date", "Weekly_Sales")
    lagged = api.rolling_std(api.rolling_mean(api.lag_features(cur)))
    kept = panel.select(*lagged.columns)
    joined = lagged.join(kept.select("Store", "Dept", "Date"), ["Store", "Dept", "Date"], "left_semi")
    assert_same(joined, kept.toPandas(), rel=1e-12)
    cutoff = api.panel_cutoff(panel)
    counts = api.row_counts(sales, panel, cutoff)
    assert counts["train_rows"] + counts["test_rows"] == panel.count()
    weekly = api.resample_weekly(cur)
    assert weekly.count() > 0 and "total_sales" in weekly.columns
    flags = api.coerce_flag(sales.select("IsHoliday"))
    assert {r[0] for r in flags.distinct().collect()} <= {0, 1}
    board = spark.createDataFrame([(1, "A", 2.0, None), (2, "B", 1.0, None), (3, "C", None, "failed")],
                                  "position int, model string, rmse double, error string")
    assert api.select_best(board).first()["model"] == "B"
    vec = api.assemble_features(panel)
    assert vec.first()["features"].size == 24
