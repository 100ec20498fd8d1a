"""A store holding a third of all rows: results stay whole and exact."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from panelcast.operators.current import current_sales
from panelcast.plans.reports import top_departments
from panelcast.operators.windows import add_series_features


@pytest.fixture(scope="module")
def skewed(spark):
    # made-up sales: store 7 has 300 departments, ten other stores have 3 each
    rnd = random.Random(5)
    start = dt.date(2021, 1, 8)
    rows = []
    for store, depts in [(7, 300)] + [(s, 3) for s in range(100, 110)]:
        for dept in range(1, depts + 1):
            for w in range(20):
                v = round(rnd.uniform(-50, 5000), 2) if rnd.random() > 0.02 else None
                rows.append((store, dept, start + dt.timedelta(weeks=w), v, "FALSE",
                             dt.datetime(2021, 6, 1) + dt.timedelta(seconds=w), "f"))
    rows += rows[:50]  # exact copies
    return spark.createDataFrame(rows, "Store long, Dept int, Date date, Weekly_Sales double, "
                                       "IsHoliday string, loaded_at timestamp, source_file string")


def test_top_departments_exact_under_a_hot_store(skewed):
    got = top_departments(current_sales(skewed), k=5, salt_buckets=8).toPandas()
    pdf = skewed.dropDuplicates().toPandas()
    pdf["cents"] = (pdf["Weekly_Sales"].fillna(0) * 100).round().astype("int64")
    tot = pdf.groupby(["Store", "Dept"], as_index=False)["cents"].sum()
    tot["total_sales"] = tot["cents"] / 100.0
    tot = tot.sort_values(["Store", "total_sales", "Dept"], ascending=[True, False, True])
    tot["rank"] = tot.groupby("Store").cumcount() + 1
    want = tot[tot["rank"] <= 5][["Store", "rank", "Dept", "total_sales"]]
    merged = got.merge(want, on=["Store", "rank"], suffixes=("", "_w"))
    assert len(got) == len(want) == len(merged) == 5 + 10 * 3
    assert (merged["Dept"] == merged["Dept_w"]).all()
    assert (merged["total_sales"] == merged["total_sales_w"]).all()


def test_series_features_unaffected_by_the_hot_store(skewed):
    cur = current_sales(skewed)
    got = add_series_features(cur.select("Store", "Dept", "Date", "Weekly_Sales"), lags=(1, 12),
                              windows=(3,)).toPandas()
    pdf = cur.toPandas().sort_values(["Store", "Dept", "Date"])
    g = pdf.groupby(["Store", "Dept"])["Weekly_Sales"]
    pdf["lag_12"] = g.shift(12)
    merged = got.merge(pdf[["Store", "Dept", "Date", "lag_12"]], on=["Store", "Dept", "Date"], suffixes=("", "_w"))
    assert len(merged) == len(pdf)
    assert ((merged["lag_12"] == merged["lag_12_w"]) | (merged["lag_12"].isna() & merged["lag_12_w"].isna())).all()
    assert cur.where(F.col("Store") == 7).count() == 300 * 20
