"""Recursive forecasts, department models and ranges against plain loops, on made-up tables."""

import datetime as dt
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.config import FEATURES, LAGS, ROLLING_WINDOWS
from panelcast.operators.grouped_regression import group_prediction, grouped_regression
from panelcast.plans import departments, training
from synthetic import planted_tables


def blend():
    """The formula of the stand-in model, made here so that tasks get it without this module."""
    return lambda row: (0.5 * row["lag_1"] + 0.3 * row["lag_52"] + 0.1 * row["rolling_mean_7"] + row["rolling_std_3"]
                        + row["month"] + 100 * row["IsHoliday"])


class Blend:
    """A stand-in for a fitted model whose predictions a plain loop can repeat."""

    def transform(self, frame):
        assert "Pred" not in frame.columns  # as real models demand
        return frame.withColumn("Pred", F.udf(blend(), "double")(F.struct(*FEATURES)))


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    folder = planted_tables(spark, str(tmp_path_factory.mktemp("planted_forecasts")), stores=3, depts=3)
    sales = spark.read.parquet(f"{folder}/store_sales.parquet")
    # A null figure, a missing week, a series that starts late and one that closes early.
    odd = sales.withColumn("Weekly_Sales", F.when((F.col("Dept") != 1) | (F.col("Date") != dt.date(2012, 6, 1)), F.col("Weekly_Sales")))
    odd = odd.where((F.col("Dept") != 2) | (F.col("Date") != dt.date(2012, 9, 7)))
    odd = odd.where((F.col("Store") != 3) | (F.col("Dept") != 3) | (F.col("Date") > dt.date(2012, 6, 1)))
    odd = odd.where((F.col("Store") != 2) | (F.col("Dept") != 3) | (F.col("Date") < dt.date(2012, 9, 1)))
    target = str(tmp_path_factory.mktemp("odd_forecasts"))
    odd.write.parquet(f"{target}/store_sales.parquet")
    later = [(1, dt.date(2013, 2, 1) + dt.timedelta(weeks=k), 60.0 + k, 3.5, 1.0, 1.0, 1.0, 1.0, 1.0, "NA" if k else "201.5", "7", k == 1) for k in range(3)]
    features = spark.read.parquet(f"{folder}/store_features.parquet")
    features.union(spark.createDataFrame(later, features.schema)).write.parquet(f"{target}/store_features.parquet")
    spark.read.parquet(f"{folder}/store_info.parquet").write.parquet(f"{target}/store_info.parquet")
    return target


@pytest.fixture(autouse=True)
def least_squares_only(monkeypatch):
    monkeypatch.setattr(training, "candidate_estimators", lambda forest_depth=10: [("LinearRegression", training.linear_regression)])


def loop(history, rows):
    """Forecast rows one by one, each prediction becoming the next row's latest sale."""
    history, found = list(history), []
    for row in rows:
        known = {f"lag_{k}": history[-k] for k in LAGS} | dict(row)
        known |= {f"rolling_mean_{n}": statistics.fmean(history[-n:]) for n in ROLLING_WINDOWS}
        known |= {f"rolling_std_{n}": statistics.stdev(history[-n:]) for n in ROLLING_WINDOWS}
        found.append(blend()(known))
        history.append(found[-1])
    return found


def filled_histories(spark, folder, last):
    rows = spark.read.parquet(f"{folder}/store_sales.parquet").where(F.col("Date") <= last).orderBy("Date").collect()
    series = {}
    for r in rows:
        own = series.setdefault((r.Store, r.Dept), [])
        if own or r.Weekly_Sales is not None:
            own.append(own[-1] if r.Weekly_Sales is None else r.Weekly_Sales)
    return {k: v for k, v in series.items() if len(v) >= 52}


def test_one_regression_per_group(spark):
    rng = np.random.default_rng(2)
    slopes = {1: (2.0, -1.0), 2: (0.5, 4.0), 3: (0.0, 0.0)}
    rows = []
    for group, (a, b) in slopes.items():
        for x, y in rng.normal(3, 2, (400 if group < 3 else 1, 2)):
            rows.append((group, float(x), float(y), float(7 * group + a * x + b * y)))
    frame = spark.createDataFrame(rows, "g int, x double, y double, t double").repartition(5)
    found = frame.join(grouped_regression(frame, "g", ("x", "y"), "t"), "g").withColumn("p", group_prediction("model", ("x", "y"))).collect()
    assert {(r.g, r.train_rows) for r in found} == {(1, 400), (2, 400), (3, 1)}
    near = [r for r in found if abs(r.x - 3) < 6 and abs(r.y - 3) < 6]
    assert len(near) > 780 and all(r.p == pytest.approx(r.t, abs=0.05) for r in near)


def test_department_models(spark, planted):
    found = {r.Dept: r for r in departments.department_models(spark, planted).collect()}
    run = training.training_run(spark, planted)
    assert set(found) == {1, 2, 3} and sum(r.test_rows for r in found.values()) == run.test_rows
    assert sum(r.train_rows for r in found.values()) == run.train_rows
    error = (sum(r.rmse_own**2 * r.test_rows for r in found.values()) / run.test_rows) ** 0.5
    assert error < 300  # sales of a department differ by 1,000 from store to store
