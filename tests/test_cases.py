"""Hand-computed cases for the rules that are easy to get wrong."""

import datetime as dt
import math

import pytest

from panelcast.functions.calendar import calendar_columns
from panelcast.functions.flags import sales_flag
from panelcast.functions.numbers import parse_decimal
from panelcast.operators.current import current_sales
from panelcast.operators.impute import column_medians, impute_median
from panelcast.operators.joins import join_covariates, reconcile_flag
from panelcast.operators.metrics import rmse
from panelcast.operators.split import EmptySplitError, cutoff_days, date_cutoff, split_counts
from panelcast.operators.windows import lag_columns, rolling_columns
from panelcast.sources.tables import normalize_columns

D0 = dt.date(2010, 2, 5)


def test_missing_tokens(spark):
    df = spark.createDataFrame([("NA",), ("2.5",), ("",), ("  3.25 ",), ("#N/A",), ("1e3",), ("abc",), (None,),
                                ("NaN",), ("-0.5",)], "CPI string")
    got = [r[0] for r in df.select(parse_decimal("CPI")).collect()]
    assert got == [None, 2.5, None, 3.25, None, 1000.0, None, None, None, -0.5]


def test_sales_flag_text(spark):
    df = spark.createDataFrame([("TRUE",), ("Yes",), ("1",), ("y",), ("no",), (None,), (" TRUE",), ("true",)],
                               "f string")
    assert [r[0] for r in df.select(sales_flag("f")).collect()] == [1, 1, 1, 0, 0, 0, 0, 1]


def test_flag_merge_takes_larger_skipping_nulls(spark):
    df = spark.createDataFrame([(1, 0), (0, None), (0, 1)], "IsHoliday_x int, IsHoliday_y int")
    assert [r[0] for r in reconcile_flag(df).select("IsHoliday").collect()] == [1, 0, 1]


def test_alias_renamed_only_when_canonical_absent(spark):
    a = spark.createDataFrame([(1.0,)], "weekly_sales double")
    assert normalize_columns(a).columns == ["Weekly_Sales"]
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        b = spark.createDataFrame([(1.0, 2.0)], "weekly_sales double, Weekly_Sales double")
        out = normalize_columns(b)
        assert out.columns == ["Weekly_Sales"] and out.first()[0] == 2.0
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")


def test_join_multiplies_and_keeps_unmatched(spark):
    sales = spark.createDataFrame([(1, D0, 10.0), (2, D0, 5.0)], "Store long, Date date, Weekly_Sales double")
    cov = spark.createDataFrame([(1, D0, 50.0), (1, D0, 60.0)], "Store long, Date date, Temperature double")
    out = join_covariates(sales, cov)
    assert out.where("Store = 1").count() == 2
    assert out.where("Store = 2").first()["Temperature"] is None


def test_median_even_and_weighted(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    assert column_medians(df, ["x"]).first()["x"] == 3.0
    # covariate 10 joins three sales rows, 20 joins one
    w = spark.createDataFrame([(10.0,), (10.0,), (10.0,), (20.0,)], "x double")
    assert column_medians(w, ["x"]).first()["x"] == 10.0


def test_impute_falls_back_to_zero(spark):
    df = spark.createDataFrame([(None, 1.0), (None, None)], "a double, b double")
    rows = impute_median(df, ["a", "b"]).collect()
    assert [(r["a"], r["b"]) for r in rows] == [(0.0, 1.0), (0.0, 1.0)]


def test_lag_counts_rows_not_weeks(spark):
    weeks = [D0, D0 + dt.timedelta(weeks=1), D0 + dt.timedelta(weeks=4)]
    df = spark.createDataFrame([(1, 1, d, v) for d, v in zip(weeks, [10.0, 20.0, 30.0])],
                               "Store long, Dept int, Date date, Weekly_Sales double")
    out = df.withColumns(lag_columns(lags=(1,))).orderBy("Date").collect()
    assert [r["lag_1"] for r in out] == [None, 10.0, 20.0]


def test_rolling_window_of_three(spark):
    vals = [10.0, 20.0, 30.0, 60.0, None, 50.0]
    rows = [(1, 1, D0 + dt.timedelta(weeks=i), v) for i, v in enumerate(vals)]
    rows += [(1, 2, D0 + dt.timedelta(weeks=i), 1.0) for i in range(4)]
    df = spark.createDataFrame(rows, "Store long, Dept int, Date date, Weekly_Sales double")
    out = df.withColumns(rolling_columns(windows=(3,))).orderBy("Dept", "Date").collect()
    mean = [r["rolling_mean_3"] for r in out[:6]]
    std = [r["rolling_std_3"] for r in out[:6]]
    assert mean[:3] == [None] * 3 and mean[5] is None
    assert mean[3] == pytest.approx(20.0) and mean[4] == pytest.approx(36.6667, abs=1e-4)
    assert std[3] == pytest.approx(10.0) and std[4] == pytest.approx(20.8167, abs=1e-4)
    second = [r["rolling_mean_3"] for r in out[6:]]
    assert second == [None, None, None, 1.0]


def test_calendar_examples(spark):
    df = spark.createDataFrame([(dt.date(2010, 1, 1),), (dt.date(2012, 12, 31),)], "Date date")
    a, b = df.withColumns(calendar_columns()).orderBy("Date").collect()
    assert (a["year"], a["weekofyear"], a["dayofweek"], a["is_month_start"], a["is_month_end"]) == (2010, 53, 4, 1, 0)
    assert (b["year"], b["weekofyear"], b["dayofweek"], b["is_month_start"], b["is_month_end"]) == (2012, 1, 0, 0, 1)


def test_cutoff_interpolates_and_splits_by_date(spark):
    epoch = dt.date(1970, 1, 1)
    df = spark.createDataFrame([(epoch + dt.timedelta(days=7 * i),) for i in range(7)], "Date date")
    c = cutoff_days(df)
    assert c == pytest.approx(33.6)
    assert date_cutoff(df).first()["cutoff_date"] == epoch + dt.timedelta(days=33)
    assert split_counts(df, c) == (5, 2)


def test_empty_test_side_is_an_error(spark):
    epoch = dt.date(1970, 1, 1)
    days = [0, 7] + [14] * 8
    df = spark.createDataFrame([(epoch + dt.timedelta(days=d),) for d in days], "Date date")
    c = cutoff_days(df)
    assert c == 14.0
    with pytest.raises(EmptySplitError):
        split_counts(df, c)


def test_rmse_example(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, 6.0)], "Weekly_Sales double, Pred double")
    assert rmse(df).first()["rmse"] == pytest.approx(3.5355, abs=1e-4)


def test_latest_load_wins_ties_to_greatest_row(spark):
    t1, t2 = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    rows = [
        (1, 1, D0, 10.0, "FALSE", t1, "a"),
        (1, 1, D0, 12.0, "FALSE", t2, "b"),   # restated later: wins
        (1, 2, D0, None, "TRUE", t1, "c"),
        (1, 2, D0, 5.0, "TRUE", t1, "c"),     # same load: greater figure wins over null
        (1, None, D0, 99.0, "TRUE", t2, "z"),  # no key: left out
    ]
    df = spark.createDataFrame(rows, "Store long, Dept int, Date date, Weekly_Sales double, IsHoliday string, "
                                     "loaded_at timestamp, source_file string")
    out = {r["Dept"]: r["Weekly_Sales"] for r in current_sales(df).collect()}
    assert out == {1: 12.0, 2: 5.0}


def test_exact_weighted_quantile_equals_numpy_for_any_bucket_size(spark):
    import numpy as np

    from panelcast.operators.quantiles import exact_weighted_quantile

    rows = [(float((i * 7919) % 613) / 7.0, 1 + i % 4) for i in range(1500)] + [(None, 3)]
    df = spark.createDataFrame(rows, "x double, k long")
    expanded = np.repeat([r[0] for r in rows[:-1]], [r[1] for r in rows[:-1]])
    for q in (0.5, 0.8, 0.03):
        want = float(np.quantile(expanded, q))
        assert exact_weighted_quantile(df, "x", q, "k") == pytest.approx(want, abs=1e-12)
        assert exact_weighted_quantile(df, "x", q, "k", bucket_size=40) == pytest.approx(want, abs=1e-12)
    empty = spark.createDataFrame([(None, 1)], "x double, k long")
    assert exact_weighted_quantile(empty, "x", 0.5, "k") is None
