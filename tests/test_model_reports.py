"""Laws of the model reports, on a planted signal with quick candidate settings.

Model quality with the full settings is tested in test_models.py; here only
the wiring of scores, totals, breakdowns, saving and reloading is checked.
"""

import pytest
from pyspark.sql import functions as F

from panelcast.plans import training
from synthetic import planted_tables


def _quick():
    return [
        ("LinearRegression", training.linear_regression),
        ("RandomForest", lambda: training.random_forest(depth=4, trees=5)),
        ("BoostedTreesDeep", lambda: training.boosted_trees_deep(rounds=5)),
        ("BoostedTreesLight", lambda: training.boosted_trees_light(rounds=5)),
    ]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    return planted_tables(spark, str(tmp_path_factory.mktemp("planted_reports")), stores=3, depts=2)


@pytest.fixture(autouse=True)
def quick_candidates(monkeypatch):
    monkeypatch.setattr(training, "candidate_estimators", lambda forest_depth=10: _quick())


def test_scores_totals_and_breakdowns(spark, planted):
    board = {r["model"]: r for r in training.compare_models(spark, planted).collect()}
    assert [board[m]["position"] for m in ("LinearRegression", "RandomForest", "BoostedTreesDeep",
                                           "BoostedTreesLight")] == [1, 2, 3, 4]
    best = training.select_best_model(spark, planted).first()
    assert best["rmse"] == min(r["rmse"] for r in board.values())
    scored = training.score_test_rows(spark, planted)
    n = scored.count()
    assert scored.select("Store", "Dept", "Date").distinct().count() == n
    assert {r["model"] for r in scored.select("model").distinct().collect()} == {best["model"]}
    total = scored.agg(F.sum("Weekly_Sales")).first()[0]
    avp = training.actual_vs_predicted(spark, planted)
    assert avp.agg(F.sum("actual")).first()[0] == pytest.approx(total)
    assert avp.agg(F.sum("rows")).first()[0] == n
    per_store = training.per_store_rmse(spark, planted)
    assert per_store.agg(F.sum("rows")).first()[0] == n
    per_dept = training.per_dept_rmse(spark, planted)
    assert per_dept.agg(F.sum("rows")).first()[0] == n
    series = training.series_level_baselines(spark, planted).toPandas()
    assert series["rows"].sum() == n
    assert ((series["rmse_model"] ** 2 * series["rows"]).sum() / n) ** 0.5 == pytest.approx(best["rmse"])
    assert series[["rmse_seasonal_naive", "rmse_mean"]].notna().all(axis=None)


def test_training_run_saves_and_reloads(spark, planted, tmp_path):
    board = training.forecast_training_run(spark, planted, out_dir=str(tmp_path / "run")).collect()
    assert sum(r["is_best"] for r in board) == 1
    assert len({(r["train_rows"], r["test_rows"]) for r in board}) == 1
    saved = training.save_best_model(spark, planted).first()
    assert saved["saved"] is True
    reloaded = training.reload_and_score(spark, planted)
    scored = training.score_test_rows(spark, planted)
    joined = reloaded.join(scored.withColumnRenamed("Pred", "P0"), ["Store", "Dept", "Date"])
    assert joined.count() == scored.count() == reloaded.count()
    assert joined.where(F.col("Pred") != F.col("P0")).count() == 0
    with pytest.raises(training.MissingModelError):
        training.reload_and_score(spark, planted, model_path=str(tmp_path / "missing"))


def test_dashboard_actuals_do_not_depend_on_the_model(spark, planted, tmp_path):
    dash = training.dashboard_model_comparison(spark, planted, out_dir=str(tmp_path / "dash"))
    per_model = dash.groupBy("model").agg(F.sum("actual").alias("a"), F.countDistinct("rmse").alias("r")).collect()
    assert len(per_model) == 4
    assert len({round(r["a"], 6) for r in per_model}) == 1
    assert all(r["r"] == 1 for r in per_model)


def test_backtest_ranks_each_origin(spark, planted):
    bt = training.rolling_origin_backtest(spark, planted).collect()
    origins = {r["origin"] for r in bt}
    assert origins == {1, 2, 3}
    for o in origins:
        ranks = sorted(r["rank"] for r in bt if r["origin"] == o)
        assert ranks == list(range(1, len(ranks) + 1))


def test_lag_features_add_accuracy_on_a_seasonal_signal(spark, planted):
    rows = {r["feature_set"]: r for r in training.lag_feature_gain(spark, planted).collect()}
    assert rows["calendar_and_covariates"]["features"] == 12 and rows["all_features"]["features"] == 24
    assert rows["all_features"]["rmse"] < rows["calendar_and_covariates"]["rmse"]
    assert rows["calendar_and_covariates"]["gain"] == 0.0


def test_forest_importances_cover_every_feature(spark, planted):
    imp = training.forest_feature_importance(spark, planted, depth=4).collect()
    assert len(imp) == 24 and sorted(r["rank"] for r in imp) == list(range(1, 25))
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)


def test_backtest_origins_move_forward(spark, planted):
    bt = training.rolling_origin_backtest(spark, planted).collect()
    cut = {r["origin"]: r["cutoff_date"] for r in bt}
    train = {r["origin"]: r["train_rows"] for r in bt}
    assert cut[1] < cut[2] < cut[3] and train[1] < train[2] < train[3]


def test_new_files_change_the_scored_rows(spark, planted, tmp_path):
    from panelcast.sources.tables import table_path

    folder = str(tmp_path / "landing")
    for name in ("store_sales", "store_features", "store_info"):
        rows = spark.read.parquet(table_path(planted, name))
        (rows.where("Store > 1") if name == "store_sales" else rows).write.parquet(table_path(folder, name))
    before = training.linear_regression_model(spark, folder).count()
    fits = len(training._FITS)
    assert training.linear_regression_model(spark, folder).count() == before
    assert len(training._FITS) == fits
    late = spark.read.parquet(table_path(planted, "store_sales")).where("Store = 1")
    late.write.mode("append").parquet(table_path(folder, "store_sales"))
    assert training.linear_regression_model(spark, folder).count() > before
    with pytest.raises(training.MissingModelError):
        training.reload_and_score(spark, folder)


def test_training_layout_depends_on_rows_alone(spark, monkeypatch):
    rows = spark.range(60_000).selectExpr("id % 50 AS Store", "id % 7 AS Dept", "date'2024-01-05' AS Date")
    assert training.training_layout(spark, rows, 60_000).rdd.getNumPartitions() == 3


def test_partitions_of_a_large_training_set_grow_in_size_not_in_number():
    assert [training.training_partitions(n) for n in (0, 25_000, 60_000, 600_000)] == [1, 1, 3, 24]
    assert training.training_partitions(18_000_000) == 24
    assert training.training_partitions(110_000_000) == 44
