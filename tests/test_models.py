"""Model tests on a planted signal."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from panelcast.config import FEATURES, TARGET
from panelcast.plans import training
from synthetic import planted_tables


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    return planted_tables(spark, str(tmp_path_factory.mktemp("planted")), stores=4, depts=3)


@pytest.fixture(scope="module")
def run(spark, planted):
    return training.training_run(spark, planted, reuse=False)


def test_least_squares_matches_numpy(spark):
    rows = [(float(i), float(i % 7), 3.0 + 2.0 * i - (i % 7)) for i in range(50)]
    df = spark.createDataFrame(rows, "a double, b double, Weekly_Sales double")
    df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    m = training.linear_regression().fit(df)
    assert m.intercept == pytest.approx(3.0, abs=1e-5)
    assert list(m.coefficients) == pytest.approx([2.0, -1.0], abs=1e-5)


def test_every_candidate_beats_the_training_mean(spark, run):
    panel = spark.read.parquet(run.panel_path)
    train, test = training.time_split(panel, run.cutoff)
    mean = train.agg(F.avg(TARGET)).first()[0]
    base = test.agg(F.sqrt(F.avg(F.pow(F.col(TARGET) - mean, 2)))).first()[0]
    assert [r.model for r in run.trained] == ["LinearRegression", "RandomForest", "BoostedTreesDeep",
                                              "BoostedTreesLight"]
    for r in run.trained:
        assert r.rmse < 0.5 * base, (r.model, r.rmse, base)


def test_linear_predictions_equal_exact_least_squares(spark, run):
    panel = spark.read.parquet(run.panel_path)
    train, test = training.time_split(panel, run.cutoff)
    tr = train.select(*FEATURES, TARGET).toPandas()
    te = test.select(*FEATURES, TARGET).toPandas()
    x, y = tr[list(FEATURES)].to_numpy(float), tr[TARGET].to_numpy()
    mu, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1
    beta = np.linalg.lstsq(np.c_[np.ones(len(x)), (x - mu) / sd], y, rcond=None)[0]
    pred = np.c_[np.ones(len(te)), (te[list(FEATURES)].to_numpy(float) - mu) / sd] @ beta
    exact = float(np.sqrt(np.mean((pred - te[TARGET].to_numpy()) ** 2)))
    lr = next(r for r in run.trained if r.model == "LinearRegression")
    # equal up to rounding relative to the spread of the label
    assert lr.rmse == pytest.approx(exact, rel=1e-6, abs=1e-8 * float(np.std(y)))


def test_best_is_lowest_rmse_with_ties_to_first(run):
    best = run.best
    assert best.rmse == min(r.rmse for r in run.trained)
    tie = training.TrainingRun("", 0.0, 0, 0, 0, 0, None, [
        training.CandidateResult(1, "A", 1.0, None), training.CandidateResult(2, "B", 1.0, None)])
    assert tie.best.model == "A"


def test_failing_candidate_is_skipped(spark, planted):
    def broken():
        raise RuntimeError("cannot build this estimator")

    run = training.training_run(spark, planted, [("Broken", broken), ("LinearRegression", training.linear_regression)],
                                reuse=False)
    board = {r["model"]: r for r in run.leaderboard(spark).collect()}
    assert board["Broken"]["rmse"] is None and "cannot build" in board["Broken"]["error"]
    assert board["LinearRegression"]["error"] is None
    with pytest.raises(training.NoModelTrainedError):
        training.training_run(spark, planted, [("Broken", broken)], reuse=False)


def test_saved_model_reloads_with_identical_predictions(spark, run, tmp_path):
    best = run.best
    path, saved = training.save_model(spark, best, str(tmp_path))
    assert saved and path.endswith(f"best_model_{best.model}")
    before = run.scored(best).select("Store", "Dept", "Date", "Pred")
    after = training.load_model(spark, path).transform(run.test).select("Store", "Dept", "Date", "Pred")
    diff = before.join(after.withColumnRenamed("Pred", "P2"), ["Store", "Dept", "Date"])
    assert diff.count() == run.test_rows
    assert diff.where(F.col("Pred") != F.col("P2")).count() == 0
    with pytest.raises(training.MissingModelError):
        training.load_model(spark, str(tmp_path / "nothing_here"))


def test_every_test_row_scored_once(run):
    scored = run.scored(run.best)
    assert scored.count() == run.test_rows
    assert scored.select("Store", "Dept", "Date").distinct().count() == run.test_rows


def test_least_squares_alone_does_not_shuffle_the_training_rows(spark, planted, monkeypatch):
    laid_out, layout = [], training.training_layout
    monkeypatch.setattr(training, "training_layout", lambda *args: laid_out.append(args) or layout(*args))
    forest = ("RandomForest", lambda: training.random_forest(2, trees=2))
    for candidates in ([("LinearRegression", training.linear_regression)], [forest]):
        assert training.training_run(spark, planted, candidates, reuse=False).trained
        assert len(laid_out) == (candidates == [forest])
