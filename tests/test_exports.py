"""Training from CSV exports: same results as from typed tables, unreadable lines set aside."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from panelcast.plans import exports, training
from panelcast.plans.panel import panel_before_drop
from panelcast.sources.tables import MissingInputError, load_inputs, read_features, read_sales, read_stores
from synthetic import planted_tables


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Planted tables with a store of unknown type, and the same as CSV with two made-up broken lines."""
    source, typed, text = (str(tmp_path_factory.mktemp(n)) for n in ("source", "typed", "text"))
    planted_tables(spark, source, stores=3, depts=2)
    names = {"store_sales": "train.csv", "store_features": "features.csv", "store_info": "stores.csv"}
    for name, file in names.items():
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "store_info":
            table = table.withColumn("Type", F.when(F.col("Store") != 2, F.col("Type")))
        table.write.parquet(f"{typed}/{name}.parquet")
        lines = table.select(*[F.coalesce(F.col(c).cast("string"), F.lit("NA")).alias(c) for c in table.columns])
        if name == "store_sales":
            one = lines.where("Store = 1").limit(1)
            lines = lines.union(one.withColumn("Date", F.lit("2023-02-30"))).union(one.withColumn("Dept", F.lit("NaN")))
            lines = lines.withColumnRenamed("Weekly_Sales", "weekly_sales")
        lines.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{text}/{file}")
    return typed, text


def test_panel_from_text_equals_panel_from_tables(spark, folders):
    typed, text = folders
    tables = read_sales(spark, f"{text}/train.csv"), read_features(spark, f"{text}/features.csv"), read_stores(spark, f"{text}/stores.csv")
    found, expected = panel_before_drop(*tables), panel_before_drop(*load_inputs(spark, typed))
    assert expected.where("Type IS NULL").count() > 0
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0


def test_run_from_exports(spark, folders, monkeypatch):
    typed, text = folders
    monkeypatch.setattr(training, "candidate_estimators", lambda forest_depth=10: [
        ("LinearRegression", training.linear_regression), ("RandomForest", lambda: training.random_forest(depth=3, trees=3))])
    found = {r.model: r for r in exports.csv_forecast_run(spark, text).collect()}
    board = {r.model: r.rmse for r in training.compare_models(spark, typed).collect()}
    assert {m: r.rmse for m, r in found.items()} == pytest.approx(board)
    assert {r.quarantined_rows for r in found.values()} == {2}
    best = min(board, key=board.get)
    assert [m for m, r in found.items() if r.is_best or r.model_path] == [best]
    assert found[best].model_path.endswith(f"best_model_{best}")
    run = training.training_run(spark, typed)
    again = PipelineModel.load(found[best].model_path).transform(run.test).select(*training.SCORED_COLUMNS)
    predictions = [{r[:3]: r.Pred for r in scored.collect()} for scored in (again, run.scored(run.best))]
    assert predictions[0] == pytest.approx(predictions[1])


def test_missing_export(spark, scratch):
    with pytest.raises(MissingInputError, match="store_sales"):
        exports.csv_forecast_run(spark, scratch)
