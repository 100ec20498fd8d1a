"""Tree learners on small planted tables."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from panelcast.operators import trees
from panelcast.operators.trees import TreesModel, TreesRegressor


@pytest.fixture(scope="module")
def steps(spark):
    """The label depends on two of three features; a few rows are far larger than the others."""
    x = np.random.default_rng(3).uniform(0, 1, (3000, 3))
    y = np.where(x[:, 0] > 0.5, 100.0, 0.0) + np.where(x[:, 1] > 0.25, 10.0, 0.0)
    y[x[:, 0] > 0.999] += 100_000
    rows = [(i, *map(float, own), float(v)) for i, (own, v) in enumerate(zip(x, y, strict=True))]
    df = spark.createDataFrame(rows, "id int, a double, b double, c double, label double")
    return df.withColumn("features", array_to_vector(F.array("a", "b", "c"))).persist()


def predictions(model, df) -> dict:
    return {r["id"]: r["prediction"] for r in model.transform(df).collect()}


def test_one_tree_matches_a_plain_search(steps):
    model = TreesRegressor(trees=1, depth=1, rate=0.3, minRows=20).fit(steps)
    x = np.array([[r["a"], r["b"], r["c"]] for r in steps.collect()])
    y = np.array([r["label"] for r in steps.collect()])
    errors = {(k, cut): sum(np.var(part) * len(part) for part in (y[own <= cut], y[own > cut]))
              for k, own in enumerate(x.T) for cut in trees.bin_limits(own) if 20 <= (own <= cut).sum() <= len(y) - 20}
    best = min(errors, key=errors.get)
    low = x[:, best[0]] <= best[1]
    found = predictions(model, steps)
    assert [found[i] for i in range(len(y))] == pytest.approx(np.where(low, y[low].mean(), y[~low].mean()), rel=1e-6)


def test_trees_do_not_depend_on_partitions(steps, monkeypatch):
    monkeypatch.setattr(trees, "ROUNDS_PER_RESTART", 2)
    fit = TreesRegressor(trees=5, depth=3, rate=0.3)
    assert predictions(fit.fit(steps.repartition(5)), steps) == predictions(fit.fit(steps.coalesce(1)), steps)


def test_same_seed_gives_the_same_trees_when_bin_limits_come_from_a_sample(steps, monkeypatch):
    monkeypatch.setattr(trees, "ROWS_FOR_BIN_LIMITS", 300)
    fit = TreesRegressor(trees=3, depth=3, rate=0.3)
    assert predictions(fit.fit(steps), steps) == predictions(fit.fit(steps), steps)


@pytest.mark.parametrize("pairs", [0, 16])
def test_sums_of_larger_parts_are_the_rest_of_their_parents(monkeypatch, pairs):
    monkeypatch.setattr(trees, "NODES_FOR_PAIRS", pairs)
    random = np.random.default_rng(5)
    blocks = [(0, random.integers(0, 32, (3, 2000)).astype(np.uint8), random.integers(0, 100, 2000).astype(float))]
    tree, found, open_nodes = trees.Trees.leaf(), None, trees.OpenNodes(np.zeros(1, np.int64))
    for level in range(4):
        summed = trees.node_sums(blocks, tree, level, open_nodes.summed, 1.0, None)
        assert level == 0 or summed[0, 0].sum() <= 1000
        found = open_nodes.with_rest(summed, found)
        assert np.array_equal(found, trees.node_sums(blocks, tree, level, open_nodes.nodes, 1.0, None))
        tree, open_nodes = trees.with_splits(tree, open_nodes.nodes, trees.best_splits(found, 1.0, 1))


def test_passes_over_few_rows_leave_cores_to_other_fits():
    assert [trees.pass_tasks(rows, 8, True) for rows in (100, 1_800_000, 9_000_000, 100_000_000)] == [1, 4, 8, 10]
    assert trees.pass_tasks(1_800_000, 8, False) == 8


def test_forest_ranks_features_and_reloads(steps, monkeypatch, tmp_path):
    normal = steps.where("label < 1000")
    monkeypatch.setattr(trees, "NODES_PER_PASS", 3)
    model = TreesRegressor(trees=5, depth=4).fit(normal)
    a, b, c = model.featureImportances
    assert a > b > c and a + b + c == pytest.approx(1)
    found = predictions(model, normal)
    assert np.mean([abs(found[r["id"]] - r["label"]) for r in normal.collect()]) < 5
    model.write().save(str(tmp_path / "model"))
    assert predictions(TreesModel.load(str(tmp_path / "model")), normal) == found
