"""Regression trees grown from histograms: gradient boosting and random forests.

Features are cut into at most 32 bins once, and the training rows are kept as blocks of one byte per
feature.  For each level of a tree, every partition sums its rows per open node, feature and bin; the
sums of a tree meet in one task, which picks the best splits.  So a level costs one pass over bytes,
and what is shuffled depends on nodes and partitions, not on rows.  Of two nodes with the same parent
only the smaller one is summed; the other one has the rest of the parent's sums.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
# Bin limits come from about so many rows; the trees use all rows.
ROWS_FOR_BIN_LIMITS = 50_000
BLOCK_ROWS = 1 << 16
MOST_ROWS_PER_TASK = 10_000_000
# A pass for one tree over fewer rows takes less time than starting its task.
FEWEST_ROWS_PER_TASK = 500_000
# Shares of the rows below each limit: 28 equal bins, the last of them cut into ever smaller ones,
# as a few very large values make most of the squared error.
SHARES = (*np.arange(1, 28) / 28, 0.99, 0.997, 0.999, 0.9997)
# Open nodes whose sums one task holds at a time: 12 kB each with 24 features.
NODES_PER_PASS = 8_192
# Up to so many nodes, sums over the bins of two features at once still fit a core's cache.
NODES_FOR_PAIRS = 16
# Rounds after which residuals are computed from the stored rows again, so that a lost executor
# costs few rounds.
ROUNDS_PER_RESTART = 25
NO_CUT = 255

# How often a row is drawn when as many rows are drawn as there are: Poisson with mean 1, as a
# table over 16 random bits.
_shares = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)])
DRAWS = np.searchsorted(_shares, (np.arange(65_536) + 0.5) / 65_536).astype(np.uint8)


@dataclass
class Trees:
    """Nodes of one or more trees.  Rows whose bin is above ``cut`` go to ``child + 1``, others to
    ``child``; a leaf is its own child."""

    root: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @staticmethod
    def leaf() -> Trees:
        zero = np.zeros(1, np.int64)
        return Trees(zero, zero, zero + NO_CUT, zero, np.zeros(1), np.zeros(1))

    @staticmethod
    def joined(trees: list[Trees]) -> Trees:
        starts = np.cumsum([0] + [len(t.child) for t in trees[:-1]])
        moved = [replace(t, root=t.root + s, child=t.child + s) for t, s in zip(trees, starts, strict=True)]
        return Trees(*[np.concatenate([getattr(t, name) for t in moved]) for name in Trees.__dataclass_fields__])

    def nodes(self, codes: np.ndarray, depth: int, root: int = 0) -> np.ndarray:
        """The node that each row has reached after ``depth`` levels."""
        n = codes.shape[1]
        flat, at, start = codes.reshape(-1), np.arange(n), self.feature * n
        node = np.full(n, root)
        for _ in range(depth):
            node = self.child[node] + (flat[start[node] + at] > self.cut[node])
        return node

    def predict(self, codes: np.ndarray, depth: int) -> np.ndarray:
        """The sum of all trees' values for each row."""
        total = np.zeros(codes.shape[1])
        for root in self.root:
            total += self.value[self.nodes(codes, depth, root)]
        return total


def bin_limits(values: np.ndarray) -> np.ndarray:
    """Up to 31 limits, halfway between neighbouring values, that cut ``values`` near ``SHARES``."""
    distinct, counts = np.unique(values, return_counts=True)
    between = (distinct[:-1] + distinct[1:]) / 2
    if len(between) < BINS:
        return between
    upto = np.cumsum(counts)[:-1]
    return between[np.unique([np.abs(upto - share * len(values)).argmin() for share in SHARES])]


def binned(features: pa.Array, limits: list[np.ndarray]) -> np.ndarray:
    """One row of bin numbers per feature, from an array of feature lists."""
    x = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), len(limits))
    return np.stack([np.searchsorted(own, x[:, k]).astype(np.uint8) for k, own in enumerate(limits)])


def binned_rows(data: DataFrame, limits: list[np.ndarray]) -> RDD:
    """(block number, bins, label) of the columns ``x`` and ``y``, in blocks of rows."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, labels, number = [], [], TaskContext.get().partitionId() << 32

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "number": [number], "codes": [np.concatenate(codes, axis=1).tobytes()],
                "labels": [np.concatenate(labels).tobytes()]})
        for batch in batches:
            if batch.num_rows:
                codes.append(binned(batch["x"], limits))
                labels.append(batch["y"].to_numpy(zero_copy_only=False))
            if sum(map(len, labels)) >= BLOCK_ROWS:
                yield block()
                codes, labels, number = [], [], number + 1
        if labels:
            yield block()

    stored = data.mapInArrow(blocks, "number long, codes binary, labels binary")
    return stored.rdd.map(lambda r: (
        r["number"], np.frombuffer(r["codes"], np.uint8).reshape(len(limits), -1), np.frombuffer(r["labels"])))


def node_sums(blocks: list, tree: Trees, level: int, open_nodes: np.ndarray, unit: float,
              seed: tuple[int, int] | None) -> np.ndarray:
    """Row counts and value sums per feature, open node and bin; with ``seed``, over rows drawn with replacement.

    Values are summed in whole ``unit``s, so the sums don't depend on the order of the rows.
    """
    slot = np.full(len(tree.child), -1)
    slot[open_nodes] = np.arange(len(open_nodes)) * BINS
    cells = len(open_nodes) * BINS
    sums = None
    for number, codes, values in blocks:
        values = np.rint(values / unit)
        times = None
        if seed is not None:
            random = np.random.default_rng((*seed, number))
            times = DRAWS[random.integers(0, 65_536, len(values), np.uint16)]
            drawn = np.flatnonzero(times)
            codes, values, times = codes.take(drawn, axis=1), values[drawn], times[drawn].astype(float)
            values = values * times
        start = slot[tree.nodes(codes, level)]
        if start.min(initial=0) < 0:
            kept = np.flatnonzero(start >= 0)
            codes, values, start = codes.take(kept, axis=1), values[kept], start[kept]
            times = times if times is None else times[kept]
        features = len(codes)
        if len(open_nodes) > NODES_FOR_PAIRS:
            sums = np.zeros((2, features, cells)) if sums is None else sums
            for k, own in enumerate(codes):
                cell = start + own
                sums[0, k] += np.bincount(cell, times, cells)
                sums[1, k] += np.bincount(cell, values, cells)
            continue
        sums = np.zeros((2, (features + 1) // 2, cells * BINS)) if sums is None else sums
        start = start * BINS
        for k in range(0, features, 2):
            cell = start + (codes[k].astype(np.uint16) * BINS + codes[min(k + 1, features - 1)])
            sums[0, k // 2] += np.bincount(cell, times, cells * BINS)
            sums[1, k // 2] += np.bincount(cell, values, cells * BINS)
    if len(open_nodes) > NODES_FOR_PAIRS:
        return sums
    pairs = sums.reshape(2, -1, len(open_nodes), BINS, BINS)
    return np.stack([pairs.sum(axis=4), pairs.sum(axis=3)], axis=2).reshape(2, -1, cells)[:, :features]


@dataclass
class OpenNodes:
    """Nodes that may be split next.  All but a root are pairs of a lower and an upper part."""

    nodes: np.ndarray
    parent: np.ndarray | None = None
    upper_summed: np.ndarray | None = None

    @property
    def summed(self) -> np.ndarray:
        """The nodes whose rows are summed: the smaller one of each pair."""
        return self.nodes if self.parent is None else self.nodes[::2] + self.upper_summed

    def with_rest(self, sums: np.ndarray, before: np.ndarray | None) -> np.ndarray:
        """The sums of all nodes, from those of ``summed`` and of the nodes open one level earlier."""
        if self.parent is None:
            return sums
        features = sums.shape[1]
        own = sums.reshape(2, features, -1, BINS)
        rest = before.reshape(2, features, -1, BINS)[:, :, self.parent] - own
        upper = self.upper_summed[:, None]
        return np.stack([np.where(upper, rest, own), np.where(upper, own, rest)], axis=3).reshape(2, features, -1)


def best_splits(sums: np.ndarray, unit: float, min_rows: int) -> np.ndarray:
    """Per open node: feature, cut, gain, the means of the node, its lower and its upper part, and
    whether the upper part has fewer rows.

    The gain is how much the split lowers the sum of squared errors; it is 0 where no split helps.
    """
    features, cells = sums.shape[1:]
    count, total = np.cumsum(sums.reshape(2, features, cells // BINS, BINS).swapaxes(1, 2), axis=-1)
    total = total * unit
    all_count, all_total = count[..., -1:], total[..., -1:]
    rest_count, rest_total = all_count - count, all_total - total
    with np.errstate(divide="ignore", invalid="ignore"):
        before = all_total ** 2 / all_count
        gain = total ** 2 / count + rest_total ** 2 / rest_count - before
        gain[~((count >= min_rows) & (rest_count >= min_rows) & (gain > 1e-12 * before))] = 0
        best = gain.reshape(len(gain), -1).argmax(axis=1)
        feature, cut = np.divmod(best, BINS)
        at = np.arange(len(gain)), feature, cut
        return np.stack([feature, cut, gain[at], all_total[:, 0, 0] / all_count[:, 0, 0],
                         total[at] / count[at], rest_total[at] / rest_count[at], rest_count[at] < count[at]])


def with_splits(tree: Trees, open_nodes: np.ndarray, splits: np.ndarray) -> tuple[Trees, OpenNodes]:
    """The tree with the splits of its open nodes, and the new nodes."""
    value = tree.value.copy()
    value[open_nodes] = splits[3]
    parent = np.flatnonzero(splits[2] > 0)
    nodes, splits = open_nodes[parent], splits[:, parent]
    new = len(tree.child) + np.arange(2 * len(nodes))
    none = np.zeros(len(new), np.int64)
    grown = Trees(tree.root, *[np.concatenate(pair) for pair in (
        (tree.feature, none), (tree.cut, none + NO_CUT), (tree.child, new),
        (value, splits[4:6].T.reshape(-1)), (tree.gain, np.zeros(len(new))))])
    grown.feature[nodes], grown.cut[nodes], grown.gain[nodes] = splits[0], splits[1], splits[2]
    grown.child[nodes] = new[::2]
    return grown, OpenNodes(new, parent, splits[6].astype(bool))


def grow_trees(rows: RDD, seeds: list[tuple[int, int] | None], depth: int, min_rows: int, unit: float) -> list[Trees]:
    """One tree per seed over all rows, level by level; all trees share each pass as far as memory allows."""
    trees = [Trees.leaf() for _ in seeds]
    open_nodes = [OpenNodes(np.zeros(1, np.int64)) for _ in seeds]
    parts = min(len(seeds), rows.getNumPartitions())
    before: list[RDD] = []  # (tree, whether the sums are those of the level before, sums)
    alone = None

    def pass_over(chosen: list[int], level: int) -> RDD | None:
        nonlocal alone
        work = [(k, trees[k], open_nodes[k].summed, seeds[k]) for k in chosen]
        opened = {k: open_nodes[k] for k in chosen}

        def sums(blocks):
            blocks = list(blocks)
            for k, tree, nodes, seed in work if blocks else ():
                yield k, (False, node_sums(blocks, tree, level, nodes, unit, seed))

        def whole(found):
            total, earlier = {}, {}
            for k, (done, part) in found:
                if done:
                    earlier[k] = part
                else:
                    total[k] = total[k] + part if k in total else part
            for k, part in total.items():
                yield k, (True, opened[k].with_rest(part, earlier.pop(k, None)))

        found, kept = rows.mapPartitions(sums), None
        if len(seeds) == 1:  # a few hundred kB per partition, and no second stage to wait for
            (_, (_, alone)), = whole([*found.collect(), *([] if alone is None else [(0, (True, alone))])])
            best = [(0, best_splits(alone, unit, min_rows))]
        else:
            for earlier in before:
                found = found.union(earlier.filter(lambda own: own[0] in opened))
            kept = found.partitionBy(parts).mapPartitions(whole).persist(StorageLevel.MEMORY_AND_DISK)
            best = kept.mapValues(lambda own: best_splits(own[1], unit, min_rows)).collect()
        for k, splits in best:
            trees[k], open_nodes[k] = with_splits(trees[k], open_nodes[k].nodes, splits)
        return kept

    for level in range(depth):
        passes, size = [[]], 0
        for k in [k for k, own in enumerate(open_nodes) if len(own.nodes)]:
            if passes[-1] and size + len(open_nodes[k].nodes) > NODES_PER_PASS:
                passes.append([])
                size = 0
            passes[-1].append(k)
            size += len(open_nodes[k].nodes)
        kept = [pass_over(chosen, level) for chosen in passes if chosen]
        for earlier in before:
            earlier.unpersist()
        before = [own for own in kept if own is not None]
    for earlier in before:
        earlier.unpersist()
    return trees


def grow_forest(rows: RDD, trees: int, depth: int, min_rows: int, unit: float, seed: int) -> Trees:
    """Trees over rows drawn with replacement; their values sum to the mean of the trees."""
    forest = Trees.joined(grow_trees(rows, [(seed, k) for k in range(trees)], depth, min_rows, unit))
    return replace(forest, value=forest.value / trees)


def pass_tasks(rows: int, cores: int, boosting: bool) -> int:
    """Tasks of a pass: one for each core, unless its rows are too many, or too few for a single tree.

    The sums don't depend on it.  Short tasks on all cores would only hold up models that are fitted
    at the same time.
    """
    if boosting:
        cores = min(cores, math.ceil(rows / FEWEST_ROWS_PER_TASK))
    return max(1, cores, math.ceil(rows / MOST_ROWS_PER_TASK))


def less_trees(trees: Trees, depth: int) -> Callable:
    """A block with the trees' predictions taken off its values."""
    return lambda block: (block[0], block[1], block[2] - trees.predict(block[1], depth))


def boost_trees(rows: RDD, rounds: int, depth: int, min_rows: int, unit: float, rate: float) -> Trees:
    """Trees that each fit what the earlier ones leave; all but the first count by ``rate``."""
    trees: list[Trees] = []
    left, before = rows, None
    for k in range(rounds):
        tree = grow_trees(left, [None], depth, min_rows, unit)[0]
        if before is not None:
            before.unpersist()
        trees.append(replace(tree, value=tree.value * (rate if k else 1.0)))
        before = left if left is not rows else None
        if (k + 1) % ROUNDS_PER_RESTART:
            left = left.map(less_trees(trees[-1], depth))
        else:
            left = rows.map(less_trees(Trees.joined(trees), depth))
        if k + 1 < rounds:
            left.persist(StorageLevel.MEMORY_AND_DISK)
    if before is not None:
        before.unpersist()
    return Trees.joined(trees)


class TreesModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees; the prediction is the sum of their values."""

    depth = Param(Params._dummy(), "depth", "levels of the deepest tree", TypeConverters.toInt)
    limits = Param(Params._dummy(), "limits", "bin limits of each feature", TypeConverters.toList)
    nodes = Param(Params._dummy(), "nodes", "columns of the node table", TypeConverters.toList)

    @staticmethod
    def of(trees: Trees, limits: list[np.ndarray], depth: int, features: str, prediction: str) -> TreesModel:
        columns = [getattr(trees, name).tolist() for name in Trees.__dataclass_fields__]
        return TreesModel()._set(depth=depth, limits=[own.tolist() for own in limits], nodes=columns,
                                 featuresCol=features, predictionCol=prediction)

    @property
    def trees(self) -> Trees:
        return Trees(*[np.array(column) for column in self.getOrDefault("nodes")])

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the gain, as the mean over trees, summing to 1."""
        trees, features = self.trees, len(self.getOrDefault("limits"))
        tree = np.searchsorted(trees.root, np.arange(len(trees.child)), side="right") - 1
        gains = np.zeros((len(trees.root), features))
        np.add.at(gains, (tree, trees.feature), trees.gain)
        shares = gains[gains.sum(axis=1) > 0]
        shares = (shares / shares.sum(axis=1, keepdims=True)).sum(axis=0)
        return Vectors.dense(shares / (shares.sum() or 1))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, depth = self.trees, self.getOrDefault("depth")
        limits = [np.array(own) for own in self.getOrDefault("limits")]

        @F.arrow_udf("double")
        def predicted(features: pa.Array) -> pa.Array:
            return pa.array(trees.predict(binned(features, limits), depth))

        return dataset.withColumn(self.getPredictionCol(), predicted(vector_to_array(self.getFeaturesCol())))


class TreesRegressor(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed):
    """Squared-error boosting at learning rate ``rate``, or without a rate a random forest."""

    trees = Param(Params._dummy(), "trees", "number of trees", TypeConverters.toInt)
    depth = Param(Params._dummy(), "depth", "most levels of splits", TypeConverters.toInt)
    minRows = Param(Params._dummy(), "minRows", "fewest rows of a leaf", TypeConverters.toInt)
    rate = Param(Params._dummy(), "rate", "learning rate of boosting", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", seed=0,
                 trees=100, depth=6, minRows=1, rate=None):
        super().__init__()
        self._setDefault(seed=0, trees=100, depth=6, minRows=1)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> TreesModel:
        data = dataset.select(vector_to_array(self.getFeaturesCol()).alias("x"),
                              F.col(self.getLabelCol()).cast("double").alias("y"))
        n, largest = data.agg(F.count("y"), F.max(F.abs("y"))).first()
        sample = data.select("x") if n <= ROWS_FOR_BIN_LIMITS else data.select("x").sample(
            fraction=ROWS_FOR_BIN_LIMITS / n, seed=self.getSeed())
        sample = np.array([row["x"] for row in sample.collect()])
        limits = [bin_limits(own) for own in sample.T]
        # the smallest power of two whose multiples add up exactly over all rows
        unit = 2.0 ** (math.ceil(math.log2(max(largest, 1e-200))) + math.ceil(math.log2(n)) - 50)
        depth, shared = self.getOrDefault("depth"), (self.getOrDefault("minRows"), unit)
        tasks = pass_tasks(n, dataset.sparkSession.sparkContext.defaultParallelism, self.isSet("rate"))
        stored = binned_rows(data, limits).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stored.count()  # on all cores, before fewer tasks read the blocks
            rows = stored.coalesce(tasks)
            if self.isSet("rate"):
                trees = boost_trees(rows, self.getOrDefault("trees"), depth, *shared, self.getOrDefault("rate"))
            else:
                trees = grow_forest(rows, self.getOrDefault("trees"), depth, *shared, self.getSeed())
        finally:
            stored.unpersist()
        return TreesModel.of(trees, limits, depth, self.getFeaturesCol(), self.getPredictionCol())
