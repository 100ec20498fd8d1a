"""One linear model for each group, from sums that tasks can merge.

A ridge fit needs only the products of the features and the target, summed over the group's rows.
Each task sums them for the groups it meets, Spark adds up the tasks' sums, and each group's small
system of equations is then solved by itself.  No task ever holds the rows of a group.

Features are standardised with the moments of all rows together.  The ridge penalty of a group is
the one with the least generalised cross-validation error, which follows from the same sums; it lets
groups with fewer rows than features have a sensible fit too.  In predictions a feature counts as at most
``REACH`` deviations from its mean in the group, so a value that the group never had before, such as
a covariate filled with a median, can't carry a prediction far away.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Groups whose sums a task holds before it passes them on.
GROUPS_PER_FLUSH = 2_000

PENALTIES = np.logspace(-4, 1, 16)
REACH = 4.0

MODEL = "struct<intercept:double,terms:array<struct<mean:double,deviation:double,weight:double>>>"


def ridge_by_cross_validation(products: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Mean target, and each feature's mean, deviation and weight, from summed products.

    ``products`` are those of (1, features, target).  A weight belongs to the feature after it has
    been centred and divided by its deviation; a feature that never varies has the weight 0.
    """
    n = products[0, 0]
    mean = products[0, 1:] / n
    moments = products[1:, 1:] / n - np.outer(mean, mean)
    spread = np.sqrt(np.clip(np.diag(moments), 0, None))
    spread[spread < 1e-6] = 0
    scale = np.where(spread > 0, spread, np.inf)
    moments = moments / np.outer(scale, scale)
    values, vectors = np.linalg.eigh(moments[:-1, :-1])
    values = np.clip(values, 0, None)
    along = vectors.T @ moments[:-1, -1]
    best, weights = np.inf, np.zeros(len(values))
    for penalty in PENALTIES:
        share = 1 / (values + penalty)
        fitted = along * share
        error = moments[-1, -1] - 2 * fitted @ along + (fitted**2) @ values
        left = n - 1 - (values * share).sum()
        if left > 0 and error / left**2 < best:
            best, weights = error / left**2, vectors @ fitted
    return mean[-1], mean[:-1], spread[:-1], weights * spread[-1]


def grouped_regression(rows: DataFrame, group: str, features: Sequence[str], target: str) -> DataFrame:
    """Columns: the group, ``train_rows`` and ``model``, which :func:`group_prediction` applies."""
    names = [*features, target]
    moments = rows.agg(*[F.avg(c) for c in names], *[F.stddev_pop(c) for c in names]).first()
    centre, spread = (np.array([x or 0.0 for x in part]) for part in (moments[: len(names)], moments[len(names) :]))
    spread[spread == 0] = 1.0
    size = len(names) + 1
    upper = np.triu_indices(size)
    kind = rows.schema[group].dataType.simpleString()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}

        def flushed() -> pa.RecordBatch:
            keys = pa.array(list(sums), schema.field(0).type)
            return pa.RecordBatch.from_arrays([keys, pa.array([s[upper] for s in sums.values()], pa.list_(pa.float64()))], schema=schema)

        for batch in batches:
            schema = pa.schema({group: batch.schema.field(group).type, "products": pa.list_(pa.float64())})
            values = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in names])
            values = np.column_stack([np.ones(len(values)), (values - centre) / spread])
            keys = batch.column(group).to_numpy(zero_copy_only=False)
            order = np.argsort(keys, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
                if len(own):
                    key = keys[own[0]].item()
                    sums[key] = sums.get(key, 0) + values[own].T @ values[own]
            if len(sums) > GROUPS_PER_FLUSH:
                yield flushed()
                sums.clear()
        if sums:
            yield flushed()

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for own in batch.column("products").to_pylist():
                products = np.zeros((size, size))
                products[upper] = own
                target_mean, means, deviations, weights = ridge_by_cross_validation(products + np.triu(products, 1).T)
                means, deviations = means * spread[:-1] + centre[:-1], deviations * spread[:-1]
                terms = [dict(zip(("mean", "deviation", "weight"), t, strict=True)) for t in zip(means.tolist(), deviations.tolist(), (weights * spread[-1]).tolist(), strict=True)]
                counts.append(round(own[0]))
                found.append({"intercept": target_mean * spread[-1] + centre[-1], "terms": terms})
            term = pa.struct({"mean": pa.float64(), "deviation": pa.float64(), "weight": pa.float64()})
            models = pa.array(found, pa.struct({"intercept": pa.float64(), "terms": pa.list_(term)}))
            yield pa.RecordBatch.from_arrays([batch.column(group), pa.array(counts, pa.int64()), models], [group, "train_rows", "model"])

    parts = rows.where(F.col(group).isNotNull()).select(group, *names).mapInArrow(summed, f"{group} {kind}, products array<double>")
    added = F.expr("array(" + ", ".join(f"sum(products[{k}])" for k in range(len(upper[0]))) + ")")
    return parts.groupBy(group).agg(added.alias("products")).mapInArrow(solved, f"{group} {kind}, train_rows long, model {MODEL}")


def group_prediction(model: str, features: Sequence[str]) -> Column:
    """The value that the column ``model`` gives to a row; null without a model."""
    def term(t: Column, x: Column) -> Column:
        steps = F.least(F.greatest((x - t["mean"]) / t["deviation"], F.lit(-REACH)), F.lit(REACH))
        return F.when(t["deviation"] > 0, t["weight"] * steps).otherwise(0.0)

    terms = F.zip_with(F.col(model)["terms"], F.array(*[F.col(c).cast("double") for c in features]), term)
    return F.aggregate(terms, F.col(model)["intercept"], lambda a, x: a + x)
