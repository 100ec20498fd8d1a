"""Toxicity score: a linear classifier over character n-grams scaled by class log-count ratios.

Fitting counts, over labelled texts, in how many toxic and other texts each hashed n-gram
occurs.  The log ratio of the two smoothed shares scales the n-gram's presence feature; only
n-grams whose ratio is clearly not chance are kept.  Logistic regression with an L2 penalty
then weighs the scaled features.  Scoring looks every n-gram of a text up in one table.

A null or empty text has no n-grams and gets the score of the intercept.  Repeated rows get
equal scores.  Without labels of both classes, every text gets the share of toxic labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.bytespans import LOWER, Block, blocks, mix
from panelcast.llm.corpus import in_fold, labelled_texts, read_table

SIZES = (3, 4, 5)
BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by hashed n-gram (zero: not a feature) and the intercept, both in log odds."""

    weights: np.ndarray
    intercept: float


def _ngrams(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the hash bucket at each character and the characters' texts."""
    data = LOWER[block.data]
    starts = (data & 0xC0) != 0x80
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
    before = np.r_[0, np.cumsum(starts)]
    text = np.repeat(np.arange(len(block.offsets) - 1), np.diff(before[block.offsets]))
    for size in SIZES:
        count = len(points) - size + 1
        if count <= 0:
            return
        value = points[:count].copy()
        for k in range(1, size):
            value *= np.uint64(0x100000001B3)
            value += points[k : k + count]
        whole = text[:count] == text[size - 1 :]
        yield np.where(whole, mix(value + np.uint64(size << 56)) >> np.uint64(64 - BITS), 0).astype(np.int32), text[:count]


def _present(block: Block, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, bucket) pairs of a block, of the ``wanted`` buckets only where given."""
    keys = []
    for bucket, text in _ngrams(block):
        at = np.flatnonzero(bucket if wanted is None else wanted[bucket])
        keys.append((text[at].astype(np.int64) << BITS) + bucket[at])
    found = np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
    return found >> BITS, found & ((1 << BITS) - 1)


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of either class that hold each bucket's n-grams; bucket 0 counts the texts."""
    counts = np.zeros((2, 1 << BITS), np.int64)
    for batch in batches:
        label = batch.column("label").to_numpy(zero_copy_only=False)
        for block in blocks(batch.column("text")):
            own = label[block.first : block.first + len(block.offsets) - 1]
            text, bucket = _present(block)
            for kind in (0, 1):
                counts[kind] += np.bincount(bucket[own[text] == kind], minlength=1 << BITS)
                counts[kind, 0] += (own == kind).sum()
    some = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[0, some]), pa.array(counts[1, some])], ["bucket", "others", "toxic"])


def _fit_logistic(text: np.ndarray, feature: np.ndarray, scale: np.ndarray, label: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Accelerated gradient descent on the penalised log loss of sparse rows."""
    value = scale[feature]
    rows = len(label)

    def product(weight: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(text, value * weight[feature], rows) + bias

    def transposed(error: np.ndarray) -> np.ndarray:
        return np.bincount(feature, value * error[text], len(scale))

    ahead, ahead_bias, norm = np.ones(len(scale)), 1.0, 1.0
    for _ in range(15):  # power iteration for the steepest curvature
        error = product(ahead / norm, ahead_bias / norm)
        ahead, ahead_bias = transposed(error), error.sum()
        norm = float(np.hypot(np.linalg.norm(ahead), ahead_bias))
    rate = 1 / (1.1 * norm / 4 + penalty)
    weight, bias = np.zeros(len(scale)), 0.0
    ahead, ahead_bias = weight, bias
    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(product(ahead, ahead_bias), -30, 30))) - label
        new, new_bias = ahead - rate * (transposed(error) + penalty * ahead), ahead_bias - rate * error.sum()
        momentum = step / (step + 3)
        ahead, ahead_bias = new + momentum * (new - weight), new_bias + momentum * (new_bias - bias)
        weight, bias = new, new_bias
    return weight, bias


def fit(labelled: DataFrame, features: int = 2048, penalty: float = 1.0, steps: int = 200) -> ToxicityModel:
    """Learn from columns text and label (0 or 1).  The caller bounds the number of rows.

    At most ``features`` n-grams are kept, those whose log ratio lies farthest from zero in
    standard errors (at least 2.5).  The driver gets one count per hash bucket, and these n-grams.
    """
    counts = (
        labelled.repartition(8)
        .mapInArrow(_class_counts, "bucket long, others long, toxic long")
        .groupBy("bucket")
        .agg(F.sum("others").alias("others"), F.sum("toxic").alias("toxic"))
    )
    table = counts.toPandas().sort_values("bucket")
    bucket, others, toxic = (table[c].to_numpy(np.int64) for c in ("bucket", "others", "toxic"))
    weights = np.zeros(1 << BITS, np.float32)
    all_others, all_toxic = (int(c[bucket == 0].sum()) for c in (others, toxic))
    if not all_others or not all_toxic:
        share = (all_toxic + 0.5) / (all_others + all_toxic + 1)
        return ToxicityModel(weights, float(np.log(share / (1 - share))))
    scale = np.log((toxic + 1) / (all_toxic + 2)) - np.log((others + 1) / (all_others + 2))
    errors = np.abs(scale) / np.sqrt(1 / (toxic + 1) + 1 / (others + 1)) * (bucket > 0)
    kept = np.argsort(-errors, kind="stable")[:features]
    kept = kept[errors[kept] >= 2.5]
    bucket, scale = bucket[kept], scale[kept]
    place = np.full(1 << BITS, -1, np.int32)
    place[bucket] = np.arange(len(bucket))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list = [[]] * batch.num_rows
            for block in blocks(batch.column("text")):
                text, own = _present(block, place >= 0)
                parts = np.split(place[own], np.searchsorted(text, np.arange(1, len(block.offsets) - 1)))
                found[block.first : block.first + len(parts)] = parts
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.int32()))], ["label", "features"])

    rows = labelled.mapInArrow(held, "label int, features array<int>").toArrow()
    lists = rows["features"].combine_chunks()
    text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    learnt, bias = _fit_logistic(text, lists.flatten().to_numpy(), scale, rows["label"].to_numpy().astype(float), penalty, steps)
    weights[bucket] = learnt * scale
    return ToxicityModel(weights, float(bias))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability (0 to 1) that the text is toxic."""
    wanted = model.weights != 0

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margin = np.full(len(texts), model.intercept)
        for block in blocks(texts):
            owner, bucket = _present(block, wanted)
            margin[block.first : block.first + len(block.offsets) - 1] += np.bincount(owner, model.weights[bucket], len(block.offsets) - 1)
        return pa.array(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

    return score(text)


def score_toxicity(spark: SparkSession, data_dir: str, training_rows: int = 20_000) -> DataFrame:
    """Toxicity of every document; ``predicted`` is 1 from a score of 0.7.

    Learns from at most ``training_rows`` labelled documents outside the held-out third.
    """
    docs = read_table(spark, data_dir, "documents")
    model = fit(labelled_texts(docs, read_table(spark, data_dir, "labels"), "toxic", training_rows))
    scored = docs.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
