"""Quality score: an additive model of text statistics with pairwise interactions.

Each statistic is cut into quantile bins and owns a table of log odds, one value per bin.
Boosting cycles over the statistics: in turn each fits a shallow tree to what the others leave
unexplained and adds the tree's leaves to its table.  The pairs of statistics that still
explain most then get two-dimensional tables in the same way.  A score is the sum of one table
value per statistic and pair, so the model can be read and edited as plain tables.

A null or empty text has all statistics zero and is scored like any other.  Repeated rows get
equal scores.  Without labels of both classes every text gets the share of good labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.bytespans import Block, blocks, chain, word_hashes, words
from panelcast.llm.corpus import in_fold, labelled_texts, read_table

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>!@^~{}[]\\_=+", np.uint8))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_POINTS = np.isin(np.arange(256), np.frombuffer(b".,;:?", np.uint8))

STATISTICS = (
    "log_words", "word_bytes", "symbol_share", "upper_share", "digit_share", "point_share", "symbol_word_share",
    "distinct_share", "repeated_next_share", "repeated_pair_share", "short_word_share", "words_per_line", "longest_word",
)


def text_statistics(block: Block) -> np.ndarray:
    """One row of ``STATISTICS`` for each text of the block, from its whole text."""
    rows = len(block.offsets) - 1
    found = words(block)
    hashes = word_hashes(block, found)
    owner, length = found.text, found.end - found.start
    count = np.bincount(owner, minlength=rows)
    size = np.maximum(np.diff(block.offsets), 1)
    per_word = np.maximum(count, 1)

    def share(table: np.ndarray) -> np.ndarray:
        seen = np.r_[0, np.cumsum(table[block.data])]
        return np.diff(seen[block.offsets]) / size

    def distinct(keys: np.ndarray, texts: np.ndarray) -> np.ndarray:
        order = np.unique(keys ^ (texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
        return np.bincount(texts[order], minlength=rows)

    same = owner[1:] == owner[:-1]
    pairs = chain(hashes, 2)[same] if len(hashes) > 1 else hashes[:0]
    longest = np.zeros(rows)
    np.maximum.at(longest, owner, length)
    lines = np.diff(np.r_[0, np.cumsum(block.data == 10)][block.offsets]) + 1
    return np.column_stack([
        np.log1p(count),
        np.bincount(owner, length, rows) / per_word,
        share(_SYMBOLS), share(_UPPER), share(_DIGIT), share(_POINTS),
        np.bincount(owner[_SYMBOLS[block.data[found.end - 1]]], minlength=rows) / per_word if len(owner) else np.zeros(rows),
        distinct(hashes, owner) / per_word,
        np.bincount(owner[1:][same & (hashes[1:] == hashes[:-1])], minlength=rows) / per_word,
        1 - (distinct(pairs, owner[1:][same]) + 1) / per_word,
        np.bincount(owner[length <= 3], minlength=rows) / per_word,
        count / lines,
        np.log1p(longest),
    ])


@dataclass
class AdditiveModel:
    """Bin edges per statistic, a table per statistic and per pair, and the intercept."""

    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    intercept: float = 0.0

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, v, "right") for e, v in zip(self.edges, values.T, strict=True)])

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.intercept)
        if self.edges and len(values):
            at = self.bins(values)
            for k, table in enumerate(self.tables):
                total += table[at[:, k]]
            for (i, j), table in self.pairs.items():
                total += table[at[:, i], at[:, j]]
        return total


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + 1.0)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf value of every bin, of a regression tree that splits the ordered bins."""
    if depth and len(slope) > 1:
        left, left_weight = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
        gains = _gain(left, left_weight) + _gain(slope.sum() - left, weight.sum() - left_weight)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(slope.sum(), weight.sum()) + 1e-9:
            return np.r_[_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)]
    return np.full(len(slope), slope.sum() / (weight.sum() + 1.0))


def _quadrants(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Best cut of a two-dimensional table into four leaves: its gain and the leaf values."""
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def corners(t: np.ndarray) -> tuple[np.ndarray, ...]:
        low = t[:-1, :-1]
        return low, t[:-1, -1:] - low, t[-1:, :-1] - low, t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + low

    gains = sum(_gain(a, b) for a, b in zip(corners(s), corners(w), strict=True))
    if not gains.size:
        return 0.0, np.zeros_like(slope)
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    out = np.empty_like(slope)
    for rows in (slice(None, i + 1), slice(i + 1, None)):
        for columns in (slice(None, j + 1), slice(j + 1, None)):
            out[rows, columns] = slope[rows, columns].sum() / (weight[rows, columns].sum() + 1.0)
    return float(gains[i, j]), out


def fit(values: np.ndarray, label: np.ndarray, bins: int = 32, rounds: int = 200, pairs: int = 6, rate: float = 0.1) -> AdditiveModel:
    """Boost tables for the log odds of label 1 (int 0 or 1), one row of ``values`` per label."""
    good = label.sum()
    share = (good + 0.5) / (len(label) + 1)
    model = AdditiveModel(intercept=float(np.log(share / (1 - share))))
    if not 0 < good < len(label):
        return model
    inner = np.linspace(0, 1, bins + 1)[1:-1]
    model.edges = [np.unique(np.quantile(v, inner, method="higher")) for v in values.T]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    at = model.bins(values)
    total = np.full(len(label), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return label - chance, chance * (1 - chance)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            slope, weight = slopes()
            step = rate * _tree(np.bincount(at[:, k], slope, len(table)), np.bincount(at[:, k], weight, len(table)), 2)
            table += step
            total += step[at[:, k]]

    def grid(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        cell = at[:, i] * shape[1] + at[:, j]
        slope, weight = slopes()
        return _quadrants(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (slope, weight)))

    ranked = sorted(combinations(range(len(model.tables)), 2), key=lambda p: (-grid(*p)[0], p))[:pairs]
    model.pairs = {(i, j): np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in ranked}
    for _ in range(rounds // 2):
        for (i, j), table in model.pairs.items():
            step = rate * grid(i, j)[1]
            table += step
            total += step[at[:, i], at[:, j]]
    return model


def fit_texts(labelled: DataFrame) -> AdditiveModel:
    """Fit on columns text and label.  The caller bounds the rows; only statistics are fetched."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [text_statistics(b) for b in blocks(batch.column("text"))]
            rows = np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)))
            yield pa.RecordBatch.from_arrays([batch.column("label"), *map(pa.array, rows.T)], ["label", *STATISTICS])

    columns = ", ".join(f"{name} double" for name in STATISTICS)
    rows = labelled.mapInArrow(measured, f"label int, {columns}").toPandas().sort_values(["label", *STATISTICS])
    return fit(rows[list(STATISTICS)].to_numpy(float), rows["label"].to_numpy(int))


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """Probability (0 to 1) that the text is of good quality."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.log_odds(text_statistics(b)) for b in blocks(texts)]
        return pa.array(1 / (1 + np.exp(-np.concatenate(parts))) if parts else [], pa.float64())

    return score(text)


def learn_quality(docs: DataFrame, labels: DataFrame, training_rows: int = 20_000) -> AdditiveModel:
    """Fit on at most ``training_rows`` labelled documents outside the held-out third."""
    return fit_texts(labelled_texts(docs, labels, "quality", training_rows))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; ``predicted`` is 1 from a score of 0.5."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
