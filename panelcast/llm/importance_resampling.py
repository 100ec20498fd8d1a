"""Importance resampling: the documents of a corpus whose wording is most like a target's.

A text's features are its runs of one to three words, each put into one of ``BUCKETS`` buckets by
its CRC-32.  A bucket's gain is the log ratio of its shares in the target and in the corpus, and a
text's weight the sum of its features' gains.  Adding noise of the Gumbel distribution to the
weights and keeping the highest draws documents without replacement, in proportion to how much
likelier the target makes them.

The checksums of a block of texts are computed together: distinct features of equal length make up
the rows of a byte matrix, whose columns update all rows' checksums at once.

Words are compared in lower case (A-Z only).  A null text has no features.  Repeated rows count and
are weighed one by one; a null doc_id draws its noise from an empty string.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.bytespans import LOWER, Block, blocks, prefix_sums, span_hashes, words
from panelcast.llm.corpus import read_table
from panelcast.llm.storage import written

#: Bytes between words: ASCII other than letters and digits.
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

BUCKETS = 10_000

#: Longer features, which are too rare to fill a matrix, take their checksum one by one.
MATRIX_BYTES = 200


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


CRC_TABLE = _crc_table()


def crc32_of_spans(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of byte spans that aren't empty, grouped by size into matrices."""
    out = np.zeros(len(start), np.uint32)
    order = np.argsort(np.minimum(size, MATRIX_BYTES + 1).astype(np.uint8), kind="stable")
    ends = np.cumsum(np.bincount(size[order[size[order] <= MATRIX_BYTES]], minlength=MATRIX_BYTES + 1))
    for length in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
        rows = order[ends[length - 1] : ends[length]]
        matrix = sliding_window_view(data, length)[start[rows]]
        value = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(matrix.T):
            value = CRC_TABLE.take(value.astype(np.uint8) ^ column) ^ (value >> np.uint32(8))
        out[rows] = ~value
    for k in order[ends[-1] :]:
        out[k] = zlib.crc32(data[start[k] : start[k] + size[k]])
    return out


def feature_buckets(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every feature of a block, and the number of words of each text."""
    lower = LOWER[block.data]
    found = words(Block(block.first, lower, block.offsets), GAPS)
    size = found.end - found.start
    # The words again, with one space after each, so that a run of words is one span.
    begin = np.cumsum(size + 1) - size - 1
    joined = np.full(int(size.sum()) + len(size), 32, np.uint8)
    joined[np.arange(size.sum()) + np.repeat(np.arange(len(size)), size)] = lower[~GAPS[lower]]
    starts, ends, owners = [], [], []
    for run in (1, 2, 3):
        whole = np.flatnonzero(found.text[: max(0, len(size) - run + 1)] == found.text[run - 1 :])
        starts.append(begin[whole])
        ends.append((begin + size)[whole + run - 1])
        owners.append(found.text[whole])
    start, end = np.concatenate(starts), np.concatenate(ends)
    hashes = span_hashes(prefix_sums(joined), start, end)
    order = np.argsort(hashes)
    new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
    distinct = order[new]
    bucket = np.empty(len(order), np.int64)
    bucket[order] = (crc32_of_spans(joined, start[distinct], (end - start)[distinct]) % BUCKETS)[np.cumsum(new) - 1]
    return bucket, np.concatenate(owners), np.bincount(found.text, minlength=len(block.offsets) - 1)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                total += np.bincount(feature_buckets(block)[0], minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "features"])

    counts = texts.select("text").mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, features in counts.collect():
        out[bucket] = features
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target to that in the source, in thousandths."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratio = [(t + 1.0) * all_source / ((s + 1.0) * all_target) for s, t in zip(source.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def weigh_texts(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Columns doc_id, n_words, n_features and weight for every row of docs."""
    gain = gains(bucket_counts(docs), bucket_counts(target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                bucket, text, n_words = feature_buckets(block)
                rows = len(n_words)
                weight = np.bincount(text, gain[bucket], rows).astype(np.int64)
                ids = batch.column("doc_id").slice(block.first, rows)
                columns = [pa.array(c.astype(np.int64)) for c in (n_words, np.bincount(text, minlength=rows), weight)]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "n_words", "n_features", "weight"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {key}, n_words long, n_features long, weight long")


def _ranked(scored: DataFrame, share: int) -> DataFrame:
    """Number the rows 1, 2, ... by falling score and then doc_id; null beyond ``share`` percent.

    The rows are range-partitioned and sorted, and each partition counts on from those before it.
    """
    place = F.monotonically_increasing_id()
    ordered = scored.repartitionByRange(F.desc("score"), F.asc("doc_id")).sortWithinPartitions(F.desc("score"), "doc_id")
    ordered = written(ordered.withColumn("place", place), "ranked-documents")
    part = F.shiftright("place", 33)
    sizes = sorted((r.part, r.rows) for r in ordered.groupBy(part.alias("part")).agg(F.count("*").alias("rows")).collect())
    before, steps = 0, []
    for number, rows in sizes:
        steps.append((number, before))
        before += rows
    earlier = scored.sparkSession.createDataFrame(steps, "part long, earlier long")
    rank = F.col("place").bitwiseAND((1 << 33) - 1) + F.col("earlier") + 1
    # One row for each partition.
    ranked = ordered.join(F.broadcast(earlier), part == F.col("part"))
    return ranked.withColumn("rank", F.when(rank <= share * before // 100, rank)).drop("place", "part", "earlier")


def draw_like_target(docs: DataFrame, target: DataFrame, share: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``share`` percent of the documents with at least ``min_words`` words.

    Columns doc_id, n_words, n_features, weight, score and rank for every row of docs; rank is null
    for those not drawn.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = written(weigh_texts(docs, target).withColumn("score", F.col("weight") + noise), "document-weights")
    rest = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return _ranked(scored.where(F.col("n_words") >= min_words), share).unionByName(rest)


def draw_benchmark_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every document by its likeness to the benchmark texts and draw the likeliest twentieth."""
    found = draw_like_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
