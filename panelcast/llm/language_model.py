"""Language-model score: word bigrams by deleted interpolation.

A word's probability mixes three estimates: its share after the previous word, its share of all
words, and an even share for every known or unknown word.  The mixture weights depend on how
often the previous word was seen.  They are learned by expectation-maximisation on a held-out
tenth of the training texts, with counts from the rest; the final counts use all of them.

Texts are kept in blocks: the distinct words of some megabytes of text, and each token as a number
among them.  Every block asks for the corpus counts of its distinct words and bigrams once.
The questions are dealt out by hash, so each count is summed in one place from one number per block,
however common the word is.  A place gets about ``KEYS`` questions at most, so its memory doesn't grow with the
corpus.  The table of blocks is stored by block number, so joining the answers to it moves only the
answers.

Words are compared by 64-bit hashes.  A null text is empty and consists of its end token; repeated
rows count and are scored one by one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.bytespans import blocks, mix, word_hashes, words
from panelcast.llm.corpus import in_fold, read_table
from panelcast.llm.packing import pack, unpack
from panelcast.plans.output import run_folder

END = np.uint64(0x5A17_B0C3_9E21_7D44)

#: Words or pairs that one task counts at a time.
KEYS = 1_000_000

#: Text of a block.
BLOCK_BYTES = 3_000_000

#: Buckets that Spark allows a table by default.
MOST_BUCKETS = 100_000

HELD_OUT, WEIGHTS, COUNTS = 0, 1, 2
BLOCK = "block long, texts array<struct<doc_id:long,part:int,n_tokens:int>>, vocabulary binary, tokens binary"


class Block(NamedTuple):
    """Sorted distinct words and bigrams of a block, and each token's place among them."""

    words: np.ndarray
    pairs: np.ndarray
    word: np.ndarray
    context: np.ndarray
    pair: np.ndarray
    part: np.ndarray
    text: np.ndarray


def _tokens(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of whole texts, each text closed by ``END``, and the texts' numbers of tokens.

    The bytes are hashed in smaller parts, since hashing takes many times their memory.
    """
    counts, tokens, size = [], [], 0
    for block in blocks(column):
        found = words(block)
        counts.append(np.bincount(found.text, minlength=len(block.offsets) - 1) + 1)
        tokens.append(np.full(counts[-1].sum(), END))
        tokens[-1][np.arange(len(found.text)) + found.text] = word_hashes(block, found)
        size += len(block.data)
        if size >= BLOCK_BYTES or block.first + len(counts[-1]) == len(column):
            yield np.concatenate(counts), np.concatenate(tokens)
            counts, tokens, size = [], [], 0


def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (doc_id, part, text) to blocks."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids, parts, first = batch.column("doc_id").to_pylist(), batch.column("part").to_pylist(), 0
        for count, tokens in _tokens(batch.column("text")):
            distinct, places, often = np.unique(tokens, return_inverse=True, return_counts=True)
            order = np.argsort(-often, kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            texts = [{"doc_id": ids[k], "part": parts[k], "n_tokens": int(n)} for k, n in enumerate(count, first)]
            yield pa.RecordBatch.from_pylist(
                [{"block": number, "texts": texts, "vocabulary": pack(distinct[order], 8), "tokens": pack(rank[places], 4)}],
                pa.schema({
                    "block": pa.int64(),
                    "texts": pa.list_(pa.struct({"doc_id": pa.int64(), "part": pa.int32(), "n_tokens": pa.int32()})),
                    "vocabulary": pa.binary(),
                    "tokens": pa.binary(),
                }),
            )
            number, first = number + 1, first + len(count)
        pa.default_memory_pool().release_unused()


def _open(row: dict) -> Block:
    vocabulary = unpack(row["vocabulary"], 8)
    order = np.argsort(vocabulary)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    word = rank[unpack(row["tokens"], 4).astype(np.int64)]
    distinct = vocabulary[order]
    end = int(np.searchsorted(distinct, END))
    context = np.r_[end, word[:-1]]
    keys = mix(distinct[context] * np.uint64(0x9E3779B97F4A7C15) + mix(distinct[word]))
    pairs, pair = np.unique(keys, return_inverse=True)
    count = [t["n_tokens"] for t in row["texts"]]
    part = np.repeat([t["part"] for t in row["texts"]], count)
    return Block(distinct, pairs, word, context, pair, part, np.repeat(np.arange(len(count)), count))


def _cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket of hash values starts among sorted keys."""
    steps = (np.arange(1, buckets, dtype=object) * 2**64 // buckets).astype(np.uint64)
    return np.r_[0, np.searchsorted(keys, steps), len(keys)]


def _questions(buckets: int):
    """For each block and bucket: the distinct keys there, with the block's own counts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                block, rows = _open(row), []
                for kind, keys, places in (("w", block.words, block.word), ("p", block.pairs, block.pair)):
                    counts = [np.bincount(places[block.part == part], minlength=len(keys)) for part in (WEIGHTS, COUNTS)]
                    cuts = _cuts(keys, buckets)
                    for bucket, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        if low < high:
                            steps = np.diff(keys[low:high], prepend=np.uint64(0))
                            own = [pack(c[low:high], 4) for c in counts]
                            rows.append({"bucket": bucket, "kind": kind, "block": row["block"], "keys": pack(steps, 8), "weights": own[0], "counts": own[1]})
                yield pa.RecordBatch.from_pylist(rows, pa.schema({"bucket": pa.int32(), "kind": pa.string(), "block": pa.int64(), "keys": pa.binary(), "weights": pa.binary(), "counts": pa.binary()}))

    return ask


def _answers(asked: pa.Table) -> pa.Table:
    """Corpus counts for every block's keys, in the order asked."""
    rows = asked.to_pylist()
    keys = [np.cumsum(unpack(r["keys"], 8)) for r in rows]
    size = np.cumsum([len(k) for k in keys])[:-1]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = []
    for name in ("weights", "counts"):
        own = np.concatenate([unpack(r[name], 4) for r in rows]).astype(float)
        totals.append(np.bincount(place, own, len(distinct)).astype(np.int64))
    known = int(((totals[0] + totals[1]) > 0).sum())
    parts = [np.split(t[place], size) for t in totals]
    return pa.table({
        "block": asked["block"],
        "answer": pa.array(
            [{"kind": r["kind"], "bucket": r["bucket"], "known": known, "weights": pack(w, 5), "counts": pack(c, 5)} for r, w, c in zip(rows, *parts, strict=True)],
            pa.struct({"kind": pa.string(), "bucket": pa.int32(), "known": pa.int64(), "weights": pa.binary(), "counts": pa.binary()}),
        ),
    })


def _counted(row: dict) -> tuple[Block, dict[str, np.ndarray]]:
    """A block and the corpus counts of its words and pairs: on weight texts, on the others."""
    found = {}
    for kind in "wp":
        own = sorted((a for a in row["answers"] if a["kind"] == kind), key=lambda a: a["bucket"])
        for name in ("weights", "counts"):
            found[kind + name] = np.concatenate([unpack(a[name], 5) for a in own]).astype(np.int64)
    return _open(row), found


def _level(seen: np.ndarray) -> np.ndarray:
    """Frequency bucket of a context: 0 if unseen, then one per doubling."""
    return np.ceil(np.log2(seen + 1)).astype(np.int64)


def _events(total: int):
    """Held-out tokens by context bucket and by both estimates, which are rounded to 1/16 octave."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                block, seen = _counted(batch.slice(at, 1).to_pylist()[0])
                token = block.part == WEIGHTS
                word, context, pair = block.word[token], block.context[token], block.pair[token]
                before = seen["wcounts"][context]
                with np.errstate(divide="ignore"):
                    after = np.round(-16 * np.log2(seen["pcounts"][pair] / np.maximum(before, 1)))
                    alone = np.round(-16 * np.log2(seen["wcounts"][word] / max(total, 1)))
                rows = np.column_stack([_level(before), np.minimum(after, 9999), np.minimum(alone, 9999)]).astype(np.int64)
                distinct, often = np.unique(rows, axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([*map(pa.array, distinct.T), pa.array(often)], ["level", "after", "alone", "tokens"])

    return count


def mixture_weights(events: np.ndarray, words_known: int, rounds: int = 50) -> np.ndarray:
    """Weights (pair, word, even) for each of 64 context levels, from rows of
    (level, after, alone, tokens); levels without events take the weights of all together."""

    def estimate(rows: np.ndarray) -> np.ndarray:
        chance = np.column_stack([np.where(rows[:, k] < 9999, 2.0 ** (-rows[:, k] / 16), 0) for k in (1, 2)] + [np.full(len(rows), 1 / (words_known + 1))])
        weight = np.full(3, 1 / 3)
        for _ in range(rounds):
            share = chance * weight
            share *= (rows[:, 3] / share.sum(axis=1))[:, None]
            weight = (share.sum(axis=0) + 1e-3) / (share.sum() + 3e-3)
        return weight

    every = estimate(events)
    out = np.tile(every, (64, 1))
    out[0] = [0, every[1] / (every[1] + every[2]), every[2] / (every[1] + every[2])]
    for level in np.unique(events[:, 0]):
        out[int(level)] = estimate(events[events[:, 0] == level])
    return out


def _scores(weights: np.ndarray, total: int, known: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                block, seen = _counted(row)
                single, double = (seen[k + "weights"] + seen[k + "counts"] for k in "wp")
                own, before = single[block.word], single[block.context]
                mixed = weights[_level(before)]
                chance = mixed[:, 0] * double[block.pair] / np.maximum(before, 1) + mixed[:, 1] * own / max(total, 1) + mixed[:, 2] / (known + 1)
                rows = len(row["texts"])
                base = np.log10((own + 0.1) / (total + 0.1 * (known + 1)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([t["doc_id"] for t in row["texts"]], pa.int64()),
                        pa.array([t["part"] == HELD_OUT for t in row["texts"]]),
                        pa.array([t["n_tokens"] for t in row["texts"]], pa.int64()),
                        pa.array(np.bincount(block.text[own > 0], minlength=rows)),
                        pa.array(np.full(rows, total)),
                        pa.array(np.bincount(block.text, base, rows)),
                        pa.array(np.bincount(block.text, np.log10(chance), rows)),
                    ],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return score


def _by_block(rows: DataFrame, parts: int, name: str) -> DataFrame:
    """Write rows by block number and read them back, so that joins on it don't move them."""
    spark, table = rows.sparkSession, f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
    rows.write.bucketBy(parts, "block").option("compression", "zstd").option("path", run_folder(spark, name)).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the files stay, and so does what is read from them
    return stored


def score_texts(texts: DataFrame) -> DataFrame:
    """Score rows of (doc_id, part, text), learning from the parts ``WEIGHTS`` and ``COUNTS``.

    ``base_score`` is the log10 probability under additively smoothed word counts alone, and
    ``score`` that under the mixture.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A bucket's rows travel to Python together, so it holds about two blocks.
    parts = min(max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // (2 * BLOCK_BYTES)), MOST_BUCKETS)
    stored = _by_block(texts.select("doc_id", "part", "text").mapInArrow(encode_blocks, BLOCK), parts, "text-blocks")
    sizes = stored.select(F.explode("texts").alias("t")).groupBy("t.part").agg(F.sum("t.n_tokens").alias("tokens"))
    tokens = {r.part: r.tokens for r in sizes.collect()}
    buckets = max(parts, sum(tokens.values()) // KEYS)
    asked = stored.mapInArrow(_questions(buckets), "bucket int, kind string, block long, keys binary, weights binary, counts binary")
    answers = asked.groupBy("bucket", "kind").applyInArrow(
        _answers, "block long, answer struct<kind:string,bucket:int,known:long,weights:binary,counts:binary>"
    )
    counts = _by_block(answers.repartition(parts, "block"), parts, "corpus-counts")
    known = counts.where("answer.kind = 'w'").groupBy("answer.bucket").agg(F.max("answer.known").alias("known")).agg(F.sum("known")).first()[0] or 0
    joined = stored.join(counts.groupBy("block").agg(F.collect_list("answer").alias("answers")), "block")
    total = tokens.get(WEIGHTS, 0) + tokens.get(COUNTS, 0)
    events = (
        joined.mapInArrow(_events(tokens.get(COUNTS, 0)), "level long, after long, alone long, tokens long")
        .groupBy("level", "after", "alone")
        .agg(F.sum("tokens").alias("tokens"))
        .toPandas()
        .sort_values(["level", "after", "alone"])
    )
    weights = mixture_weights(events.to_numpy(float), known)
    return joined.mapInArrow(
        _scores(weights, total, known),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from all but a held-out tenth."""
    part = F.when(in_fold("doc_id", 10, 0), HELD_OUT).when(in_fold("doc_id", 10, 1), WEIGHTS).otherwise(COUNTS)
    return score_texts(read_table(spark, data_dir, "documents").select("doc_id", part.cast("int").alias("part"), "text"))
