"""Near duplicates: an exact Jaccard join of word-shingle sets by T-occurrence search.

1. Equal sets are folded into one class, so exact copies are never compared.
2. Two sets that are similar enough share one of each set's rarest shingles.  Sets that share
   such a shingle meet in the cell of the smallest of them.
3. Each set has a bitmap of about one bit per shingle, which flips for every shingle that falls on
   it.  Two bitmaps can't differ in more bits than the sets do in shingles, so sets without a
   possible partner leave their cell before any whole set is moved.
4. A cell is searched by DivideSkip: for each set, its short inverted lists are merged and
   counted, and only what may still reach the required overlap is probed for in the long lists
   by binary search.  Large cells are searched as pairs of blocks in separate tasks.
5. The links found give connected components.

"Rarest" only needs an order that all tasks share.  Shingles in a noticeable share of texts come
last in it; their number is bounded by that share, so they can be sent to all tasks.  The order
affects the work, never the result.

Sets are compared by 64-bit hashes.  Null and empty texts have an empty set and no links.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.bytespans import blocks, mix, shingles, word_hashes, words
from panelcast.llm.components import component_roots
from panelcast.llm.corpus import read_table
from panelcast.llm.storage import written

COMMON_SHARE = 1 / 2000
CELL_SETS = 1000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of texts as (first text, distinct shingles text by text, offsets)."""
    for block in blocks(texts):
        found = words(block)
        runs, owner = shingles(word_hashes(block, found), found.text, size)
        order = np.lexsort((runs, owner))
        runs, owner = runs[order], owner[order]
        new = np.ones(len(runs), bool)
        new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
        yield block.first, runs[new], np.searchsorted(owner[new], np.arange(len(block.offsets)))


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Sorted hashes of shingles in more than ``COMMON_SHARE`` of the texts, or nearly so.

    Each task reports shingles that are as frequent among its own texts.  A shingle frequent
    overall is so in some task, and a task can report only a bounded number.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = np.concatenate([runs for _, runs, _ in shingle_sets(batch.column("text"), size)] or [np.zeros(0, np.uint64)])
            runs, often = np.unique(every, return_counts=True)
            kept = often >= max(3, COMMON_SHARE * batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(runs[kept].view(np.int64)), pa.array(often[kept])], ["shingle", "texts"])

    least = COMMON_SHARE * docs.count()
    found = docs.select("text").mapInArrow(count, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    return np.sort(found.where(F.col("texts") > max(least, 3)).select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def signed_sets(docs: DataFrame, size: int, least: Fraction) -> DataFrame:
    """doc_id, n_shingles, the set's hash, and the shingles by which partners are found.

    The shingles are given for one text of each distinct set in a block.
    """
    common = common_shingles(docs, size)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hashes, keys, maps = [], [], [], []
            for _, runs, offsets in shingle_sets(batch.column("text"), size):
                count = np.diff(offsets)
                sums = np.r_[np.uint64(0), np.cumsum(mix(runs), dtype=np.uint64)]
                own = mix(sums[offsets[1:]] - sums[offsets[:-1]] + count.astype(np.uint64))
                owner = np.repeat(np.arange(len(count)), count)
                order = np.lexsort((runs, np.isin(runs, common), owner))
                place = np.arange(len(runs)) - offsets[owner]
                prefix = count + (-least.numerator * count // least.denominator) + 1
                first = np.zeros(len(count), bool)
                first[np.unique(own, return_index=True)[1]] = True
                kept = (place < prefix[owner]) & first[owner]
                ends = np.r_[0, np.cumsum(np.bincount(owner[kept], minlength=len(count)))]
                maps += bitmaps(runs, offsets)
                counts.append(count)
                hashes.append(own)
                keys.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(runs[order][kept].view(np.int64))))
            if counts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.concatenate(counts)), pa.array(np.concatenate(hashes).view(np.int64)), pa.concat_arrays(keys), pa.array(maps)],
                    ["doc_id", "n_shingles", "class", "keys", "bitmap"],
                )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, class long, keys array<long>, bitmap binary")


def bitmaps(runs: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Parity bitmap of each set; its number of bits is a power of two, 64 at least."""
    count = np.diff(offsets)
    bits = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64))
    start = np.r_[0, np.cumsum(bits)]
    owner = np.repeat(np.arange(len(count)), count)
    at = start[owner] + (runs & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits(np.bincount(at, minlength=start[-1]).astype(np.uint8) & 1, bitorder="little").tobytes()
    return [packed[a:b] for a, b in zip(start[:-1] // 8, start[1:] // 8, strict=True)]


def possible_partners(size: np.ndarray, maps: list[bytes], side: np.ndarray, least: Fraction) -> np.ndarray:
    """Which sets have a possible partner, judged by sizes and bitmaps."""
    found = np.zeros(len(size), bool)
    width = np.array([len(m) // 8 for m in maps])
    two_sided = side.min() != side.max()
    for words_ in np.unique(width):
        own = np.flatnonzero((width == words_) | (width == 2 * words_))  # similar sets differ by one step at most
        rows = np.stack([np.bitwise_xor.reduce(np.frombuffer(maps[k], np.uint64).reshape(-1, words_)) for k in own])
        for first in range(0, len(own), 64):
            part = own[first : first + 64]
            total = size[part][:, None] + size[own]
            apart = np.bitwise_count(rows[first : first + 64, None] ^ rows).sum(axis=2, dtype=np.int64)
            fits = apart * (least.denominator + least.numerator) <= (least.denominator - least.numerator) * total
            fits &= least.denominator * np.minimum(size[part][:, None], size[own]) >= least.numerator * np.maximum(size[part][:, None], size[own])
            fits &= (side[part][:, None] != side[own]) if two_sided else (part[:, None] != own)
            found[part] |= fits.any(axis=1)
    return found


def search_cell(sets: list[np.ndarray], side: np.ndarray, least: Fraction) -> np.ndarray:
    """Component label (smallest place) of each set, by exact links between the sets.

    Where ``side`` holds two values, only sets of different sides are compared.
    """
    count = len(sets)
    label = np.arange(count)
    size = np.array([len(s) for s in sets])
    owner = np.repeat(label, size)
    every, place = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(place, kind="stable")
    lists = owner[order]
    start = np.searchsorted(place[order], np.arange(len(every) + 1))
    member = place[order].astype(np.int64) * count + lists  # sorted: which set holds which shingle
    length = np.diff(start)
    bounds = np.r_[0, np.cumsum(size)]
    two_sided = side.min() != side.max()
    for own in range(count):
        mine = place[bounds[own] : bounds[own + 1]]
        mine = mine[np.argsort(length[mine], kind="stable")]
        needed = -(-least.numerator * len(mine) // least.denominator)
        long = min(needed - 1, int(needed / (0.0085 * np.log2(length[mine[-1]] + 1) + 1)))
        short, rest = mine[: len(mine) - long], mine[len(mine) - long :]
        spread = length[short]
        at = np.arange(spread.sum()) + np.repeat(start[short] - np.r_[0, np.cumsum(spread)[:-1]], spread)
        shared = np.bincount(lists[at], minlength=count)
        fits = (shared >= max(1, needed - long)) & (label != label[own])
        if two_sided:
            fits &= side != side[own]
        else:
            fits[:own] = False
        partner = np.flatnonzero(fits)
        if not len(partner):
            continue
        wanted = (rest.astype(np.int64) * count)[None, :] + partner[:, None]
        found = np.searchsorted(member, wanted.ravel())
        hits = (member[np.minimum(found, len(member) - 1)] == wanted.ravel()).reshape(wanted.shape).sum(axis=1)
        both = shared[partner] + hits
        linked = partner[least.denominator * both >= least.numerator * (size[own] + size[partner] - both)]
        if len(linked):
            joined = np.unique(label[np.r_[own, linked]])
            label[np.isin(label, joined)] = joined[0]
    return label


def linked_classes(docs: DataFrame, signed: DataFrame, size: int, least: Fraction) -> DataFrame:
    """Links (a, b) between distinct sets that connect all similar ones."""
    keyed = signed.select(F.explode("keys").alias("key"), "class")
    shared = keyed.groupBy("key").agg(F.min("class").alias("cell"), F.max("class").alias("last")).where("cell < last").drop("last")
    cells = written(keyed.join(shared, "key").select("cell", "class").distinct(), "cells")
    parts = cells.groupBy("cell").agg(F.ceil(F.count("*") / CELL_SETS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    placed = cells.join(parts, "cell").select("cell", "class", own.alias("side"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    placed = placed.withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other")).drop("other")

    def prune(cell: pa.Table) -> pa.Table:
        kept = possible_partners(cell["n_shingles"].to_numpy(), cell["bitmap"].to_pylist(), cell["side"].to_numpy(), least)
        return cell.select(["cell", "low", "high", "class", "side"]).filter(pa.array(kept))

    maps = signed.where("n_shingles > 0").dropDuplicates(["class"]).select("class", "n_shingles", "bitmap")
    pruned = placed.join(maps, "class").groupBy("cell", "low", "high").applyInArrow(prune, "cell long, low int, high int, class long, side int")
    pruned = written(pruned, "cells")
    holders = signed.join(pruned.select("class").distinct(), "class").groupBy("class").agg(F.min("doc_id").alias("doc_id"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [runs[a:b].tobytes() for _, runs, at in shingle_sets(batch.column("text"), size) for a, b in zip(at[:-1], at[1:], strict=True)]
            sums = [int(mix(np.atleast_1d(mix(np.frombuffer(s, np.uint64)).sum(dtype=np.uint64) + np.uint64(len(s) // 8))).view(np.int64)[0]) for s in sets]
            same = pa.array(sums, pa.int64())
            whole = pa.RecordBatch.from_arrays([batch.column("class"), same, pa.array(sets, pa.binary())], ["class", "own", "shingles"])
            yield whole.filter(pa.compute.equal(whole["class"], whole["own"])).select(["class", "shingles"])

    sets = docs.select("doc_id", "text").join(holders, "doc_id").select("class", "text").mapInArrow(full_sets, "class long, shingles binary").dropDuplicates(["class"])
    def search(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("class")
        classes = cell["class"].to_numpy()
        label = search_cell([np.frombuffer(s, np.uint64) for s in cell["shingles"].to_pylist()], cell["side"].to_numpy(), least)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": classes[linked], "b": classes[label[linked]]})

    return pruned.join(sets, "class").groupBy("cell", "low", "high").applyInArrow(search, "a long, b long")


def near_duplicate_components(docs: DataFrame, size: int = 5, least: Fraction = Fraction(4, 5)) -> DataFrame:
    """Columns doc_id, n_shingles and component_id for every row of docs (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over pairs of texts whose
    distinct shingles of ``size`` words have a Jaccard similarity of ``least`` or more.  Values
    under one half are refused: the bitmaps of such pairs can differ by more than one step in size.
    """
    if least < Fraction(1, 2):
        raise ValueError(f"the least similarity must be one half or more, not {least}")
    signed = written(signed_sets(docs, size, least), "signed-sets")
    roots = component_roots(linked_classes(docs, signed, size, least)).select(F.col("a").alias("class"), F.col("b").alias("root"))
    classes = signed.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("first"))
    rooted = classes.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(firsts, "root").select("class", "component_id")
    return signed.join(named, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, size: int = 5, least: Fraction = Fraction(4, 5)) -> DataFrame:
    """The rows and columns of docs, with one document of each component: the smallest doc_id.

    Equal rows of one document count as one.  Rows with a null doc_id stay.
    """
    others = near_duplicate_components(docs, size, least).where("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: 4-word shingles, similarity 0.85 or more."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"), 4, Fraction(85, 100))
