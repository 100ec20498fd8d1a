"""Benchmark decontamination with suffix arrays over the training texts.

Each task turns its training texts into words and builds a suffix array: the places where a
test item could start to match, sorted by the words that follow.  The suffixes of all test items
are then looked up by binary search, which finds their longest verbatim matches and where they
lie.  Training documents with enough words inside such matches are contaminated.

Only places that start with two words in a row of some test item are sorted, since no other
place can hold a match.  Test items are handled in blocks of bounded size, one after the other,
each sent to all tasks and followed by a written table; a larger benchmark means more passes over
the training texts, not more memory.

A null text has no words.  Repeated documents are judged one by one; repeated items count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.bytespans import blocks, chain, word_hashes, words
from panelcast.llm.corpus import read_table, spare_name
from panelcast.llm.storage import written

#: Bytes between words: ASCII other than letters and digits.
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

WINDOW = 13
ITEM_BYTES = 32_000_000


class TestSuffixes(NamedTuple):
    """Every suffix of the test items that holds a whole window.

    ``words`` has the word hashes of all items in one sequence, ``place`` each suffix's position
    in it, and ``length`` the number of words in its window.  ``leads`` has the sorted hashes of
    the suffixes' first words, by their number: four, or a shorter window.
    """

    words: np.ndarray
    length: np.ndarray
    place: np.ndarray
    item: np.ndarray
    leads: dict[int, np.ndarray]


def _leads(hashes: np.ndarray, place: np.ndarray, length: np.ndarray) -> dict[int, np.ndarray]:
    first, rows = np.minimum(length, 4), hashes[place[:, None] + np.arange(4)]
    return {int(size): np.unique(chain(rows[first == size, :size].ravel(), int(size))[::size]) for size in np.unique(first)}


def test_suffixes(items: pa.Table, window: int) -> TestSuffixes:
    """Suffixes of items (item_id, text).  An item of fewer words than a window is one window."""
    hashes, lengths, places, owners, before = [], [], [], [], 0
    ids = items["item_id"].to_numpy()
    for block in blocks(items["text"].combine_chunks()):
        found = words(block, GAPS)
        hashes += [word_hashes(block, found), np.zeros(1, np.uint64)]
        count = np.bincount(found.text, minlength=len(block.offsets) - 1)
        first = np.r_[0, np.cumsum(count)[:-1]]
        left = (first + count)[found.text] - np.arange(len(found.text))
        start = np.flatnonzero((left >= window) | ((left == count[found.text]) & (left > 0)))
        lengths.append(np.minimum(left[start], window).astype(np.int32))
        places.append(before + start)
        owners.append(ids[block.first + found.text[start]])
        before += len(found.text) + 1
    if not places:
        none = np.zeros(0, np.int64)
        return TestSuffixes(np.zeros(0, np.uint64), none, none, none, {})
    sequence, length, place, owner = map(np.concatenate, ([*hashes, np.zeros(4, np.uint64)], lengths, places, owners))
    return TestSuffixes(sequence, length, place, owner, _leads(sequence, place, length))


def _first_at_least(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, above: bool) -> np.ndarray:
    """Binary search in many sorted ranges [low, high) of ``values`` at once."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        seen = values[np.minimum(middle, len(values) - 1)]
        right = open_ & ((seen <= wanted) if above else (seen < wanted))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def verbatim_matches(hashes: np.ndarray, text: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of test windows in a shard: (word position, index of the test suffix).

    Builds the suffix array of the shard's places that can match, and narrows each test
    suffix's range in it word by word.
    """
    some = np.zeros(0, np.int64)
    if not len(hashes) or not len(tests.length):
        return some, some
    starts = []
    for size, leads in tests.leads.items():
        runs = chain(hashes, size)
        table = np.zeros(1 << 20, bool)
        table[leads >> np.uint64(44)] = True
        likely = np.flatnonzero(table[runs >> np.uint64(44)])
        starts.append(likely[np.isin(runs[likely], leads)])
    start = np.unique(np.concatenate(starts))
    if not len(start):
        return some, some
    window = int(tests.length.max())
    padded, owner = np.r_[hashes, np.zeros(window, np.uint64)], np.r_[text, np.full(window, -1)]
    keys = [np.where(owner[start + k] == text[start], padded[start + k], np.uint64(0)) for k in range(window)]
    order = np.lexsort(keys[::-1])
    suffixes = start[order]
    query = np.arange(len(tests.length))
    low, high = np.zeros(len(query), np.int64), np.full(len(query), len(suffixes))
    places, queries = [], []
    for k in range(window + 1):
        done = tests.length[query] == k
        if done.any():
            size = (high - low)[done]
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            places.append(suffixes[np.repeat(low[done], size) + within])
            queries.append(np.repeat(query[done], size))
            query, low, high = query[~done], low[~done], high[~done]
        if k == window or not len(query):
            break
        values, wanted = keys[k][order], tests.words[tests.place[query] + k]
        low, high = _first_at_least(values, low, high, wanted, False), _first_at_least(values, low, high, wanted, True)
        alive = low < high
        query, low, high = query[alive], low[alive], high[alive]
    return (np.concatenate(places), np.concatenate(queries)) if places else (some, some)


_FOUND = pa.struct({"n_words": pa.int64(), "hits": pa.list_(pa.int32()), "items": pa.list_(pa.int64()), "longest": pa.int32(), "longest_at": pa.int32()})


def find_items(tests: TestSuffixes, text: Column) -> Column:
    """Struct per text: its words, the positions of hit words, the items found, and the length
    and first word of the longest verbatim match."""

    @F.arrow_udf("n_words long, hits array<int>, items array<long>, longest int, longest_at int")
    def search(texts: pa.Array) -> pa.Array:
        out: list = []
        for block in blocks(texts, 1_000_000):
            found = words(block, GAPS)
            count = np.bincount(found.text, minlength=len(block.offsets) - 1)
            first = np.r_[0, np.cumsum(count)]
            rows = [{"n_words": int(n), "hits": [], "items": [], "longest": 0, "longest_at": None} for n in count]
            place, query = verbatim_matches(word_hashes(block, found), found.text, tests)
            length = tests.length[query]
            edges = np.bincount(place, minlength=len(found.text) + 1) - np.bincount(place + length, minlength=len(found.text) + 1) if len(place) else np.zeros(1, int)
            hit = np.flatnonzero(np.cumsum(edges) > 0)
            slant = tests.place[query] - place
            order = np.lexsort((place, slant))
            new = np.r_[True, (np.diff(slant[order]) != 0) | (np.diff(place[order]) != 1)] if len(order) else np.zeros(0, bool)
            begin = np.flatnonzero(new)
            run = np.diff(np.r_[begin, len(order)]) - 1 + length[order][begin] if len(begin) else begin
            for at, size in zip(place[order][begin], run, strict=True):
                row = rows[found.text[at]]
                if size > row["longest"]:
                    row["longest"], row["longest_at"] = int(size), int(at - first[found.text[at]])
            pairs = np.unique(np.column_stack([found.text[place], tests.item[query]]), axis=0)
            for values, owner, name in ((hit - first[found.text[hit]], found.text[hit], "hits"), (pairs[:, 1], pairs[:, 0], "items")):
                texts_with, at = np.unique(owner, return_index=True)
                for one, own in zip(texts_with, np.split(values, at[1:]), strict=len(texts_with) > 0):
                    rows[one][name] = own
            out += rows
        return pa.array(out, _FOUND)

    return search(text)


def find_contamination(docs: DataFrame, items: DataFrame, name: str = "found", window: int = WINDOW) -> DataFrame:
    """Add the column ``name`` (see ``find_items``) to docs, for items (item_id, text).

    Items with a null item_id or text are left out.
    """
    items = items.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // ITEM_BYTES
    columns = list(docs.columns)
    names = []
    for part in range(parts):
        own = test_suffixes(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow(), window)
        if parts == 1:
            return docs.withColumn(name, find_items(own, F.col("text")))
        names.append(spare_name(docs, f"{name}_{part}"))
        docs = written(docs.withColumn(names[-1], find_items(own, F.col("text"))), "benchmark-part")
    found = [F.col(n) for n in names]
    best = F.array_max(F.transform(F.array(*found), lambda x: F.struct(x["longest"], -x["longest_at"])))
    together = F.struct(
        found[0]["n_words"].alias("n_words"),
        F.array_distinct(F.flatten(F.array(*(x["hits"] for x in found)))).alias("hits"),
        F.array_distinct(F.flatten(F.array(*(x["items"] for x in found)))).alias("items"),
        best["longest"].alias("longest"),
        (-best["col2"]).alias("longest_at"),
    )
    return docs.select(*columns, together.alias(name))


def is_contaminated(found: Column) -> Column:
    """Whether at least a twentieth of the words lie inside verbatim matches."""
    hit = F.size(found["hits"])
    return (hit > 0) & (20 * hit >= found["n_words"])


def without_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows and columns of docs that aren't contaminated."""
    name = spare_name(docs, "found")
    return find_contamination(docs, items, name).where(~is_contaminated(F.col(name))).select(*docs.columns)


def match_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark items, and whether it is contaminated."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = F.col("found")
    names = F.array_join(F.sort_array(F.transform(found["items"], lambda x: x.cast("string"))), ",")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        F.size(found["hits"]).cast("long").alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"),
        found["longest"].alias("longest_match"),
    )
