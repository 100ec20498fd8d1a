"""Sharding: packing against a plain search over all bins, and whole, gapless shards."""

from __future__ import annotations

import collections
import random
import zlib

import pytest

from panelcast.llm import sharding
from tests.llm.small import COLUMNS, odd_documents

DOCUMENTS = odd_documents() + [(None, "text without a key", None), (3, "two words", "key seen before"), (500, "long " * 400_000, "2 MB")]
DOCUMENTS += [(1000 + k, "one text of very many copies", "extra") for k in range(300)]


def size(text):
    return len((text or "").encode()) + 8


def test_best_fit_by_plain_search():
    rng = random.Random(5)
    sizes = sorted((rng.randrange(1, 900) for _ in range(2000)), reverse=True)
    room, expected = [], []
    for s in sizes:
        fits = [(left, k) for k, left in enumerate(room) if left >= s]
        k = min(fits)[1] if fits else len(room)
        if not fits:
            room.append(1000)
        room[k] -= s
        expected.append(k)
    assert sharding.pack(sizes, 1000) == (expected, len(room))


def placed(frame):
    rows = frame.collect()
    texts, slots, filled = collections.defaultdict(set), collections.defaultdict(list), collections.Counter()
    for r in rows:
        texts[r.text or ""].add(r.shard)
        slots[r.shard].append(r.slot)
        filled[r.shard] += size(r.text)
    assert all(len(own) == 1 for own in texts.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    return rows, filled


def test_shards_are_whole_and_even(spark):
    documents = [(k, t and t[:60_000], c) for k, t, c in DOCUMENTS]
    docs = spark.createDataFrame(documents, COLUMNS.replace("score", "slot")).repartition(5)
    rows, filled = placed(sharding.assign_shards(docs, shards=4))
    assert sorted((str(r.doc_id), r.text or "") for r in rows) == sorted((str(k), t or "") for k, t, _ in documents)
    alone = max(filled.values())
    assert alone == 60_008 and set(filled) == {0, 1, 2, 3}
    rest = [b for b in filled.values() if b != alone]
    assert max(rest) - min(rest) < 600


def test_fewest_shards_of_a_capacity(spark):
    docs = spark.createDataFrame([(k, f"{k:06} " + "x" * (100 + k), None) for k in range(200)], COLUMNS)
    _, filled = placed(sharding.assign_shards(docs, capacity=5000))
    total = sum(filled.values())
    assert max(filled.values()) <= 5000 and len(filled) <= -(-total // 5000) + 1
    with pytest.raises(ValueError):
        sharding.assign_shards(docs)


def test_written_shards_keep_their_order(spark, scratch):
    docs = spark.createDataFrame(odd_documents(), COLUMNS)
    sharding.write_shards(docs, f"{scratch}/out", shards=3)
    placed(spark.read.parquet(f"{scratch}/out"))


def test_registered_job(spark, scratch):
    spark.createDataFrame(DOCUMENTS, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    found = sharding.shard_documents(spark, scratch, 6).collect()
    expected = sorted((str(k), size(t), zlib.crc32((t or "").encode())) for k, t, _ in DOCUMENTS)
    assert sorted((str(r.doc_id), r["size"], r.text_crc32) for r in found) == expected
    assert {(r.law, r.grown_shard) for r in found} == {("bytes", None)} and {r.shard for r in found} == set(range(6))
    assert sharding.assign_shards(spark.createDataFrame([], COLUMNS), 24).count() == 0
