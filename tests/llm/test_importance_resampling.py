"""Importance resampling against a plain loop over features."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import numpy as np

from panelcast.llm import importance_resampling
from tests.llm.small import COLUMNS, odd_documents

LONG = "longword" * 40
ODD = [f"{LONG} a {LONG} b", "A-B_c's  2nd,été😀x", "one two three " * 100_000]
DOCUMENTS = odd_documents(count=90) + [(1000 + k, t, "extra") for k, t in enumerate(ODD)] + [(None, "words without a key " * 9, None)]
TARGET = ["the river walks under the green stone of light", None, "", "paper wind 7", "seven"]


def features(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    runs = [b" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), collections.Counter(zlib.crc32(r) % 10000 for r in runs)


def expected(documents, share):
    own = [(k, *features(t)) for k, t, _ in documents]
    source, target = (sum((f for f in found), collections.Counter()) for found in ([f for _, _, f in own], [features(t)[1] for t in TARGET]))
    S, T = sum(source.values()), sum(target.values())
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * (S + 10000) / ((source[b] + 1) * (T + 10000)))) for b in source}
    rows = []
    for k, n, found in own:
        h = int(hashlib.sha256(f"42:{'' if k is None else k}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * c for b, c in found.items())
        rows.append([k, sum(found.values()), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for rank, row in enumerate(able[: share * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


def test_weights_and_draw(spark):
    docs = spark.createDataFrame(DOCUMENTS, COLUMNS).repartition(4)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    found = importance_resampling.draw_like_target(docs, target, share=30)
    assert sorted(((r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()), key=str) == expected(DOCUMENTS, 30)


def test_registered_job(spark, scratch):
    spark.createDataFrame(DOCUMENTS, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(str(k), t) for k, t in enumerate(TARGET)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = importance_resampling.draw_benchmark_like(spark, scratch).collect()
    assert sorted(map(tuple, found), key=str) == expected(DOCUMENTS, 5)


def test_checksums_of_spans():
    data = np.random.default_rng(1).integers(0, 256, 5000, np.uint8)
    start, size = np.arange(0, 4000, 7), np.arange(572) % 260 + 1
    assert importance_resampling.crc32_of_spans(data, start, size).tolist() == [zlib.crc32(data[a : a + n]) for a, n in zip(start, size, strict=True)]


def test_no_documents(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert importance_resampling.draw_like_target(none, none).collect() == []
