"""The corpus jobs as users call them, on a folder of tables with odd rows and one very long text."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

from panelcast.llm import decontamination, line_rules, near_duplicates, repeated_passages, token_counts
from tests.llm.small import odd_documents, sentence

LONG = 5_000_000
SPLIT = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts by doc_id; the last has several million characters and ends in the first long one's words."""
    found = {k: t for k, t, _ in odd_documents()}
    rng = random.Random(9)
    body = " ".join(f"w{rng.getrandbits(40)}" for _ in range(LONG // 13))
    found[len(found)] = body + " " + found[8]
    return found


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, t, f"host{k % 2}") for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).write.parquet(f"{root}/documents.parquet")
    items = [(10, texts[8][:400]), (9, sentence(random.Random(3), 30)), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_repeats_are_removed(spark, folder, texts):
    seen, found = set(), by_id(repeated_passages.remove_repeats(spark, folder))
    assert found.keys() == texts.keys()
    for k, text in texts.items():
        data = (text or "").encode()
        mark = bytearray(len(data))
        for p in range(len(data) - 99):
            key = hash(data[p : p + 100])
            if key in seen:
                mark[p : p + 100] = b"\1" * 100
            seen.add(key)
        kept = bytes(x for x, m in zip(data, mark, strict=True) if not m)
        spans = len(re.findall(b"\1+", bytes(mark)))
        expected = (len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest())
        assert (found[k].n_bytes, found[k].n_removed, found[k].n_spans, found[k].kept_sha256) == expected


def test_benchmark_overlap(spark, folder, texts):
    item = SPLIT.findall(texts[8][:400].lower())
    windows = {tuple(item[k : k + 13]) for k in range(len(item) - 12)}
    for k, row in by_id(decontamination.match_benchmark(spark, folder)).items():
        words, hit = SPLIT.findall((texts[k] or "").encode().lower().decode()), set()
        for at in range(len(words) - 12):
            if tuple(words[at : at + 13]) in windows:
                hit |= set(range(at, at + 13))
        names = "10" if hit else ""
        assert (row.n_words, row.n_hit, row.n_items) == (len(words), len(hit), int(bool(hit)))
        assert row.items_sha256 == hashlib.sha256(names.encode()).hexdigest()
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_near_duplicates_and_lines_and_tokens(spark, folder, texts):
    groups = by_id(near_duplicates.group_near_duplicates(spark, folder))
    assert groups[8].component_id == groups[9].component_id == 8
    assert groups[max(texts)].component_id == max(texts)
    lines = by_id(line_rules.apply_line_rules(spark, folder))
    counts = by_id(token_counts.document_token_counts(spark, folder, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    assert lines.keys() == counts.keys() == texts.keys()
    for k, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        repeated = lines[k].n_repeat_words
        assert lines[k].n_words == len(words)
        assert lines[k].base_failed == (len(words) < 50 or 2 * repeated > len(words))
        assert lines[k].kept == (not lines[k].base_failed)
        assert counts[k].n_bytes == len((text or "").encode())
        assert counts[k].over_limit == (counts[k].n_tokens > 4096)
    assert counts[max(texts)].over_limit
