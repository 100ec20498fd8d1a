"""Corpus operators against brute-force versions on small odd tables."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import re
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelcast.llm import decontamination, language_model, line_rules, near_duplicates, pieces, repeated_passages, token_counts
from tests.llm.small import COLUMNS, odd_documents

DOCUMENTS = odd_documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCUMENTS, COLUMNS).repartition(3).cache()


def rows(frame, *names):
    return {r.doc_id: tuple(r[n] for n in names) for r in frame.collect()}


def test_line_measures(docs):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    found = rows(line_rules.text_measures(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert found == {k: expected(t or "") for k, t, _ in DOCUMENTS}


def test_frequent_lines_are_removed(spark):
    """Made-up pages of one host: a footer everywhere, little else in two of them."""
    texts = [(k, f"own words of page {k} " * 9 + "\nshared footer line of the host", "h") for k in range(30)]
    texts += [(30, "x\nShared  footer line of the host", "h"), (31, "alone\nshared footer line of the host", "h")]
    texts += [(None, "shared footer line of the host", "h"), (40, None, None), (41, "shared footer line of the host", "other")]
    pages = spark.createDataFrame(texts, "doc_id long, text string, source string")
    found = rows(line_rules.line_removals(pages), "n_removed_lines", "n_removed_chars", "depleted")
    assert found == {k: (1, 31 if k == 30 else 30, k >= 30) for k in range(32)}
    kept = {r.doc_id: r.text for r in line_rules.without_frequent_lines(pages.withColumn("removed", F.lit(1))).collect()}
    assert kept == {k: t.split("\n")[0] if k is not None and k < 30 else t for k, t, _ in texts if k not in (30, 31)}


def test_near_duplicates(docs):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()

    sets = {k: shingles(t) for k, t, _ in DOCUMENTS}
    root = {k: k for k in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
    found = rows(near_duplicates.near_duplicate_components(docs, 4, Fraction(85, 100)), "n_shingles", "component_id")
    assert found == {k: (len(s), root[k]) for k, s in sets.items()}


def test_large_cells_are_searched_in_blocks(docs, monkeypatch):
    whole = rows(near_duplicates.near_duplicate_components(docs, 4, Fraction(85, 100)), "component_id")
    monkeypatch.setattr(near_duplicates, "CELL_SETS", 3)
    assert rows(near_duplicates.near_duplicate_components(docs, 4, Fraction(85, 100)), "component_id") == whole


def test_repeated_passages(docs):
    seen, expected = set(), {}
    for k, text, _ in DOCUMENTS:
        data = (text or "").encode()
        mark = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                mark[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        expected[k] = bytes(x for x, m in zip(data, mark, strict=True) if not m)
    found = repeated_passages.with_repeats(docs)
    assert found.columns == [*docs.columns, "repeats"]
    for r in found.collect():
        spans = repeated_passages.merged((s.start, s.start + s.size) for s in r.repeats or ())
        assert repeated_passages.kept_bytes((r.text or "").encode(), spans) == expected[r.doc_id]
    assert repeated_passages.without_repeats(docs).columns == docs.columns


def test_benchmark_matches(spark, docs):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode())
    items = [(1, DOCUMENTS[20][1]), (1, DOCUMENTS[20][1]), (2, "seven"), (3, "!!"), (4, None), (None, "wind"), (5, DOCUMENTS[8][1][50:300])]
    windows = collections.defaultdict(set)
    for item, text in items:
        if item and text and (words := split(text)):
            size = min(13, len(words))
            for k in range(len(words) - size + 1):
                windows[tuple(words[k : k + size])].add(item)
    expected = {}
    for k, text, _ in DOCUMENTS:
        words, hits, found = split(text or ""), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if own := windows.get(tuple(words[at : at + size])):
                    hits |= set(range(at, at + size))
                    found |= own
        expected[k] = (len(words), sorted(hits), sorted(found))
    frame = spark.createDataFrame(items, "item_id long, text string")
    for parts in (decontamination.ITEM_BYTES, 500):
        decontamination.ITEM_BYTES, before = parts, decontamination.ITEM_BYTES
        result = decontamination.find_contamination(docs, frame).collect()
        decontamination.ITEM_BYTES = before
        assert {r.doc_id: (r.found.n_words, sorted(r.found.hits), sorted(r.found["items"])) for r in result} == expected


def mixture_scores(tokens):
    """Log10 probability of every text under the interpolated model, by plain loops.

    Part 0 is held out, part 1 finds the weights from counts of part 2, and both give the counts.
    """

    def counted(parts):
        singles, pairs = collections.Counter(), collections.Counter()
        for k, own in tokens.items():
            if k % 3 in parts:
                singles.update(own)
                pairs.update(zip([None, *own], own))
        return singles, pairs

    def rounded(share):
        return 2 ** (-round(-16 * math.log2(share)) / 16) if share else 0

    def learned(events):
        weight = [1 / 3] * 3
        for _ in range(50):
            sums = [1e-3] * 3
            for chances in events:
                mixed = sum(w * c for w, c in zip(weight, chances))
                sums = [s + w * c / mixed for s, w, c in zip(sums, weight, chances)]
            weight = [s / sum(sums) for s in sums]
        return weight

    singles, pairs = counted({2})
    full, full_pairs = counted({1, 2})
    total, even = sum(singles.values()), 1 / (len(full) + 1)
    levels = collections.defaultdict(list)
    for k, own in tokens.items():
        if k % 3 == 1:
            for before, word in zip([None, *own], own):
                seen = singles[before]
                levels[math.ceil(math.log2(seen + 1))].append((rounded(pairs[before, word] / max(seen, 1)), rounded(singles[word] / total), even))
    every = learned([e for own in levels.values() for e in own])
    weights = {level: learned(own) for level, own in levels.items()}
    weights.setdefault(0, [0, every[1] / (every[1] + every[2]), every[2] / (every[1] + every[2])])
    out = {}
    for k, own in tokens.items():
        out[k] = 0
        for before, word in zip([None, *own], own):
            a, b, c = weights.get(math.ceil(math.log2(full[before] + 1)), every)
            out[k] += math.log10(a * full_pairs[before, word] / max(full[before], 1) + b * full[word] / sum(full.values()) + c * even)
    return out


def test_language_model(docs, monkeypatch):
    parts = docs.withColumn("part", (F.col("doc_id") % 3).cast("int"))
    tokens = {k: [*(t or "").encode().lower().split(), None] for k, t, _ in DOCUMENTS}
    counts = collections.Counter(w for k, own in tokens.items() if k % 3 for w in own)
    total = sum(counts.values())
    expected = mixture_scores(tokens)
    found = language_model.score_texts(parts).collect()
    assert len(found) == len(DOCUMENTS)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own))
        assert r.score == pytest.approx(expected[r.doc_id])
    held_out = [r for r in found if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    monkeypatch.setattr(language_model, "KEYS", 50)
    assert {r.doc_id: r.score for r in language_model.score_texts(parts).collect()} == pytest.approx(expected)
    assert not [t.name for t in docs.sparkSession.catalog.listTables() if t.name.startswith(("text_blocks", "corpus_counts"))]


def test_token_counts_and_cache(spark, docs, tmp_path):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    expected = {k: (len((t or "").encode()), len(model.encode(t or ""))) for k, t, _ in DOCUMENTS}
    cache = str(tmp_path / "cache")
    assert rows(token_counts.count_tokens(docs, path, cache), "n_bytes", "n_tokens") == expected
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for _, t, _ in DOCUMENTS})
    assert rows(token_counts.count_tokens(docs, path, cache), "n_bytes", "n_tokens") == expected
    assert spark.read.parquet(cache).count() == stored


def test_pieces_are_the_likeliest_split():
    texts = ["abab b", "", "  ab", "é ba\n", None, "bbbbb"]
    plain = {"a": -2.0, "b": -2.5, "ab": -3.0, "▁": -1.0, "▁b": -2.2, "▁ab": -3.5, "bb": -4.9, "ba": -4.0}
    names = [f"<0x{b:02X}>" for b in range(256)] + list(plain)
    vocabulary = pieces.Vocabulary(names, [0.0] * 256 + list(plain.values()), {b: b for b in range(256)})
    best = {p.replace("▁", " "): s for p, s in plain.items()}

    def top(text):
        scores = [0.0]
        for end in range(1, len(text) + 1):
            options = [scores[k] + best[text[k:end]] for k in range(end) if text[k:end] in best]
            scores.append(max(options + ([scores[end - 1] + vocabulary.unknown] if text[end - 1] not in best else [])))
        return scores[-1]

    ids = vocabulary.encode(pa.array(texts))
    assert vocabulary.decode(ids).to_pylist() == [t or "" for t in texts]
    for text, own in zip(texts, ids.to_pylist(), strict=True):
        unknown = len([c for c in text or "" if c in "é\n"])
        total = sum(vocabulary.scores[k] for k in own if k >= 256) + unknown * vocabulary.unknown
        assert total == pytest.approx(top(" " + text) if text else 0)


def test_empty_tables(spark, docs, tmp_path):
    none = docs.where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for frame in (
        near_duplicates.without_near_duplicates(none),
        repeated_passages.without_repeats(none),
        decontamination.without_contamination(none, items),
        language_model.score_texts(none.withColumn("part", F.lit(1))),
        token_counts.count_tokens(none, path, str(tmp_path / "empty")),
        pieces.encode_texts(none, path),
        line_rules.text_measures(none),
    ):
        assert frame.count() == 0


def test_digest_is_of_kept_bytes():
    assert hashlib.sha256(repeated_passages.kept_bytes(b"abcdef", [(1, 3)])).digest() == hashlib.sha256(b"adef").digest()


def test_shared_passage_gives_one_row_a_document(spark):
    """Many documents that share one passage: their spans are merged before they leave a task."""
    passage = " ".join(f"shared{k}" for k in range(60))
    texts = [(k, f"{k} own start {k * k} {passage} own end {k}", "") for k in range(400)]
    spans = repeated_passages.repeated_spans(spark.createDataFrame(texts, COLUMNS).coalesce(1), 100)
    found = spans.collect()
    assert {r.doc_id for r in found} == set(range(1, 400))
    assert len(found) <= 3 * 400
    assert all(len(r.spans) <= 2 for r in found)
