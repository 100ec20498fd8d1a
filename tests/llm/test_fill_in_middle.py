"""Fill-in-the-middle: cuts against a plain loop over lines, and exact restoring."""

from __future__ import annotations

import hashlib
import re

import pytest

from panelcast.llm import fill_in_middle
from panelcast.llm.fill_in_middle import Markers, infill, infill_texts, restore, restored
from tests.llm.small import COLUMNS, odd_documents

ODD = ["\n", "\n\n\n", "a\n\nb", "last line ends\n", "a\r\nb\x0b c", "holds <S> already\nx", "<\n<S\nP>", "é\n😀\n" * 40]
DOCUMENTS = odd_documents() + [(1000 + k, t, "extra") for k, t in enumerate(ODD)] + [(1000, "\n", "again"), (None, "no\nkey", None)]


def expected(key, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_every_document_is_cut_and_restored(spark):
    docs = spark.createDataFrame(DOCUMENTS, COLUMNS).repartition(3)
    found = infill_texts(docs).withColumn("text", restored("output", "form")).collect()
    rows = sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found), key=str)
    assert rows == sorted(((k, *expected(k, t)) for k, t, _ in DOCUMENTS), key=str)
    assert sorted((str(r.doc_id), r.text) for r in found) == sorted((str(k), t or "") for k, t, _ in DOCUMENTS)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_registered_job_on_a_folder(spark, scratch):
    spark.createDataFrame(DOCUMENTS, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    found = {(r.doc_id, r.output_sha256, r.restored_sha256) for r in fill_in_middle.arrange_documents(spark, scratch).collect()}
    assert found == {(k, *(hashlib.sha256(x.encode()).hexdigest() for x in (expected(k, t)[4], t or ""))) for k, t, _ in DOCUMENTS}


def test_very_long_text_is_matched_in_parts(monkeypatch):
    text = "line of the text\n\n" * 150_000 + "end"
    whole = infill(text, "7:1")
    assert whole == expected(1, text) and restore(whole.output, whole.form) == text
    monkeypatch.setattr(fill_in_middle, "MATCHED_CHARS", 10)
    assert fill_in_middle.line_ends("a\n" * 30 + "x" * 50) == [*range(2, 61, 2), 110]


def test_rates_and_other_markers(spark):
    docs = spark.createDataFrame([(k, "a\nb\nc", "") for k in range(400)], COLUMNS)
    forms = [r.form for r in infill_texts(docs, rate=50, suffix_first=0, markers=Markers("[pre]", "[suf]", "[mid]")).collect()]
    assert set(forms) == {"plain", "psm"} and 150 < forms.count("plain") < 250
    with pytest.raises(ValueError):
        infill_texts(docs, markers=Markers("<P>", "<P>x", "<M>"))


def test_no_documents(spark):
    assert infill_texts(spark.createDataFrame([], COLUMNS)).collect() == []
