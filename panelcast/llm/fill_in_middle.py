"""Fill-in-the-middle training texts: a text's lines cut at two places and put in another order.

One full match of ``(line)*`` keeps the end of every repetition, so the number of lines and both
cuts are read off the match.  The cuts and the form of a text follow from a hash of its doc_id
alone, so any run on any cluster arranges it the same way.

Forms: ``psm`` puts the middle last, ``spm`` puts the suffix first, and ``plain`` is the text
itself.  A text stays plain if it is empty or holds a marker, and so each text can be restored
exactly.  A null text is empty.  Rows with equal doc_id are cut alike; a null doc_id is hashed as
an empty string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.corpus import read_table

LINES = regex.compile(r"((?>[^\n]*\n|[^\n]+))*")

#: Characters matched at once, which bounds the memory for the ends of very many lines.
MATCHED_CHARS = 1_000_000


class Markers(NamedTuple):
    """Texts that announce the three parts."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """Markers can only be found where they were put if none can begin inside another."""
        begins = {m[:1] for m in self}
        if "" in begins or any(set(m[1:]) & begins for m in self) or any(a != b and b.startswith(a) for a in self for b in self) or len(set(self)) < 3:
            raise ValueError(f"markers {tuple(self)} can't be told apart in a text")


class Infilling(NamedTuple):
    """A text's number of lines, form, lengths of prefix and middle in characters, and new text."""

    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: str


def line_ends(text: str) -> list[int]:
    """Where each line ends, its newline included.  Longer texts are matched in several parts,
    each of which ends with a line."""
    ends, start = [], 0
    while len(text) - start > MATCHED_CHARS and (stop := text.find("\n", start + MATCHED_CHARS) + 1):
        ends += LINES.fullmatch(text, start, stop).ends(1)
        start = stop
    return ends + LINES.fullmatch(text, start).ends(1)


def infill(text: str, key: str, rate: int = 100, suffix_first: int = 50, markers: Markers = Markers()) -> Infilling:
    """Arrange ``rate`` percent of all texts, and ``suffix_first`` percent of those as ``spm``."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, two, arranged, order = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    ends = line_ends(text)
    if not text or arranged % 100 >= rate or any(m in text for m in markers):
        return Infilling(len(ends), "plain", None, None, text)
    low, high = ([0, *ends][k] for k in sorted((one % (len(ends) + 1), two % (len(ends) + 1))))
    prefix, middle, suffix = markers.prefix + text[:low], markers.middle + text[low:high], markers.suffix + text[high:]
    form = "spm" if order % 100 < suffix_first else "psm"
    return Infilling(len(ends), form, low, high - low, (suffix + prefix if form == "spm" else prefix + suffix) + middle)


def restore(output: str, form: str, markers: Markers = Markers()) -> str:
    """The text that was arranged."""
    if form == "plain":
        return output
    outer, _, middle = output.partition(markers.middle)
    if form == "spm":
        suffix, _, prefix = outer.removeprefix(markers.suffix).partition(markers.prefix)
    else:
        prefix, _, suffix = outer.removeprefix(markers.prefix).partition(markers.suffix)
    return prefix + middle + suffix


def infill_texts(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50, markers: Markers = Markers()) -> DataFrame:
    """Columns doc_id, n (lines), form, prefix_chars, middle_chars and output for every row of docs."""
    markers.check()

    def arranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = part.column("doc_id")
                found = [
                    infill(text or "", f"{seed}:{'' if key is None else key}", rate, suffix_first, markers)
                    for key, text in zip(ids.to_pylist(), part.column("text").to_pylist(), strict=True)
                ]
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
                columns = [pa.array(c, kind) for c, kind in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", *Infilling._fields])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        arranged, f"doc_id {key}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: str, form: str, markers: Markers = Markers()) -> Column:
    """The texts restored from the columns ``output`` and ``form``."""

    @F.arrow_udf("string")
    def each(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([restore(o, f, markers) for o, f in zip(outputs.to_pylist(), forms.to_pylist(), strict=True)], pa.string())

    return each(output, form)


def arrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut, with digests of its new text and of the text restored from it."""
    found = infill_texts(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
