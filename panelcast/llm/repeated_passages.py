"""Removal of repeated passages, found in suffix arrays as maximal repeats.

A passage is repeated if a string of ``length`` bytes in it also starts earlier in the corpus.

1. Every string of that length picks one anchor in itself, the inner piece with the smallest
   hash.  Equal strings pick equal anchors, so they can only meet at equal anchors.  The region
   of an anchor is the text covered by the strings that picked it.
2. Regions with equal bytes are folded: all but the first are repeats as a whole.
3. Different regions with an equal anchor are sorted into an enhanced suffix array.  A stack scan
   over the common-prefix lengths walks its tree of intervals, and every interval whose members
   differ in the byte before them is a maximal repeat with all its occurrences.
4. In each repeat group all occurrences but the first are marked, and marked bytes removed.

Only hashes and places are shuffled for step 2, and texts only for the regions of step 3.
Documents come in the order of doc_id.  Null texts are empty.  Rows that repeat a doc_id with
the same text are one document; rows with a null doc_id stay as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.bytespans import Block, blocks, prefix_sums, span_hashes
from panelcast.llm.corpus import read_table, spare_name
from panelcast.llm.packing import pack, unpack
from panelcast.llm.storage import written

ANCHOR = 32

#: Bytes of text whose regions are compared in one task.
BUCKET_BYTES = 16_000_000
FIELDS = ("anchor", "region", "doc_id", "start", "count")


def anchored_regions(block: Block, length: int) -> dict[str, np.ndarray]:
    """Regions of a block: anchor and region hash, text, start in the text, strings in it."""
    data, offsets = block.data, block.offsets
    width, size = length - ANCHOR + 1, len(data) - length + 1
    if size <= 0:
        return {name: np.zeros(0, np.int64) for name in ("anchor", "region", "text", "start", "count")}
    sums = prefix_sums(data)
    place = np.arange(len(data) - ANCHOR + 1)
    grams = span_hashes(sums, place, place + ANCHOR)
    least, span = (grams & ~np.uint64(0xFFFFFFFF)) | place.astype(np.uint64), 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: size], least[width - span : width - span + size])
    chosen = (least[:size] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    left = np.zeros(size, bool)  # strings that lie in one text
    for first, last in zip(offsets[:-1], offsets[1:], strict=True):
        left[first : max(first, last - length + 1)] = True
    start = np.flatnonzero(left)
    if not len(start):
        return {name: start for name in ("anchor", "region", "text", "start", "count")}
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 1) | (np.diff(chosen[start]) != 0)
    first = np.flatnonzero(new)
    count = np.diff(np.r_[first, len(start)])
    begin = start[first]
    text = np.searchsorted(offsets, begin, "right") - 1
    return {
        "anchor": grams[chosen[begin]],
        "region": span_hashes(sums, begin, begin + count + length - 1),
        "text": text,
        "start": begin - offsets[text],
        "count": count,
    }


def _fold(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by anchor, region and place; which rows come first of their region; which repeat it."""
    order = np.lexsort([rows[name] for name in ("start", "doc_id", "region", "anchor")])
    first = np.ones(len(order), bool)
    same = [rows[name][order][1:] == rows[name][order][:-1] for name in FIELDS[:4]]
    first[1:] = ~(same[0] & same[1])
    leader = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    repeats = (rows["doc_id"][order] != rows["doc_id"][leader]) | (rows["start"][order] != rows["start"][leader])
    return order, first, repeats


def maximal_repeats(regions: list[bytes], counts: np.ndarray, length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Maximal repeat groups: their length, and all occurrences as (region, place in it).

    The suffixes that start at the first ``counts`` places of the regions are sorted, so that equal
    beginnings of ``length`` bytes lie side by side and, within those, by what follows.
    """
    data = np.frombuffer(b"".join(regions), np.uint8)
    ends = np.cumsum([len(r) for r in regions])
    region = np.repeat(np.arange(len(regions)), counts)
    within = np.arange(len(region)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = (ends - [len(r) for r in regions])[region] + within
    sums = prefix_sums(data)
    _, beginning, often = np.unique(span_hashes(sums, start, start + length), return_inverse=True, return_counts=True)
    # A beginning whose members all continue one same byte to the left is part of a longer repeat.
    before = np.where(within > 0, data[np.maximum(start - 1, 0)].astype(np.int64), -1)
    low, high = np.full(len(often), 256), np.full(len(often), -2)
    np.minimum.at(low, beginning, before)
    np.maximum.at(high, beginning, before)
    diverse = np.flatnonzero(((often > 1) & ((low < high) | (low < 0)))[beginning])
    if not len(diverse):
        return
    joined = data.tobytes()
    last = ends[region]
    array = np.array(sorted(diverse.tolist(), key=lambda k: (beginning[k], joined[start[k] + length : last[k]])))
    one, two = array[:-1], array[1:]
    shared = np.zeros(len(one), np.int64)
    room = np.minimum(last[one] - start[one], last[two] - start[two])
    step = 1 << int(room.max(initial=1)).bit_length()
    while step:
        longer = np.minimum(shared + step, room)
        shared = np.where(span_hashes(sums, start[one], start[one] + longer) == span_hashes(sums, start[two], start[two] + longer), longer, shared)
        step >>= 1
    prefix = np.where(beginning[one] == beginning[two], np.maximum(shared, length), 0).tolist() + [0]
    places = list(zip(region[array].tolist(), within[array].tolist(), before[array].tolist(), strict=True))
    stack: list[tuple[int, int]] = []  # depth and first suffix of each open interval
    for at, depth in enumerate(prefix):
        first = at
        while stack and stack[-1][0] > depth:
            deep, first = stack.pop()
            members = places[first : at + 1]
            if len({m[2] for m in members}) > 1 or members[0][2] < 0:
                yield deep, [m[:2] for m in members]
        if depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs [start, end) covered by such spans."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    return runs


def _lists(owner: np.ndarray, fields: dict[str, np.ndarray]) -> tuple[pa.Array, pa.Array]:
    """Structs of ``fields`` as one list for each run of equal owners, and those owners."""
    first = np.flatnonzero(np.diff(owner, prepend=~owner[:1]))
    items = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in fields.values()], list(fields))
    return pa.array(owner[first], pa.int64()), pa.ListArray.from_arrays(pa.array(np.r_[first, len(owner)], pa.int32()), items)


def merged_by_document(doc_id: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Each document once, with the maximal runs that its spans cover as (start, size)."""
    order = np.lexsort((start, doc_id))
    doc_id, start, end = doc_id[order], start[order], (start + size)[order]
    other = np.diff(doc_id, prepend=~doc_id[:1]) != 0
    lift = np.cumsum(other) * (end.max(initial=0) + 1)
    reach = np.maximum.accumulate(end + lift) - lift
    new = other.copy()
    new[1:] |= start[1:] > reach[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[: len(first)] - 1
    return _lists(doc_id[first], {"start": start[first], "size": reach[last] - start[first]})


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Columns doc_id and spans, an array of (start, size) of repeated bytes.

    A document may have several rows, whose spans may overlap.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    kind = pa.schema({"bucket": pa.int32(), **dict.fromkeys(FIELDS, pa.binary())})

    def packed(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column("doc_id").to_numpy()
        found = []
        for block in blocks(batch.column("text")):
            part = anchored_regions(block, length)
            part["doc_id"] = ids[block.first + part.pop("text")]
            found.append(part)
        out = []
        if sum(len(f["anchor"]) for f in found):
            rows = {name: np.concatenate([f[name] for f in found]) for name in FIELDS}
            order, first, repeats = _fold(rows)
            bucket = np.where(first, (rows["anchor"][order] % np.uint64(buckets)).astype(np.int64), -1)  # -1: repeats in the same batch
            used = np.flatnonzero(first | repeats)
            used = used[np.argsort(bucket[used], kind="stable")]
            for own in np.split(used, np.flatnonzero(np.diff(bucket[used])) + 1):
                values = {name: pack(rows[name][order[own]].view(np.uint64), 8 if name in FIELDS[:3] else 5) for name in FIELDS}
                out.append({"bucket": int(bucket[own[0]])} | values)
        return pa.RecordBatch.from_pylist(out, kind)

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(packed, batches)  # a function of its own, so that a batch's arrays are freed before the next

    columns = "bucket int, " + ", ".join(f"{name} binary" for name in FIELDS)
    found = written(docs.mapInArrow(regions, columns), "text-regions")

    def opened(table: pa.Table) -> dict[str, np.ndarray]:
        return {name: np.concatenate([unpack(v, 8 if name in FIELDS[:3] else 5) for v in table[name].to_pylist()]).view(np.uint64 if name in FIELDS[:2] else np.int64) for name in FIELDS}

    def compare(table: pa.Table) -> pa.Table:
        rows = opened(table)
        order, first, repeats = _fold(rows)
        anchor = rows["anchor"][order]
        group = np.r_[0, np.cumsum(anchor[1:] != anchor[:-1])]
        several = np.bincount(group, first)[group] > 1
        kept = repeats | (first & several)
        again, asked = order[repeats], order[first & several]
        size = rows["count"] + length - 1
        doc_id, spans = merged_by_document(rows["doc_id"][again], rows["start"][again], size[again])
        asked = asked[np.argsort(rows["doc_id"][asked], kind="stable")]
        owner, regions = _lists(rows["doc_id"][asked], {"start": rows["start"][asked], "size": size[asked], "anchor": rows["anchor"][asked].view(np.int64)})
        return pa.table({
            "doc_id": pa.concat_arrays([doc_id, owner]),
            "spans": pa.concat_arrays([spans, pa.nulls(len(owner), spans.type)]),
            "regions": pa.concat_arrays([pa.nulls(len(doc_id), regions.type), regions]),
        })

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = opened(pa.table(batch))
            yield pa.RecordBatch.from_arrays([*merged_by_document(rows["doc_id"], rows["start"], rows["count"] + length - 1)], ["doc_id", "spans"])

    kinds = "doc_id long, spans array<struct<start:long,size:long>>"
    compared = written(
        found.where("bucket >= 0").groupBy("bucket").applyInArrow(compare, f"{kinds}, regions array<struct<start:long,size:long,anchor:long>>"),
        "region-matches",
    )
    asked = compared.where("regions IS NOT NULL").groupBy("doc_id").agg(F.flatten(F.collect_list("regions")).alias("regions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, wanted in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["regions"].to_pylist(), strict=True):
                out += [{"doc_id": doc_id, "start": r["start"], "anchor": r["anchor"], "bytes": (text or b"")[r["start"] : r["start"] + r["size"]]} for r in wanted]
            yield pa.RecordBatch.from_pylist(out, pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "anchor": pa.int64(), "bytes": pa.binary()}))

    def repeats(table: pa.Table) -> pa.Table:
        ids, starts, texts = table["doc_id"].to_pylist(), table["start"].to_pylist(), table["bytes"].to_pylist()
        keep = [k for k, t in enumerate(texts) if len(t) >= length]
        found = []
        for size, members in maximal_repeats([texts[k] for k in keep], np.array([len(texts[k]) - length + 1 for k in keep], int), length) if keep else ():
            spots = {(ids[keep[r]], starts[keep[r]] + at) for r, at in members}
            spots.remove(min(spots))
            found += [(doc_id, at, size) for doc_id, at in spots]
        return pa.table([*merged_by_document(*np.array(found, np.int64).reshape(-1, 3).T)], ["doc_id", "spans"])

    texts = docs.join(asked, "doc_id").mapInArrow(cut, "doc_id long, start long, anchor long, bytes binary")
    tree = texts.groupBy(F.pmod("anchor", F.lit(8 * buckets)).alias("part")).applyInArrow(repeats, kinds)
    return (
        found.where("bucket < 0").mapInArrow(local, kinds)
        .union(compared.where("spans IS NOT NULL").select("doc_id", "spans"))
        .union(tree)
    )


def with_repeats(docs: DataFrame, name: str = "repeats", length: int = 100) -> DataFrame:
    """Add the column ``name``: an array of (start, size) byte spans to remove, or null."""
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias(name))
    return docs.join(spans, "doc_id", "left").select(*docs.columns, name)


def kept_bytes(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    parts, at = [], 0
    for start, end in runs:
        parts.append(text[at:start])
        at = end
    return b"".join([*parts, text[at:]])


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """The rows and columns of docs, with repeated passages cut out of ``text``.

    A character that is only partly repeated stays.  Texts of which nothing but white space is
    left are dropped, unless they were so before.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist(), strict=True):
            runs = []
            for start, end in merged((s["start"], s["start"] + s["size"]) for s in own or ()):
                while start < end and text[start] & 0xC0 == 0x80:
                    start += 1
                while end > start and end < len(text) and text[end] & 0xC0 == 0x80:
                    end -= 1
                runs.append((start, end))
            left = kept_bytes(text, runs) if runs else text
            out.append(None if runs and not left.strip() else left)
        return pa.array(out, pa.binary()).cast(pa.string())

    name = spare_name(docs, "repeats")
    found = with_repeats(docs, name, length)
    text = F.when(F.col(name).isNull(), F.col("text")).otherwise(cut(F.coalesce("text", F.lit("")), F.col(name)))
    return found.withColumn("text", text).where(f"{name} IS NULL OR text IS NOT NULL").select(*docs.columns)


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated bytes of every document, and the digest of what is left without them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["repeats"].to_pylist(), strict=True):
                runs = merged((s["start"], s["start"] + s["size"]) for s in spans or ())
                out.append((doc_id, len(text or b""), sum(b - a for a, b in runs), len(runs), hashlib.sha256(kept_bytes(text or b"", runs)).hexdigest()))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            kinds = [pa.int64()] * 4 + [pa.string()]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names)

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_repeats(docs).mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
