"""Sharding of a corpus by best-fit-decreasing bin packing.

Documents with equal text form a group that is never split.  Groups are taken by size, largest
first, and each goes to the shard with the least room that still holds it.  The shards' remaining
room lies in a balanced search tree, so finding that shard takes logarithmic time.

The groups of a large corpus don't fit in one task, so they are packed twice by the same rule.
Each task packs its share of the groups, which Spark has sorted, into parcels of a small fixed
capacity and keeps only the open parcels in memory.  The parcels are then packed into shards.
Their number depends on the number of shards and tasks, not on the number of documents.

A document's size is its UTF-8 length plus ``overhead`` bytes; a null text is empty.  A group larger
than a shard gets a shard of its own.  Rows that repeat a doc_id are documents like any others.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.corpus import read_table, spare_name
from panelcast.llm.storage import written

#: Parcels of a full shard.  More of them make shards more equal.
PARCELS = 200

#: Parts in which the copies of one text are numbered side by side.
COPY_PARTS = 1024


class RoomTree:
    """Search tree of (room, bin), kept balanced by giving every node a random rank.

    A node is a list of its key, rank, left and right child; ranks fall from the root down.
    """

    def __init__(self) -> None:
        self.root: list | None = None
        self.rank = random.Random(0).random

    def add(self, room: int, number: int) -> None:
        node = [(room, number), self.rank(), None, None]
        above, side, at = None, 0, self.root
        while at is not None and at[1] >= node[1]:
            above, side = at, 2 if node[0] < at[0] else 3
            at = at[side]
        # The subtree that the node replaces is divided into smaller and larger keys.
        low, high = (node, 2), (node, 3)
        while at is not None:
            if at[0] < node[0]:
                low[0][low[1]] = at
                low, at = (at, 3), at[3]
            else:
                high[0][high[1]] = at
                high, at = (at, 2), at[2]
        low[0][low[1]] = high[0][high[1]] = None
        if above is None:
            self.root = node
        else:
            above[side] = node

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the entry with the least room of at least ``size``."""
        above, side, at, best = None, 0, self.root, None
        while at is not None:
            if at[0][0] >= size:
                best = above, side, at
                above, side, at = at, 2, at[2]
            else:
                above, side, at = at, 3, at[3]
        if best is None:
            return None
        above, side, node = best
        low, high = node[2], node[3]
        hole = [None, 0, None, None] if above is None else above
        side = side or 2
        at, slot = hole, side
        while low is not None and high is not None:
            if low[1] >= high[1]:
                at[slot] = low
                at, slot, low = low, 3, low[3]
            else:
                at[slot] = high
                at, slot, high = high, 2, high[2]
        at[slot] = low if high is None else high
        if above is None:
            self.root = hole[2]
        return node[0]


class Packing:
    """Bins of one capacity, filled best fit first.  A larger item fills a bin of its own."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.bins, self.open = capacity, 0, RoomTree()

    def put(self, size: int) -> int:
        """The bin that an item goes to.  Items come by size, largest first."""
        found = self.open.take(size)
        if found is None:
            found = max(self.capacity, size), self.bins
            self.bins += 1
        room, number = found
        if room > size:
            self.open.add(room - size, number)
        return number


def pack(sizes: Iterable[int], capacity: int) -> tuple[list[int], int]:
    """The bin of each item (sizes in falling order), and the number of bins."""
    packing = Packing(capacity)
    return [packing.put(size) for size in sizes], packing.bins


def pack_evenly(sizes: list[int], bins: int) -> list[int]:
    """Pack items (in falling order) into ``bins`` bins of the least capacity that will do.

    Items larger than an even share get bins of their own, and the others share the rest.
    """
    alone, left = 0, sum(sizes)
    while alone < min(bins - 1, len(sizes)) and sizes[alone] * (bins - alone) > left:
        left -= sizes[alone]
        alone += 1
    rest, free = sizes[alone:], bins - alone
    low = max([-(-left // free), *rest[:1]])
    high = low
    while (found := pack(rest, high))[1] > free:
        low, high = high + 1, high + max(1, high // 64)
    while high - low > low // 10_000:
        middle = (low + high) // 2
        tried = pack(rest, middle)
        if tried[1] <= free:
            found, high = tried, middle
        else:
            low = middle + 1
    return [*range(alone), *(alone + number for number in found[0])]


def _parcels(capacity: int):
    """Pack a task's groups, which come by size, into parcels numbered across all tasks.

    ``start`` counts the documents that lay in the parcel before the group.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packing, first, filled = Packing(capacity), TaskContext.get().partitionId() << 32, []
        for batch in batches:
            parcels, starts = [], []
            for size, copies in zip(batch.column("bytes").to_pylist(), batch.column("copies").to_pylist(), strict=True):
                number = packing.put(size)
                if number == len(filled):
                    filled.append(0)
                parcels.append(first + number)
                starts.append(filled[number])
                filled[number] += copies
            columns = [*batch.columns, pa.array(parcels, pa.int64()), pa.array(starts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "parcel", "start"])

    return fill


def _packed_parcels(groups: DataFrame, shards: int | None, capacity: int | None) -> DataFrame:
    """Columns parcel, shard and shard_start (documents in the shard before the parcel)."""
    sizes = groups.groupBy("parcel").agg(F.sum("bytes").alias("bytes"), F.sum("copies").alias("copies"))
    parcels = [tuple(r) for r in sizes.orderBy(F.desc("bytes"), "parcel").collect()]
    own = [size for _, size, _ in parcels]
    filled: dict[int, int] = {}
    rows = []
    for (parcel, _, copies), shard in zip(parcels, pack_evenly(own, shards) if shards else pack(own, capacity)[0], strict=True):
        rows.append((parcel, shard, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + copies
    return groups.sparkSession.createDataFrame(rows, "parcel long, shard int, shard_start long")


def assign_shards(docs: DataFrame, shards: int | None = None, capacity: int | None = None, overhead: int = 8) -> DataFrame:
    """Columns of docs, then shard (from 0) and slot (0, 1, ... within each shard).

    Give either the number of ``shards``, which are then filled as evenly as the groups allow, or
    their ``capacity`` in bytes, of which as few as possible are filled.  Columns of docs that are
    called shard or slot are replaced.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    docs = docs.drop("shard", "slot")
    content, part, copy = (spare_name(docs, name) for name in ("content", "part", "copy"))
    keyed = docs.withColumns({
        content: F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)),
        part: F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).cast("int"),
    })
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + overhead
    parts = written(
        keyed.groupBy(F.col(content).alias("_content"), F.col(part).alias("_part")).agg(F.count("*").alias("copies"), F.sum(size).alias("bytes")),
        "text-copies",
    )
    total = parts.agg(F.sum("bytes")).first()[0] or 0
    groups = written(
        parts.groupBy("_content").agg(F.sum("bytes").alias("bytes"), F.sum("copies").alias("copies"))
        .sortWithinPartitions(F.desc("bytes"), "_content")
        .mapInArrow(
            _parcels(max(1, total // (PARCELS * shards) if shards else capacity // PARCELS)),
            "_content binary, bytes long, copies long, parcel long, start long",
        ),
        "text-parcels",
    )
    # The parcels number at most 2 * PARCELS for each shard and one for each task.
    places = groups.select("_content", "parcel", "start").join(F.broadcast(_packed_parcels(groups, shards, capacity)), "parcel")
    earlier = Window.partitionBy("_content").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        parts.withColumn("before", F.coalesce(F.sum("copies").over(earlier), F.lit(0)))
        .join(places, "_content")
        .select("_content", "_part", "shard", (F.col("shard_start") + F.col("start") + F.col("before")).alias("_first"))
    )
    numbered = keyed.withColumn(copy, F.row_number().over(Window.partitionBy(content, part).orderBy("doc_id")))
    joined = numbered.join(places, (F.col(content) == F.col("_content")) & (F.col(part) == F.col("_part")))
    return joined.select(*docs.columns, "shard", (F.col("_first") + F.col(copy) - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int | None = None, capacity: int | None = None) -> None:
    """Write docs into the new folder ``path``, a folder ``shard=k`` of ordered files for each shard."""
    placed = assign_shards(docs, shards, capacity)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, with its size and the checksum of its text."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
