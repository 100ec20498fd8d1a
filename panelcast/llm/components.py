"""Connected components of links between rows, as repeated joins over shared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.storage import written


def _starred(links: DataFrame, large: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours at the smallest node it knows."""
    both = links.union(links.select("b", "a")) if large else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.where("b > a") if large else both
    out = moved.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        out = out.union(smallest.select("a", F.col("least").alias("b")))
    return out.where("a <> b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """Columns a and b: each linked node that isn't the smallest of its component, and that one.

    ``links`` has columns a and b in any direction.  The number of rounds grows with the
    logarithm of the longest chain; each round's links are written to shared storage.
    """
    links = written(links.select("a", "b").where("a <> b").distinct(), "links")
    state = None
    while True:
        links = written(_starred(_starred(links, True), False), "links")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            return links
        state = after
