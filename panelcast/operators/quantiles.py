"""Exact weighted quantiles whose memory does not grow with distinct values.

The distinct values are reduced to a weighted histogram and cut into buckets
of about ``bucket_size`` distinct values each, with sketch quantiles as bounds.
The weight of every bucket is summed (one small row per bucket), running
totals locate the buckets that hold the target positions, and the executors
rank the values of those buckets alone.  Every size of input takes this path.

The result is the value at position ``q * (n - 1)`` of the weight-expanded
sorted values, linearly interpolated between neighbours, as in ``percentile``.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SIZE = 1_000_000


def exact_weighted_quantiles(df: DataFrame, cols: list[str] | tuple[str, ...], q: float,
                             weight: str | None = None, bucket_size: int = BUCKET_SIZE) -> dict[str, float | None]:
    """The exact ``q`` quantile of each column, with integer ``weight`` per row.

    All columns share one long-format histogram, so a few jobs serve them all.
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v"))
                                for c in cols])).alias("_p")
    long = df.select(pairs, w.alias("_w")).select("_p.name", "_p.v", "_w")
    hist = (long.where(F.col("v").isNotNull() & (F.col("_w") > 0))
            .groupBy("name", "v").agg(F.sum("_w").alias("w")).persist())
    try:
        largest = hist.groupBy("name").count().agg(F.max("count")).first()[0]
        out: dict[str, float | None] = {c: None for c in cols}
        if not largest:
            return out
        parts = max(2, math.ceil(largest / bucket_size))
        bounds = hist.groupBy("name").agg(
            F.percentile_approx("v", [k / parts for k in range(1, parts)], max(10_000, 10 * parts)).alias("b")).collect()
        bucket = F.coalesce(*[F.when(F.col("name") == r["name"], sum(
            (F.col("v") > b).cast("int") for b in sorted(set(r["b"])))) for r in bounds])
        placed = hist.withColumn("bucket", bucket)
        totals = defaultdict(list)
        for r in placed.groupBy("name", "bucket").agg(F.sum("w").alias("w")).orderBy("name", "bucket").collect():
            totals[r["name"]].append((r["bucket"], r["w"]))
        wanted = []
        share = {}
        for name, own in totals.items():
            n = sum(weight_ for _, weight_ in own)
            low = math.floor(q * (n - 1))
            share[name] = q * (n - 1) - low
            for side, position in enumerate((low, min(low + 1, n - 1))):
                before = 0
                for number, weight_ in own:
                    if position < before + weight_:
                        wanted.append((name, number, side, position - before))
                        break
                    before += weight_
        targets = df.sparkSession.createDataFrame(wanted, "name string, bucket int, side int, position long")
        upto = Window.partitionBy("name", "bucket", "side").orderBy("v")
        ranked = placed.join(F.broadcast(targets), ["name", "bucket"]).withColumn("upto", F.sum("w").over(upto))
        found = {(r["name"], r["side"]): r["v"] for r in ranked.where("upto > position")
                 .groupBy("name", "side").agg(F.min("v").alias("v")).collect()}
        for name, part in share.items():
            low, high = found[name, 0], found[name, 1]
            out[name] = low + part * (high - low)
        return out
    finally:
        hist.unpersist()


def exact_weighted_quantile(df: DataFrame, value: str, q: float, weight: str | None = None,
                            bucket_size: int = BUCKET_SIZE) -> float | None:
    """The exact ``q`` quantile of one column with integer ``weight`` per row."""
    return exact_weighted_quantiles(df, [value], q, weight, bucket_size)[value]
