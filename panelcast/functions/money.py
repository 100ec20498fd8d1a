"""Exact sums of money amounts with two decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_sum(c: str | Column) -> Column:
    """Sum of two-decimal amounts, exact, as a double; nulls count 0.

    Amounts are summed as whole cents in a 64-bit integer, which keeps the
    aggregation buffer primitive (fast hash aggregation, map-side partial
    sums) and makes the total independent of row order and partitioning.
    """
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(F.round(x * 100).cast("long")), F.lit(0)) / F.lit(100.0)
