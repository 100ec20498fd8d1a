"""Holiday flags as 0/1 integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.config import TRUE_FLAG_TEXTS


def sales_flag(c: str | Column) -> Column:
    """Exported flag text to 0/1: 1 only for lower-cased true, 1 or yes.

    Padding is not trimmed and null gives 0, as the exports are read.
    """
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(x).isin(*TRUE_FLAG_TEXTS).cast("int"), F.lit(0))


def covariate_flag(c: str | Column) -> Column:
    """Boolean covariate flag to 0/1, keeping null as null."""
    x = F.col(c) if isinstance(c, str) else c
    return x.cast("int")
