"""One time cutoff for all series and the train/test split it defines.

The cutoff is the ``q`` quantile of the row dates in epoch days, linearly
interpolated at position ``q*(n-1)``, so dates weigh by their row count and
the cutoff may fall between two dates.  Spark's exact ``percentile`` merges a
map of distinct values, which for dates is a few hundred entries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DATE, SPLIT_QUANTILE

EPOCH = dt.date(1970, 1, 1)


class EmptySplitError(ValueError):
    """The cutoff leaves no training rows or no test rows."""


def date_cutoff(df: DataFrame, date: str = DATE, q: float = SPLIT_QUANTILE) -> DataFrame:
    """One row: rows, cutoff_days (double) and cutoff_date (its whole day)."""
    days = F.percentile(F.unix_date(F.col(date)).cast("double"), F.lit(q))
    out = df.where(F.col(date).isNotNull()).agg(F.count(F.lit(1)).alias("rows"), days.alias("cutoff_days"))
    return out.withColumn("cutoff_date", F.date_from_unix_date(F.floor("cutoff_days").cast("int")))


def approx_date_cutoff(df: DataFrame, date: str = DATE, q: float = SPLIT_QUANTILE,
                       accuracy: int = 10000) -> DataFrame:
    """One row: exact row count and a panel date within rank error 1/accuracy of ``q``."""
    days = F.percentile_approx(F.unix_date(F.col(date)), q, accuracy)
    out = df.where(F.col(date).isNotNull()).agg(F.count(F.lit(1)).alias("rows"), days.alias("_d"))
    return out.select("rows", F.date_from_unix_date(F.col("_d")).alias("cutoff_date"))


def cutoff_days(df: DataFrame, date: str = DATE, q: float = SPLIT_QUANTILE) -> float:
    """The cutoff as a driver-side scalar (epoch days)."""
    row = date_cutoff(df, date, q).first()
    if row is None or row["cutoff_days"] is None:
        raise EmptySplitError("no dated rows to split")
    return float(row["cutoff_days"])


def last_train_date(cutoff: float) -> dt.date:
    """The last date that belongs to training: dates up to the cutoff day."""
    import math
    return EPOCH + dt.timedelta(days=math.floor(cutoff))


def split_column(cutoff: float, date: str = DATE):
    """'train' for dates up to the cutoff, else 'test'.

    Comparing the date with a date literal lets the filter reach the scan.
    """
    return F.when(F.col(date) <= F.lit(last_train_date(cutoff)), "train").otherwise("test")


def time_split(df: DataFrame, cutoff: float, date: str = DATE) -> tuple[DataFrame, DataFrame]:
    """(train, test): rows on or before the cutoff, and rows after it."""
    last = F.lit(last_train_date(cutoff))
    return df.where(F.col(date) <= last), df.where(F.col(date) > last)


def split_counts(df: DataFrame, cutoff: float, date: str = DATE) -> tuple[int, int]:
    """Train and test row counts in one pass; raises if either is zero."""
    last = F.lit(last_train_date(cutoff))
    row = df.agg(F.count_if(F.col(date) <= last).alias("train"),
                 F.count_if(F.col(date) > last).alias("test")).first()
    train, test = int(row["train"]), int(row["test"])
    if train == 0 or test == 0:
        raise EmptySplitError(
            f"cutoff {cutoff:.3f} (epoch days) leaves {train} training and {test} test rows; "
            "both sides must be non-empty")
    return train, test
