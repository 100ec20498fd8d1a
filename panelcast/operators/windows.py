"""Per-series lag and rolling features over rows in date order.

All columns share one window specification, partitioned by series and
ordered by date, so Spark evaluates them in a single Window operator after a
single exchange.  Lags and frames count rows, not weeks: a missing week is
simply skipped, exactly like shifting a sorted column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import DATE, LAGS, ROLLING_WINDOWS, SERIES_KEYS, TARGET


def series_window(keys: Sequence[str] = SERIES_KEYS, date: str = DATE):
    return Window.partitionBy(*keys).orderBy(date)


def lag_columns(keys: Sequence[str] = SERIES_KEYS, date: str = DATE, target: str = TARGET,
                lags: Sequence[int] = LAGS) -> dict[str, Column]:
    """``lag_k``: the target ``k`` rows earlier in the series, else null."""
    w = series_window(keys, date)
    return {f"lag_{k}": F.lag(F.col(target), k).over(w) for k in lags}


def rolling_columns(keys: Sequence[str] = SERIES_KEYS, date: str = DATE, target: str = TARGET,
                    windows: Sequence[int] = ROLLING_WINDOWS, mean: bool = True,
                    std: bool = True) -> dict[str, Column]:
    """Mean and sample deviation of the ``n`` rows before each row.

    A value is produced only when all ``n`` earlier rows exist and hold a
    value, so a frame never reaches into another series or over a gap in the
    values.
    """
    w = series_window(keys, date)
    y = F.col(target)
    out: dict[str, Column] = {}
    for n in windows:
        frame = w.rowsBetween(-n, -1)
        full = F.count(y).over(frame) == n
        if mean:
            out[f"rolling_mean_{n}"] = F.when(full, F.avg(y).over(frame))
    for n in windows:
        frame = w.rowsBetween(-n, -1)
        full = F.count(y).over(frame) == n
        if std:
            out[f"rolling_std_{n}"] = F.when(full, F.stddev_samp(y).over(frame))
    return out


def add_series_features(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, date: str = DATE,
                        target: str = TARGET, lags: Sequence[int] = LAGS,
                        windows: Sequence[int] = ROLLING_WINDOWS) -> DataFrame:
    """Add ``lag_k``, ``rolling_mean_n`` and ``rolling_std_n`` in one projection."""
    cols = lag_columns(keys, date, target, lags)
    cols.update(rolling_columns(keys, date, target, windows))
    return df.withColumns(cols)


def row_in_series(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, date: str = DATE) -> DataFrame:
    """Number rows 1.. in date order within each series, with the series length."""
    w = series_window(keys, date)
    return df.withColumns({
        "row_in_series": F.row_number().over(w),
        "series_rows": F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("int"),
    })
