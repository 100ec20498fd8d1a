"""Exact medians of covariates and their use as fill values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.quantiles import exact_weighted_quantiles


def column_medians(df: DataFrame, cols: Sequence[str], weight: str | None = None) -> DataFrame:
    """One row with the exact median of each column, nulls skipped.

    An even count averages the middle pair; a column without values gives
    null.  ``weight`` names an integer column counting each row that many
    times.  Each median comes from :func:`exact_weighted_quantiles`, so no
    task holds more than a bounded share of a column's distinct values.
    """
    found = exact_weighted_quantiles(df, list(cols), 0.5, weight)
    values = tuple(found[c] for c in cols)
    return df.sparkSession.createDataFrame([values], ", ".join(f"`{c}` double" for c in cols))


def approx_column_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """One row with an approximate median of each column (rank error 1/accuracy).

    Mergeable quantile sketches keep memory fixed whatever the row count;
    use this for panels too large for exact medians.
    """
    return df.agg(*[F.percentile_approx(F.col(c), 0.5, accuracy).cast("double").alias(c) for c in cols])


def impute_median(df: DataFrame, cols: Sequence[str], fallback: float = 0.0,
                  medians: DataFrame | None = None) -> DataFrame:
    """Fill nulls of each column with its median over ``df``, or ``fallback``.

    The one-row median table is cross-joined by broadcast, so filling is a
    map-side projection.  Within one plan the shared input is computed once:
    Spark reuses the identical shuffles under both branches.
    """
    med = medians if medians is not None else column_medians(df, cols)
    med = med.select(*[F.coalesce(F.col(c), F.lit(float(fallback))).alias(f"__med_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(med))
    out = out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"__med_{c}")) for c in cols})
    return out.drop(*[f"__med_{c}" for c in cols])
