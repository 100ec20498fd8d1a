"""Error metrics over scored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.config import PREDICTION, TARGET


def rmse_column(target: str = TARGET, pred: str = PREDICTION) -> Column:
    """Aggregate: root of the unweighted mean squared error."""
    return F.sqrt(F.avg(F.pow(F.col(target) - F.col(pred), 2)))


def rmse(scored: DataFrame, target: str = TARGET, pred: str = PREDICTION,
         by: Sequence[str] = ()) -> DataFrame:
    """RMSE per group (one row when ``by`` is empty), with the row count."""
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), rmse_column(target, pred).alias("rmse"))
