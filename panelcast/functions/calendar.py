"""Calendar parts of a date and the Monday that ends its week."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(date: str = "Date") -> dict[str, Column]:
    """The seven calendar features as integer columns.

    ``year`` is the calendar year, ``weekofyear`` the ISO week,
    ``dayofweek`` runs from Monday 0 to Sunday 6.
    """
    d = F.col(date)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "weekofyear": F.weekofyear(d),
        "dayofweek": F.weekday(d),
        "is_month_start": (F.dayofmonth(d) == 1).cast("int"),
        "is_month_end": (d == F.last_day(d)).cast("int"),
        "quarter": F.quarter(d),
    }


def monday_week(date: str | Column = "Date") -> Column:
    """Label of the Tuesday-to-Monday week holding the date: its Monday.

    A Monday labels itself; a Friday moves three days forward.
    """
    d = F.col(date) if isinstance(date, str) else date
    return F.next_day(F.date_sub(d, 1), "Mon")
