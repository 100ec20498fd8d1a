"""Parsing of numbers exported as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.config import MISSING_TOKENS

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Words such as "Infinity" or "NaN" do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_missing_token(c: str | Column) -> Column:
    """True when trimmed text is empty or a missing-value marker."""
    return strip_space(c).isin(*MISSING_TOKENS)


def parse_decimal(c: str | Column) -> Column:
    """Text to double: trimmed, missing markers and non-numbers become null."""
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL null, so counts, medians and averages skip it."""
    x = _col(c)
    return F.when(~F.isnan(x), x)
