"""Column expressions: pure, JVM-side, usable in any select or aggregation."""

from panelcast.functions.calendar import calendar_columns, monday_week
from panelcast.functions.flags import covariate_flag, sales_flag
from panelcast.functions.numbers import is_missing_token, nan_to_null, parse_decimal, strip_space

__all__ = [
    "calendar_columns", "monday_week", "covariate_flag", "sales_flag",
    "is_missing_token", "nan_to_null", "parse_decimal", "strip_space",
]
