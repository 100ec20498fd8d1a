"""Column names and the fixed parameters of the forecasting recipe."""

from __future__ import annotations

SERIES_KEYS = ("Store", "Dept")
SALES_KEYS = ("Store", "Dept", "Date")
COVARIATE_KEYS = ("Store", "Date")
DATE = "Date"
TARGET = "Weekly_Sales"
PREDICTION = "Pred"

# Lags in rows and rolling window sizes of the feature recipe.
LAGS = (1, 2, 3, 4, 12, 52)
ROLLING_WINDOWS = (3, 7, 13)

# Numeric covariates that are imputed with their median.
COVARIATES = ("Temperature", "Fuel_Price", "CPI", "Unemployment")
MARKDOWNS = ("MarkDown1", "MarkDown2", "MarkDown3", "MarkDown4", "MarkDown5")
# Covariates that arrive as text and must be parsed.
TEXT_COVARIATES = ("CPI", "Unemployment")

CALENDAR_FEATURES = (
    "year", "month", "weekofyear", "dayofweek",
    "is_month_start", "is_month_end", "quarter",
)

# The 24 model features, in the order the design matrix uses.
FEATURES = (
    CALENDAR_FEATURES
    + ("IsHoliday",)
    + COVARIATES
    + tuple(f"lag_{k}" for k in LAGS)
    + tuple(f"rolling_mean_{n}" for n in ROLLING_WINDOWS)
    + tuple(f"rolling_std_{n}" for n in ROLLING_WINDOWS)
)

# Text values that mean "missing" in exported CSV-like columns (the default
# missing-value markers of common CSV readers), matched exactly after trimming.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
)

# Lower-cased holiday flag texts that count as a holiday week.
TRUE_FLAG_TEXTS = ("true", "1", "yes")

# Train/test split: quantile of panel dates that ends the training period.
SPLIT_QUANTILE = 0.8

# Classical decomposition period in weeks.
SEASON_PERIOD = 52
