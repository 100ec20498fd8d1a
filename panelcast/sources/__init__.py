"""Readers for the sales, covariate and store tables."""

from panelcast.sources.tables import (
    FEATURES_SCHEMA, SALES_SCHEMA, STORES_SCHEMA, MissingInputError,
    load_inputs, normalize_columns, read_features, read_sales, read_stores, read_table,
)

__all__ = [
    "FEATURES_SCHEMA", "SALES_SCHEMA", "STORES_SCHEMA", "MissingInputError",
    "load_inputs", "normalize_columns", "read_features", "read_sales", "read_stores", "read_table",
]
