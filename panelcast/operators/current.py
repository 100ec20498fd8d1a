"""Current rows: one row per key from tables that hold copies and restatements.

The winner of a key is the row with the greatest ordering columns (for sales,
the latest ``loaded_at``); remaining ties go to the row that is greatest
column by column in table order, nulls lowest.  This is a single hash
aggregation of ``max(struct(...))`` per key, so copies collapse map-side and
no sort is needed beyond the one the aggregation already does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.config import COVARIATE_KEYS, MARKDOWNS, SALES_KEYS, SERIES_KEYS, TEXT_COVARIATES
from panelcast.functions.flags import covariate_flag
from panelcast.functions.numbers import nan_to_null, parse_decimal


# Sales rows of a series partition on large inputs.
SERIES_PARTITION_ROWS = 500_000


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = (),
                   extra: Sequence[Column] = (), keep: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the greatest row by ``order`` then by every column.

    Struct comparison in Spark is field by field with null lowest, which is
    exactly the tie rule.  ``extra`` adds aggregate columns over each key.
    ``keep`` limits the output to those columns; the compared struct then
    ends at the last kept column, since the maximum over a prefix of the
    fields has the same values in those fields.  This keeps wide columns the
    caller does not need out of the shuffle and the sort.
    """
    rest = [c for c in df.columns if c not in keys]
    ranked = list(order) + [c for c in rest if c not in order]
    if keep is not None:
        last = max([ranked.index(c) for c in keep] + [len(order) - 1])
        ranked = ranked[:last + 1]
        rest = [c for c in rest if c in keep]
    if ranked:
        row = [F.max(F.struct(*[F.col(c) for c in ranked])).alias("_row")]
    else:
        row = []
    agg = df.groupBy(*keys).agg(*row, *extra) if (row or extra) else df.select(*keys).distinct()
    extra_names = [c for c in agg.columns if c not in (*keys, "_row")]
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest], *extra_names)


def with_keys(sales: DataFrame, keys: Sequence[str] = SALES_KEYS) -> DataFrame:
    """Sales rows whose key columns are all present."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return sales.where(cond)


def current_sales(sales: DataFrame, versions: bool = False, partition_by_series: bool = True,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (Store, Dept, Date): the latest load of each sales figure.

    Rows with a null key are left out.  The rows are hash-partitioned by
    series (Store, Dept) before the key aggregation, so the series windows
    that usually follow reuse this exchange instead of shuffling again.  A
    series is at most a few hundred weeks, so no partition grows with a hot
    store.  Large inputs get partitions of a fixed number of rows: keys compress
    so well that partitions sized by their bytes would hold too many of them.
    ``versions`` adds the number of distinct ``loaded_at`` per key;
    ``columns`` keeps only those value columns (see :func:`latest_per_key`).
    """
    df = with_keys(sales)
    if columns is not None:
        ranked = ["loaded_at"] + [c for c in df.columns if c not in (*SALES_KEYS, "loaded_at")]
        need = ranked[:max([ranked.index(c) for c in columns] + [0]) + 1]
        df = df.select(*SALES_KEYS, *need)
    if partition_by_series:
        parts = sales.count() // SERIES_PARTITION_ROWS
        df = df.repartition(parts, *SERIES_KEYS) if parts >= 16 else df.repartition(*SERIES_KEYS)
    extra = [F.size(F.collect_set("loaded_at")).alias("versions")] if versions else []
    return latest_per_key(df, SALES_KEYS, ("loaded_at",), extra, keep=columns)


def by_store_week(sales: DataFrame, *tables: DataFrame) -> tuple[DataFrame, ...]:
    """``tables`` in equal (Store, Date) partitions, sized by rows if ``sales`` is large.

    A join would merge partitions up to a size in bytes, and rows of little but keys compress to a
    few bytes each, so one task would have to sort many millions of them.
    """
    parts = sales.count() // SERIES_PARTITION_ROWS
    return tuple(t.repartition(parts, *COVARIATE_KEYS) for t in tables) if parts >= 16 else tables


def typed_features(features: DataFrame) -> DataFrame:
    """Covariates with text numbers parsed and NaN turned into null."""
    cols = {}
    for c in ("Temperature", "Fuel_Price", *MARKDOWNS):
        cols[c] = nan_to_null(c)
    for c in TEXT_COVARIATES:
        cols[c] = nan_to_null(parse_decimal(c))
    return features.withColumns(cols)


def current_features(features: DataFrame, copies: bool = False) -> DataFrame:
    """One typed covariate row per (Store, Date), the greatest when repeated.

    The holiday flag becomes an int (null kept).  ``copies`` adds the number
    of input rows of each key.
    """
    typed = typed_features(features).withColumn("IsHoliday", covariate_flag("IsHoliday"))
    typed = typed.where(F.col("Store").isNotNull() & F.col("Date").isNotNull())
    extra = [F.count(F.lit(1)).cast("int").alias("copies")] if copies else []
    return latest_per_key(typed, COVARIATE_KEYS, (), extra)


def current_stores(stores: DataFrame, versions: bool = False) -> DataFrame:
    """One row per Store: its latest ``updated_at`` description, as recorded."""
    extra = [F.count(F.lit(1)).cast("int").alias("versions")] if versions else []
    return latest_per_key(stores.where(F.col("Store").isNotNull()), ("Store",), ("updated_at",), extra)


def clean_store_type(c: str = "Type") -> Column:
    """Store format trimmed and upper-cased; anything but A, B or C is null."""
    t = F.upper(F.trim(F.col(c)))
    return F.when(t.isin("A", "B", "C"), t)
