"""The two left joins of the panel: covariates by store-week, stores by store.

Both keep every sales row.  The covariate table grows with stores times weeks,
so its join is left to the planner: a broadcast when its scan is under
``spark.sql.autoBroadcastJoinThreshold`` (a size Spark checks from file
statistics, and AQE again at run time), a sort-merge join otherwise.  The
store dimension is one row per store after :func:`current_stores`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import COVARIATE_KEYS


def join_covariates(sales: DataFrame, features: DataFrame,
                    on: tuple[str, ...] = COVARIATE_KEYS) -> DataFrame:
    """Left-join covariate rows to sales rows on exactly equal keys.

    Columns present on both sides other than the keys get ``_x`` (sales) and
    ``_y`` (covariates) suffixes.  Keys are matched null-safely; a sales row
    with k matches appears k times.
    """
    clash = [c for c in sales.columns if c in features.columns and c not in on]
    left = sales.withColumnsRenamed({c: f"{c}_x" for c in clash})
    right = features.withColumnsRenamed({c: f"{c}_y" for c in clash})
    right = right.withColumnsRenamed({k: f"__r_{k}" for k in on})
    cond = None
    for k in on:
        e = left[k].eqNullSafe(right[f"__r_{k}"])
        cond = e if cond is None else cond & e
    return left.join(right, cond, "left").drop(*[f"__r_{k}" for k in on])


def join_stores(df: DataFrame, stores: DataFrame, on: str = "Store", spread: int = 16) -> DataFrame:
    """Left-join the store dimension; repeated store rows repeat sales rows.

    A store's sales rows are spread over ``spread`` join keys, each with a copy of the store's
    description, so one store with a large share of all sales doesn't end in a single task.
    """
    others = [c for c in df.columns if c != on]
    part = F.pmod(F.xxhash64(*others), F.lit(spread)) if others else F.lit(0)
    left = df.withColumn("__part", part.cast("int"))
    right = stores.withColumnRenamed(on, f"__r_{on}")
    right = right.select("*", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("__r_part"))
    same = left[on].eqNullSafe(right[f"__r_{on}"]) & (left["__part"] == right["__r_part"])
    return left.join(right, same, "left").drop(f"__r_{on}", "__part", "__r_part")


def reconcile_flag(df: DataFrame, name: str = "IsHoliday") -> DataFrame:
    """Replace ``<name>_x`` and ``<name>_y`` by their larger value, nulls skipped."""
    x, y = f"{name}_x", f"{name}_y"
    if x in df.columns and y in df.columns:
        return df.withColumn(name, F.greatest(F.col(x), F.col(y))).drop(x, y)
    if name not in df.columns:
        return df.withColumn(name, F.lit(0))
    return df
