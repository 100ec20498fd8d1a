"""Typed reads of the three inputs with declared schemas.

Each reader checks that the required columns exist, renames the lower-case
``weekly_sales`` spelling, adds absent optional columns as nulls and casts
every column to its declared type, so later steps see one stable schema
whatever the export produced.  Parquet and CSV are both accepted; CSV is read
as text and parsed here, so no schema inference pass runs over the data; a
missing-value marker such as ``NA`` is null in every column.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.config import MISSING_TOKENS
from panelcast.functions.numbers import parse_decimal

SALES_SCHEMA = T.StructType([
    T.StructField("Store", T.LongType()),
    T.StructField("Dept", T.IntegerType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Weekly_Sales", T.DoubleType()),
    T.StructField("IsHoliday", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

FEATURES_SCHEMA = T.StructType([
    T.StructField("Store", T.LongType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Temperature", T.DoubleType()),
    T.StructField("Fuel_Price", T.DoubleType()),
    T.StructField("MarkDown1", T.DoubleType()),
    T.StructField("MarkDown2", T.DoubleType()),
    T.StructField("MarkDown3", T.DoubleType()),
    T.StructField("MarkDown4", T.DoubleType()),
    T.StructField("MarkDown5", T.DoubleType()),
    T.StructField("CPI", T.StringType()),
    T.StructField("Unemployment", T.StringType()),
    T.StructField("IsHoliday", T.BooleanType()),
])

STORES_SCHEMA = T.StructType([
    T.StructField("Store", T.LongType()),
    T.StructField("Type", T.StringType()),
    T.StructField("Size", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])

REQUIRED = {
    "store_sales": ("Store", "Dept", "Date", "Weekly_Sales"),
    "store_features": ("Store", "Date"),
    "store_info": ("Store",),
}

SCHEMAS = {
    "store_sales": SALES_SCHEMA,
    "store_features": FEATURES_SCHEMA,
    "store_info": STORES_SCHEMA,
}

# Alternative spellings accepted for a column, renamed when the usual name is absent.
ALIASES = {"weekly_sales": "Weekly_Sales"}


class MissingInputError(FileNotFoundError):
    """An input file or one of its required columns does not exist."""


def normalize_columns(df: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rename alias spellings to their canonical name when that name is absent.

    When both spellings exist the canonical one is kept and the alias dropped.
    Matching is exact in case; renaming is by position, so two columns that
    differ only in case never make a reference ambiguous.
    """
    aliases = ALIASES if aliases is None else aliases
    names = list(df.columns)
    keep = []
    for i, name in enumerate(names):
        target = aliases.get(name)
        if target is not None and target in names:
            names[i] = f"__alias_{i}"
            continue
        if target is not None:
            names[i] = target
        keep.append(names[i])
    return df.toDF(*names).select(*[F.col(f"`{c}`") for c in keep])


def ensure_columns(df: DataFrame, defaults: dict[str, tuple[object, T.DataType]]) -> DataFrame:
    """Add each absent column with its default value and type.

    For example ``{"IsHoliday": (0, IntegerType())}`` adds a zero flag when
    an export has none; a covariate default of ``(None, DoubleType())`` adds
    an all-null column that later imputation fills.
    """
    absent = {c: F.lit(v).cast(t) for c, (v, t) in defaults.items() if c not in df.columns}
    return df.withColumns(absent) if absent else df


def _cast(c: str, dtype: T.DataType, text_input: bool):
    col = F.col(f"`{c}`")
    if text_input and isinstance(dtype, T.StringType):
        return F.when(~col.isin(*MISSING_TOKENS), col)
    if not text_input:
        return F.nanvl(col.cast(dtype), F.lit(None)) if c == "Weekly_Sales" else col.cast(dtype)
    if isinstance(dtype, (T.DoubleType, T.LongType, T.IntegerType)):
        return parse_decimal(col).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.trim(col).try_cast("boolean")
    if isinstance(dtype, T.DateType):
        return F.trim(col).try_cast("date")
    if isinstance(dtype, T.TimestampType):
        return F.trim(col).try_cast("timestamp")
    return col.cast(dtype)


def read_table(spark: SparkSession, path: str, name: str, fmt: str | None = None,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one input table and conform it to its declared schema.

    ``name`` is one of ``store_sales``, ``store_features`` or ``store_info``.
    Raises :class:`MissingInputError` when the path or a required column is
    missing.  Extra columns are dropped; absent optional columns are null.
    """
    declared = schema or SCHEMAS[name]
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    try:
        if fmt == "csv":
            raw = (spark.read.option("header", True).option("inferSchema", False)
                   .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                   .csv(path))
        else:
            raw = spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        raise MissingInputError(f"required input {name} not found at {path}") from exc
    raw = normalize_columns(raw)
    missing = [c for c in REQUIRED.get(name, ()) if c not in raw.columns]
    if missing:
        raise MissingInputError(f"input {name} at {path} lacks required columns {missing}")
    text_input = fmt == "csv"
    present = set(raw.columns)
    raw = ensure_columns(raw, {f.name: (None, f.dataType) for f in declared.fields})
    return raw.select(*[
        (_cast(f.name, f.dataType, text_input) if f.name in present else F.col(f.name)).alias(f.name)
        for f in declared.fields])


def read_sales(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, "store_sales", fmt)


def read_features(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, "store_features", fmt)


def read_stores(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, "store_info", fmt)


def table_path(data_dir: str, name: str) -> str:
    """Location of a table named ``name`` in a folder of parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir \
        else data_dir.rstrip("/") + f"/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder, from ``<name>.parquet`` or else ``<name>.csv``."""
    path = table_path(data_dir, name)
    try:
        return read_table(spark, path, name)
    except MissingInputError as missing:
        if not isinstance(missing.__cause__, AnalysisException):
            raise
        try:
            return read_table(spark, path.removesuffix(".parquet") + ".csv", name)
        except MissingInputError as also:
            raise (missing if isinstance(also.__cause__, AnalysisException) else also)


def load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sales, covariate and store tables of a folder of parquet or CSV tables."""
    return tuple(load_table(spark, data_dir, name) for name in ("store_sales", "store_features", "store_info"))


def input_version(*tables: DataFrame) -> tuple:
    """Paths, sizes and modification times of the files that the tables read."""
    files = sorted({path for table in tables for path in table.inputFiles()})
    if not files:
        return ()
    found = tables[0].sparkSession.read.format("binaryFile").load(files).select("path", "length", "modificationTime")
    return tuple(sorted(tuple(row) for row in found.collect()))
