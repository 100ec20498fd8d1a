"""Reading corpus tables and picking the labelled texts that the classifiers learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder, by Spark's reader, so any store Spark knows will do."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the crc32 of the key's text leaves the remainder ``fold``; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Columns text and label of at most ``rows`` labelled documents, outside fold 1 of 3.

    The rows with the smallest hash of their doc_id are taken, so the choice doesn't depend on
    order or partitions.  Null labels and null keys are left out.  The chosen keys number at
    most ``rows`` and are therefore broadcast.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~in_fold("doc_id", 3, 1))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def spare_name(frame: DataFrame, name: str) -> str:
    """A column name that the frame doesn't have, for a helper column."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
