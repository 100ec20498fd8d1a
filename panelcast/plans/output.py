"""Where jobs write their tables.

Each run writes into a folder of its own under the shared checkpoint folder
(or under a folder the caller names), so a run never replaces or removes
files it did not make.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import work_dir

log = logging.getLogger("panelcast")


def run_folder(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A new, unused folder for one run's output table ``name``."""
    root = base.rstrip("/") if base else work_dir(spark, name)
    return f"{root}/run-{uuid.uuid4().hex[:12]}"


def write_table(spark: SparkSession, df: DataFrame, name: str, base: str | None = None,
                partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as parquet into a fresh folder and return its path."""
    path = run_folder(spark, name, base)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    log.info("wrote %s to %s", name, path)
    return path


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so later steps don't repeat its work."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df.sparkSession, df, name))
