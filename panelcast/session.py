"""Spark session helpers.

Jobs read the shared checkpoint folder from ``spark.checkpoint.dir`` as the
cluster configures it; a folder is only chosen here when the setting is
absent, as on a laptop or in tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "panelcast",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


class CheckpointFolderMissing(RuntimeError):
    """A cluster job needs a shared checkpoint folder and none is configured."""


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder.

    A machine-local folder is chosen only in local mode when nothing is
    configured; on a cluster the setting must name shared storage.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise CheckpointFolderMissing(
                f"set {CHECKPOINT_CONF} to a folder on shared storage (for example an object store path)")
        configured = tempfile.mkdtemp(prefix="panelcast-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for a job's own outputs under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), name) if "://" not in base else base.rstrip("/") + "/" + name
