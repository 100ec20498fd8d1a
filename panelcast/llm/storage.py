"""Intermediate tables in the shared folder that all executors reach."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelcast.plans.output import write_table


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write the rows once to shared storage and read them back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    return frame.sparkSession.read.schema(frame.schema).parquet(write_table(frame.sparkSession, frame, name))
