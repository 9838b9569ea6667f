"""Intermediate results on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobpulse.config import run_folder


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write rows once to a new shared folder and read them back, so that no later step computes them again."""
    folder = run_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
