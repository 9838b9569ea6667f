"""Keyed upsert of tracker exports into the raw event table.

Only rows whose key is a version-1 UUID are loaded, stored lower-case; others
go to a quarantine. Among loaded rows sharing a key the newest export row wins.
Choosing the winner is a per-key struct maximum, aggregated map-side, so even a
key repeated across a large share of the export is reduced inside each task.
The merge keeps every stored row whose key was not loaded and replaces the
rest whole; running it again on its own output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from jobpulse.functions.event_time import is_v1_uuid, key_fault
from jobpulse.schemas import RAW_NAMES


def split_by_key(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a usable key, lower-cased; rejected rows with the reason)."""
    usable = is_v1_uuid(F.col("create_time"))
    accepted = export.where(usable).withColumn("create_time", F.lower("create_time"))
    rejected = export.where(~usable).withColumn("reason", key_fault(F.col("create_time")))
    return accepted, rejected


def newest_per_key(rows: DataFrame, order: list[str]) -> DataFrame:
    """One row per create_time: the row greatest in ``order`` (which must be unique per distinct row)."""
    payload = [c for c in RAW_NAMES if c != "create_time"]
    best = F.max(F.struct(*order, *payload)).alias("_best")
    return rows.groupBy("create_time").agg(best).select("create_time", *[f"_best.{c}" for c in payload])


def merge_into(store: DataFrame, loaded: DataFrame) -> DataFrame:
    """The raw table after the load: untouched stored rows plus every loaded row (replacing its key)."""
    kept = store.join(loaded.select("create_time"), "create_time", "left_anti")
    return kept.select(*RAW_NAMES).unionByName(loaded.select(*RAW_NAMES))
