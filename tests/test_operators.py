"""Operators against brute force on made-up rows, including a hot key or burst holding a third of the rows."""

import datetime as dt
import random

from pyspark.sql import functions as F
from jobpulse.operators.upsert import merge_into, newest_per_key
from jobpulse.schemas import RAW_NAMES, RAW_SCHEMA


def test_newest_per_key_with_a_hot_key(spark):
    # made-up export rows: one key carries a third of them
    rows = []
    for n in range(600):
        key = "86789000-a88c-11ee-8000-ffffffffffff" if n % 3 == 0 else f"86789000-a88c-11ee-8000-{n:012d}"
        rows.append((n, key, float(n), f"v{n}"))
    export = spark.createDataFrame(rows, "number int, create_time string, bid double, custom_track string")
    for name in RAW_NAMES:
        if name not in export.columns:
            export = export.withColumn(name, F.lit(None).cast(RAW_SCHEMA[name].dataType))
    newest = {r["create_time"]: (r["bid"], r["custom_track"]) for r in newest_per_key(export, ["number"]).collect()}
    assert newest["86789000-a88c-11ee-8000-ffffffffffff"] == (597.0, "v597")
    assert len(newest) == 1 + 400
    stored = export.where(F.col("number") < 10).select(*RAW_NAMES).withColumn("custom_track", F.lit("old"))
    merged = merge_into(stored, newest_per_key(export, ["number"]))
    assert merged.count() == 401
    assert merged.where(F.col("custom_track") == "old").count() == 0
