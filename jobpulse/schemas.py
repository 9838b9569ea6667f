"""Schemas of the tracker export, the raw event table, the wire event and the result table."""

from __future__ import annotations

from pyspark.sql import types as T

D, S, I = T.DoubleType(), T.StringType(), T.IntegerType()

# Columns of the raw event table, in table order, keyed by the time-based UUID create_time.
RAW_COLUMNS = [
    ("create_time", S), ("bid", D), ("bn", S), ("campaign_id", D), ("cd", D),
    ("custom_track", S), ("de", S), ("dl", S), ("dt", S), ("ed", S), ("ev", D),
    ("group_id", D), ("id", S), ("job_id", D), ("md", S), ("publisher_id", D),
    ("rl", S), ("sr", S), ("ts", S), ("tz", D), ("ua", S), ("uid", S),
    ("utm_campaign", S), ("utm_content", S), ("utm_medium", S), ("utm_source", S),
    ("utm_term", S), ("v", D), ("vp", S),
]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])
RAW_NAMES = [n for n, _ in RAW_COLUMNS]

# The tracker's daily export: a row index, then the raw table's columns, bound by position.
EXPORT_COLUMNS = [("number", I)] + RAW_COLUMNS
EXPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXPORT_COLUMNS])
EXPORT_NAMES = [n for n, _ in EXPORT_COLUMNS]

# The seven fields of one event message on the topic.
WIRE_FIELDS = ["ts", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id"]
WIRE_NUMERIC = ["job_id", "bid", "campaign_id", "group_id", "publisher_id"]
WIRE_TEXT = ["ts", "custom_track"]

# Message layout of the event topic (the Kafka source schema).
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", S, True),
    T.StructField("partition", I, True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", I, True),
])

# The funnel result table, in the column order the jobs write.
RESULT_COLUMNS = [
    ("job_id", D), ("ts", T.TimestampType()), ("dates", T.DateType()), ("hours", I),
    ("publisher_id", D), ("company_id", I), ("campaign_id", D), ("group_id", D),
    ("bid_set", D), ("clicks", T.LongType()), ("spend_hour", D), ("conversion", T.LongType()),
    ("qualified_application", T.LongType()), ("disqualified_application", T.LongType()),
    ("sources", S),
]
RESULT_SCHEMA = T.StructType([
    T.StructField(n, t, n not in ("job_id", "sources")) for n, t in RESULT_COLUMNS
])
RESULT_NAMES = [n for n, _ in RESULT_COLUMNS]

# The job dimension as the warehouse stores it.
JOB_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("company_id", I, True),
    T.StructField("title", S, True),
    T.StructField("city", S, True),
    T.StructField("salary_min", D, True),
    T.StructField("salary_max", D, True),
    T.StructField("posted_at", T.TimestampType(), True),
])

# Lineage tag the funnel writes into every result row.
SOURCE_TAG = "Cassandra"

# Event types the funnel counts, matched exactly (case and spaces matter).
CLICK, CONVERSION, QUALIFIED, UNQUALIFIED = "click", "conversion", "qualified", "unqualified"
FUNNEL_TYPES = (CLICK, CONVERSION, QUALIFIED, UNQUALIFIED)
