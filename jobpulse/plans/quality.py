"""Data-quality reports and quarantines over the exports, the raw table, the topic and the dimension.

They explain what the funnel drops or distrusts: unusable event keys, keys
exported with conflicting contents, event-type spellings the funnel does not
count, missing values, client clocks that disagree with the key's time,
messages the funnel cannot read, republished messages, and events a 3-minute
watermark would discard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobpulse.config import shared_root, use_utc
from jobpulse.functions.event_time import (is_v1_uuid, key_fault, parse_wire_time, uuid_event_time,
                                           wire_time_text)
from jobpulse.functions.wire import is_json_object, json_kind, message_text, parse_message
from jobpulse.operators import cleaning
from jobpulse.operators.ordering import max_before
from jobpulse.schemas import FUNNEL_TYPES, RAW_COLUMNS, RAW_NAMES, WIRE_FIELDS, WIRE_TEXT
from jobpulse.sources import tables
from jobpulse.sources.topic import topic_file

# Lateness a 3-minute event-time watermark tolerates.
WATERMARK_DELAY_SECONDS = 180

_WS = r"(?U)^\s+|\s+$"


def fold_text(c):
    """Lower-cased (Unicode rules) and trimmed of white space."""
    return F.regexp_replace(F.lower(c), _WS, "")


def one_row_per_number(export: DataFrame) -> DataFrame:
    """Export rows with equal number are copies; keep one of each (aggregated map-side)."""
    return export.select("number", "create_time").dropDuplicates(["number"])


# ---------------------------------------------------------------- event keys

def event_time_from_uuid(spark: SparkSession, base: str) -> DataFrame:
    """Each export row's event time recovered from its version-1 UUID, as a timestamp and as wire text."""
    use_utc(spark)
    rows = one_row_per_number(tables.export_rows(spark, base))
    event_time = uuid_event_time(F.col("create_time"))
    return rows.select("number", "create_time", event_time.alias("event_time"),
                       wire_time_text(event_time).alias("event_text"))


def invalid_create_time_rows(spark: SparkSession, base: str) -> DataFrame:
    """Export rows whose key is not a usable version-1 UUID, with the reason."""
    rows = one_row_per_number(tables.export_rows(spark, base))
    return (rows.select("number", "create_time", key_fault(F.col("create_time")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def raw_key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Event keys the export carries on rows with different contents (NULL = NULL, NaN = NaN)."""
    export = tables.export_rows(spark, base).where(F.col("create_time").isNotNull())
    content = F.struct(*[c for c in RAW_NAMES if c != "create_time"])
    return (export.groupBy("create_time").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(content).alias("versions"),
        F.max("number").alias("max_number"))
        .where(F.col("versions") > 1))


# ---------------------------------------------------------------- raw table profiles

def event_type_profile(spark: SparkSession, base: str) -> DataFrame:
    """Raw event-type values: how often, whether counted, and whether a misspelt funnel type."""
    counted = F.coalesce(F.col("custom_track").isin(*FUNNEL_TYPES), F.lit(False))
    near = ~counted & F.coalesce(fold_text(F.col("custom_track")).isin(*FUNNEL_TYPES), F.lit(False))
    return (tables.raw_events(spark, base).groupBy("custom_track").agg(F.count(F.lit(1)).alias("rows"))
            .select("custom_track", "rows", counted.alias("counted"), near.alias("near_funnel")))


def null_field_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per raw-table column: NULL, NaN (numbers) and empty or blank (text) counts, in one pass."""
    store = tables.raw_events(spark, base)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, kind in RAW_COLUMNS:
        c = F.col(name)
        aggs.append(F.count(F.when(c.isNull(), F.lit(1))).alias(f"{name}__null"))
        if kind.typeName() == "double":
            aggs.append(F.count(F.when(F.isnan(c), F.lit(1))).alias(f"{name}__nan"))
        else:
            aggs.append(F.count(F.when(c.rlike(r"(?U)^\s*$"), F.lit(1))).alias(f"{name}__empty"))
    wide = store.agg(*aggs)
    rows = []
    for name, kind in RAW_COLUMNS:
        is_double = kind.typeName() == "double"
        rows.append(F.struct(
            F.lit(name).alias("column_name"), F.col("rows"),
            F.col(f"{name}__null").alias("null_count"),
            (F.col(f"{name}__nan") if is_double else F.lit(None).cast("bigint")).alias("nan_count"),
            (F.lit(None).cast("bigint") if is_double else F.col(f"{name}__empty")).alias("empty_count")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def client_clock_skew(spark: SparkSession, base: str) -> DataFrame:
    """Per day of key time: how far the client's clock text strays from the event time in the key."""
    use_utc(spark)
    store = tables.raw_events(spark, base).where(is_v1_uuid(F.col("create_time")))
    event_time = uuid_event_time(F.col("create_time"), validate=False)
    client = parse_wire_time(F.col("ts"))
    skew = F.abs(F.unix_seconds(client) - F.unix_seconds(event_time))
    return (store.select(F.to_date(event_time).alias("dates"), skew.alias("_skew"))
            .groupBy("dates").agg(
                F.count(F.lit(1)).alias("rows"), F.count("_skew").alias("usable"),
                F.count(F.when(F.col("_skew") > 60, F.lit(1))).alias("skewed"),
                F.max("_skew").alias("max_abs_skew")))


# ---------------------------------------------------------------- topic

def message_faults(messages: DataFrame) -> DataFrame:
    """Each message with the first fault the funnel finds in it (NULL when readable as intended).

    The JSON kind of each field is computed once and leaves through a one-row
    generator, so the checks (and the filter on their result) read those
    columns instead of having the parse and type inspection copied into them.
    """
    text = message_text(F.col("value"))
    parsed = messages.select("partition", "offset", "value", text.alias("_text")).withColumn(
        "_doc", parse_message(F.col("_text")))
    doc = F.col("_doc")
    kinds = parsed.select("partition", "offset", F.inline(F.array(F.struct(
        (F.col("value").isNull()).alias("_no_value"),
        is_json_object(F.col("_text"), doc).alias("_object"),
        F.try_variant_get(doc.getField("ts"), "$", "string").alias("_ts_text"),
        *[json_kind(doc.getField(name)).alias(f"_k_{name}") for name in WIRE_FIELDS]))))
    missing = F.lit(False)
    wrong = F.lit(False)
    for name in WIRE_FIELDS:
        kind = F.col(f"_k_{name}")
        missing = missing | (kind == F.lit("absent"))
        allowed = ("string", "null") if name in WIRE_TEXT else ("number", "null")
        wrong = wrong | ~kind.isin(*allowed)
    ts_text = F.when(F.col("_k_ts") == F.lit("string"), F.col("_ts_text"))
    bad_ts = ts_text.isNotNull() & parse_wire_time(ts_text).isNull()
    reason = (F.when(F.col("_no_value"), F.lit("null_value"))
              .when(~F.col("_object"), F.lit("not_json"))
              .when(missing, F.lit("missing_field"))
              .when(wrong, F.lit("wrong_type"))
              .when(bad_ts, F.lit("bad_ts")))
    return kinds.select("partition", "offset", reason.alias("reason"))


def malformed_wire_messages(spark: SparkSession, base: str) -> DataFrame:
    """Topic messages the funnel cannot read as intended, with the first fault found."""
    use_utc(spark)
    return message_faults(topic_file(base).read(spark)).where(F.col("reason").isNotNull())


def duplicate_wire_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Payloads sent more than once byte for byte: copies, first and last broker time, partitions."""
    return (topic_file(base).read(spark).where(F.col("value").isNotNull())
            .groupBy("value").agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_seen"),
                                  F.max("timestamp").alias("last_seen"),
                                  F.countDistinct("partition").alias("partitions"))
            .where(F.col("copies") >= 2))


def late_event_audit(spark: SparkSession, base: str) -> DataFrame:
    """Funnel events more than 3 minutes behind the newest event time seen before them in arrival order."""
    use_utc(spark)
    events = cleaning.fill_funnel_events(cleaning.keep_funnel_events(
        cleaning.decode_messages(topic_file(base).read(spark))))
    # Range slicing samples its input in a pass of its own: checkpoint the compact events first so the
    # JSON is parsed once, and the sampling and slicing read the materialised rows.
    shared_root(spark)
    compact = events.select("partition", "offset", "timestamp", "ts", "job_id", "custom_track").checkpoint()
    order = [F.col("timestamp"), F.col("partition"), F.col("offset")]
    seen = max_before(compact, order, "ts", "seen_max")
    lag = F.unix_seconds(F.col("seen_max")) - F.unix_seconds(F.col("ts"))
    return (seen.withColumn("lag_seconds", lag).where(F.col("lag_seconds") > WATERMARK_DELAY_SECONDS)
            .select("partition", "offset", "timestamp", "ts", "job_id", "custom_track", "seen_max", "lag_seconds"))



def topic_delivery_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per event day: how far broker arrival trails event time, and how much arrives beyond the watermark delay.

    Lag is the broker timestamp minus the event's ts, in seconds, over clean
    funnel events. The median and 99th percentile come from a mergeable
    percentile sketch; ``beyond_watermark`` counts events that arrived more than
    the 3-minute delay after their own event time, the evidence for tuning it.
    """
    use_utc(spark)
    events = cleaning.fill_funnel_events(cleaning.keep_funnel_events(
        cleaning.decode_messages(topic_file(base).read(spark))))
    lag = (F.unix_micros("timestamp") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (events.select(F.to_date("ts").alias("dates"), lag.alias("lag_seconds"))
            .groupBy("dates").agg(
                F.count(F.lit(1)).alias("events"),
                F.percentile_approx("lag_seconds", [0.5, 0.99], 10_000).alias("_q"),
                F.max("lag_seconds").alias("max_lag_seconds"),
                F.count(F.when(F.col("lag_seconds") > WATERMARK_DELAY_SECONDS, F.lit(1))).alias("beyond_watermark"))
            .select("dates", "events", F.col("_q")[0].alias("p50_lag_seconds"),
                    F.col("_q")[1].alias("p99_lag_seconds"), "max_lag_seconds", "beyond_watermark"))


# Jobs runnable by name: each takes (spark, folder holding the tables).
JOBS = (
    "event_time_from_uuid",
    "invalid_create_time_rows",
    "raw_key_conflicts",
    "event_type_profile",
    "null_field_profile",
    "client_clock_skew",
    "malformed_wire_messages",
    "duplicate_wire_payloads",
    "late_event_audit",
    "topic_delivery_lag",
)
