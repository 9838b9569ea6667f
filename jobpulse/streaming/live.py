"""Live views of the topic: click windows, running job totals, unknown-job alerts, and landing parsed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from jobpulse.config import run_folder, use_utc
from jobpulse.operators import cleaning
from jobpulse.schemas import CLICK, CONVERSION, QUALIFIED, UNQUALIFIED
from jobpulse.sinks.result_table import (BATCH_COLUMN, create_batched_if_absent, read_batched,
                                         with_batch_column, write_batch_partition)
from jobpulse.sources import tables
from jobpulse.sources.topic import TopicSource, topic_file
from jobpulse.streaming import runner

WINDOW = "5 minutes"

WINDOWS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("publisher_id", T.DoubleType()), T.StructField("clicks", T.LongType()),
    T.StructField("spend", T.DoubleType()),
])
TOTALS_SCHEMA = T.StructType([
    T.StructField("job_id", T.DoubleType()), T.StructField("clicks", T.LongType()),
    T.StructField("spend", T.DoubleType()), T.StructField("conversions", T.LongType()),
    T.StructField("qualified", T.LongType()), T.StructField("unqualified", T.LongType()),
    T.StructField("last_ts", T.TimestampType()),
])
ALERTS_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("job_id", T.DoubleType()),
    T.StructField("custom_track", T.StringType()), T.StructField("publisher_id", T.DoubleType()),
])
LANDED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("ts", T.TimestampType()),
    T.StructField("dates", T.DateType()), T.StructField("job_id", T.DoubleType()),
    T.StructField("custom_track", T.StringType()), T.StructField("bid", T.DoubleType()),
    T.StructField("campaign_id", T.DoubleType()), T.StructField("group_id", T.DoubleType()),
    T.StructField("publisher_id", T.DoubleType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("value", T.BinaryType()),
])


def _n(kind: str):
    return F.count(F.when(F.col("custom_track") == F.lit(kind), F.lit(1)))


# ---------------------------------------------------------------- click windows

def click_windows(messages: DataFrame) -> DataFrame:
    """Clicks and spend per publisher in tumbling 5-minute event-time windows, final after the watermark.

    The watermark is taken over all kept funnel events, not only clicks, so
    clicks are counted inside the aggregation and click-less windows are dropped
    after it (a filter on the event type would be pushed below the watermark).
    """
    events = cleaning.clean_funnel_events(messages).withWatermark("ts", runner.WATERMARK_DELAY)
    is_click = F.col("custom_track") == F.lit(CLICK)
    return (events.groupBy(F.window("ts", WINDOW).alias("w"), "publisher_id")
            .agg(F.count(F.when(is_click, F.lit(1))).alias("clicks"), F.sum(F.when(is_click, F.col("bid"))).alias("spend"))
            .where(F.col("clicks") > 0)
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "publisher_id", "clicks", "spend"))


def run_click_windows(spark: SparkSession, topic: TopicSource, target: str, flush: bool = True) -> DataFrame:
    """Run (or resume) the click-window stream into ``target``; returns the windows emitted so far."""
    use_utc(spark)
    create_batched_if_absent(spark, f"{target}/out", WINDOWS_SCHEMA)
    rows = click_windows(topic.read_stream(spark))
    runner.run_bounded(rows, lambda df, i: write_batch_partition(df, f"{target}/out", i), f"{target}/checkpoint",
                       flush=flush)
    return read_batched(spark, f"{target}/out", WINDOWS_SCHEMA)


def stream_click_windows(spark: SparkSession, base: str) -> DataFrame:
    """Clicks and spend per publisher in 5-minute windows, each emitted once after the watermark."""
    return run_click_windows(spark, topic_file(base), run_folder(spark, "click-windows"))


# ---------------------------------------------------------------- running job totals

def job_totals(messages: DataFrame) -> DataFrame:
    """Running funnel totals per job (no lateness cut: totals are not per event time)."""
    events = cleaning.clean_funnel_events(messages)
    return events.groupBy("job_id").agg(
        _n(CLICK).alias("clicks"),
        F.sum(F.when(F.col("custom_track") == F.lit(CLICK), F.col("bid"))).alias("spend"),
        _n(CONVERSION).alias("conversions"), _n(QUALIFIED).alias("qualified"),
        _n(UNQUALIFIED).alias("unqualified"), F.max("ts").alias("last_ts"))


def write_dashboard(batch: DataFrame, batch_id: int, location: str) -> None:
    """Each trigger writes the full current totals as a new version; readers take the newest."""
    write_batch_partition(batch, location, batch_id)


def read_dashboard(spark: SparkSession, location: str) -> DataFrame:
    versions = spark.read.schema(with_batch_column(TOTALS_SCHEMA)).parquet(location)
    newest = versions.agg(F.max(BATCH_COLUMN)).first()[0]
    return versions.where(F.col(BATCH_COLUMN) == F.lit(newest)).drop(BATCH_COLUMN)


def run_job_totals(spark: SparkSession, topic: TopicSource, target: str) -> DataFrame:
    """Run (or resume) the running-totals stream into ``target``; returns the newest dashboard."""
    use_utc(spark)
    create_batched_if_absent(spark, f"{target}/dashboard", TOTALS_SCHEMA)
    rows = job_totals(topic.read_stream(spark))
    runner.run_bounded(rows, lambda df, i: write_dashboard(df, i, f"{target}/dashboard"),
                       f"{target}/checkpoint", output_mode="complete")
    return read_dashboard(spark, f"{target}/dashboard").select(
        "job_id", "clicks", "spend", "conversions", "qualified", "unqualified", "last_ts")


def stream_job_totals(spark: SparkSession, base: str) -> DataFrame:
    """Running funnel totals per job from the topic, refreshed every trigger."""
    return run_job_totals(spark, topic_file(base), run_folder(spark, "job-totals"))


# ---------------------------------------------------------------- unknown jobs

def unknown_job_alerts(messages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Clean events whose job is not in the job dimension (stream-static anti join, no state)."""
    listed = jobs.select(F.col("id").cast("double").alias("job_id"))
    events = cleaning.clean_funnel_events(messages)
    return (events.join(listed, "job_id", "left_anti")
            .select("partition", "offset", "ts", "job_id", "custom_track", "publisher_id"))


def run_unknown_jobs(spark: SparkSession, topic: TopicSource, jobs: DataFrame, target: str) -> DataFrame:
    """Run (or resume) the unknown-job alert stream into ``target``; returns the alerts so far."""
    use_utc(spark)
    create_batched_if_absent(spark, f"{target}/alerts", ALERTS_SCHEMA)
    rows = unknown_job_alerts(topic.read_stream(spark), jobs)
    runner.run_bounded(rows, lambda df, i: write_batch_partition(df, f"{target}/alerts", i), f"{target}/checkpoint")
    return read_batched(spark, f"{target}/alerts", ALERTS_SCHEMA)


def stream_unknown_jobs(spark: SparkSession, base: str) -> DataFrame:
    """Funnel events whose job is not in the job dimension, as a stream of alerts."""
    return run_unknown_jobs(spark, topic_file(base), tables.job_listing(spark, base), run_folder(spark, "unknown-jobs"))


# ---------------------------------------------------------------- landing

LANDED = ["partition", "offset", "timestamp", "ts", "dates", "job_id", "custom_track", "bid", "campaign_id",
          "group_id", "publisher_id"]


def land_batch(batch: DataFrame, batch_id: int, events_at: str, quarantine_at: str) -> None:
    """Parsed JSON objects to the event table by date; anything else to the quarantine with its raw bytes."""
    decoded = cleaning.decode_messages(batch, keep=("partition", "offset", "timestamp", "value")).persist()
    try:
        events = decoded.where(F.col("is_object")).withColumn("dates", F.to_date("ts")).select(*LANDED)
        write_batch_partition(events, events_at, batch_id, partition_by=("dates",))
        rejected = decoded.where(~F.col("is_object")).select("partition", "offset", "value")
        write_batch_partition(rejected, quarantine_at, batch_id)
    finally:
        decoded.unpersist()


def start_landing(spark: SparkSession, topic: TopicSource, target: str, trigger: dict | None = None):
    use_utc(spark)
    create_batched_if_absent(spark, f"{target}/events", LANDED_SCHEMA, partition_by=("dates",))
    create_batched_if_absent(spark, f"{target}/quarantine", QUARANTINE_SCHEMA)
    messages = topic.read_stream(spark).select("partition", "offset", "timestamp", "value")
    return runner.start(messages, lambda df, i: land_batch(df, i, f"{target}/events", f"{target}/quarantine"),
                        f"{target}/checkpoint", trigger)


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    return read_batched(spark, f"{target}/events", LANDED_SCHEMA)


def run_landing(spark: SparkSession, topic: TopicSource, target: str) -> DataFrame:
    """Run (or resume) the landing stream into ``target``; returns the landed events."""
    query = start_landing(spark, topic, target, runner.BOUNDED_TRIGGER)
    query.awaitTermination()
    return read_landed(spark, target)


def land_wire_events(spark: SparkSession, base: str) -> DataFrame:
    """Stream the topic into the parsed event table partitioned by event date, quarantining non-objects."""
    return run_landing(spark, topic_file(base), run_folder(spark, "landing"))


# Jobs runnable by name: each takes (spark, folder holding the tables).
JOBS = (
    "land_wire_events",
    "stream_click_windows",
    "stream_job_totals",
    "stream_unknown_jobs",
)
