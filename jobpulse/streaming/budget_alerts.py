"""Alerts for campaigns whose clicks of a day cost more than the day's budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from jobpulse.config import run_folder, use_utc
from jobpulse.operators import cleaning
from jobpulse.operators.budget import TOLERANCE, with_daily_budget
from jobpulse.schemas import CLICK
from jobpulse.sinks.result_table import BATCH_COLUMN, create_batched_if_absent, read_batched, with_batch_column, write_batch_partition
from jobpulse.sources import tables
from jobpulse.sources.topic import TopicSource, topic_file
from jobpulse.streaming import runner

ALERTS_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.DoubleType()), T.StructField("dates", T.DateType()),
    T.StructField("daily_budget", T.DoubleType()), T.StructField("spend", T.DoubleType()),
])


def daily_spend(messages: DataFrame) -> DataFrame:
    """Running click spend per campaign and day; late clicks count too."""
    clicks = cleaning.clean_funnel_events(messages).where(F.col("custom_track") == F.lit(CLICK))
    return clicks.groupBy("campaign_id", F.to_date("ts").alias("dates")).agg(F.sum("bid").alias("spend"))


def write_alerts(spend: DataFrame, batch_id: int, budgets: DataFrame, location: str) -> None:
    """Write the batch's campaign days that exceed their budget and had no alert in an earlier batch.

    A batch that runs again after a failure ignores, and replaces, what it wrote before.
    """
    over = with_daily_budget(spend, budgets).where(F.col("spend") > F.col("daily_budget") + TOLERANCE)
    sent = spend.sparkSession.read.schema(with_batch_column(ALERTS_SCHEMA)).parquet(location).where(F.col(BATCH_COLUMN) < batch_id)
    alerts = over.join(sent.select("campaign_id", "dates"), ["campaign_id", "dates"], "left_anti")
    write_batch_partition(alerts.select(*ALERTS_SCHEMA.fieldNames()), location, batch_id)


def run_budget_alerts(spark: SparkSession, topic: TopicSource, budgets: DataFrame, target: str) -> DataFrame:
    """Run (or resume) the alert stream into ``target``; returns all alerts so far.

    The checkpoint keeps the running spend, the table of alerts what was sent.
    """
    use_utc(spark)
    create_batched_if_absent(spark, f"{target}/alerts", ALERTS_SCHEMA)
    runner.run_bounded(daily_spend(topic.read_stream(spark)), lambda df, i: write_alerts(df, i, budgets, f"{target}/alerts"),
                       f"{target}/checkpoint", output_mode="update")
    return read_batched(spark, f"{target}/alerts", ALERTS_SCHEMA)


def stream_budget_alerts(spark: SparkSession, base: str) -> DataFrame:
    """One alert for each campaign and day whose click spend passes the daily budget."""
    return run_budget_alerts(spark, topic_file(base), tables.campaign_budget(spark, base), run_folder(spark, "budget-alerts"))


# Jobs runnable by name: each takes (spark, folder holding the tables).
JOBS = ("stream_budget_alerts",)
