"""The funnel jobs: topic or raw table to the result table.

- ``funnel_report``: the flagship batch job over the event topic.
- ``funnel_report_distinct_events``: the same, counting each byte-identical
  message once (undoes a producer that republishes).
- ``backfill_funnel_from_raw``: rebuilds the result from the raw event table,
  taking event time from the time-based key.
- ``hourly_funnel_report``: the result at hour grain over the raw table.
- The intermediate steps (parsed events, cleaned events, per-type and merged
  measures) are exposed as their own entry points for inspection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobpulse.config import run_folder, use_utc
from jobpulse.operators import cleaning, company, funnel
from jobpulse.schemas import CONVERSION, QUALIFIED, UNQUALIFIED
from jobpulse.sinks.result_table import ResultTable
from jobpulse.sources import tables
from jobpulse.sources.topic import topic_file


# ---------------------------------------------------------------- transforms

def funnel_rows(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Clean events to result rows: fused measures, calendar, company, result layout."""
    facts = funnel.with_calendar(funnel.funnel_measures(events))
    return funnel.shape_result(company.enrich_company(facts, jobs))


def report_from_messages(messages: DataFrame, jobs: DataFrame) -> DataFrame:
    return funnel_rows(cleaning.clean_funnel_events(messages), jobs)


def distinct_payloads(messages: DataFrame) -> DataFrame:
    """The set of distinct non-NULL message values (byte comparison); aggregates map-side first."""
    return messages.where(F.col("value").isNotNull()).select("value").distinct()


def report_from_raw(store: DataFrame, jobs: DataFrame) -> DataFrame:
    return funnel_rows(cleaning.store_funnel_events(store), jobs)


def hourly_rows(store: DataFrame, jobs: DataFrame) -> DataFrame:
    events = cleaning.store_funnel_events(store).withColumn("hour_start", F.date_trunc("hour", F.col("ts")))
    grain = ["job_id", "hour_start", "publisher_id", "campaign_id", "group_id"]
    facts = funnel.funnel_measures(events, grain)
    facts = facts.join(company.owning_company(jobs), "job_id", "left")
    return facts.select(
        "job_id", "hour_start",
        F.to_date("hour_start").alias("dates"), F.hour("hour_start").alias("hours"),
        "publisher_id", "company_id", "campaign_id", "group_id",
        "bid_set", "clicks", "spend_hour",
        F.col("conversions").alias("conversion"),
        F.col("qualified").alias("qualified_application"),
        F.col("unqualified").alias("disqualified_application"),
    )


def write_result(spark: SparkSession, rows: DataFrame, table: ResultTable) -> DataFrame:
    """Create the result table if absent, append the rows (refusing incomplete ones), return the table."""
    table.create_if_absent(spark)
    table.append(rows)
    return table.read(spark)


# ---------------------------------------------------------------- entry points

def funnel_report(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: per job, event second, publisher, campaign and ad group, the funnel measures and owning company."""
    use_utc(spark)
    rows = report_from_messages(topic_file(base).read(spark), tables.job_listing(spark, base))
    return write_result(spark, rows, ResultTable(run_folder(spark, "result")))


def funnel_report_distinct_events(spark: SparkSession, base: str) -> DataFrame:
    """The flagship report with republished (byte-identical) messages counted once."""
    use_utc(spark)
    payloads = distinct_payloads(topic_file(base).read(spark))
    events = cleaning.fill_funnel_events(cleaning.keep_funnel_events(
        cleaning.decode_messages(payloads, keep=())))
    return funnel_rows(events, tables.job_listing(spark, base))


def backfill_funnel_from_raw(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the result table in one batch run from the whole raw event table."""
    use_utc(spark)
    rows = report_from_raw(tables.raw_events(spark, base), tables.job_listing(spark, base))
    return write_result(spark, rows, ResultTable(run_folder(spark, "backfill")))


def hourly_funnel_report(spark: SparkSession, base: str) -> DataFrame:
    """The funnel at hour grain over the raw table, with the job's owning company."""
    use_utc(spark)
    return hourly_rows(tables.raw_events(spark, base), tables.job_listing(spark, base))


def parse_wire_events(spark: SparkSession, base: str) -> DataFrame:
    """Every topic message decoded into its seven typed fields, with broker position and time."""
    use_utc(spark)
    return cleaning.parse_wire_events(topic_file(base).read(spark))


def clean_funnel_events(spark: SparkSession, base: str) -> DataFrame:
    """The funnel's cleaning step over the topic."""
    use_utc(spark)
    return cleaning.clean_funnel_events(topic_file(base).read(spark))


def _topic_events(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return cleaning.clean_funnel_events(topic_file(base).read(spark))


def funnel_metrics(spark: SparkSession, base: str) -> DataFrame:
    """All six measures per grain key before company enrichment."""
    return funnel.funnel_metrics(_topic_events(spark, base))


def funnel_metrics_by_join(spark: SparkSession, base: str) -> DataFrame:
    """The same measures built literally: four per-type SQL aggregates merged by full outer joins."""
    events = _topic_events(spark, base)
    merged = funnel.merge_type_metrics(funnel.type_metrics_sql(events))
    return merged.select(
        "job_id", "ts", "date", "hour", "publisher_id", "campaign_id", "group_id",
        "bid_set", "clicks", "spend_hour", "conversions", "qualified", "unqualified")


def click_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Clicks, mean bid and spend per grain key."""
    return funnel.click_metrics(_topic_events(spark, base))


def conversion_counts(spark: SparkSession, base: str) -> DataFrame:
    return funnel.type_counts(_topic_events(spark, base), CONVERSION, "conversions")


def qualified_counts(spark: SparkSession, base: str) -> DataFrame:
    return funnel.type_counts(_topic_events(spark, base), QUALIFIED, "qualified")


def unqualified_counts(spark: SparkSession, base: str) -> DataFrame:
    return funnel.type_counts(_topic_events(spark, base), UNQUALIFIED, "unqualified")


# Jobs runnable by name: each takes (spark, folder holding the tables).
JOBS = (
    "funnel_report",
    "funnel_report_distinct_events",
    "backfill_funnel_from_raw",
    "hourly_funnel_report",
    "parse_wire_events",
    "clean_funnel_events",
    "funnel_metrics",
    "funnel_metrics_by_join",
    "click_metrics",
    "conversion_counts",
    "qualified_counts",
    "unqualified_counts",
)
