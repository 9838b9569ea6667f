"""Locating and reading the project's tables.

Every table lives at ``<base>/<name>.parquet``. Readers return plain
DataFrames; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRACKING_STORE = "tracking_store"
TRACKING_LOG = "tracking_log"
TRACKING_CSV = "tracking_csv"
TOPIC_MESSAGES = "topic_messages"
JOB_LISTING = "job_listing"
CAMPAIGN_BUDGET = "campaign_budget"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def raw_events(spark: SparkSession, base: str) -> DataFrame:
    """The raw event table, one row per stored event keyed by create_time."""
    return read_table(spark, base, TRACKING_STORE)


def export_rows(spark: SparkSession, base: str) -> DataFrame:
    """A typed tracker export (tracking_log)."""
    return read_table(spark, base, TRACKING_LOG)


def export_lines(spark: SparkSession, base: str) -> DataFrame:
    """Tracker export files as text lines (file_name, line_no, line)."""
    return read_table(spark, base, TRACKING_CSV)


def job_listing(spark: SparkSession, base: str) -> DataFrame:
    """The job dimension file."""
    return read_table(spark, base, JOB_LISTING)


def campaign_budget(spark: SparkSession, base: str) -> DataFrame:
    """Daily spending limits of campaigns, each valid until the campaign's next one."""
    return read_table(spark, base, CAMPAIGN_BUDGET)


def file_status(spark: SparkSession, location: str):
    """Hadoop's status of a file or folder on any storage Spark can read, or None if it does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.getFileStatus(path) if store.exists(path) else None
