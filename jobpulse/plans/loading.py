"""Loading jobs: tracker exports into the raw table, the raw table onto the topic, the job dimension.

- ``csv_scan_typed`` / ``csv_bad_lines``: read export lines with the fixed
  schema, and report the lines that do not fit it.
- ``raw_table_upsert`` / ``ingest_tracking_csv``: merge a typed export, or the
  CSV export files, into the raw table by event key, quarantining unusable keys.
- ``publish_tracking_events``: one seven-field JSON message per stored event,
  with event time taken from the key, in one distributed pass.
- ``daily_tracking_load``: the daily entry point, ingest then publish.
- ``load_job_dimension``: write the job table only if absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobpulse.config import run_folder, use_utc
from jobpulse.functions.csv_text import NUMBER_TEXT, NUMERIC_COLUMNS, WHOLE_NUMBER, field_count, split_fields
from jobpulse.functions.event_time import is_v1_uuid, uuid_event_time, wire_time_text
from jobpulse.functions.wire import encode_event
from jobpulse.operators import upsert
from jobpulse.sinks.job_table import load_if_absent, read_job_table
from jobpulse.sinks.raw_table import fill_if_absent, load_rows, read_raw_table, write_quarantine
from jobpulse.sinks.staging import staged
from jobpulse.sinks.topic import TopicSink
from jobpulse.sources import tables
from jobpulse.sources.exports import data_lines, parse_export_lines, read_export_files


EXPORT_FIELDS = 30


# ---------------------------------------------------------------- CSV exports

def csv_scan_typed(spark: SparkSession, base: str) -> DataFrame:
    """Export lines read with the fixed 30-column schema, keyed by file and line number."""
    return parse_export_lines(tables.export_lines(spark, base))


def bad_line_reasons(lines: DataFrame) -> DataFrame:
    """Lines that do not fit the schema: 'field_count', else 'bad_number'; others are not listed.

    The line is split once; the checks read the split fields after a one-row
    generator, so the final filter does not carry a copy of the split.
    """
    rows = data_lines(lines).select("line_id", "file_name", "line_no", "line",
                                    split_fields(F.col("line")).alias("_f"))
    checks = F.struct(field_count(F.col("line")).alias("_fields"),
                      *[F.col("_f").getField(name).alias(f"_{name}") for name in NUMERIC_COLUMNS])
    split = rows.select("line_id", "file_name", "line_no", F.inline(F.array(checks)))
    bad_number = F.lit(False)
    for name in NUMERIC_COLUMNS:
        text = F.col(f"_{name}")
        valid = text.rlike(WHOLE_NUMBER) & text.try_cast("int").isNotNull() if name == "number" \
            else text.rlike(NUMBER_TEXT)
        bad_number = bad_number | (text.isNotNull() & ~valid)
    reason = (F.when(F.col("_fields") != F.lit(EXPORT_FIELDS), F.lit("field_count"))
              .when(bad_number, F.lit("bad_number")))
    return split.select("line_id", "file_name", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def csv_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine report of export lines that do not fit the 30-column schema."""
    return bad_line_reasons(tables.export_lines(spark, base))


# ---------------------------------------------------------------- raw table

def merge_export(store: DataFrame, export: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """(raw table after the merge, rejected export rows with the reason)."""
    accepted, rejected = upsert.split_by_key(export)
    return upsert.merge_into(store, upsert.newest_per_key(accepted, order)), rejected


def load_raw_table(spark: SparkSession, store: DataFrame, export: DataFrame, order: list[str],
                   quarantine_columns: list[str], target: str) -> DataFrame:
    """Merge an export into the raw table under ``target`` and return the whole table.

    The table is first filled from ``store`` if it does not exist yet. After that only the
    dates of the export's keys are read and replaced. Unusable keys go to a quarantine.
    """
    fill_if_absent(store, f"{target}/tracking")
    accepted, rejected = upsert.split_by_key(export)
    load_rows(staged(upsert.newest_per_key(accepted, order), "loaded-rows"), f"{target}/tracking")
    write_quarantine(rejected.select(*quarantine_columns, "create_time", "reason"), f"{target}/quarantine")
    return read_raw_table(spark, f"{target}/tracking")


def raw_table_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the typed export into the raw table: reloads add nothing and the newest export row wins."""
    use_utc(spark)
    return load_raw_table(spark, tables.raw_events(spark, base), tables.export_rows(spark, base),
                          ["number"], ["number"], run_folder(spark, "raw-upsert"))


def ingest_csv(spark: SparkSession, base: str, target: str) -> DataFrame:
    export = staged(csv_scan_typed(spark, base), "parsed-export")
    return load_raw_table(spark, tables.raw_events(spark, base), export,
                          ["file_name", "line_no"], ["file_name", "line_no", "number"], target)


def ingest_export_files(spark: SparkSession, csv_path: str, raw_table: DataFrame, target: str) -> DataFrame:
    """Production ingest: read the day's export CSV files and upsert them into the raw table under ``target``.

    Among rows sharing a key, the row of the greatest (file, row number) wins.
    """
    use_utc(spark)
    export = staged(read_export_files(spark, csv_path), "parsed-export")
    return load_raw_table(spark, raw_table, export, ["file_name", "number"], ["file_name", "number"], target)


def ingest_tracking_csv(spark: SparkSession, base: str) -> DataFrame:
    """Parse the CSV export files and upsert their events into the raw table."""
    use_utc(spark)
    return ingest_csv(spark, base, run_folder(spark, "ingest"))


# ---------------------------------------------------------------- topic

def event_messages(store: DataFrame) -> DataFrame:
    """One message per stored event with a version-1 key: NULL key, seven-field JSON value."""
    events = store.where(is_v1_uuid(F.col("create_time")))
    fields = {name: F.col(name) for name in ["job_id", "custom_track", "bid", "campaign_id", "group_id",
                                             "publisher_id"]}
    fields["ts"] = wire_time_text(uuid_event_time(F.col("create_time")))
    return events.select(F.lit(None).cast("binary").alias("key"), encode_event(fields).alias("value"))


def publish_from(spark: SparkSession, store: DataFrame, sink: TopicSink) -> DataFrame:
    sink.publish(event_messages(store))
    return sink.read(spark)


def publish_tracking_events(spark: SparkSession, base: str) -> DataFrame:
    """Publish every stored raw event once to the topic."""
    use_utc(spark)
    sink = TopicSink(f"{run_folder(spark, 'topic')}/users_created")
    return publish_from(spark, tables.raw_events(spark, base), sink)


def load_and_publish(spark: SparkSession, base: str, target: str) -> TopicSink:
    """Load the CSV export into the raw table under ``target``, then publish that table's events to a new topic."""
    loaded = ingest_csv(spark, base, target)
    sink = TopicSink(f"{target}/topic/users_created")
    sink.publish(event_messages(loaded))
    return sink


def daily_tracking_load(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the day's CSV export into the raw table, then publish every stored event.

    Publishing starts only after the ingest has written the new raw table; an
    ingest failure raises, so nothing is published and the run fails.
    """
    use_utc(spark)
    return load_and_publish(spark, base, run_folder(spark, "daily-load")).read(spark)


# ---------------------------------------------------------------- job dimension

def load_job_dimension(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Load the job dimension into the job table only if that table does not exist; never refresh it."""
    location = location or f"{run_folder(spark, 'warehouse')}/job"
    load_if_absent(tables.job_listing(spark, base), location)
    return read_job_table(spark, location)


# Jobs runnable by name: each takes (spark, folder holding the tables).
JOBS = (
    "csv_scan_typed",
    "csv_bad_lines",
    "raw_table_upsert",
    "ingest_tracking_csv",
    "publish_tracking_events",
    "daily_tracking_load",
    "load_job_dimension",
)
