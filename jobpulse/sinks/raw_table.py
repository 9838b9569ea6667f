"""The raw event table on shared storage.

Stored as Parquet partitioned by the event date carried in each row's
time-based key, so jobs that look at a few days read only those folders. As the
key fixes the date, a load can only change rows of the dates its own keys fall
on: those partitions are read, merged and written anew, and all others keep their files.
The table then switches to the new partitions in one step (see ``snapshots``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, functions as F

from jobpulse.functions.event_time import uuid_event_time
from jobpulse.operators.upsert import merge_into
from jobpulse.schemas import RAW_NAMES, RAW_SCHEMA
from jobpulse.sinks.snapshots import new_load, parts_of, read_parts, switch, written_parts
from jobpulse.sources.tables import file_status

PARTITION = "event_date"
WITHOUT_DATE = f"{PARTITION}=__HIVE_DEFAULT_PARTITION__"


def event_date():
    """The partition of a row; NULL for a key that carries no time."""
    return F.to_date(uuid_event_time(F.col("create_time")))


def by_date(rows: DataFrame) -> DataFrameWriter:
    """A writer of rows partitioned by event date.

    Stored rows are not in time order, so without a shuffle every task would write a
    file into every date it touches (tasks x dates small files). The rebalance hint groups
    rows by date and lets adaptive execution split a heavy date into advisory-size pieces
    and merge light ones, so each date gets a few right-sized files and no task holds a
    whole hot date.
    """
    return rows.select(*RAW_NAMES).withColumn(PARTITION, event_date()).hint("rebalance", PARTITION).write.partitionBy(PARTITION)


def write_dates(rows: DataFrame, location: str, others: dict[str, str]) -> None:
    """Write the partitions of the dates that the rows have, and switch the table to these and the other ones."""
    load = new_load()
    by_date(rows).parquet(f"{location}/{load}")
    switch(rows.sparkSession, location, others | written_parts(rows.sparkSession, location, load))


def fill_if_absent(store: DataFrame, location: str) -> None:
    """Create the raw table with the rows of ``store``, unless it is there. What a failed fill left behind doesn't count."""
    if parts_of(store.sparkSession, location) is None:
        write_dates(store, location, {})


def load_rows(loaded: DataFrame, location: str) -> None:
    """Merge loaded rows, one per key, into the dates of the table that their keys fall on."""
    spark = loaded.sparkSession
    dates = [r[0] for r in loaded.select(event_date()).distinct().collect()]  # at most one per calendar day
    if dates:
        parts = parts_of(spark, location) or {}
        touched = [f"{PARTITION}={d}" if d else WITHOUT_DATE for d in dates]
        there = read_parts(spark, location, [parts[x] for x in touched if x in parts], RAW_SCHEMA)
        write_dates(merge_into(there, loaded), location, parts)


def read_raw_table(spark: SparkSession, location: str) -> DataFrame:
    """The table as it is now; loads that end later don't change what this reads."""
    return read_parts(spark, location, list((parts_of(spark, location) or {}).values()), RAW_SCHEMA).select(*RAW_NAMES)


def write_quarantine(rows: DataFrame, location: str) -> None:
    """Add rejected rows, with their reason, to a quarantine folder; rows that it has already are not repeated."""
    spark = rows.sparkSession
    if file_status(spark, location) is not None:
        rows = rows.subtract(spark.read.schema(rows.schema).parquet(location))
    rows.write.mode("append").parquet(location)
