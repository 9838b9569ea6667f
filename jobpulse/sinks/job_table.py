"""The warehouse job table: loaded once from the dimension file, never refreshed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.schemas import JOB_SCHEMA
from jobpulse.sinks.snapshots import new_load, parts_of, read_parts, switch


def load_if_absent(jobs: DataFrame, location: str | None = None, jdbc_url: str | None = None,
                   jdbc_table: str = "job", jdbc_properties: dict | None = None) -> None:
    """Write the job table only if there is none; one that is there is not touched.

    What a failed load left behind is no table, and is never read. Columns are cast to the declared types.
    """
    rows = jobs.select(*[F.col(f.name).cast(f.dataType) for f in JOB_SCHEMA.fields])
    if jdbc_url:
        rows.write.jdbc(jdbc_url, jdbc_table, mode="ignore", properties=jdbc_properties or {})
    elif parts_of(jobs.sparkSession, location) is None:
        load = new_load()
        rows.write.parquet(f"{location}/{load}")
        switch(jobs.sparkSession, location, {"": load})


def read_job_table(spark: SparkSession, location: str) -> DataFrame:
    return read_parts(spark, location, list((parts_of(spark, location) or {}).values()), JOB_SCHEMA)
