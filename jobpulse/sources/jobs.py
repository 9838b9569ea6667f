"""The job dimension from its source: a CSV file with a header, Parquet, or a JDBC table.

Only ``id`` and ``company_id`` are used by the funnel; the other columns pass
through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_job_file(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """Read the job dimension file; a CSV has a header row and its column types are inferred."""
    if file_format == "csv":
        return spark.read.options(header="true", inferSchema="true").csv(path)
    return spark.read.format(file_format).load(path)


def key_ranges(key: str, low: int | None, high: int | None, parts: int) -> list[str]:
    """Conditions that together hold for every row exactly once, rows without a key included."""
    if low is None or high is None or parts < 2 or low == high:
        return ["1 = 1"]
    cuts = sorted({low + (high - low) * i // parts for i in range(1, parts)} - {low})
    middle = [f"{key} >= {a} AND {key} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{key} < {cuts[0]} OR {key} IS NULL", *middle, f"{key} >= {cuts[-1]}"] if cuts else ["1 = 1"]


def read_job_jdbc(spark: SparkSession, url: str, table: str = "job", properties: dict | None = None,
                  key: str = "id", parts: int | None = None) -> DataFrame:
    """Read the warehouse job table over JDBC (credentials come from the caller's properties).

    Several tasks read it, each a range of the integer key; rows added while it is read are covered too.
    """
    bounds = spark.read.jdbc(url, f"(SELECT min({key}) AS low, max({key}) AS high FROM {table}) bounds", properties=properties or {}).first()
    ranges = key_ranges(key, bounds[0], bounds[1], parts or spark.sparkContext.defaultParallelism)
    return spark.read.jdbc(url, table, predicates=ranges, properties=properties or {})
