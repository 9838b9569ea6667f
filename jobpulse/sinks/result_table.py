"""The funnel result table.

The table is created with its 15 declared columns if absent and only ever
appended to. Rows with NULL job_id or sources are refused: the check runs
inside the write itself, so a bad row fails the write without a separate pass
over the data.

Two stores are supported: a Parquet folder (the default, on the cluster's
shared storage) and a JDBC table (``write.jdbc``; the driver jar must be on the
classpath). Streaming micro-batches go to a ``batch_id`` sub-folder that a
replayed batch overwrites, so a retried batch never writes rows twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from jobpulse.schemas import RESULT_NAMES, RESULT_SCHEMA

BATCH_COLUMN = "batch_id"

#: What tells the rows of a batch apart.
BATCH_KEY = ("job_id", "ts", "publisher_id", "campaign_id", "group_id", "company_id")


def refuse_incomplete(rows: DataFrame) -> DataFrame:
    """Fail the write if any row has NULL job_id or sources."""
    bad = F.col("job_id").isNull() | F.col("sources").isNull()
    guard = F.when(bad, F.raise_error(F.lit("result row with NULL job_id or sources refused")))
    return rows.select(
        F.coalesce(guard.cast("double"), F.col("job_id")).alias("job_id"),
        *[c for c in RESULT_NAMES if c != "job_id"],
    ).select(*RESULT_NAMES)


def not_yet_written(rows: DataFrame, written: DataFrame) -> DataFrame:
    """The rows of a batch whose grain and company are not among those already written.

    Equal rows (a job that is listed twice) come from one task, which commits all of its
    rows or none, so they are written together or not at all. NULL equals NULL.
    """
    known = written.select(*[F.col(c).alias(f"written_{c}") for c in BATCH_KEY]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"written_{c}")) for c in BATCH_KEY]
    return rows.join(known, same, "left_anti")


@dataclass
class ResultTable:
    """Where the result rows go."""

    location: str | None = None
    jdbc_url: str | None = None
    jdbc_table: str = "result"
    jdbc_properties: dict = field(default_factory=dict)

    def create_if_absent(self, spark: SparkSession) -> None:
        empty = spark.createDataFrame([], RESULT_SCHEMA)
        if self.jdbc_url:
            empty.write.jdbc(self.jdbc_url, self.jdbc_table, mode="ignore", properties=self.jdbc_properties)
        else:
            empty.write.mode("ignore").parquet(self.location)

    def append(self, rows: DataFrame) -> None:
        checked = refuse_incomplete(rows)
        if self.jdbc_url:
            checked.write.jdbc(self.jdbc_url, self.jdbc_table, mode="append", properties=self.jdbc_properties)
        else:
            checked.write.mode("append").parquet(self.location)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.jdbc_url:
            return spark.read.jdbc(self.jdbc_url, self.jdbc_table, properties=self.jdbc_properties)
        return spark.read.schema(RESULT_SCHEMA).parquet(self.location).select(*RESULT_NAMES)


class StreamResultTable(ResultTable):
    """A result table fed by micro-batches: each batch lands in its own ``batch_id`` partition."""

    def create_if_absent(self, spark: SparkSession) -> None:
        if self.jdbc_url:
            empty = spark.createDataFrame([], BATCHED_SCHEMA)
            empty.write.jdbc(self.jdbc_url, self.jdbc_table, mode="ignore", properties=self.jdbc_properties)
            return
        (spark.createDataFrame([], BATCHED_SCHEMA).write.mode("ignore")
         .partitionBy(BATCH_COLUMN).parquet(self.location))

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch so that running the same batch again never leaves a row twice.

        A folder's batch is replaced. A database's rows carry their batch's number, and a
        batch that is run again adds only the rows that its first run didn't commit.
        """
        checked = refuse_incomplete(rows)
        if self.jdbc_url:
            batch = f"(SELECT * FROM {self.jdbc_table} WHERE {BATCH_COLUMN} = {int(batch_id)}) written"
            written = rows.sparkSession.read.jdbc(self.jdbc_url, batch, properties=self.jdbc_properties)
            missing = not_yet_written(checked, written).withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
            missing.write.jdbc(self.jdbc_url, self.jdbc_table, mode="append", properties=self.jdbc_properties)
            return
        write_batch_partition(checked, self.location, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.jdbc_url:
            return super().read(spark)
        return spark.read.schema(BATCHED_SCHEMA).parquet(self.location).select(*RESULT_NAMES)


BATCHED_SCHEMA = T.StructType(RESULT_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.LongType(), True)])


def write_batch_partition(rows: DataFrame, location: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write rows under ``batch_id=<id>`` (and any further partition columns), replacing what that batch wrote before."""
    (rows.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, BATCH_COLUMN).parquet(location))


def with_batch_column(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType(), True)])


def create_batched_if_absent(spark: SparkSession, location: str, schema: T.StructType,
                             partition_by: tuple[str, ...] = ()) -> None:
    """Create an empty batch-partitioned table with ``schema`` unless it exists."""
    (spark.createDataFrame([], with_batch_column(schema)).write.mode("ignore")
     .partitionBy(*partition_by, BATCH_COLUMN).parquet(location))


def read_batched(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """All rows of a batch-partitioned table, without the batch column."""
    return spark.read.schema(with_batch_column(schema)).parquet(location).select(*schema.fieldNames())
