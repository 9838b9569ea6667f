"""The event topic, read in batch or as a stream.

On a cluster the topic is Kafka (``format="kafka"`` with the usual
``kafka.bootstrap.servers`` / ``subscribe`` options). Without a broker, a
folder of Parquet files with the Kafka source's columns stands in for it; a
file-backed stream reads the files in arrival order, one trigger per file
when ``max_files_per_trigger`` is set.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from jobpulse.sources.tables import file_status

DEFAULT_TOPIC = "users_created"


@dataclass
class TopicSource:
    """Where the event topic is read from."""

    location: str | None = None
    format: str = "parquet"
    topic: str = DEFAULT_TOPIC
    options: dict = field(default_factory=dict)
    max_files_per_trigger: int | None = None

    @classmethod
    def kafka(cls, bootstrap_servers: str, topic: str = DEFAULT_TOPIC, **options) -> "TopicSource":
        return cls(format="kafka", topic=topic, options={"kafka.bootstrap.servers": bootstrap_servers, **options})

    def _file_target(self, spark: SparkSession) -> tuple[str, dict]:
        """A folder and options for the file stand-in; a single file is read via its folder and a name filter.

        A topic that does not exist raises FileNotFoundError.
        """
        status = file_status(spark, self.location)
        if status is None:
            raise FileNotFoundError(f"no topic at {self.location}")
        if status.isFile():
            return status.getPath().getParent().toString(), {"pathGlobFilter": status.getPath().getName()}
        return self.location, {}

    def read(self, spark: SparkSession) -> DataFrame:
        if self.format == "kafka":
            return (spark.read.format("kafka").option("subscribe", self.topic)
                    .option("startingOffsets", "earliest").options(**self.options).load())
        return spark.read.format(self.format).options(**self.options).load(self.location)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Subscribe from the earliest offset, tolerating offsets lost to retention."""
        if self.format == "kafka":
            return (spark.readStream.format("kafka").option("subscribe", self.topic)
                    .option("startingOffsets", "earliest").option("failOnDataLoss", "false")
                    .options(**self.options).load())
        folder, extra = self._file_target(spark)
        schema = spark.read.format(self.format).options(**extra).load(folder).schema
        reader = spark.readStream.format(self.format).schema(schema).options(**extra)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.options(**self.options).load(folder)


def topic_file(base: str) -> TopicSource:
    return TopicSource(location=f"{base.rstrip('/')}/topic_messages.parquet")
