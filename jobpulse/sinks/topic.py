"""Publishing event messages to the topic.

On a cluster this is the Kafka sink (``format("kafka")`` with ``topic``).
Without a broker, messages are written to a Parquet folder with the columns of
the Kafka source, which the topic readers accept as a stand-in. Offsets count from 0 in
each partition and go on where the folder's last publication ended.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobpulse.sources.tables import file_status
from jobpulse.sources.topic import DEFAULT_TOPIC


@dataclass
class TopicSink:
    location: str | None = None
    topic: str = DEFAULT_TOPIC
    kafka_options: dict = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        """Write (key, value) messages to the topic, one message per row."""
        rows = messages.select("key", "value")
        if self.kafka_options:
            rows.write.format("kafka").option("topic", self.topic).options(**self.kafka_options).save()
        else:
            place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
            numbered = rows.select("key", "value", F.lit(self.topic).alias("topic"), F.spark_partition_id().alias("partition"), place.alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
            if file_status(rows.sparkSession, self.location) is not None:
                ends = rows.sparkSession.read.parquet(self.location).groupBy("partition").agg((F.max("offset") + 1).alias("end"))
                numbered = numbered.join(F.broadcast(ends), "partition", "left").withColumn("offset", F.col("offset") + F.coalesce("end", F.lit(0)))  # one row per partition
            numbered.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType").write.mode("append").parquet(self.location)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.location).select("key", "value")
