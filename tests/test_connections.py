"""Publishing again into one topic, and the ranges in which a table is read over JDBC."""

import pytest
from pyspark.sql import functions as F

from jobpulse.sinks.topic import TopicSink
from jobpulse.sources.jobs import key_ranges


def test_offsets_go_on_from_the_last_publication(spark, tmp_path):
    sink = TopicSink(f"{tmp_path}/topic")
    for n in (40, 90, 10):
        sink.publish(spark.range(n).repartition(3 + n % 4).select(F.lit(None).cast("binary").alias("key"), F.encode(F.col("id").cast("string"), "utf-8").alias("value")))
    rows = spark.read.parquet(sink.location)
    assert rows.count() == rows.select("partition", "offset").distinct().count() == 140
    assert rows.groupBy("partition").agg((F.max("offset") + 1 - F.count("*")).alias("gaps")).where("gaps > 0").isEmpty()


@pytest.mark.parametrize("low,high,parts", [(1, 100, 7), (-5, 5, 3), (0, 1, 8), (3, 3, 4), (None, None, 4), (0, 2, 50), (1, 10**15, 16)])
def test_ranges_cover_every_key_once(spark, low, high, parts):
    keys = [None, low, high, *range(-12, 130), 10**14, 10**16, -10**16]
    table = spark.createDataFrame([(k,) for k in keys], "id bigint")
    ranges = key_ranges("id", low, high, parts)
    assert len(ranges) <= parts
    held = table.select(sum((F.coalesce(F.expr(r), F.lit(False)).cast("int") for r in ranges), F.lit(0)).alias("n"))
    assert [r.n for r in held.distinct().collect()] == [1]
