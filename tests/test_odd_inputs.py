"""Messages with something after their value, very long CSV fields, and topics named by a URI. All inputs are made up."""

import pytest
from pyspark.sql import functions as F

from jobpulse.operators import cleaning
from jobpulse.sources.exports import parse_export_lines
from jobpulse.sources.topic import TopicSource

EVENT = '{"job_id":1}'


@pytest.mark.parametrize("text,is_event", [
    (EVENT, True), (f"  {EVENT}\n", True), (f"{EVENT} x", False), (f"{EVENT}{EVENT}", False), (f"{EVENT},0", False),
    (f"{EVENT},0] x", False), (f"{EVENT},0]", False), (f"{EVENT}]", False), (f'{EVENT},"0"],[1', False), (f"{EVENT},", False)])
def test_only_a_whole_message_is_an_event(spark, text, is_event):
    rows = spark.createDataFrame([(bytearray(text, "utf8"),)], "value binary").select(
        F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"), F.current_timestamp().alias("timestamp"), "value")
    found = cleaning.decode_messages(rows).first()
    assert (found.is_object, found.job_id) == ((True, 1.0) if is_event else (False, None))


def test_long_quoted_fields_are_kept(spark):
    long = "x, " * 700_000
    lines = [(0, "a.csv", 1, "header"), (1, "a.csv", 2, f'5,"{long}",1.5')]
    row = parse_export_lines(spark.createDataFrame(lines, "line_id bigint, file_name string, line_no int, line string")).first()
    assert (row.number, row[3] == long or long in list(row)) == (5, True)


def test_a_topic_may_be_named_by_a_uri(spark, sf0001):
    path = f"{sf0001}/topic_messages.parquet"
    counts = []
    for location in (path, f"file://{path}"):
        query = TopicSource(location).read_stream(spark).groupBy().count().writeStream.outputMode("complete").format("memory").queryName("counted").trigger(availableNow=True).start()
        query.awaitTermination()
        counts.append(spark.table("counted").first()[0])
    assert counts[0] == counts[1] == spark.read.parquet(path).count()
