"""The streaming funnel: topic to result table.

Messages are parsed and cleaned exactly as in the batch report, then a
3-minute event-time watermark on ``ts`` is applied to the kept events (so
filtered-out messages never move it). The six measures come from one stateful
aggregation per grain key in append mode: a grain row is emitted once, when the
watermark passes its ``ts``; an event older than the watermark in force at its
trigger is dropped. The company lookup is a stream-static join against the job
table, loaded once if absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobpulse.config import run_folder, use_utc
from jobpulse.operators import cleaning, company, funnel
from jobpulse.plans.loading import load_and_publish
from jobpulse.sinks.job_table import load_if_absent, read_job_table
from jobpulse.sinks.result_table import StreamResultTable
from jobpulse.sources import tables
from jobpulse.sources.topic import TopicSource, topic_file
from jobpulse.streaming import runner


def watermarked_events(messages: DataFrame, delay: str = runner.WATERMARK_DELAY) -> DataFrame:
    """Clean funnel events with the event-time watermark on ts."""
    return cleaning.clean_funnel_events(messages).withWatermark("ts", delay)


def stream_rows(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Watermarked events to result rows (the batch report's shaping, applied to final grain rows)."""
    facts = funnel.with_calendar(funnel.funnel_measures(events))
    return funnel.shape_result(company.enrich_company_in_pieces(facts, jobs))


def start_funnel_stream(spark: SparkSession, topic: TopicSource, job_file: DataFrame, warehouse: str,
                        checkpoint: str, trigger: dict | None = None, flush: bool = True,
                        state_partitions: int | None = None, table: StreamResultTable | None = None):
    """Start the job: create the result table, load the job table once, stream the topic into the result.

    With ``flush=False`` the query runs no data-less batches: it only processes
    arriving data, so a run that is stopped and later resumed goes through the
    same batches, watermarks and late-event cuts as one that never stopped.
    ``state_partitions`` sets the aggregation's state partitions on the first
    run (the checkpoint keeps that number from then on). ``table`` is where the
    result goes, a JDBC table for instance; by default a folder of the warehouse.
    """
    use_utc(spark)
    table = table or StreamResultTable(f"{warehouse}/result")
    table.create_if_absent(spark)
    load_if_absent(job_file, f"{warehouse}/job")
    jobs = read_job_table(spark, f"{warehouse}/job")
    rows = stream_rows(watermarked_events(topic.read_stream(spark)), jobs)
    query = runner.start(rows, table.write_batch, checkpoint, trigger, state_partitions=state_partitions,
                         flush=flush)
    return query, table


def run_funnel_stream(spark: SparkSession, topic: TopicSource, job_file: DataFrame, warehouse: str,
                      checkpoint: str, flush: bool = True) -> DataFrame:
    """A bounded run over everything in the topic now; returns the result table.

    ``flush=True`` ends with a data-less batch that advances the watermark and
    emits every row it has passed (a final run); ``flush=False`` pauses after
    the last data batch, holding those rows for the run that resumes.
    """
    query, table = start_funnel_stream(spark, topic, job_file, warehouse, checkpoint, runner.BOUNDED_TRIGGER,
                                       flush)
    query.awaitTermination()
    return table.read(spark)


def funnel_stream(spark: SparkSession, base: str) -> DataFrame:
    """The streaming funnel over the whole topic, run until it is consumed."""
    folder = run_folder(spark, "funnel-stream")
    return run_funnel_stream(spark, topic_file(base), tables.job_listing(spark, base),
                             f"{folder}/warehouse", f"{folder}/checkpoint")


def export_to_result(spark: SparkSession, base: str, job_file: DataFrame) -> DataFrame:
    """The whole flow: load the CSV export, publish the stored events, and stream them into the result table.

    A step that fails raises, so later ones don't run.
    """
    use_utc(spark)
    folder = run_folder(spark, "export-to-result")
    published = load_and_publish(spark, base, folder)
    return run_funnel_stream(spark, TopicSource(published.location), job_file, f"{folder}/warehouse", f"{folder}/checkpoint")


def deduplicated_events(messages: DataFrame, delay: str = runner.WATERMARK_DELAY) -> DataFrame:
    """Clean events with byte-identical republished messages dropped while the watermark still holds them.

    A copy that arrives after the watermark has passed its event time is older
    than the watermark, so the aggregation drops it as late: each event is
    counted at most once.
    """
    decoded = cleaning.decode_messages(messages, keep=("partition", "offset", "timestamp", "value"))
    events = cleaning.fill_funnel_events(cleaning.keep_funnel_events(decoded)).withWatermark("ts", delay)
    hashed = events.withColumn("message", F.sha2("value", 256)).drop("value")  # the state keeps this, not whole messages
    return hashed.dropDuplicatesWithinWatermark(["message"]).drop("message")


def run_dedup_stream(spark: SparkSession, topic: TopicSource, jobs: DataFrame, target: str) -> DataFrame:
    """Run (or resume) the deduplicating funnel stream into ``target``; returns its result table."""
    use_utc(spark)
    table = StreamResultTable(f"{target}/result")
    table.create_if_absent(spark)
    rows = stream_rows(deduplicated_events(topic.read_stream(spark)), jobs)
    runner.run_bounded(rows, table.write_batch, f"{target}/checkpoint")
    return table.read(spark)


def stream_dedup_wire_events(spark: SparkSession, base: str) -> DataFrame:
    """The streaming funnel counting each republished message once."""
    return run_dedup_stream(spark, topic_file(base), tables.job_listing(spark, base), run_folder(spark, "dedup-stream"))


# Jobs runnable by name: each takes (spark, folder holding the tables).
JOBS = (
    "funnel_stream",
    "stream_dedup_wire_events",
)
