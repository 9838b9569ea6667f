"""Run one job from the command line.

    python -m jobpulse JOB --tables DIR [--output PATH] [--master local[8]] [--show N]
    python -m jobpulse --follow DIR --tables DIR [--kafka SERVERS] [--every SECONDS]

JOB is any batch report or bounded streaming run (``python -m jobpulse --list``
prints them). The result is written as Parquet to ``--output`` when given,
otherwise its first rows are printed.

``--follow`` keeps the streaming funnel running: it reads the topic, from Kafka or from
the tables' folder, and keeps the result table and its progress in the given folder. Started
again with the same folder, it goes on where it stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobpulse.config import build_session


def jobs() -> dict:
    from jobpulse.plans import funnel_jobs, loading, model, pacing, quality, related_jobs, reports, sketches, visitors
    from jobpulse.streaming import budget_alerts, funnel_stream, live

    found = {}
    for module in (funnel_jobs, reports, quality, loading, sketches, model, visitors, related_jobs, pacing, funnel_stream, live, budget_alerts):
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def follow(spark: SparkSession, tables_folder: str, folder: str, kafka: str | None = None, every: int = 500) -> StreamingQuery:
    """Start the funnel as a stream that looks for new messages every so many seconds."""
    from jobpulse.sources.tables import job_listing
    from jobpulse.sources.topic import TopicSource, topic_file
    from jobpulse.streaming.funnel_stream import start_funnel_stream

    topic = TopicSource.kafka(kafka) if kafka else topic_file(tables_folder)
    query, _ = start_funnel_stream(spark, topic, job_listing(spark, tables_folder), f"{folder}/warehouse", f"{folder}/checkpoint",
                                   trigger={"processingTime": f"{every} seconds"})
    return query


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="jobpulse", description="Run a funnel analytics job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("--tables", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--follow", metavar="DIR", help="keep the streaming funnel running, with its tables here")
    parser.add_argument("--kafka", metavar="SERVERS", help="brokers to follow instead of the topic among the tables")
    parser.add_argument("--every", type=int, default=500, metavar="SECONDS", help="time between looks for new messages")
    args = parser.parse_args(argv)
    available = jobs()
    if args.follow and args.tables:
        follow(build_session("jobpulse-follow", master=args.master), args.tables, args.follow, args.kafka, args.every).awaitTermination()
        return 0
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing --tables")
    spark = build_session(f"jobpulse-{args.job}", master=args.master)
    result = available[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
