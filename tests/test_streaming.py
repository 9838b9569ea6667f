"""Streaming jobs: bounded runs against DuckDB statements, watermark behaviour over several triggers,
and stop / restart / replay of the streaming funnel."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F
from jobpulse.schemas import RESULT_SCHEMA
from jobpulse.sinks.result_table import not_yet_written
from jobpulse.sources.topic import TopicSource
from jobpulse.streaming import funnel_stream as fs
from jobpulse.streaming import live
from jobpulse.streaming import streaming_sql as sql
from tests.oracle import assert_same_rows

HALF_CENT = {"bid_set": 0.01 + 1e-9}

CASES = [
    (fs.funnel_stream, sql.FUNNEL_STREAM_SQL, HALF_CENT),
    (live.stream_click_windows, sql.STREAM_CLICK_WINDOWS_SQL, {}),
    (live.stream_job_totals, sql.STREAM_JOB_TOTALS_SQL, {}),
    (live.stream_unknown_jobs, sql.STREAM_UNKNOWN_JOBS_SQL, {}),
    (live.land_wire_events, sql.LAND_WIRE_EVENTS_SQL, {}),
]


@pytest.mark.parametrize("job,statement,loose", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables_name", ["sf001", "odd"])
def test_bounded_run_matches_statement(spark, request, tables_name, job, statement, loose):
    base = request.getfixturevalue(tables_name)
    assert_same_rows(job(spark, base), base, statement, float_tol=1e-7, loose=loose)


def test_dedup_counts_each_payload_once(spark, sf001):
    from jobpulse.plans import funnel_jobs

    deduped = fs.stream_dedup_wire_events(spark, sf001)
    streamed = fs.funnel_stream(spark, sf001)
    distinct = funnel_jobs.funnel_report_distinct_events(spark, sf001)
    total = F.sum(F.coalesce("clicks", F.lit(0)) + F.coalesce("conversion", F.lit(0))
                  + F.coalesce("qualified_application", F.lit(0)) + F.coalesce("disqualified_application", F.lit(0)))
    n_dedup = deduped.agg(total).first()[0]
    assert n_dedup <= streamed.agg(total).first()[0]
    assert n_dedup <= distinct.agg(total).first()[0]
    keys = ["job_id", "ts", "publisher_id", "campaign_id", "group_id"]
    assert deduped.select(keys).exceptAll(streamed.select(keys)).count() == 0


# ---------------------------------------------------------------- made-up topic files, one per trigger

def _message(ts, kind, bid=None, job=1.0):
    # made-up event for the test
    return json.dumps({"ts": ts, "job_id": job, "custom_track": kind, "bid": bid,
                       "campaign_id": 1.0, "group_id": 1.0, "publisher_id": 1.0}).encode()


BATCHES = [
    [("2024-01-01 10:00:00", "click", 1.0), ("2024-01-01 10:02:00", "click", 2.0)],
    [("2024-01-01 10:00:00", "click", 3.0), ("2024-01-01 10:05:00", "conversion", None)],
    [("2024-01-01 10:06:00", "qualified", None)],
    [("2024-01-01 10:00:00", "click", 9.0), ("2024-01-01 10:06:00", "qualified", None)],
    [("2024-01-01 12:00:00", "view", None)],
    [("2024-01-01 13:00:00", "click", 0.0, -1.0)],
]


def _write_topic_file(spark, folder, index, rows, offset0):
    import pyarrow as pa
    import pyarrow.parquet as pq

    table = pa.table({
        "key": pa.array([None] * len(rows), pa.binary()),
        "value": pa.array([_message(*r) for r in rows], pa.binary()),
        "topic": pa.array(["users_created"] * len(rows)),
        "partition": pa.array([0] * len(rows), pa.int32()),
        "offset": pa.array([offset0 + i for i in range(len(rows))], pa.int64()),
        "timestamp": pa.array([dt.datetime(2024, 1, 1, 14, 0, index)] * len(rows), pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * len(rows), pa.int32()),
    })
    path = os.path.join(folder, f"part-{index:03d}.parquet")
    pq.write_table(table, path)
    stamp = time.time() - 1000 + index
    os.utime(path, (stamp, stamp))


def _topic_folder(spark, tmp_path, batches):
    folder = str(tmp_path / "topic")
    os.makedirs(folder)
    offset = 0
    for i, rows in enumerate(batches):
        _write_topic_file(spark, folder, i, rows, offset)
        offset += len(rows)
    return folder


def _jobs(spark):
    return spark.createDataFrame([(1, 77)], "id bigint, company_id int").select(
        "id", "company_id", F.lit(None).cast("string").alias("title"), F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("double").alias("salary_min"), F.lit(None).cast("double").alias("salary_max"),
        F.lit(None).cast("timestamp").alias("posted_at"))


def _rows(df):
    rows = [(r["ts"], r["job_id"], r["clicks"], r["spend_hour"], r["conversion"], r["qualified_application"])
            for r in df.collect()]
    return sorted(rows, key=lambda row: tuple((v is not None, v if v is not None else 0) for v in row))


def test_watermark_drops_late_events_and_holds_the_tail(spark, tmp_path):
    folder = _topic_folder(spark, tmp_path, BATCHES)
    topic = TopicSource(location=folder, max_files_per_trigger=1)
    out = fs.run_funnel_stream(spark, topic, _jobs(spark), str(tmp_path / "wh"), str(tmp_path / "cp"))
    got = _rows(out)
    def t(h, m):
        return dt.datetime(2024, 1, 1, h, m)

    assert got == [
        (t(10, 0), 1.0, 2, 4.0, None, None),     # the 10:00 click of batch 3 came after the watermark passed
        (t(10, 2), 1.0, 1, 2.0, None, None),
        (t(10, 5), 1.0, None, None, 1, None),
        (t(10, 6), 1.0, None, None, None, 2),
    ]                                            # the 13:00 click is still held: nothing moved the watermark past it


def test_restart_and_replay_write_nothing_twice(spark, tmp_path):
    folder = str(tmp_path / "topic")
    os.makedirs(folder)
    wh, cp = str(tmp_path / "wh"), str(tmp_path / "cp")
    offset = 0
    topic = TopicSource(location=folder, max_files_per_trigger=1)
    for i, rows in enumerate(BATCHES):
        _write_topic_file(spark, folder, i, rows, offset)
        offset += len(rows)
        fs.run_funnel_stream(spark, topic, _jobs(spark), wh, cp, flush=i == len(BATCHES) - 1)
        if i == 2:
            # forget the last commit: the restart runs that batch again
            commits = sorted(os.listdir(os.path.join(cp, "commits")), key=lambda n: (len(n), n))
            last = [c for c in commits if c.isdigit()][-1]
            os.remove(os.path.join(cp, "commits", last))
            checksum = os.path.join(cp, "commits", f".{last}.crc")
            if os.path.exists(checksum):
                os.remove(checksum)
    restarted = _rows(fs.StreamResultTable(f"{wh}/result").read(spark))
    whole = _rows(fs.run_funnel_stream(spark, TopicSource(location=folder, max_files_per_trigger=1), _jobs(spark),
                                       str(tmp_path / "wh2"), str(tmp_path / "cp2")))
    assert restarted == whole


def test_rocksdb_state_gives_the_same_rows(spark, tmp_path, sf0001):
    from jobpulse.sinks.result_table import StreamResultTable
    from jobpulse.sources import tables
    from jobpulse.sources.topic import topic_file
    from jobpulse.streaming import runner

    table = StreamResultTable(str(tmp_path / "result"))
    table.create_if_absent(spark)
    rows = fs.stream_rows(fs.watermarked_events(topic_file(sf0001).read_stream(spark)),
                          tables.job_listing(spark, sf0001))
    query = runner.start(rows, table.write_batch, str(tmp_path / "cp"), runner.BOUNDED_TRIGGER, rocksdb_state=True)
    query.awaitTermination()
    assert _rows(table.read(spark)) == _rows(fs.funnel_stream(spark, sf0001))


def _live_topic(tmp_path, name):
    folder = str(tmp_path / name)
    os.makedirs(folder)
    return folder, TopicSource(location=folder, max_files_per_trigger=1)


def _sorted(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda row: tuple((v is not None, v if v is not None else 0) for v in row))


def test_live_streams_resume_without_loss_or_repeats(spark, tmp_path):
    from jobpulse.sources.topic import TopicSource as Source

    jobs = _jobs(spark)
    once_folder, _ = _live_topic(tmp_path, "once")
    offset = 0
    for i, rows in enumerate(BATCHES):
        _write_topic_file(spark, once_folder, i, rows, offset)
        offset += len(rows)
    whole = Source(location=once_folder, max_files_per_trigger=1)
    expected = {
        "landing": _sorted(live.run_landing(spark, whole, str(tmp_path / "l1")), ["partition", "offset", "job_id"]),
        "windows": _sorted(live.run_click_windows(spark, whole, str(tmp_path / "w1")),
                           ["window_start", "publisher_id", "clicks", "spend"]),
        "totals": _sorted(live.run_job_totals(spark, whole, str(tmp_path / "t1")), ["job_id", "clicks", "spend"]),
        "alerts": _sorted(live.run_unknown_jobs(spark, whole, jobs, str(tmp_path / "a1")), ["partition", "offset"]),
    }
    folder, topic = _live_topic(tmp_path, "pieces")
    offset = 0
    for i, rows in enumerate(BATCHES):
        _write_topic_file(spark, folder, i, rows, offset)
        offset += len(rows)
        last = i == len(BATCHES) - 1
        got = {
            "landing": live.run_landing(spark, topic, str(tmp_path / "l2")),
            "windows": live.run_click_windows(spark, topic, str(tmp_path / "w2"), flush=last),
            "totals": live.run_job_totals(spark, topic, str(tmp_path / "t2")),
            "alerts": live.run_unknown_jobs(spark, topic, jobs, str(tmp_path / "a2")),
        }
    assert _sorted(got["landing"], ["partition", "offset", "job_id"]) == expected["landing"]
    assert _sorted(got["windows"], ["window_start", "publisher_id", "clicks", "spend"]) == expected["windows"]
    assert _sorted(got["totals"], ["job_id", "clicks", "spend"]) == expected["totals"]
    assert _sorted(got["alerts"], ["partition", "offset"]) == expected["alerts"]
    assert len(expected["landing"]) == sum(len(b) for b in BATCHES)


def test_dedup_stream_counts_each_payload_once(spark, tmp_path):
    folder, topic = _live_topic(tmp_path, "dedup")
    batches = [
        [("2024-01-01 10:00:00", "click", 1.0), ("2024-01-01 10:00:00", "click", 1.0),   # a copy in the same trigger
         ("2024-01-01 10:00:00", "click", 2.0)],                                          # a different message
        [("2024-01-01 10:10:00", "conversion", None)],                                    # moves the watermark
        [("2024-01-01 10:00:00", "click", 1.0), ("2024-01-01 10:11:00", "qualified", None)],  # a late copy
        [("2024-01-01 10:30:00", "click", 0.5)],                        # moves the watermark past 10:11
    ]
    offset = 0
    for i, rows in enumerate(batches):
        _write_topic_file(spark, folder, i, rows, offset)
        offset += len(rows)
    got = _rows(fs.run_dedup_stream(spark, topic, _jobs(spark), str(tmp_path / "out")))
    assert got == [
        (dt.datetime(2024, 1, 1, 10, 0), 1.0, 2, 3.0, None, None),   # 1.0 counted once, plus 2.0
        (dt.datetime(2024, 1, 1, 10, 10), 1.0, None, None, 1, None),
        (dt.datetime(2024, 1, 1, 10, 11), 1.0, None, None, None, 1),
    ]


def test_budget_alert_is_sent_once(spark, tmp_path):
    from jobpulse.streaming.budget_alerts import run_budget_alerts

    day = "2024-01-01 10:00:00"
    batches = [[(day, "click", 2.0)], [(day, "click", 2.0)], [(day, "click", 5.0), ("2024-01-02 00:00:00", "click", 3.0)]]
    budgets = spark.sql("SELECT 1L AS budget_id, 1L AS campaign_id, DATE'2023-01-01' AS valid_from, 3.0D AS daily_budget")
    topic = TopicSource(location=_topic_folder(spark, tmp_path, batches), max_files_per_trigger=1)
    alerts = run_budget_alerts(spark, topic, budgets, str(tmp_path / "out")).collect()
    assert [(r.dates, r.daily_budget, r.spend) for r in alerts] == [(dt.date(2024, 1, 1), 3.0, 4.0)]
    _write_topic_file(spark, topic.location, 3, [(day, "click", 1.0), ("2024-01-02 00:00:00", "click", 1.0)], 9)
    again = run_budget_alerts(spark, topic, budgets, str(tmp_path / "out")).collect()
    assert sorted((r.dates.day, r.spend) for r in again) == [(1, 4.0), (2, 4.0)]


def test_export_reaches_the_result_table(spark, odd):
    from jobpulse.operators import cleaning
    from jobpulse.plans import funnel_jobs, loading
    from jobpulse.sources import tables

    jobs = tables.job_listing(spark, odd)
    loaded = loading.ingest_tracking_csv(spark, odd)
    newest = cleaning.store_funnel_events(loaded).agg(F.max("ts")).first()[0]
    expected = funnel_jobs.report_from_raw(loaded, jobs).where(F.col("ts") <= F.lit(newest - dt.timedelta(minutes=3))).drop("bid_set", "spend_hour")
    found = fs.export_to_result(spark, odd, jobs).drop("bid_set", "spend_hour")
    assert found.count() > 0
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0


def test_followed_topic_fills_the_result_table(spark, sf0001, tmp_path):
    from jobpulse.__main__ import follow

    query = follow(spark, sf0001, str(tmp_path), every=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(f"{tmp_path}/warehouse/result").count() > 0


def test_repeated_batch_adds_only_rows_that_were_not_committed(spark):
    at = dt.datetime(2024, 5, 1, 10)
    row = lambda job, company, publisher=None: (job, at, at.date(), 10, publisher, company, 1.0, None, 0.5, 1, 0.5, 0, 0, 0, "x")
    batch = spark.createDataFrame([row(1.0, 5), row(1.0, 6), row(1.0, 6), row(2.0, None), row(2.0, None, 7.0)], RESULT_SCHEMA)
    written = spark.createDataFrame([row(1.0, 5), row(2.0, None)], RESULT_SCHEMA)
    left = not_yet_written(batch, written)
    assert sorted((r.job_id, r.company_id, r.publisher_id) for r in left.collect()) == [(1.0, 6, None), (1.0, 6, None), (2.0, None, 7.0)]
    assert not_yet_written(batch, written.limit(0)).count() == 5 and not_yet_written(batch, batch).isEmpty()
