"""Golden rows: the funnel's NULL / NaN / rounding rules, UUID event times and wire parsing.

All messages, keys and payloads here are made up for the tests.
"""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from jobpulse.functions.event_time import key_fault, uuid_event_time, wire_time_text
from jobpulse.operators import cleaning
from jobpulse.plans import funnel_jobs
from jobpulse.schemas import TOPIC_SCHEMA

NAN = float("nan")


def _payload(ts, job, kind, bid, campaign, group, publisher):
    def num(v):
        if v is None:
            return "null"
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        return json.dumps(float(v))
    return ('{"ts": %s, "job_id": %s, "custom_track": %s, "bid": %s, "campaign_id": %s, "group_id": %s, '
            '"publisher_id": %s}' % (json.dumps(ts), num(job), json.dumps(kind), num(bid), num(campaign), num(group),
                                     num(publisher))).encode()


# (time of day on 2024-01-01, job_id, custom_track, bid, campaign_id, group_id, publisher_id)
GOLDEN = [
    ("10:00:00", 1, "click", 1, 10, 100, 5),
    ("10:00:00", 1, "click", 2, 10, 100, 5),
    ("10:00:00", 1, "click", None, 10, 100, 5),        # a NULL bid counts as 0 and lowers the mean
    ("10:00:00", 1, "conversion", 9, 10, 100, 5),      # a non-click bid is ignored
    ("10:00:01", 1, "click", 1.005, 10, 100, 5),       # next second is a new row; rounding
    ("10:00:01", 2, "qualified", None, None, None, None),   # NULL keys merge with 0
    ("10:00:01", 2, "qualified", None, 0, 0, 0),
    ("10:00:01", 2, "unqualified", None, None, 0, None),
    ("23:59:59", 3, "click", None, 10, 100, 5),        # unknown job; zero spend
    ("10:00:00", None, "click", 4, 10, 100, 5),        # dropped: no job
    ("10:00:00", 1, "Click", 4, 10, 100, 5),           # dropped: case matters
    ("10:00:00", 1, None, 4, 10, 100, 5),              # dropped: no type
    ("10:00:02", NAN, "conversion", None, 10, 100, 5),  # a NaN job becomes job 0
]


def _messages(spark, rows):
    data = [(None, _payload(f"2024-01-01 {r[0]}", *r[1:]), "users_created", 0, i,
             dt.datetime(2024, 1, 2), 0) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, TOPIC_SCHEMA)


def _jobs(spark):
    return spark.createDataFrame([(1, 77), (2, 88), (4, 99)], "id bigint, company_id int")


def test_funnel_golden_rows(spark):
    out = funnel_jobs.report_from_messages(_messages(spark, GOLDEN), _jobs(spark))
    got = sorted((r["ts"].strftime("%H:%M:%S"), r["job_id"], r["campaign_id"], r["group_id"], r["publisher_id"],
                  r["bid_set"], r["spend_hour"], r["clicks"], r["conversion"], r["qualified_application"],
                  r["disqualified_application"], r["company_id"], r["sources"]) for r in out.collect())
    assert got == [
        ("10:00:00", 1.0, 10.0, 100.0, 5.0, 1.0, 3.0, 3, 1, None, None, 77, "Cassandra"),
        ("10:00:01", 1.0, 10.0, 100.0, 5.0, 1.01, 1.005, 1, None, None, None, 77, "Cassandra"),
        ("10:00:01", 2.0, 0.0, 0.0, 0.0, None, None, None, None, 2, 1, 88, "Cassandra"),
        ("10:00:02", 0.0, 10.0, 100.0, 5.0, None, None, None, 1, None, None, None, "Cassandra"),
        ("23:59:59", 3.0, 10.0, 100.0, 5.0, 0.0, 0.0, 1, None, None, None, None, "Cassandra"),
    ]
    dates = {r["dates"] for r in out.collect()}
    assert dates == {dt.date(2024, 1, 1)}
    assert sorted(r["hours"] for r in out.collect()) == [10, 10, 10, 10, 23]


def test_duplicate_listing_rows_multiply_and_result_refuses_incomplete_rows(spark, tmp_path):
    from jobpulse.sinks.result_table import ResultTable

    jobs = spark.createDataFrame([(1, 77), (1, 78)], "id bigint, company_id int")
    out = funnel_jobs.report_from_messages(_messages(spark, GOLDEN[:1]), jobs)
    assert sorted(r["company_id"] for r in out.collect()) == [77, 78]
    table = ResultTable(str(tmp_path / "result"))
    table.create_if_absent(spark)
    with pytest.raises(Exception):
        table.append(out.withColumn("sources", F.lit(None).cast("string")))
    assert table.read(spark).count() == 0


UUIDS = [
    ("13814000-1dd2-11b2-8000-000000000001", dt.datetime(1970, 1, 1, 0, 0, 0)),   # the epoch
    ("1334f4c0-1dd2-11b2-8000-000000000005", dt.datetime(1969, 12, 31, 23, 59, 59)),  # floors before the epoch
    ("86789000-a88c-11ee-8000-000000000002", dt.datetime(2024, 1, 1, 10, 0, 0)),  # a whole second
    ("86c4db40-a88c-11ee-8000-000000000003", dt.datetime(2024, 1, 1, 10, 0, 0)),  # half a second later
    ("8711267f-a88c-11ee-8000-000000000004", dt.datetime(2024, 1, 1, 10, 0, 0)),  # the last tick of the second
    ("8711267F-A88C-11EE-8000-000000000004", dt.datetime(2024, 1, 1, 10, 0, 0)),  # any case
    ("9b1deb4d-3b7d-4bad-9bdd-2b0d7b3dcb6d", None),                               # version 4
    (" 86789000-a88c-11ee-8000-000000000002", None),                              # padded
    ("{86789000-a88c-11ee-8000-000000000002}", None),                             # braced
    ("junk", None),
    (None, None),
]


def test_uuid_event_time(spark):
    df = spark.createDataFrame([(u,) for u, _ in UUIDS], "k string")
    got = [(r[0], r[1]) for r in df.select(uuid_event_time(F.col("k")), wire_time_text(uuid_event_time(F.col("k"))))
           .collect()]
    assert [g[0] for g in got] == [e for _, e in UUIDS]
    assert got[2][1] == "2024-01-01 10:00:00" and got[-1][1] is None


def test_key_fault_reasons(spark):
    df = spark.createDataFrame([(u,) for u, _ in UUIDS], "k string")
    got = [r[0] for r in df.select(key_fault(F.col("k"))).collect()]
    assert got == [None] * 6 + ["wrong_version", "malformed", "malformed", "malformed", "null"]


PAYLOADS = [
    (b'{"job_id":1,"bid":"x"}', 1.0, None, None),
    (b'{"job_id":"2"}', None, None, None),                 # a quoted number is not a number
    (b'{"job_id":3,"zz":1}', 3.0, None, None),             # extra keys are ignored
    (b'{"job_id":NaN,"bid":NaN}', NAN, NAN, None),         # bare NaN tokens are numbers
    (b'{"job_id":"NaN"}', None, None, None),               # a quoted NaN is a string
    (b'{"custom_track":5,"ts":"2024-01-01 10:00:00"}', None, None, None),  # a number is not an event type
    (b'{"custom_track":"click","ts":"2024-01-01T10:00:00"}', None, None, "click"),  # other time forms are NULL
    (b'{oops', None, None, None),
    (b'[1,2]', None, None, None),
    (b'{"job_id":7,"custom_track":"cl\xffck"}', 7.0, None, "cl�ck"),  # invalid UTF-8 replaced
    (None, None, None, None),
]


def test_wire_parsing_vectors(spark):
    data = [(None, p, "users_created", 0, i, dt.datetime(2024, 1, 2), 0) for i, (p, *_) in enumerate(PAYLOADS)]
    parsed = cleaning.parse_wire_events(spark.createDataFrame(data, TOPIC_SCHEMA)).orderBy("offset").collect()

    def same(a, b):
        return (a is None and b is None) or (isinstance(a, float) and isinstance(b, float)
                                             and (a == b or (math.isnan(a) and math.isnan(b)))) or a == b
    for row, (_, job, bid, kind) in zip(parsed, PAYLOADS):
        assert same(row["job_id"], job) and same(row["bid"], bid) and row["custom_track"] == kind, row
    assert parsed[5]["ts"] == dt.datetime(2024, 1, 1, 10, 0) and parsed[6]["ts"] is None


# made-up payloads for the parser's doubtful cases
DOUBTFUL = [
    (b'{"bid":"Infinity","job_id":1}', True, 1.0, None, None),
    (b'{"bid":Infinity,"job_id":-Infinity}', True, float("-inf"), float("inf"), None),
    (b'{"custom_track":{"a":1},"job_id":2}', True, 2.0, None, None),
    (b'{"custom_track":true}', True, None, None, None),
    (b'{"custom_track":-5}', True, None, None, None),
    (b'{"custom_track":"5"}', True, None, None, "5"),
    (b'{"custom_track":"NaN"}', True, None, None, "NaN"),
    (b'{"custom_track":"true"}', True, None, None, "true"),
    (b'{"job_id":"x"}', True, None, None, None),
    (b'{}', True, None, None, None),
    (b'[{"job_id":1}]', False, None, None, None),
    (b'"str"', False, None, None, None),
    (b'   ', False, None, None, None),
    (b'12', False, None, None, None),
]


def test_doubtful_values_are_settled_exactly(spark):
    data = [(None, p, "users_created", 0, i, dt.datetime(2024, 1, 2), 0) for i, (p, *_) in enumerate(DOUBTFUL)]
    rows = cleaning.decode_messages(spark.createDataFrame(data, TOPIC_SCHEMA)).orderBy("offset").collect()
    for row, (payload, is_object, job, bid, kind) in zip(rows, DOUBTFUL):
        assert row["is_object"] is is_object, payload
        assert row["job_id"] == job and row["bid"] == bid and row["custom_track"] == kind, payload
