"""Data-quality reports against their DuckDB statements, on regular and odd tables."""

import pytest

from jobpulse.plans import quality
from jobpulse.plans import quality_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    (quality.event_time_from_uuid, sql.EVENT_TIME_FROM_UUID_SQL),
    (quality.invalid_create_time_rows, sql.INVALID_CREATE_TIME_ROWS_SQL),
    (quality.raw_key_conflicts, sql.RAW_KEY_CONFLICTS_SQL),
    (quality.event_type_profile, sql.EVENT_TYPE_PROFILE_SQL),
    (quality.null_field_profile, sql.NULL_FIELD_PROFILE_SQL),
    (quality.client_clock_skew, sql.CLIENT_CLOCK_SKEW_SQL),
    (quality.malformed_wire_messages, sql.MALFORMED_WIRE_MESSAGES_SQL),
    (quality.duplicate_wire_payloads, sql.DUPLICATE_WIRE_PAYLOADS_SQL),
    (quality.late_event_audit, sql.LATE_EVENT_AUDIT_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_statement(spark, request, tables, job, statement):
    base = request.getfixturevalue(tables)
    assert_same_rows(job(spark, base), base, statement, float_tol=1e-7)


def test_delivery_lag_counts_match_brute_force(spark, sf001):
    from pyspark.sql import functions as F

    from jobpulse.operators import cleaning
    from jobpulse.sources.topic import topic_file

    events = cleaning.fill_funnel_events(cleaning.keep_funnel_events(
        cleaning.decode_messages(topic_file(sf001).read(spark))))
    rows = events.select(F.to_date("ts").alias("d"), "timestamp", "ts").collect()
    expected = {}
    for d, arrived, ts in rows:
        lag = (arrived - ts).total_seconds()
        n, beyond, top = expected.get(d, (0, 0, None))
        expected[d] = (n + 1, beyond + (lag > 180), lag if top is None else max(top, lag))
    got = {r["dates"]: r for r in quality.topic_delivery_lag(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for d, (n, beyond, top) in expected.items():
        assert got[d]["events"] == n and got[d]["beyond_watermark"] == beyond
        assert abs(got[d]["max_lag_seconds"] - top) < 1e-6
        assert got[d]["p50_lag_seconds"] <= got[d]["p99_lag_seconds"] <= got[d]["max_lag_seconds"]
