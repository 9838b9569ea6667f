"""The funnel jobs against their DuckDB statements, on regular and odd tables."""

import pytest

from jobpulse.plans import funnel_jobs as fj
from jobpulse.plans import funnel_sql as sql
from tests.oracle import assert_same_rows

HALF_CENT = {"bid_set": 0.01 + 1e-9}

CASES = [
    (fj.funnel_report, sql.FUNNEL_REPORT_SQL, HALF_CENT),
    (fj.funnel_report_distinct_events, sql.FUNNEL_REPORT_DISTINCT_EVENTS_SQL, HALF_CENT),
    (fj.backfill_funnel_from_raw, sql.BACKFILL_FUNNEL_SQL, HALF_CENT),
    (fj.hourly_funnel_report, sql.HOURLY_FUNNEL_SQL, HALF_CENT),
    (fj.funnel_metrics, sql.FUNNEL_METRICS_SQL, HALF_CENT),
    (fj.funnel_metrics_by_join, sql.FUNNEL_METRICS_SQL, HALF_CENT),
    (fj.click_metrics, sql.CLICK_METRICS_SQL, HALF_CENT),
    (fj.conversion_counts, sql.CONVERSION_COUNTS_SQL, {}),
    (fj.qualified_counts, sql.QUALIFIED_COUNTS_SQL, {}),
    (fj.unqualified_counts, sql.UNQUALIFIED_COUNTS_SQL, {}),
    (fj.clean_funnel_events, sql.CLEAN_FUNNEL_EVENTS_SQL, {}),
    (fj.parse_wire_events, sql.PARSE_WIRE_EVENTS_SQL, {}),
]


@pytest.mark.parametrize("job,statement,loose", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_statement(spark, request, tables, job, statement, loose):
    base = request.getfixturevalue(tables)
    n = assert_same_rows(job(spark, base), base, statement, loose=loose)
    assert n > 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_measures_sum_to_kept_events_and_keys_are_unique(spark, request, tables):
    from pyspark.sql import functions as F

    base = request.getfixturevalue(tables)
    metrics = fj.funnel_metrics(spark, base)
    kept = fj.clean_funnel_events(spark, base).count()
    total = metrics.select(sum(F.coalesce(F.col(c), F.lit(0)) for c in
                               ["clicks", "conversions", "qualified", "unqualified"]).alias("n")).agg(F.sum("n")).first()[0]
    assert total == kept
    keys = ["job_id", "ts", "publisher_id", "campaign_id", "group_id"]
    assert metrics.select(keys).distinct().count() == metrics.count()
