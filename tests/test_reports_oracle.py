"""Raw-table reports against their DuckDB statements, on regular and odd tables."""

import pytest

from jobpulse.plans import reports
from jobpulse.plans import reports_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    (reports.daily_company_metrics, sql.DAILY_COMPANY_METRICS_SQL),
    (reports.company_spend_ranking, sql.COMPANY_SPEND_RANKING_SQL),
    (reports.company_job_coverage, sql.COMPANY_JOB_COVERAGE_SQL),
    (reports.publisher_daily_metrics, sql.PUBLISHER_DAILY_METRICS_SQL),
    (reports.campaign_metrics, sql.CAMPAIGN_METRICS_SQL),
    (reports.ad_group_metrics, sql.AD_GROUP_METRICS_SQL),
    (reports.utm_source_metrics, sql.UTM_SOURCE_METRICS_SQL),
    (reports.campaign_publisher_cube, sql.CAMPAIGN_PUBLISHER_CUBE_SQL),
    (reports.bid_statistics, sql.BID_STATISTICS_SQL),
    (reports.zero_bid_clicks, sql.ZERO_BID_CLICKS_SQL),
    (reports.publisher_share_of_spend, sql.PUBLISHER_SHARE_OF_SPEND_SQL),
    (reports.job_conversion_rates, sql.JOB_CONVERSION_RATES_SQL),
    (reports.top_jobs_by_spend_daily, sql.TOP_JOBS_BY_SPEND_DAILY_SQL),
    (reports.job_spend_running_total, sql.JOB_SPEND_RUNNING_TOTAL_SQL),
    (reports.job_activity_span, sql.JOB_ACTIVITY_SPAN_SQL),
    (reports.conversion_without_click, sql.CONVERSION_WITHOUT_CLICK_SQL),
    (reports.unknown_job_events, sql.UNKNOWN_JOB_EVENTS_SQL),
    (reports.jobs_without_events, sql.JOBS_WITHOUT_EVENTS_SQL),
    (reports.spend_by_hour_of_day, sql.SPEND_BY_HOUR_OF_DAY_SQL),
    (reports.daily_event_totals, sql.DAILY_EVENT_TOTALS_SQL),
    (reports.duplicate_job_ids, sql.DUPLICATE_JOB_IDS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_statement(spark, request, tables, job, statement):
    base = request.getfixturevalue(tables)
    assert_same_rows(job(spark, base), base, statement, float_tol=1e-7)


def test_latest_listing_is_one_whole_row_per_id(spark, odd):
    from pyspark.sql import functions as F

    from jobpulse.sources import tables

    latest = reports.job_dimension_latest(spark, odd)
    jobs = tables.job_listing(spark, odd)
    assert latest.count() == jobs.select("id").distinct().count()
    # every output row is a listing row, and carries its id's greatest posted_at
    cols = ["id", "company_id", "title", "city", "posted_at"]
    assert latest.select(cols).exceptAll(jobs.select(cols)).count() == 0
    top = jobs.groupBy("id").agg(F.max("posted_at").alias("m"))
    joined = latest.join(top, "id")
    assert joined.where(~F.col("posted_at").eqNullSafe(F.col("m"))).count() == 0
