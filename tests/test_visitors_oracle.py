"""Visitor, pacing and budget jobs against their DuckDB statements, on given tables and on made-up events near every limit."""

import random
import uuid

import pytest

from jobpulse.plans import pacing, related_jobs, visitors
from jobpulse.plans import visitors_sql as sql
from jobpulse.schemas import RAW_SCHEMA
from jobpulse.streaming import budget_alerts
from tests.oracle import assert_same_rows

REPORTS = [
    (visitors.last_click_attribution, sql.LAST_CLICK_ATTRIBUTION_SQL),
    (visitors.visitor_funnel_paths, sql.VISITOR_FUNNEL_PATHS_SQL),
    (visitors.visitor_sessions, sql.VISITOR_SESSIONS_SQL),
    (related_jobs.related_jobs, sql.RELATED_JOBS_SQL),
    (visitors.publisher_click_bursts, sql.PUBLISHER_CLICK_BURSTS_SQL),
    (pacing.campaign_daily_pacing, sql.CAMPAIGN_DAILY_PACING_SQL),
]


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory):
    """Made-up events of few visitors and jobs: ties, bursts, gaps of exactly half an hour, and one visitor with a third of all."""
    draw, second, rows = random.Random(4), 10_000_000, []
    ticks = 139_000_000_000_000_000
    for i in range(3000):
        ticks += draw.choice((0, 0, 1, second, second, 3 * second, 9 * second, 600 * second, 1800 * second, 1800 * second + 1))
        key = uuid.UUID(fields=(ticks & 0xFFFFFFFF, ticks >> 32 & 0xFFFF, 0x1000 | ticks >> 48, 0x80, draw.randrange(256), i))
        values = {"create_time": str(key), "uid": draw.choice(("hot", "hot", "a", "b", "", None)), "job_id": draw.choice((1.0, 2.0, float("nan"), None)),
                  "custom_track": draw.choice(("click", "click", "click", "conversion", "qualified", "unqualified", "view")),
                  "bid": draw.choice((0.5, 1.25, None, float("nan"))), "publisher_id": draw.choice((7.0, 8.0, None)), "campaign_id": draw.choice((5.0, 6.0, None))}
        rows.append(tuple(values.get(f.name) for f in RAW_SCHEMA.fields))
    # Bursts: clicks of one visitor within ten seconds, and some that just miss that.
    for i, (publisher, at) in enumerate([(7.0, (0, 4, 9)), (8.0, (0, 5, 10)), (9.0, (0, 1, 1, 2, 30)), (9.0, (500, 501, 509, 510, 518))]):
        for j, seconds in enumerate(at):
            moment = ticks - ticks % second + (3600 * (i + 1) + seconds) * second
            values = {"create_time": str(uuid.UUID(fields=(moment & 0xFFFFFFFF, moment >> 32 & 0xFFFF, 0x1000 | moment >> 48, 0x81, i, j))),
                      "uid": "burst", "job_id": 3.0, "custom_track": "click", "bid": 0.5, "publisher_id": publisher, "campaign_id": 5.0}
            rows.append(tuple(values.get(f.name) for f in RAW_SCHEMA.fields))
    folder = tmp_path_factory.mktemp("busy")
    spark.createDataFrame(rows, RAW_SCHEMA).repartition(4).toPandas().to_parquet(f"{folder}/tracking_store.parquet")
    budgets = spark.sql("""SELECT * FROM VALUES (1L, 5L, DATE'2020-01-01', 9.0D), (3L, 5L, DATE'2023-07-01', 20.0D), (2L, 5L, DATE'2023-07-01', 1.0D),
        (4L, 6L, DATE'2020-01-01', double('nan')), (5L, 0L, DATE'2020-01-01', CAST(NULL AS DOUBLE)) AS t(budget_id, campaign_id, valid_from, daily_budget)""")
    budgets.toPandas().to_parquet(f"{folder}/campaign_budget.parquet")
    return str(folder)


@pytest.mark.parametrize("job,statement", REPORTS, ids=[c[0].__name__ for c in REPORTS])
@pytest.mark.parametrize("tables", ["sf001", "odd", "busy"])
def test_matches_statement(spark, request, tables, job, statement):
    base = request.getfixturevalue(tables)
    n = assert_same_rows(job(spark, base), base, statement, float_tol=1e-7)
    assert n or tables != "busy"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_alerts_match_statement(spark, request, tables):
    base = request.getfixturevalue(tables)
    assert_same_rows(budget_alerts.stream_budget_alerts(spark, base), base, sql.STREAM_BUDGET_ALERTS_SQL, float_tol=1e-7)


@pytest.mark.parametrize("busy_jobs", [0, 3, 300])
def test_related_jobs_with_busy_visitors(spark, busy_jobs):
    """Made-up visits, one visitor with a third of all jobs and others with many: equal to counting every pair."""
    draw = random.Random(busy_jobs)
    visits = {(float(j), "hot") for j in range(1, 90, 3)} | {(float(j), f"busy{i}") for i in range(3) for j in draw.sample(range(1, 90), 12)}
    visits |= {(float(draw.randrange(1, 90)), f"v{draw.randrange(60)}") for _ in range(150)}
    of = {}
    for job, uid in visits:
        of.setdefault(job, set()).add(uid)
    want = []
    for job, own in of.items():
        found = sorted((-len(own & seen) / len(own | seen), -len(own & seen), other) for other, seen in of.items() if other != job and own & seen)
        want += [(job, i, other, -common, -similarity) for i, (similarity, common, other) in enumerate(found[:10], 1)]
    got = related_jobs.most_related(spark.createDataFrame(sorted(visits), "job_id double, uid string"), busy_jobs=busy_jobs)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_forecast_beats_last_week(spark, sf01):
    """Without the last seven dates, the forecast of these is closer to the real spend than a repeat of the week before."""
    from pyspark.sql import functions as F

    days = pacing.with_date(pacing.store_clicks(spark, sf01)).groupBy("campaign_id", "dates").agg(F.sum("bid").alias("spend")).toPandas()
    days["dates"] = days["dates"].map(lambda d: d.toordinal())
    last = days["dates"].max()
    real = {(c, d): s for c, d, s in days.itertuples(index=False)}
    known = spark.createDataFrame(days[days["dates"] <= last - 7]).withColumn("dates", F.date_add(F.lit("0001-01-01").cast("date"), F.col("dates").cast("int") - 1))
    rows = [(r.campaign_id, r.dates.toordinal(), r.expected_spend) for r in pacing.forecast(known).collect()]
    assert {d for _, d, _ in rows} == set(range(last - 6, last + 1)) and min(x for *_, x in rows) >= 0
    error = sum((x - real.get((c, d), 0.0)) ** 2 for c, d, x in rows)
    assert error <= sum((real.get((c, d - 7), 0.0) - real.get((c, d), 0.0)) ** 2 for c, d, _ in rows)
