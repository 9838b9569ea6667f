"""Approximate reports against exact answers, and the qualification model on held-out rows."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from jobpulse.plans import model, reports, sketches


@pytest.mark.parametrize("tables_name", ["sf001", "odd"])
def test_bid_percentiles_are_present_values_within_one_percent_rank(spark, request, tables_name):
    base = request.getfixturevalue(tables_name)
    bids = defaultdict(list)
    for r in reports.store_clicks(spark, base).select("publisher_id", "bid").collect():
        bids[r[0]].append(r[1])
    got = {r["publisher_id"]: r for r in sketches.bid_percentiles(spark, base).collect()}
    assert got.keys() == bids.keys()
    for pub, values in bids.items():
        values.sort()
        n = len(values)
        assert got[pub]["clicks"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[pub][name]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (pub, name)


@pytest.mark.parametrize("tables_name", ["sf001", "odd"])
def test_distinct_visitors_within_tolerance(spark, request, tables_name):
    base = request.getfixturevalue(tables_name)
    exact = (reports.store_events(spark, base, keep=("uid",)).groupBy("job_id")
             .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("uid").alias("true_visitors")))
    rows = sketches.approx_distinct_visitors(spark, base).join(exact, "job_id", "full").collect()
    for r in rows:
        assert r["events"] is not None and r["visitors"] is not None
        t = r["true_visitors"]
        assert abs(r["visitors"] - t) <= (1 if t < 20 else 0.05 * t), r


@pytest.mark.parametrize("tables_name", ["sf001", "odd"])
def test_heavy_hitters_bounds(spark, request, tables_name):
    base = request.getfixturevalue(tables_name)
    counts = {r[0]: r[1] for r in reports.store_clicks(spark, base).groupBy("job_id").count().collect()}
    n = sum(counts.values())
    got = {r["job_id"]: r for r in sketches.heavy_hitter_jobs(spark, base).collect()}
    for job, c in counts.items():
        if c >= 0.01 * n:
            assert job in got
        if c < 0.009 * n:
            assert job not in got
    for job, r in got.items():
        assert abs(r["est_clicks"] - counts[job]) <= 0.001 * n
        assert r["share"] == pytest.approx(r["est_clicks"] / n)


def test_model_learns_a_planted_signal(spark):
    import datetime as dt

    # made-up applications: publisher 1 sends qualified traffic, publisher 2 unqualified, with some noise
    rows = []
    for i in range(2000):
        pub = 1.0 if i % 2 == 0 else 2.0
        qualified = (pub == 1.0) != (i % 10 == 0)
        rows.append((dt.datetime(2026, 3, 1 + i % 20, i % 24), 100.0 + i % 7, "qualified" if qualified else "unqualified",
                     pub, 10.0, 20.0))
    events = spark.createDataFrame(rows, "ts timestamp, job_id double, custom_track string, publisher_id double, "
                                         "campaign_id double, group_id double")
    apps = model.applications(events)
    train, test = apps.randomSplit([0.8, 0.2], seed=7)
    fitted = model.fit(train)
    scored = model.qualified_probability(fitted, test)
    accuracy = scored.select(F.avg(((F.col("p_qualified") >= 0.5).cast("double") == F.col("label")).cast("double"))).first()[0]
    assert accuracy >= 0.85
    majority = max(test.agg(F.avg("label")).first()[0], 1 - test.agg(F.avg("label")).first()[0])
    assert accuracy > majority + 0.2


def test_model_report_covers_every_application(spark, sf001):
    out = model.qualification_model(spark, sf001)
    apps = model.applications(reports.store_events(spark, sf001))
    assert out.agg(F.sum("applications")).first()[0] == apps.count()
    assert out.where((F.col("predicted_rate") < 0) | (F.col("predicted_rate") > 1)).count() == 0
