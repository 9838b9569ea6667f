"""Approximate reports built on mergeable sketches.

Each sketch aggregates map-side and merges partial sketches, so memory per
group is bounded whatever the skew, and per-day sketches could be stored and
merged later instead of rescanning events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobpulse.plans.reports import store_clicks, store_events

# Rank accuracy of the percentile sketch: relative rank error about 1 / ACCURACY.
PERCENTILE_ACCURACY = 10_000
# log2 of the HLL sketch's bucket count: relative standard error about 1.04 / sqrt(2 ** 14) = 0.8%;
# small counts are held exactly.
HLL_LG_K = 14
# Heavy hitters: jobs with at least this share of all clicks.
HEAVY_SHARE = 0.01
# Frequent-items sketch: items returned, and items tracked (count error about 3.5 / tracked of all clicks).
# Returning 200 items never cuts a qualifying job: at most 100 jobs can hold 1% of the clicks each, and a
# job whose estimate reaches the 1% bar cannot rank below 200 estimates that each exceed 0.9% of all clicks.
TOP_ITEMS = 200
TRACKED_ITEMS = 10_000


def bid_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Per publisher: exact click count and approximate median, 90th and 99th percentile of click bids."""
    q = F.percentile_approx("bid", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (store_clicks(spark, base).groupBy("publisher_id")
            .agg(F.count(F.lit(1)).alias("clicks"), q.alias("_q"))
            .select("publisher_id", "clicks", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_distinct_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Per job: exact event count and the estimated number of distinct visitors (non-NULL uid)."""
    return (store_events(spark, base, keep=("uid",)).groupBy("job_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("uid", HLL_LG_K)).alias("visitors")))


def heavy_hitter_jobs(spark: SparkSession, base: str) -> DataFrame:
    """Jobs with at least 1% of all clicks, from one pass of a frequent-items sketch, with estimated clicks."""
    summary = store_clicks(spark, base).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(job_id, {TOP_ITEMS}, {TRACKED_ITEMS})").alias("top"))
    items = summary.select("n", F.explode("top").alias("t"))
    return (items.select(F.col("t.item").alias("job_id"), F.col("t.count").cast("bigint").alias("est_clicks"), "n")
            .where(F.col("est_clicks") >= F.lit(HEAVY_SHARE) * F.col("n"))
            .select("job_id", "est_clicks", (F.col("est_clicks") / F.col("n")).alias("share")))


# Jobs runnable by name: each takes (spark, folder holding the tables).
JOBS = (
    "bid_percentiles",
    "approx_distinct_visitors",
    "heavy_hitter_jobs",
)
