"""Reports over the raw event table and the job dimension.

Every report starts from the raw table's clean funnel events (event time from
the time-based key, the funnel's filters and zero-fills) and aggregates them
with partial (map-side) aggregation, so a heavily skewed job or publisher is
reduced inside each task before any shuffle. Joins to the job dimension go
through the planner's size check (see ``jobpulse.operators.company``).

Counts are 0 when a group has no event of the type; a spend with no clicks is
NULL except where a report states 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from jobpulse.config import use_utc
from jobpulse.operators import cleaning, company
from jobpulse.operators.ranking import dense_rank_desc
from jobpulse.schemas import CLICK, CONVERSION, QUALIFIED, UNQUALIFIED
from jobpulse.sources import tables


def _is(kind: str) -> Column:
    return F.col("custom_track") == F.lit(kind)


def n_of(kind: str) -> Column:
    """Number of events of one type; 0 when none."""
    return F.count(F.when(_is(kind), F.lit(1)))


def click_spend() -> Column:
    """Sum of click bids; NULL when the group has no click."""
    return F.sum(F.when(_is(CLICK), F.col("bid")))


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.when(den != F.lit(0), num / den)


def store_events(spark: SparkSession, base: str, keep: tuple[str, ...] = ()) -> DataFrame:
    use_utc(spark)
    return cleaning.store_funnel_events(tables.raw_events(spark, base), keep)


def store_clicks(spark: SparkSession, base: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return store_events(spark, base, keep).where(_is(CLICK))


def with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("dates", F.to_date("ts"))


# ---------------------------------------------------------------- per company

def daily_company_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per owning company and day: funnel counts, spend and the number of active jobs.

    Events are first reduced to one row per job and day, so the company lookup
    joins a table of job-days instead of every event, and the active jobs of a
    company-day are simply its job-day rows.
    """
    per_job_day = with_date(store_events(spark, base)).groupBy("job_id", "dates").agg(
        n_of(CLICK).alias("clicks"), click_spend().alias("spend"), n_of(CONVERSION).alias("conversions"),
        n_of(QUALIFIED).alias("qualified"), n_of(UNQUALIFIED).alias("unqualified"))
    owners = company.owning_company(tables.job_listing(spark, base))
    return (per_job_day.join(owners, "job_id", "left")
            .groupBy("company_id", "dates").agg(
                F.sum("clicks").alias("clicks"),
                F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
                F.sum("conversions").alias("conversions"),
                F.sum("qualified").alias("qualified"),
                F.sum("unqualified").alias("unqualified"),
                F.count(F.lit(1)).alias("active_jobs")))


def company_spend_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Owning companies ranked by total click spend (dense rank, 1 is highest).

    Clicks are reduced to one row per job before the company lookup.
    """
    per_job = store_clicks(spark, base).groupBy("job_id").agg(
        F.sum("bid").alias("spend"), F.count(F.lit(1)).alias("clicks"))
    owners = company.owning_company(tables.job_listing(spark, base)).where(F.col("company_id").isNotNull())
    totals = (per_job.join(owners, "job_id", "inner")
              .groupBy("company_id").agg(F.sum("spend").alias("spend"), F.sum("clicks").alias("clicks"),
                                         F.count(F.lit(1)).alias("jobs")))
    return dense_rank_desc(totals, "spend", "spend_rank").select("company_id", "spend", "clicks", "jobs", "spend_rank")


def company_job_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per company, how many of its listed jobs drew any funnel event."""
    pairs = (tables.job_listing(spark, base)
             .select("company_id", F.col("id").cast("double").alias("job_id")).distinct())
    active = store_events(spark, base).select("job_id").distinct().withColumn("active", F.lit(1))
    return (pairs.join(active, "job_id", "left")
            .groupBy("company_id").agg(F.count(F.lit(1)).alias("listed_jobs"),
                                       F.count("active").alias("active_jobs"))
            .withColumn("coverage", F.col("active_jobs") / F.col("listed_jobs")))


# ---------------------------------------------------------------- per publisher, campaign, ad group, source

def publisher_daily_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per publisher and day: funnel counts, spend and conversions per click."""
    return (with_date(store_events(spark, base)).groupBy("publisher_id", "dates").agg(
        n_of(CLICK).alias("clicks"), click_spend().alias("spend"), n_of(CONVERSION).alias("conversions"),
        n_of(QUALIFIED).alias("qualified"), n_of(UNQUALIFIED).alias("unqualified"))
        .withColumn("conversion_rate", ratio(F.col("conversions"), F.col("clicks"))))


def campaign_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per campaign: clicks, spend, mean bid, conversions, qualified applications, cost per conversion."""
    out = store_events(spark, base).groupBy("campaign_id").agg(
        n_of(CLICK).alias("clicks"), click_spend().alias("spend"),
        n_of(CONVERSION).alias("conversions"), n_of(QUALIFIED).alias("qualified"))
    return out.select("campaign_id", "clicks", "spend",
                      ratio(F.col("spend"), F.col("clicks")).alias("avg_bid"),
                      "conversions", "qualified",
                      ratio(F.col("spend"), F.col("conversions")).alias("cost_per_conversion"))


def ad_group_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per campaign and ad group: clicks, spend, applications and the qualified share."""
    out = store_events(spark, base).groupBy("campaign_id", "group_id").agg(
        n_of(CLICK).alias("clicks"), click_spend().alias("spend"),
        n_of(QUALIFIED).alias("qualified"), n_of(UNQUALIFIED).alias("unqualified"))
    return out.withColumn("qualified_share",
                          ratio(F.col("qualified"), F.col("qualified") + F.col("unqualified")))


def folded_source(tag: Column) -> Column:
    """A traffic source tag without differences of case and surrounding white space; NULL if nothing is left."""
    folded = F.regexp_replace(F.lower(tag), r"(?U)^\s+|\s+$", "")
    return F.when(folded != F.lit(""), folded)


def utm_source_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Funnel results per traffic source tag, case and surrounding white space folded."""
    events = store_events(spark, base, keep=("utm_source",)).withColumn("source", folded_source(F.col("utm_source")))
    return events.groupBy("source").agg(
        n_of(CLICK).alias("clicks"), click_spend().alias("spend"), n_of(CONVERSION).alias("conversions"),
        n_of(QUALIFIED).alias("qualified"), n_of(UNQUALIFIED).alias("unqualified"))


def campaign_publisher_cube(spark: SparkSession, base: str) -> DataFrame:
    """Clicks, spend and conversions per campaign and publisher, with both subtotals and a grand total."""
    return store_events(spark, base).cube("campaign_id", "publisher_id").agg(
        n_of(CLICK).alias("clicks"), click_spend().alias("spend"), n_of(CONVERSION).alias("conversions"))


def bid_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Per publisher: spread of click bids and how many clicks had no real bid."""
    return store_clicks(spark, base).groupBy("publisher_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(F.col("free_bid"), F.lit(1))).alias("zero_bid_clicks"),
        F.min("bid").alias("min_bid"), F.max("bid").alias("max_bid"),
        F.avg("bid").alias("avg_bid"), F.stddev_samp("bid").alias("stddev_bid"))


def zero_bid_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Per publisher and day: clicks that cost nothing, and their share of clicks."""
    return (with_date(store_clicks(spark, base)).groupBy("publisher_id", "dates").agg(
        F.count(F.lit(1)).alias("clicks"), F.count(F.when(F.col("free_bid"), F.lit(1))).alias("free_clicks"))
        .withColumn("free_share", F.col("free_clicks") / F.col("clicks")))


def publisher_share_of_spend(spark: SparkSession, base: str) -> DataFrame:
    """Each publisher's share of each day's click spend."""
    per_pub = with_date(store_clicks(spark, base)).groupBy("dates", "publisher_id").agg(F.sum("bid").alias("spend"))
    per_day = per_pub.groupBy("dates").agg(F.sum("spend").alias("day_spend"))
    return (per_pub.join(per_day, "dates")
            .withColumn("share", ratio(F.col("spend"), F.col("day_spend")))
            .select("dates", "publisher_id", "spend", "day_spend", "share"))


# ---------------------------------------------------------------- per job

def job_conversion_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per job: funnel counts, spend, click-to-conversion and application-to-qualified rates."""
    out = store_events(spark, base).groupBy("job_id").agg(
        n_of(CLICK).alias("clicks"), click_spend().alias("spend"), n_of(CONVERSION).alias("conversions"),
        n_of(QUALIFIED).alias("qualified"), n_of(UNQUALIFIED).alias("unqualified"))
    return out.withColumns({
        "conversion_rate": ratio(F.col("conversions"), F.col("clicks")),
        "qualification_rate": ratio(F.col("qualified"), F.col("qualified") + F.col("unqualified")),
    })


def top_jobs_by_spend_daily(spark: SparkSession, base: str) -> DataFrame:
    """For each day, the ten jobs with the highest click spend (ties cut by job_id)."""
    per_job = with_date(store_clicks(spark, base)).groupBy("dates", "job_id").agg(
        F.sum("bid").alias("spend"), F.count(F.lit(1)).alias("clicks"))
    order = Window.partitionBy("dates").orderBy(F.col("spend").desc(), F.col("job_id").asc())
    return (per_job.withColumn("day_rank", F.row_number().over(order)).where(F.col("day_rank") <= 10)
            .select("dates", "day_rank", "job_id", "spend", "clicks"))


def job_spend_running_total(spark: SparkSession, base: str) -> DataFrame:
    """Per job and active day: the day's click spend and the job's spend to date."""
    per_day = with_date(store_clicks(spark, base)).groupBy("job_id", "dates").agg(
        F.count(F.lit(1)).alias("daily_clicks"), F.sum("bid").alias("daily_spend"))
    to_date = Window.partitionBy("job_id").orderBy("dates").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cumulative_spend", F.sum("daily_spend").over(to_date))


def job_activity_span(spark: SparkSession, base: str) -> DataFrame:
    """Per job: first and last funnel event, active days and calendar span in days."""
    out = with_date(store_events(spark, base)).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.countDistinct("dates").alias("active_days"))
    return out.withColumn("span_days", F.datediff(F.to_date("last_ts"), F.to_date("first_ts")) + F.lit(1))


def conversion_without_click(spark: SparkSession, base: str) -> DataFrame:
    """Per job, grains with conversions or applications but no click in the same second."""
    grains = store_events(spark, base).groupBy("job_id", "ts", "publisher_id", "campaign_id", "group_id").agg(
        n_of(CLICK).alias("_clicks"), F.count(F.when(~_is(CLICK), F.lit(1))).alias("_others"))
    orphan = (F.col("_clicks") == 0) & (F.col("_others") > 0)
    return (grains.groupBy("job_id").agg(
        F.count(F.when(orphan, F.lit(1))).alias("orphan_grains"),
        F.coalesce(F.sum(F.when(orphan, F.col("_others"))), F.lit(0)).cast("bigint").alias("orphan_events"),
        F.count(F.lit(1)).alias("grains"))
        .where(F.col("orphan_grains") > 0))


def unknown_job_events(spark: SparkSession, base: str) -> DataFrame:
    """Funnel events whose job is not in the job dimension, per job."""
    per_job = store_events(spark, base).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("events"), n_of(CLICK).alias("clicks"), click_spend().alias("spend"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    listed = tables.job_listing(spark, base).select(F.col("id").cast("double").alias("job_id"))
    return per_job.join(listed, "job_id", "left_anti")


def jobs_without_events(spark: SparkSession, base: str) -> DataFrame:
    """Listed jobs that never received a funnel event."""
    listed = tables.job_listing(spark, base).groupBy("id").agg(
        F.count(F.lit(1)).alias("listing_rows"), F.max("posted_at").alias("posted_at"))
    seen = store_events(spark, base).select("job_id").distinct()
    return (listed.join(seen, F.col("id").cast("double") == F.col("job_id"), "left_anti")
            .select("id", "listing_rows", "posted_at"))


# ---------------------------------------------------------------- calendar

def spend_by_hour_of_day(spark: SparkSession, base: str) -> DataFrame:
    """Clicks and spend by UTC hour of day, with the number of days and the mean daily spend."""
    out = with_date(store_clicks(spark, base)).groupBy(F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("clicks"), F.sum("bid").alias("spend"), F.countDistinct("dates").alias("days"))
    return out.withColumn("avg_daily_spend", F.col("spend") / F.col("days"))


def daily_event_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per day and funnel event type: events and distinct jobs."""
    return with_date(store_events(spark, base)).groupBy("dates", "custom_track").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("job_id").alias("jobs"))


# ---------------------------------------------------------------- job dimension

def duplicate_job_ids(spark: SparkSession, base: str) -> DataFrame:
    """Job ids listed more than once, and whether their owning company is ambiguous."""
    out = tables.job_listing(spark, base).groupBy("id").agg(
        F.count(F.lit(1)).alias("listing_rows"), F.countDistinct("company_id").alias("distinct_companies"),
        F.max(F.col("company_id").isNull()).alias("has_null_company"))
    return (out.where(F.col("listing_rows") >= 2)
            .withColumn("conflicting", F.col("distinct_companies") >= 2))


def job_dimension_latest(spark: SparkSession, base: str) -> DataFrame:
    """One row per job id: its most recently posted listing row."""
    return company.latest_listing(tables.job_listing(spark, base))


# Jobs runnable by name: each takes (spark, folder holding the tables).
JOBS = (
    "daily_company_metrics",
    "company_spend_ranking",
    "company_job_coverage",
    "publisher_daily_metrics",
    "campaign_metrics",
    "ad_group_metrics",
    "utm_source_metrics",
    "campaign_publisher_cube",
    "bid_statistics",
    "zero_bid_clicks",
    "publisher_share_of_spend",
    "job_conversion_rates",
    "top_jobs_by_spend_daily",
    "job_spend_running_total",
    "job_activity_span",
    "conversion_without_click",
    "unknown_job_events",
    "jobs_without_events",
    "spend_by_hour_of_day",
    "daily_event_totals",
    "duplicate_job_ids",
    "job_dimension_latest",
)
