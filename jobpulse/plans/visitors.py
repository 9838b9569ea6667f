"""What visitors do between a click and an application, and what their clicks earn.

One visitor, job or publisher may hold a large share of all events, so no step puts
all events of one in order. Time is cut into half hours: events are ordered within
one, and only summaries of half hours are ordered over a visitor's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from jobpulse.functions.event_time import TICKS_PER_SECOND, is_v1_uuid, uuid_event_time, uuid_ticks
from jobpulse.plans.reports import click_spend, folded_source, n_of, store_events
from jobpulse.schemas import CLICK, CONVERSION, QUALIFIED, UNQUALIFIED
from jobpulse.sources import tables

#: Ticks without an event after which a visitor's next one starts a new session.
SESSION_GAP = 30 * 60 * TICKS_PER_SECOND

#: A burst is this many seconds with at least so many clicks for each visitor among them.
BURST_SECONDS, BURST_CLICKS = 10, 3


def has_visitor() -> Column:
    return F.coalesce(F.col("uid") != F.lit(""), F.lit(False))


def is_click() -> Column:
    return F.col("custom_track") == F.lit(CLICK)


def with_half_hour(rows: DataFrame) -> DataFrame:
    """Adds the exact event time in ticks, and the number of its half hour."""
    return (rows.withColumn("ticks", uuid_ticks(F.col("create_time"), validate=False))
            .withColumn("half_hour", F.floor(F.col("ticks") / F.lit(SESSION_GAP))))


def earlier_in(order: str, *keys: str):
    """All rows with these keys that come before the current one; ties don't."""
    return Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)


def last_click_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Per publisher and campaign: its clicks, and what followed a visitor's last click on a job.

    Events without an earlier click, or without a visitor, are counted in a row without publisher and campaign.
    """
    events = store_events(spark, base, keep=("uid", "create_time"))
    counts = [n_of(CONVERSION).alias("conversions"), n_of(QUALIFIED).alias("qualified"), n_of(UNQUALIFIED).alias("unqualified")]

    click = F.when(is_click(), F.struct("ticks", "create_time", "publisher_id", "campaign_id"))
    known = with_half_hour(events.where(has_visitor())).withColumn("click", click)
    known = known.withColumn("last", F.max("click").over(earlier_in("ticks", "uid", "job_id", "half_hour")))
    groups = (known.groupBy("uid", "job_id", "half_hour", F.col("last.publisher_id").alias("publisher_id"), F.col("last.campaign_id").alias("campaign_id"))
              .agg(*counts, F.max("click").alias("newest"))
              .withColumn("last", F.max("newest").over(earlier_in("half_hour", "uid", "job_id"))))
    credited = (groups.where(F.col("conversions") + F.col("qualified") + F.col("unqualified") > 0)
                .select(F.coalesce("publisher_id", "last.publisher_id").alias("publisher_id"), F.coalesce("campaign_id", "last.campaign_id").alias("campaign_id"),
                        F.lit(0).cast("long").alias("clicks"), F.lit(0.0).alias("spend"), "conversions", "qualified", "unqualified"))

    others = events.where(is_click() | ~has_visitor())
    paid = (others.groupBy(*[F.when(is_click(), F.col(c)).alias(c) for c in ("publisher_id", "campaign_id")])
            .agg(n_of(CLICK).alias("clicks"), click_spend().alias("spend"), *counts))
    totals = paid.unionByName(credited).groupBy("publisher_id", "campaign_id").agg(
        F.sum("clicks").alias("clicks"), F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
        *[F.sum(c).alias(c) for c in ("conversions", "qualified", "unqualified")])
    return totals.withColumn("cost_per_qualified", F.when((F.col("clicks") > 0) & (F.col("qualified") > 0), F.col("spend") / F.col("qualified")))


def sessions(rows: DataFrame) -> DataFrame:
    """The session number of each visitor's half hours. No gap that ends a session fits within a half hour."""
    spans = rows.groupBy("uid", "half_hour").agg(F.min("ticks").alias("first"), F.max("ticks").alias("last"))
    order = Window.partitionBy("uid").orderBy("half_hour")
    starts = spans.withColumn("starts", F.when(F.col("first") - F.lag("last").over(order) > SESSION_GAP, 1).otherwise(0))
    return starts.select("uid", "half_hour", F.sum("starts").over(order).alias("session"))


def visitor_funnel_paths(spark: SparkSession, base: str) -> DataFrame:
    """Per visitor and job: clicks, applications, and those that followed a click in the same session.

    Every event of a visitor keeps the session going, whatever its type or job.
    """
    seen = with_half_hour(tables.raw_events(spark, base).where(is_v1_uuid(F.col("create_time")) & has_visitor()))
    events = with_half_hour(store_events(spark, base, keep=("uid", "create_time")).where(has_visitor()))
    applied = F.col("custom_track").isin(QUALIFIED, UNQUALIFIED)
    clicked = F.count(F.when(is_click(), 1)).over(earlier_in("ticks", "uid", "job_id", "half_hour")) > 0
    parts = events.withColumn("clicked", clicked).groupBy("uid", "job_id", "half_hour").agg(
        n_of(CLICK).alias("clicks"), F.count(F.when(applied, 1)).alias("applications"), F.count(F.when(applied & F.col("clicked"), 1)).alias("after"))
    parts = parts.join(sessions(seen), ["uid", "half_hour"])
    clicked = F.coalesce(F.sum("clicks").over(earlier_in("half_hour", "uid", "job_id", "session")), F.lit(0)) > 0
    paths = parts.withColumn("after", F.when(clicked, F.col("applications")).otherwise(F.col("after"))).groupBy("uid", "job_id").agg(
        F.sum("clicks").alias("clicks"), F.sum("applications").alias("applications"), F.sum("after").alias("applications_after_click"))
    return paths.withColumn("click_then_application", F.col("applications_after_click") > 0)


def visitor_sessions(spark: SparkSession, base: str) -> DataFrame:
    """One row per visit: when it began and ended, what was seen and done in it, and where it came from.

    Rows are summed up per half hour first; a visit's first and last keys then give its times.
    """
    seen = with_half_hour(tables.raw_events(spark, base).where(is_v1_uuid(F.col("create_time")) & has_visitor()))
    number = sessions(seen)
    key = F.struct("ticks", "create_time")
    halves = seen.groupBy("uid", "half_hour").agg(
        F.count("*").alias("events"), F.max(key).alias("last"), F.min(F.struct("ticks", "create_time", "dl", "rl", "utm_source")).alias("first"))
    visits = halves.join(number, ["uid", "half_hour"]).groupBy("uid", "session").agg(
        F.sum("events").alias("events"), F.max("last").alias("last"), F.min("first").alias("first"))

    done = with_half_hour(store_events(spark, base, keep=("uid", "create_time")).where(has_visitor()))
    counts = {"clicks": n_of(CLICK), "conversions": n_of(CONVERSION), "applications": n_of(QUALIFIED) + n_of(UNQUALIFIED)}
    per_job = (done.groupBy("uid", "half_hour", "job_id").agg(*[n.alias(c) for c, n in counts.items()])
               .join(number, ["uid", "half_hour"]).groupBy("uid", "session", "job_id").agg(*[F.sum(c).alias(c) for c in counts]))
    outcome = per_job.groupBy("uid", "session").agg(F.count("*").alias("jobs"), *[F.sum(c).alias(c) for c in counts])

    start, end = (uuid_event_time(F.col(f"{x}.create_time"), validate=False) for x in ("first", "last"))
    zero = F.lit(0).cast("bigint")
    return visits.join(outcome, ["uid", "session"], "left").select(
        "uid", start.alias("session_start"), end.alias("session_end"), (F.unix_seconds(end) - F.unix_seconds(start)).alias("duration_seconds"),
        "events", *[F.coalesce(c, zero).alias(c) for c in ("jobs", *counts)],
        F.col("first.dl").alias("landing_page"), F.col("first.rl").alias("referrer"), folded_source(F.col("first.utm_source")).alias("source"))


def publisher_click_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Publishers with bursts: seconds in which few visitors click again and again on one job.

    Clicks are first counted per second and visitor. Each count then takes part in the
    BURST_SECONDS spans that hold its second, spread over the cluster by where they start.
    """
    clicks = store_events(spark, base, keep=("uid",)).where(is_click())
    pair = ["publisher_id", "job_id"]
    seconds = clicks.where(has_visitor()).groupBy(*pair, F.unix_seconds("ts").alias("second"), "uid").agg(F.count("*").alias("n"), F.sum("bid").alias("spend"))
    reach = F.lit(BURST_SECONDS - 1)
    spans = seconds.select(*pair, "uid", "n", F.explode(F.sequence(F.col("second") - reach, F.col("second"))).alias("start"))
    visitors = spans.groupBy(*pair, "start", "uid").agg(F.sum("n").alias("n"))
    bursts = visitors.groupBy(*pair, "start").agg(F.sum("n").alias("n"), F.count("*").alias("visitors")).where(F.col("n") >= BURST_CLICKS * F.col("visitors"))
    inside = bursts.select(*pair, F.explode(F.sequence(F.col("start"), F.col("start") + reach)).alias("second")).distinct()
    found = seconds.join(inside, [*pair, "second"], "left_semi").groupBy("publisher_id").agg(
        F.sum("n").alias("burst_clicks"), F.sum("spend").alias("burst_spend"), F.count_distinct("uid").alias("burst_visitors"), F.count_distinct("job_id").alias("burst_jobs"))
    totals = clicks.groupBy("publisher_id").agg(F.count("*").alias("clicks"))
    return totals.join(found, "publisher_id").select(
        "publisher_id", "clicks", "burst_clicks", (F.col("burst_clicks") / F.col("clicks")).alias("burst_share"), "burst_spend", "burst_visitors", "burst_jobs")


# Jobs runnable by name: each takes (spark, folder holding the tables).
JOBS = ("last_click_attribution", "visitor_funnel_paths", "visitor_sessions", "publisher_click_bursts")
