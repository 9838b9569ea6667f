"""Funnel measures per grain key.

The grain is (job_id, ts, publisher_id, campaign_id, group_id); the event
second ``ts`` fixes the date and hour. Per grain: ``bid_set`` is the mean
click bid rounded half-up to 2 places, ``clicks`` the click count,
``spend_hour`` the unrounded sum of click bids, and ``conversions``,
``qualified`` and ``unqualified`` count those events. A measure with no
events is NULL, not 0.

The four measures come from one conditional aggregate over the cleaned
events: the event types partition one input and share one key, so their full
outer merge equals a single grouping in which each measure looks at its own
type. That is one scan and one shuffle instead of four scans, four shuffles and
three full outer joins, and under streaming one stateful operator instead of
seven. ``merge_type_metrics`` keeps the literal join form for comparison.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from jobpulse.schemas import CLICK, CONVERSION, QUALIFIED, RESULT_NAMES, SOURCE_TAG, UNQUALIFIED

GRAIN = ["job_id", "ts", "publisher_id", "campaign_id", "group_id"]
CALENDAR = ["date", "hour"]


def _of(kind: str) -> Column:
    return F.col("custom_track") == F.lit(kind)


def count_of(kind: str) -> Column:
    """Events of one type; NULL (not 0) when there are none."""
    return F.sum(F.when(_of(kind), F.lit(1)))


def spend() -> Column:
    """Sum of click bids; NULL when there are no clicks."""
    return F.sum(F.when(_of(CLICK), F.col("bid")))


def mean_bid() -> Column:
    """Mean click bid rounded half-up to 2 places; NULL without clicks."""
    return F.round(F.avg(F.when(_of(CLICK), F.col("bid"))), 2)


def with_calendar(df: DataFrame, ts: str = "ts", date: str = "date", hour: str = "hour") -> DataFrame:
    """UTC date and hour (0-23) of an event time."""
    return df.withColumns({date: F.to_date(F.col(ts)), hour: F.hour(F.col(ts))})


def funnel_measures(events: DataFrame, grain: list[str] | None = None) -> DataFrame:
    """All six measures per grain key in one conditional aggregate (map-side partial aggregation)."""
    grain = grain or GRAIN
    return events.groupBy(*grain).agg(
        mean_bid().alias("bid_set"),
        count_of(CLICK).alias("clicks"),
        spend().alias("spend_hour"),
        count_of(CONVERSION).alias("conversions"),
        count_of(QUALIFIED).alias("qualified"),
        count_of(UNQUALIFIED).alias("unqualified"),
    )


def funnel_metrics(events: DataFrame) -> DataFrame:
    """Measures per grain with date and hour, in the per-grain metrics layout."""
    return with_calendar(funnel_measures(events)).select(
        "job_id", "ts", "date", "hour", "publisher_id", "campaign_id", "group_id",
        "bid_set", "clicks", "spend_hour", "conversions", "qualified", "unqualified")


def click_metrics(events: DataFrame) -> DataFrame:
    """Clicks, mean bid and spend per grain key with at least one click."""
    clicks = events.where(_of(CLICK))
    out = clicks.groupBy(*GRAIN).agg(
        F.round(F.avg("bid"), 2).alias("bid_set"),
        F.count(F.lit(1)).alias("clicks"),
        F.sum("bid").alias("spend_hour"),
    )
    return with_calendar(out).select(
        "job_id", "ts", "date", "hour", "publisher_id", "campaign_id", "group_id",
        "bid_set", "clicks", "spend_hour")


def type_counts(events: DataFrame, kind: str, name: str) -> DataFrame:
    """Count of one event type per grain key with at least one such event."""
    out = events.where(_of(kind)).groupBy(*GRAIN).agg(F.count(F.lit(1)).alias(name))
    return with_calendar(out).select(
        "job_id", "ts", "date", "hour", "publisher_id", "campaign_id", "group_id", name)


def merge_type_metrics(frames: list[DataFrame]) -> DataFrame:
    """The literal form: full outer joins of per-type aggregates on grain, date and hour."""
    keys = GRAIN[:2] + CALENDAR + GRAIN[2:]
    return reduce(lambda a, b: a.join(b, keys, "full"), frames)


def shape_result(facts: DataFrame, source_tag: str = SOURCE_TAG) -> DataFrame:
    """Rename to the result table's columns, in its order, with the lineage tag."""
    return facts.select(
        "job_id", "ts",
        F.col("date").alias("dates"), F.col("hour").alias("hours"),
        "publisher_id", "company_id", "campaign_id", "group_id",
        "bid_set", "clicks", "spend_hour",
        F.col("conversions").alias("conversion"),
        F.col("qualified").alias("qualified_application"),
        F.col("unqualified").alias("disqualified_application"),
        F.lit(source_tag).alias("sources"),
    ).select(*RESULT_NAMES)


def grain_sql(events: DataFrame, kind: str, measures: dict[str, str]) -> DataFrame:
    """One per-type aggregate as a SQL statement over the events DataFrame.

    The DataFrame is bound as a statement parameter rather than a shared view
    name, so concurrent jobs cannot overwrite each other's views.
    """
    selected = ", ".join(GRAIN + [f"{expr} AS {name}" for name, expr in measures.items()])
    statement = f"SELECT {selected} FROM {{events}} WHERE custom_track = :kind GROUP BY ALL"
    out = events.sparkSession.sql(statement, args={"kind": kind}, events=events)
    return with_calendar(out).select(*GRAIN[:2], *CALENDAR, *GRAIN[2:], *measures)


def type_metrics_sql(events: DataFrame) -> list[DataFrame]:
    """The four per-type aggregates as SQL statements, in the order the merge joins them."""
    return [
        grain_sql(events, CLICK, {"bid_set": "round(avg(bid), 2)", "clicks": "count(*)", "spend_hour": "sum(bid)"}),
        grain_sql(events, CONVERSION, {"conversions": "count(*)"}),
        grain_sql(events, QUALIFIED, {"qualified": "count(*)"}),
        grain_sql(events, UNQUALIFIED, {"unqualified": "count(*)"}),
    ]
