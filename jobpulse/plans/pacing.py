"""Campaign spend against its own past and its budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from jobpulse.operators.budget import TOLERANCE, with_daily_budget
from jobpulse.plans.reports import store_clicks, with_date
from jobpulse.sources import tables

#: Days that a forecast looks back, and the weight of a campaign's daily mean in weeks.
HISTORY_DAYS, PRIOR_WEEKS = 28, 4


def campaign_daily_pacing(spark: SparkSession, base: str) -> DataFrame:
    """Per campaign and day with clicks: spend, the mean of its earlier days, its budget, and whether it exceeds them."""
    days = with_date(store_clicks(spark, base)).groupBy("campaign_id", "dates").agg(F.count("*").alias("clicks"), F.sum("bid").alias("spend"))
    earlier = Window.partitionBy("campaign_id").orderBy("dates").rowsBetween(Window.unboundedPreceding, -1)
    paced = with_daily_budget(days, tables.campaign_budget(spark, base)).withColumn("running_avg", F.avg("spend").over(earlier))
    exceeds = lambda limit: F.col("spend") > F.col(limit) + TOLERANCE
    return paced.select("campaign_id", "dates", "clicks", "spend", "running_avg", exceeds("running_avg").alias("above_average"),
                        "daily_budget", exceeds("daily_budget").alias("over_budget"))


def forecast(days: DataFrame) -> DataFrame:
    """Each campaign's expected spend on the seven dates after the last one, from rows of (campaign_id, dates, spend).

    The mean of the same weekday in the last HISTORY_DAYS days, drawn towards the campaign's
    daily mean as if that had been seen on PRIOR_WEEKS more such weekdays. Dates without a row count as 0.
    """
    span = days.agg(F.max("dates").alias("latest"), (F.datediff(F.max("dates"), F.min("dates")) + 1).alias("known"))
    age = F.datediff("latest", "dates")
    recent = F.when(age < HISTORY_DAYS, F.col("spend"))
    sums = days.crossJoin(F.broadcast(span)).groupBy("campaign_id").agg(  # span is one row
        F.first("latest").alias("latest"), F.least(F.first("known"), F.lit(HISTORY_DAYS)).alias("known"), F.coalesce(F.sum(recent), F.lit(0.0)).alias("total"),
        F.array(*[F.coalesce(F.sum(F.when(age % 7 == k, recent)), F.lit(0.0)) for k in range(7)]).alias("weekdays"))
    ahead = sums.select("*", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("ahead"))
    seen = F.greatest(F.ceil((F.col("known") - 7 + F.col("ahead")) / 7), F.lit(0))
    expected = (F.get("weekdays", 7 - F.col("ahead")) + PRIOR_WEEKS * F.col("total") / F.col("known")) / (seen + PRIOR_WEEKS)
    return ahead.select("campaign_id", F.date_add("latest", F.col("ahead")).alias("dates"), F.greatest(expected, F.lit(0.0)).alias("expected_spend"))


def campaign_spend_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Click spend to expect of every campaign on each of the next seven days."""
    return forecast(with_date(store_clicks(spark, base)).groupBy("campaign_id", "dates").agg(F.sum("bid").alias("spend")))


# Jobs runnable by name: each takes (spark, folder holding the tables).
JOBS = ("campaign_daily_pacing", "campaign_spend_forecast")
