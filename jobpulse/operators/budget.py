"""The daily budget in force for a campaign on a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

#: Spend counts as above a limit from this much on, so that rounding in sums doesn't.
TOLERANCE = 1e-6


def with_daily_budget(days: DataFrame, budgets: DataFrame) -> DataFrame:
    """Adds ``daily_budget`` to rows of (campaign_id, dates): that of the newest entry valid by then.

    NULL without such an entry, or if it holds NULL or NaN. Entries are merged into the
    campaign's days in order of time, so no day meets more than one entry.
    """
    entries = budgets.select(F.col("campaign_id").cast("double").alias("campaign_id"), F.col("valid_from").alias("dates"),
                             F.struct("valid_from", "budget_id", "daily_budget").alias("_entry"))
    rows = days.withColumn("_is_day", F.lit(True)).unionByName(entries, allowMissingColumns=True)
    newest = F.max("_entry").over(Window.partitionBy("campaign_id").orderBy("dates"))["daily_budget"]
    return (rows.withColumn("daily_budget", newest).where("_is_day").drop("_entry", "_is_day")
            .withColumn("daily_budget", F.when(~F.isnan("daily_budget"), F.col("daily_budget"))))
