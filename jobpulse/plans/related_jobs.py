"""Jobs whose clicking visitors overlap most.

Visitors with few jobs are paired job by job. A visitor with very many jobs would give
the square of them, so pairs that only such busy visitors link are found another way:
jobs that the same busy visitors clicked form one profile, and profiles are compared
instead of jobs. Among the jobs that share equally many busy visitors with a job, those
with the fewest visitors of their own are the most similar, so only the first few of them
can reach its list; the others are never paired. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from jobpulse.config import shared_root
from jobpulse.plans.reports import store_clicks
from jobpulse.plans.visitors import has_visitor

#: Length of each job's list.
PLACES = 10

#: A visitor who clicked on more jobs than this is busy.
BUSY_JOBS = 300


def first_of(rows: DataFrame, n: int, keys: list[str], *order) -> DataFrame:
    """The first n rows of each key; Spark drops most others before it shuffles."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", place).where(F.col("position") <= n)


def most_related(visits: DataFrame, places: int = PLACES, busy_jobs: int = BUSY_JOBS) -> DataFrame:
    """Per job, the other jobs with the most similar visitors, from distinct rows of (job_id, uid).

    Similarity is the number of common visitors divided by those of either job. Ties go
    to more common visitors, then to the smaller job_id. The work grows with BUSY_JOBS
    times the visits, and with the pairs of different profiles that share a busy visitor.
    """
    shared_root(visits.sparkSession)
    per_visitor = visits.groupBy("uid").agg((F.count("*") > busy_jobs).alias("busy"))
    visits = visits.join(per_visitor, "uid").select("job_id", "uid", "busy").checkpoint()

    # A profile is known by its number of busy visitors and 128 bits that depend on all of them.
    busy = lambda value: F.when(F.col("busy"), value)
    jobs = visits.groupBy("job_id").agg(
        F.count("*").alias("visitors"), F.count(busy(F.lit(1))).alias("n"),
        F.bit_xor(busy(F.xxhash64("uid"))).alias("a"), F.bit_xor(busy(F.xxhash64("uid", F.lit("profile")))).alias("b"))
    jobs = jobs.select("job_id", "visitors", F.when(F.col("n") > 0, F.concat_ws(":", "n", "a", "b")).alias("profile")).checkpoint()

    quiet = visits.where(~F.col("busy"))
    left, right = quiet.select("uid", F.col("job_id").alias("one")), quiet.select("uid", F.col("job_id").alias("other"))
    linked = left.join(right, "uid").where(F.col("one") < F.col("other")).groupBy("one", "other").agg(F.count("*").alias("common"))
    both = F.explode(F.array(F.struct(F.col("one").alias("job_id"), F.col("other").alias("related_job_id")),
                             F.struct(F.col("other").alias("job_id"), F.col("one").alias("related_job_id"))))
    linked = linked.select(both.alias("pair"), "common").select("pair.*", "common")

    members = visits.where("busy").join(jobs, "job_id").select("profile", "uid").distinct()
    profiles = (members.join(members.withColumnRenamed("profile", "related_profile"), "uid")
                .groupBy("profile", "related_profile").agg(F.count("*").alias("busy_common")).checkpoint())
    order = ("visitors", "related_job_id")
    few = first_of(jobs.where(F.col("profile").isNotNull()).select(F.col("profile").alias("related_profile"), F.col("job_id").alias("related_job_id"), "visitors"),
                   places + 1, ["related_profile"], *order).drop("position")
    best = first_of(profiles.join(few, "related_profile"), places + 1, ["profile", "busy_common"], *order)  # one of them may be the job itself
    through_busy = (jobs.select("job_id", "profile").join(best.select("profile", "related_job_id"), "profile")
                    .where(F.col("job_id") != F.col("related_job_id")).select("job_id", "related_job_id", F.lit(0).cast("bigint").alias("common")))

    related = jobs.select(F.col("job_id").alias("related_job_id"), F.col("visitors").alias("related_visitors"), F.col("profile").alias("related_profile"))
    pairs = (linked.unionByName(through_busy).groupBy("job_id", "related_job_id").agg(F.sum("common").alias("common"))
             .join(jobs, "job_id").join(related, "related_job_id").join(profiles, ["profile", "related_profile"], "left")
             .withColumn("common_visitors", F.col("common") + F.coalesce("busy_common", F.lit(0))))
    pairs = pairs.withColumn("similarity", F.col("common_visitors") / (F.col("visitors") + F.col("related_visitors") - F.col("common_visitors")))
    return (first_of(pairs, places, ["job_id"], F.desc("similarity"), F.desc("common_visitors"), "related_job_id")
            .select("job_id", "position", "related_job_id", "common_visitors", "similarity"))


def related_jobs(spark: SparkSession, base: str) -> DataFrame:
    """For each job, the ten jobs that its visitors also looked at most."""
    clicks = store_clicks(spark, base, keep=("uid",)).where(has_visitor() & (F.col("job_id") != 0))
    return most_related(clicks.select("job_id", "uid").distinct())


# Jobs runnable by name: each takes (spark, folder holding the tables).
JOBS = ("related_jobs",)
