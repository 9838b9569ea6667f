"""Qualification model: the chance that an application is qualified rather than unqualified.

Training rows are the raw table's qualified and unqualified events (label 1
and 0). Features are the job, publisher, campaign and ad group ids and the UTC
hour of day and day of week, all treated as categories and hashed into a fixed
sparse vector, so the feature space needs no dictionary and does not grow with
the number of jobs. A logistic regression is fitted with Spark ML (gradients
are aggregated across partitions). The report scores every application and
gives, per job, publisher, campaign and ad group, the observed and the
predicted qualified rate, which is what spend steering looks at.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from jobpulse.plans.reports import store_events
from jobpulse.schemas import QUALIFIED, UNQUALIFIED

FEATURES = ["job", "publisher", "campaign", "group", "hour_of_day", "day_of_week"]
HASHED_FEATURES = 1 << 18
SEGMENT = ["job_id", "publisher_id", "campaign_id", "group_id"]


def applications(events: DataFrame) -> DataFrame:
    """Qualified / unqualified events with a label and categorical features."""
    apps = events.where(F.col("custom_track").isin(QUALIFIED, UNQUALIFIED))
    return apps.select(
        *SEGMENT,
        (F.col("custom_track") == F.lit(QUALIFIED)).cast("double").alias("label"),
        F.col("job_id").cast("string").alias("job"),
        F.col("publisher_id").cast("string").alias("publisher"),
        F.col("campaign_id").cast("string").alias("campaign"),
        F.col("group_id").cast("string").alias("group"),
        F.hour("ts").cast("string").alias("hour_of_day"),
        F.dayofweek("ts").cast("string").alias("day_of_week"),
    )


def qualification_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=HASHED_FEATURES)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[hasher, model])


def fit(training: DataFrame) -> PipelineModel:
    return qualification_pipeline().fit(training)


def qualified_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``p_qualified``, the predicted chance that each application is qualified."""
    scored = model.transform(rows)
    return scored.withColumn("p_qualified", F.get(vector_to_array(F.col("probability")), 1)).drop(
        "features", "rawPrediction", "probability", "prediction")


def qualification_model(spark: SparkSession, base: str) -> DataFrame:
    """Per job, publisher, campaign and ad group: applications, observed and predicted qualified rate."""
    apps = applications(store_events(spark, base))
    model = fit(apps)
    scored = qualified_probability(model, apps)
    return scored.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("applications"),
        F.sum("label").cast("bigint").alias("qualified"),
        F.avg("label").alias("observed_rate"),
        F.avg("p_qualified").alias("predicted_rate"))


# Jobs runnable by name: each takes (spark, folder holding the tables).
JOBS = (
    "qualification_model",
)
