"""Conversion propensity: learn which sessions convert and score later ones.

Features come from each session's own row (page-view counts per page type,
length, views, distinct products seen, traffic source, device, start hour
and weekday); the conversion status and the cart are never used.  A
logistic regression from Spark ML is trained on sessions that started
before a cut-off date and scores every session from that date on.
Training and scoring are distributed Spark jobs; only the model's
coefficients travel to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.timeparse import parse_iso
from basketry.operators.clickstream import normalized_referrer
from basketry.operators.normalize import distinct_copies

PAGE_TYPES = [
    "home",
    "search",
    "category_listing",
    "product_detail",
    "cart",
    "checkout",
    "confirmation",
]
CATEGORICAL = ["referrer_n", "device_type", "device_os", "device_browser"]
HASHED_FEATURES = 1 << 14


def session_features(sessions: DataFrame) -> DataFrame:
    """One row per distinct session with a valid start time, features and label.

    Features are derived from each raw row first; repeated deliveries of a
    session give identical feature rows, collapsed afterwards, so the
    de-duplicating shuffle carries the narrow features, not the view lists.
    """
    base = sessions.withColumn("start_ts", parse_iso("start_time")).where(F.col("start_ts").isNotNull())

    def views_of(page_type: str):
        matching = F.filter("page_views", lambda v: v["page_type"] == page_type)
        return F.coalesce(F.array_size(matching), F.lit(0)).cast("double").alias(f"n_{page_type}")

    counts = [views_of(t) for t in PAGE_TYPES]
    features = base.select(
        "session_id",
        "start_ts",
        (F.col("conversion_status") == "converted").cast("double").alias("label"),
        *counts,
        F.coalesce(F.array_size("page_views"), F.lit(0)).cast("double").alias("n_views"),
        F.coalesce(F.array_size("viewed_products"), F.lit(0)).cast("double").alias("n_products"),
        F.log1p(F.coalesce(F.col("duration_seconds"), F.lit(0)).cast("double")).alias("log_duration"),
        F.hour("start_ts").cast("double").alias("hour"),
        F.dayofweek("start_ts").cast("double").alias("weekday"),
        F.coalesce(normalized_referrer(), F.lit("none")).alias("referrer_n"),
        F.coalesce(F.col("device_profile.type"), F.lit("none")).alias("device_type"),
        F.coalesce(F.col("device_profile.os"), F.lit("none")).alias("device_os"),
        F.coalesce(F.col("device_profile.browser"), F.lit("none")).alias("device_browser"),
    )
    return distinct_copies(features)


def conversion_pipeline() -> Pipeline:
    numeric = [f"n_{t}" for t in PAGE_TYPES] + ["n_views", "n_products", "log_duration", "hour", "weekday"]
    # Hashing needs no list of the texts that occur, however many there are.
    hasher = FeatureHasher(inputCols=numeric + CATEGORICAL, outputCol="features", numFeatures=HASHED_FEATURES)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[hasher, model])


def conversion_propensity(sessions: DataFrame, cutoff: str = "2024-03-01T00:00:00") -> DataFrame:
    """Scores in [0, 1] for sessions starting on or after ``cutoff``."""
    feats = session_features(sessions)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    train = feats.where(F.col("start_ts") < cut)
    score = feats.where(F.col("start_ts") >= cut)
    model = conversion_pipeline().fit(train)
    return model.transform(score).select(
        "session_id", vector_to_array("probability")[1].alias("score")
    )
