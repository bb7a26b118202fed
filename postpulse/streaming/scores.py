"""Outlier scores of feed posts as they arrive, from a detector fitted before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.numbers import coerce_typed_number
from postpulse.operators.forest import FittedForest
from postpulse.plans.prepare import with_engagement_ratios
from postpulse.streaming.feed import COUNT_COLUMNS

SCORES = "id string, feed_seq bigint, received_at timestamp_ntz, anomaly_score double"


def score_captures(feed: DataFrame, detector: FittedForest) -> DataFrame:
    """The score of every capture of a batch or stream; null where it has no likes, as such
    posts are not analysed."""
    counts = feed.select("id", "feed_seq", "received_at", *[coerce_typed_number(F.col(c)).alias(c) for c in COUNT_COLUMNS])
    return with_engagement_ratios(counts).select(
        "id", "feed_seq", "received_at", F.when(F.col("likesCount") > 0, detector.score(feed.sparkSession)).alias("anomaly_score"))


def read_scores(spark: SparkSession, table_path: str) -> DataFrame:
    """The score and flag of each post at its latest capture, from a table of ``score_captures``."""
    scores = spark.read.schema(SCORES).parquet(table_path)
    latest = scores.groupBy("id").agg(F.max(F.struct("received_at", "feed_seq", "anomaly_score")).alias("c"))
    return latest.select("id", "c.feed_seq", "c.anomaly_score").filter("anomaly_score is not null").withColumn(
        "is_anomaly", F.col("anomaly_score") < 0)
