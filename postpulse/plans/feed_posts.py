"""Processed posts from the typed scraper feed, in the form that every analysis reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import nationality_label
from postpulse.functions.timefmt import weekday_name
from postpulse.plans.prepare import METRIC_COLUMNS, tier_expression
from postpulse.settings import DEFAULT_SETTINGS, Settings
from postpulse.streaming.feed import latest_captures


def prepare_feed_posts(feed: DataFrame, tiers: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per post at its latest capture, if that has likes above 0.

    Tags and links come as lists and are never read as list text. One tag with Arabic script or a
    keyword is enough for the nationality label; a post without links has a null ``videoUrl``.
    """
    latest = latest_captures(feed.withColumn("tag_text", F.array_join("hashtags", " ")), keep=("caption", "videoUrl", "tag_text"))
    links = F.array_compact(F.col("videoUrl.url"))
    label = nationality_label(F.col("caption"), F.col("tag_text"), F.col("ownerUsername"),
                              settings.nationality_keywords, settings.nationality_labels)
    return latest.filter("likesCount > 0").select(
        "feed_seq", "id", "ownerUsername", *METRIC_COLUMNS, "caption", "hashtags", "timestamp",
        F.hour("timestamp").alias("hour"), weekday_name(F.col("timestamp")).alias("day_of_week"), label.alias("nationality"),
        tier_expression(tiers, F.col("likesCount")).alias("like_category"), "type",
        F.when(F.size(links) > 0, F.array_join(links, "; ")).alias("videoUrl"))
