"""Cleaning and enrichment of raw posts into the processed posts table.

Every later analysis reads the processed table: metrics as doubles, likes
above 0, parsed tags and posting time, a nationality label and a like tier.
All of it is one narrow stage of built-in expressions, so it pipelines
inside whole-stage code generation with no shuffle.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.hashtags import extract_hashtags, normalize_tags
from postpulse.functions.numbers import coerce_number, safe_ratio
from postpulse.functions.text import has_persian_script, nationality_label
from postpulse.functions.timefmt import parse_posting_time, weekday_name
from postpulse.session import collect_bounded
from postpulse.settings import DEFAULT_SETTINGS, Settings
from postpulse.sources.exports import POST_TEXT_COLUMNS

METRIC_COLUMNS = ("likesCount", "commentsCount", "videoPlayCount", "videoViewCount", "videoDuration")

PREPARED_COLUMNS = (
    "row_id",
    "export_id",
    "id",
    "ownerUsername",
    *METRIC_COLUMNS,
    "caption",
    "hashtags",
    "timestamp",
    "hour",
    "day_of_week",
    "nationality",
    "like_category",
    "type",
    "videoUrl",
)

MAX_TIERS = 1000


class EmptyInputError(ValueError):
    """Raised when a run has no rows to analyse."""


def conform_columns(raw: DataFrame) -> tuple[DataFrame, list[str]]:
    """Bring raw posts of any source to the text columns of an export.

    Absent columns become nulls, with a warning; without an ``id`` column every
    row is a post of its own. Typed values become text, and lists of media links
    one text of all links; a list of hashtags stays a list. Returns the conformed
    frame and the names that were absent.
    """
    missing = [c for c in POST_TEXT_COLUMNS if c not in raw.columns]
    if missing:
        warnings.warn(f"raw posts lack columns {missing}; using nulls", stacklevel=2)
        raw = raw.withColumns({c: F.col("row_id").cast("string") if c == "id" else F.lit(None).cast("string")
                               for c in missing})
    typed = {c: F.col(c).cast("string") for c in POST_TEXT_COLUMNS
             if not isinstance(raw.schema[c].dataType, T.StringType | T.ArrayType)}
    if isinstance(raw.schema["videoUrl"].dataType, T.ArrayType):
        typed["videoUrl"] = F.nullif(F.array_join("videoUrl.url", "; "), F.lit(""))
    return raw.withColumns(typed) if typed else raw, missing


def tag_columns(raw: DataFrame) -> tuple[Column, Column]:
    """The normalised tags of conformed posts, and the tags as text."""
    tags = F.col("hashtags")
    if isinstance(raw.schema["hashtags"].dataType, T.ArrayType):
        return normalize_tags(tags), F.array_join(tags, " ")
    return extract_hashtags(tags), tags


def coerce_metrics(raw: DataFrame) -> DataFrame:
    """The five metric text columns as doubles, unusable values as 0."""
    raw, _ = conform_columns(raw)
    return raw.select("row_id", *[coerce_number(F.col(c)).alias(c) for c in METRIC_COLUMNS])


def time_features(raw: DataFrame) -> DataFrame:
    """Posting time as written (no zone conversion), hour and weekday."""
    raw, _ = conform_columns(raw)
    ts = parse_posting_time(F.col("timestamp"))
    return raw.select("row_id", ts.alias("timestamp")).select(
        "row_id", "timestamp", F.hour("timestamp").alias("hour"),
        weekday_name(F.col("timestamp")).alias("day_of_week"),
    )


def hashtag_lists(raw: DataFrame) -> DataFrame:
    """Each raw post's hashtag text parsed into normalised tags."""
    raw, _ = conform_columns(raw)
    return raw.select("row_id", tag_columns(raw)[0].alias("hashtags"))


def persian_script_flags(raw: DataFrame) -> DataFrame:
    """Per raw post, whether caption, hashtag text and username hold Arabic script."""
    raw, _ = conform_columns(raw)
    return raw.select(
        "row_id",
        has_persian_script(F.col("caption")).alias("caption_persian"),
        has_persian_script(tag_columns(raw)[1]).alias("hashtags_persian"),
        has_persian_script(F.col("ownerUsername")).alias("username_persian"),
    )


def nationality_labels(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per raw post, the nationality label of the text heuristic."""
    raw, _ = conform_columns(raw)
    return raw.select(
        "row_id",
        nationality_label(
            F.col("caption"), tag_columns(raw)[1], F.col("ownerUsername"),
            settings.nationality_keywords, settings.nationality_labels,
        ).alias("nationality"),
    )


def tier_expression(tiers: DataFrame, likes: Column) -> Column:
    """Like tier of ``likes``: the tier with ``min_likes <= likes < max_likes``.

    The tier table is a fixed dimension; it is collected under a size check
    and turned into a CASE expression, so tiering stays inside generated code
    instead of becoming a join.
    """
    rows = collect_bounded(
        tiers.select("tier", "tier_rank", "min_likes", "max_likes").orderBy("tier_rank"),
        MAX_TIERS, "like tier table",
    )
    expr = None
    for r in rows:
        cond = (likes >= F.lit(r["min_likes"])) & (likes < F.lit(r["max_likes"]))
        expr = F.when(cond, F.lit(r["tier"])) if expr is None else expr.when(cond, F.lit(r["tier"]))
    return expr if expr is not None else F.lit(None).cast("string")


def prepare_posts(
    raw: DataFrame,
    tiers: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    check_nonempty: bool = False,
) -> DataFrame:
    """Processed posts: coerced metrics, likes above 0, tags, time, labels.

    Repeated exports of one post stay separate rows; text columns are kept
    as written. Without a ``likesCount`` column every post is kept, in the tier
    "Unknown". With ``check_nonempty`` the job fails on an empty input or
    an empty result instead of producing an empty table.
    """
    raw, missing = conform_columns(raw)
    if check_nonempty and raw.isEmpty():
        raise EmptyInputError("no raw posts to prepare")
    likes = coerce_number(F.col("likesCount"))
    ts = parse_posting_time(F.col("timestamp"))
    if any(c in missing for c in ("caption", "hashtags", "ownerUsername")):
        nationality = F.lit("Unknown")
    else:
        nationality = nationality_label(
            F.col("caption"), tag_columns(raw)[1], F.col("ownerUsername"),
            settings.nationality_keywords, settings.nationality_labels,
        )
    staged = raw.select(
        "row_id",
        "export_id",
        "id",
        "ownerUsername",
        likes.alias("likesCount"),
        *[coerce_number(F.col(c)).alias(c) for c in METRIC_COLUMNS[1:]],
        "caption",
        tag_columns(raw)[0].alias("hashtags"),
        ts.alias("timestamp"),
        nationality.alias("nationality"),
        "type",
        "videoUrl",
    )
    if "likesCount" in missing:
        # Without like counts no post can be ruled out or put in a tier.
        tier = F.lit("Unknown")
    else:
        staged = staged.filter(F.col("likesCount") > 0)
        tier = tier_expression(tiers, F.col("likesCount"))
    if "timestamp" in missing:
        # Without a time column every post gets the "no time" markers.
        hour, day = F.lit(-1), F.lit("Unknown")
    else:
        hour, day = F.hour("timestamp"), weekday_name(F.col("timestamp"))
    out = staged.select(
        *PREPARED_COLUMNS[:12],
        hour.cast("int").alias("hour"),
        day.alias("day_of_week"),
        "nationality",
        tier.alias("like_category"),
        "type",
        "videoUrl",
    )
    if check_nonempty and out.isEmpty():
        raise EmptyInputError("no raw post has likes above 0")
    return out


def engagement_ratios(posts: DataFrame) -> DataFrame:
    """Comment, play and like ratios per post; 0 unless the denominator is above 0."""
    return posts.select(
        "row_id",
        safe_ratio(F.col("commentsCount"), F.col("likesCount")).alias("engagement_rate"),
        safe_ratio(F.col("videoPlayCount"), F.col("likesCount")).alias("play_rate"),
        safe_ratio(F.col("likesCount"), F.col("videoPlayCount")).alias("likes_per_play"),
    )


def with_engagement_ratios(posts: DataFrame) -> DataFrame:
    return posts.withColumns(
        {
            "engagement_rate": safe_ratio(F.col("commentsCount"), F.col("likesCount")),
            "play_rate": safe_ratio(F.col("videoPlayCount"), F.col("likesCount")),
            "likes_per_play": safe_ratio(F.col("likesCount"), F.col("videoPlayCount")),
        }
    )


def with_content_features(posts: DataFrame) -> DataFrame:
    """Caption length in code points (null as 0) and tag count with repeats."""
    return posts.withColumns(
        {
            "caption_length": F.char_length(F.coalesce(F.col("caption"), F.lit(""))).cast("int"),
            "hashtag_count": F.size(F.coalesce(F.col("hashtags"), F.array())).cast("int"),
        }
    )


def content_features(posts: DataFrame) -> DataFrame:
    return with_content_features(posts).select("row_id", "caption_length", "hashtag_count")
