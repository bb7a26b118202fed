"""Per-account aggregates, popular hashtags and engagement thresholds.

All per-account numbers come from one ``groupBy("ownerUsername")`` whose
aggregates (counts, means, sample deviations, extremes, ``mode`` of the
hour, ``min_by`` of the nationality) are all partially aggregated before
the shuffle. A single account holding a third of the rows therefore sends
one partial row per task, not its posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.numbers import round2, safe_ratio
from postpulse.operators.quantiles import approx_quantile, exact_quantile
from postpulse.plans.patterns import activity_label, engagement_label
from postpulse.session import collect_bounded
from postpulse.settings import DEFAULT_SETTINGS, FALLBACK_POPULAR_TAGS, Settings

USER = "ownerUsername"


def account_aggregates(posts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Raw per-account aggregates shared by every account-level output, for each
    value of the ``by`` columns apart."""
    return (
        posts.filter(F.col(USER).isNotNull())
        .groupBy(*by, USER)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("id").alias("rows_with_id"),
            F.avg("likesCount").alias("mean_likes"),
            F.stddev_samp("likesCount").alias("sd_likes"),
            F.min("likesCount").alias("min_likes_raw"),
            F.max("likesCount").alias("max_likes_raw"),
            F.avg("commentsCount").alias("mean_comments"),
            F.stddev_samp("commentsCount").alias("sd_comments"),
            F.avg("videoPlayCount").alias("mean_plays"),
            F.stddev_samp("videoPlayCount").alias("sd_plays"),
            F.mode("hour", deterministic=True).alias("modal_hour"),
            F.min_by("nationality", "row_id").alias("nationality"),
            F.bool_and(F.coalesce(F.col("like_category") == "Viral", F.lit(False))).alias("all_viral"),
        )
    )


def _sd(col: str):
    return round2(F.coalesce(F.col(col), F.lit(0.0)))


def user_stats_from(agg: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    avg_likes = round2(F.col("mean_likes"))
    avg_comments = round2(F.col("mean_comments"))
    stats = agg.select(
        USER,
        *keep,
        F.col("rows").cast("long").alias("post_count"),
        avg_likes.alias("avg_likes"),
        _sd("sd_likes").alias("std_likes"),
        round2(F.col("max_likes_raw")).alias("max_likes"),
        avg_comments.alias("avg_comments"),
        round2(F.col("mean_plays")).alias("avg_plays"),
    )
    return stats.withColumns(
        {
            "likes_variation_coeff": safe_ratio(F.col("std_likes"), F.col("avg_likes")),
            "avg_engagement_rate": safe_ratio(F.col("avg_comments"), F.col("avg_likes")),
        }
    )


def user_stats(posts: DataFrame) -> DataFrame:
    """Per-account engagement statistics, rounded to 2 decimals before ratios."""
    return user_stats_from(account_aggregates(posts))


def fraud_metrics_from(agg: DataFrame, settings: Settings = DEFAULT_SETTINGS,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    eps = settings.fraud_epsilon
    base = agg.select(
        USER,
        *keep,
        F.col("rows_with_id").cast("long").alias("post_count"),
        round2(F.col("mean_likes")).alias("avg_likes"),
        _sd("sd_likes").alias("std_likes"),
        round2(F.col("min_likes_raw")).alias("min_likes"),
        round2(F.col("max_likes_raw")).alias("max_likes"),
        round2(F.col("mean_comments")).alias("avg_comments"),
        _sd("sd_comments").alias("std_comments"),
        round2(F.col("mean_plays")).alias("avg_plays"),
        _sd("sd_plays").alias("std_plays"),
    )
    return base.withColumns(
        {
            "like_spread": F.col("max_likes") - F.col("min_likes"),
            "consistency_score": safe_ratio(F.col("std_likes"), F.col("avg_likes"), eps),
            "like_to_play_ratio": safe_ratio(F.col("avg_likes"), F.col("avg_plays"), eps),
            "play_to_like_ratio": safe_ratio(F.col("avg_plays"), F.col("avg_likes"), eps),
            "comment_to_play_ratio": safe_ratio(F.col("avg_comments"), F.col("avg_plays"), eps),
        }
    )


def fraud_metrics(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per-account metrics on which the fraud rules are judged.

    ``post_count`` counts posts with an id; ratios add a small epsilon to
    the denominator and are 0 unless it is above 0.
    """
    return fraud_metrics_from(account_aggregates(posts), settings)


def modal_hour(posts: DataFrame) -> DataFrame:
    """Each account's most frequent posting hour, ties to the lowest."""
    return account_aggregates(posts).select(USER, F.col("modal_hour").cast("int"))


def attach_nationality(posts: DataFrame) -> DataFrame:
    """Each account's label from its first processed post (smallest row_id)."""
    return account_aggregates(posts).select(USER, "nationality")


# Positions within one tag list stay below this, the largest array size.
_POSITIONS = 2 ** 31


def _tag_uses(posts: DataFrame) -> DataFrame:
    """Uses per tag and where it was first seen, as row_id * 2^31 + position.

    The packed position is a fixed-width decimal (it cannot overflow
    38 digits), so the count stays a hash aggregation; a minimum over a
    struct would force every task to sort all its tag occurrences.
    """
    exploded = posts.select("row_id", F.posexplode("hashtags").alias("pos", "tag"))
    seen = F.col("row_id").cast("decimal(38,0)") * F.lit(_POSITIONS) + F.col("pos")
    return exploded.groupBy("tag").agg(
        F.count(F.lit(1)).alias("uses"),
        F.min(seen).alias("first_seen"),
    )


def top_tags(posts: DataFrame, n: int) -> DataFrame:
    """The ``n`` most used tags, repeats within a post counted; ties go to the
    tag seen first. A bounded top-k after one partially aggregated count."""
    top = _tag_uses(posts).orderBy(F.col("uses").desc(), F.col("first_seen").asc()).limit(n)
    w = Window.orderBy(F.col("uses").desc(), F.col("first_seen").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "tag",
                      F.col("uses").cast("long"))


def popular_hashtags(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The most used tags (five by default), used to judge posts by their tags.

    If no post carries a tag the defaults of the coffee niche stand in, with
    0 uses.
    """
    top = top_tags(posts, settings.popular_tags_count).withColumn("real", F.lit(True))
    spark = posts.sparkSession
    fallback = spark.createDataFrame(
        [(i + 1, t, 0, False) for i, t in enumerate(FALLBACK_POPULAR_TAGS)],
        "rank int, tag string, uses bigint, real boolean",
    )
    both = top.unionByName(fallback)
    any_real = F.max(F.col("real").cast("int")).over(Window.partitionBy(F.lit(0)))
    return both.withColumn("any_real", any_real).filter(
        F.col("real") | (F.col("any_real") == 0)
    ).select("rank", "tag", "uses")


def popular_tag_list(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> list[str]:
    """The popular tags as a small Python list (at most a handful of tags)."""
    rows = collect_bounded(popular_hashtags(posts, settings), settings.popular_tags_count + 2,
                           "popular tag list")
    return [r["tag"] for r in rows]


def with_popular_flag(posts: DataFrame, tags: list[str]) -> DataFrame:
    """Add ``has_popular``: the post's tags share one with ``tags``."""
    lit_tags = F.array(*[F.lit(t) for t in tags]) if tags else F.array().cast("array<string>")
    return posts.withColumn(
        "has_popular",
        F.coalesce(F.arrays_overlap(F.col("hashtags"), lit_tags), F.lit(False)),
    )


def has_popular_hashtag(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return with_popular_flag(posts, popular_tag_list(posts, settings)).select("row_id", "has_popular")


def engagement_threshold_value(stats: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> float | None:
    return exact_quantile(stats, "avg_engagement_rate", settings.engagement_quantile)


def engagement_threshold(stats: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row: the exact interpolated quantile of account engagement rate."""
    value = engagement_threshold_value(stats, settings)
    return stats.sparkSession.createDataFrame([(value,)], "threshold double")


def approx_engagement_threshold(stats: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row: a sketch-based quantile with rank error at most N / 10,000."""
    return approx_quantile(stats, "avg_engagement_rate", settings.engagement_quantile)


def user_profiles(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per account: statistics, modal hour, labels, nationality and
    the fraud rules it meets, all projected from one aggregation."""
    from postpulse.plans.fraud import RULES

    keep = ("rows", "mean_likes", "mean_comments", "modal_hour", "nationality")
    metrics = fraud_metrics_from(account_aggregates(posts), settings, keep)
    rules_hit = sum((cond(settings).cast("int") for _, _, cond in RULES), F.lit(0))
    return metrics.select(
        USER,
        F.col("rows").cast("long").alias("post_count"),
        "avg_likes",
        safe_ratio(round2(F.col("mean_comments")), F.col("avg_likes")).alias("avg_engagement_rate"),
        F.col("modal_hour").cast("int"),
        activity_label(F.col("rows"), settings).alias("activity"),
        engagement_label(F.col("mean_likes"), settings).alias("engagement"),
        "nationality",
        rules_hit.cast("int").alias("rules_hit"),
    ).withColumn("suspicious", F.col("rules_hit") > 0)
