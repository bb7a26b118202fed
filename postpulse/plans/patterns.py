"""Baskets of hashtags, account profiles and posting times, and their patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.timefmt import daypart
from postpulse.operators.itemsets import frequent_itemsets
from postpulse.settings import DEFAULT_SETTINGS, Settings


def _performance(likes: Column, threshold: float, high: str, normal: str) -> Column:
    return F.when(likes > F.lit(threshold), F.lit(high)).otherwise(F.lit(normal))


def activity_label(post_count: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    return (
        F.when(post_count >= settings.high_activity_posts, F.lit("high_activity"))
        .when(post_count >= settings.medium_activity_posts, F.lit("medium_activity"))
        .otherwise(F.lit("low_activity"))
    )


def engagement_label(mean_likes: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    return (
        F.when(mean_likes >= settings.high_engagement_likes, F.lit("high_engagement"))
        .when(mean_likes >= settings.medium_engagement_likes, F.lit("medium_engagement"))
        .otherwise(F.lit("low_engagement"))
    )


def hashtag_baskets(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One basket per tagged post: its distinct tags plus a performance item."""
    perf = _performance(F.col("likesCount"), settings.viral_basket_likes,
                        "viral_performance", "normal_performance")
    return posts.filter(F.size("hashtags") > 0).select(
        "row_id",
        F.array_sort(F.array_append(F.array_distinct("hashtags"), perf)).alias("items"),
    )


def user_baskets(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One basket per account: activity, mean-likes level and usual daypart.

    One ``groupBy`` with partial aggregation; ``mode`` keeps at most 24 hour
    counts per account, so a very large account costs no more than a small one.
    """
    per_user = (
        posts.filter(F.col("ownerUsername").isNotNull())
        .groupBy("ownerUsername")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("likesCount").alias("mean_likes"),
            F.mode("hour", deterministic=True).alias("modal_hour"),
        )
    )
    return per_user.select(
        "ownerUsername",
        F.array_sort(
            F.array_compact(
                F.array(
                    activity_label(F.col("n"), settings),
                    engagement_label(F.col("mean_likes"), settings),
                    F.concat(daypart(F.col("modal_hour")), F.lit("_poster")),
                )
            )
        ).alias("items"),
    )


def temporal_baskets(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One basket per timed post: weekday, daypart, performance and media type."""
    perf = _performance(F.col("likesCount"), settings.viral_basket_likes,
                        "high_performance_post", "normal_performance_post")
    return posts.filter(F.col("timestamp").isNotNull()).select(
        "row_id",
        F.array_sort(
            F.array_compact(
                F.array(
                    F.concat(F.lit("day_"), F.col("day_of_week")),
                    F.concat(daypart(F.col("hour")), F.lit("_post")),
                    perf,
                    F.concat(F.lit("type_"), F.col("type")),
                )
            )
        ).alias("items"),
    )


def hashtag_patterns(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Hashtags that occur together, and with which performance."""
    return frequent_itemsets(hashtag_baskets(posts, settings), "items",
                             settings.min_support, settings.max_itemset_size)


def user_patterns(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Common account profiles."""
    return frequent_itemsets(user_baskets(posts, settings), "items",
                             settings.min_support, settings.max_itemset_size)


def temporal_patterns(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Common mixes of weekday, daypart, media type and performance."""
    return frequent_itemsets(temporal_baskets(posts, settings), "items",
                             settings.min_support, settings.max_itemset_size)


def brand_baskets(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """One basket per order: the distinct brands of its lines' parts.

    A plain equi-join on the part key; the optimizer picks broadcast or
    sort-merge from the part table's size. Orders without a known brand have
    no basket.
    """
    lines = lineitem.select("l_orderkey", "l_partkey")
    brands = part.select("p_partkey", "p_brand").filter(F.col("p_brand").isNotNull())
    joined = lines.join(brands, lines["l_partkey"] == brands["p_partkey"], "inner")
    return joined.groupBy("l_orderkey").agg(F.collect_set("p_brand").alias("items"))


def brand_itemsets(lineitem: DataFrame, part: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The itemset miner over order baskets of part brands."""
    return frequent_itemsets(brand_baskets(lineitem, part), "items",
                             settings.min_support, settings.max_itemset_size)


def pattern_lift(patterns: DataFrame) -> DataFrame:
    """Rules ``antecedent => consequent`` from frequent itemsets.

    Every itemset of two or more items gives one rule per item: that item is
    the consequent and the other items the antecedent. ``confidence`` is the
    itemset's count over the antecedent's count, and ``lift`` is the
    confidence over the consequent's support, so a lift above 1 means the
    items occur together more often than independently. Every subset of a
    frequent itemset is itself frequent, so both lookups always find a row;
    they are equi-joins on the sorted item lists, which AQE broadcasts while
    the pattern table is small.
    """
    rules = patterns.filter(F.col("size") >= 2).select(
        "items", "itemset", "size", "count", "support",
        F.explode("items").alias("consequent"),
    ).withColumn("antecedent_items", F.array_remove("items", F.col("consequent")))
    antecedents = patterns.select(F.col("items").alias("antecedent_items"),
                                  F.col("count").alias("antecedent_count"))
    singles = patterns.filter(F.col("size") == 1).select(
        F.element_at("items", 1).alias("consequent"),
        F.col("support").alias("consequent_support"),
    )
    joined = rules.join(antecedents, "antecedent_items").join(singles, "consequent")
    confidence = F.col("count") / F.col("antecedent_count")
    return joined.select(
        F.array_join("antecedent_items", " + ").alias("antecedent"),
        "consequent", "itemset", "size", "count", "support",
        confidence.alias("confidence"),
        (confidence / F.col("consequent_support")).alias("lift"),
    )
