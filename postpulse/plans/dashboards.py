"""Tables behind the dashboard charts and the run summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.numbers import coerce_number
from postpulse.functions.timefmt import WEEKDAYS_FROM_MONDAY
from postpulse.operators.ranking import top_k_per_group
from postpulse.plans.prepare import conform_columns
from postpulse.plans.profiles import top_tags
from postpulse.session import materialize
from postpulse.settings import DEFAULT_SETTINGS, Settings

USER = "ownerUsername"


def _log_likes():
    return F.log10(F.col("likesCount") + 1.0)


def likes_histogram(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Equal-width histogram of log10(likes + 1), empty bins included.

    The range comes from one aggregation; binning is a ``groupBy`` over at
    most ``bins`` keys, right-joined to the list of bins.
    """
    bins = settings.histogram_bins
    x = posts.select(_log_likes().alias("x")).filter(
        F.col("x").isNotNull() & ~F.col("x").isin(float("inf"), float("-inf")) & ~F.isnan("x")
    )
    r = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = posts.sparkSession
    schema = "bin int, bin_start double, bin_end double, posts bigint"
    if r["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(r["lo"]), float(r["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    raw_bin = F.least(F.floor((F.col("x") - lo) / width), F.lit(bins - 1)).cast("int")
    start = F.lit(lo) + raw_bin * width
    # Correct float rounding at the edges so bin i holds [start_i, start_i+1).
    fixed = (
        F.when(F.col("x") < start, raw_bin - 1)
        .when((F.col("x") >= start + width) & (raw_bin < bins - 1), raw_bin + 1)
        .otherwise(raw_bin)
    )
    counts = x.select(F.greatest(fixed, F.lit(0)).alias("bin")).groupBy("bin").count()
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return edges.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * width).alias("bin_start"),
        F.when(F.col("bin") == bins - 1, F.lit(hi))
        .otherwise(F.lit(lo) + (F.col("bin") + 1) * width).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("posts"),
    )


def duration_vs_likes(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Duration against log likes for posts with a duration; nothing unless
    more than ``duration_min_points`` posts qualify."""
    pts = posts.filter(F.col("videoDuration") > 0).select(
        "row_id", "videoDuration", _log_likes().alias("log_likes"), "likesCount"
    )
    enough = pts.limit(settings.duration_min_points + 1).count() > settings.duration_min_points
    return pts if enough else pts.limit(0)


def posts_by_hour(posts: DataFrame) -> DataFrame:
    return (
        posts.filter(F.col("hour").between(0, 23)).groupBy("hour")
        .agg(F.count(F.lit(1)).alias("posts"))
        .select(F.col("hour").cast("int"), F.col("posts").cast("long"))
    )


def likes_by_weekday(posts: DataFrame) -> DataFrame:
    """Mean likes per weekday, Monday first; a day without posts gives 0."""
    spark = posts.sparkSession
    days = spark.createDataFrame(
        [(i + 1, d) for i, d in enumerate(WEEKDAYS_FROM_MONDAY)], "day_index int, day_of_week string"
    )
    means = posts.filter(F.col("day_of_week").isNotNull()).groupBy("day_of_week").agg(
        F.avg("likesCount").alias("avg_likes")
    )
    return days.join(means, "day_of_week", "left").select(
        "day_index", "day_of_week", F.coalesce(F.col("avg_likes"), F.lit(0.0)).alias("avg_likes")
    )


def posting_heatmap(posts: DataFrame) -> DataFrame:
    """Posts and mean likes for every weekday and hour, Monday first; all
    168 cells are listed, an empty one with 0 posts and 0 mean likes.

    One partially aggregated ``groupBy`` over at most 168 keys, so the
    shuffle carries at most 168 rows per task; the grid is then filled by
    a left join from the fixed weekday-hour dimension.
    """
    spark = posts.sparkSession
    grid = spark.createDataFrame(
        [(i + 1, d, h) for i, d in enumerate(WEEKDAYS_FROM_MONDAY) for h in range(24)],
        "day_index int, day_of_week string, hour int",
    )
    cells = posts.filter(F.col("day_of_week").isNotNull() & F.col("hour").between(0, 23)).groupBy(
        "day_of_week", "hour"
    ).agg(F.count(F.lit(1)).alias("posts"), F.avg("likesCount").alias("avg_likes"))
    return grid.join(cells, ["day_of_week", "hour"], "left").select(
        "day_index", "day_of_week", "hour",
        F.coalesce(F.col("posts"), F.lit(0)).cast("long").alias("posts"),
        F.coalesce(F.col("avg_likes"), F.lit(0.0)).alias("avg_likes"),
    )


def tag_performance(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How the posts carrying each hashtag perform.

    Per tag used by at least ``min_posts_for_ranking`` processed posts (a
    post counts once however often it repeats the tag): posts, mean likes,
    mean engagement rate (comments per like, 0 without likes) and the share
    of posts in the ``Viral`` tier. The explode keeps two numbers per tag
    occurrence and the ``groupBy`` is partially aggregated, so a tag on a
    third of all posts sends one partial row per task.
    """
    engagement = F.when(F.col("likesCount") > 0, F.col("commentsCount") / F.col("likesCount")) \
        .otherwise(F.lit(0.0))
    per_tag = posts.select(
        F.explode(F.array_distinct("hashtags")).alias("tag"),
        F.col("likesCount"),
        engagement.alias("engagement_rate"),
        F.coalesce(F.col("like_category") == "Viral", F.lit(False)).alias("viral"),
    )
    return per_tag.groupBy("tag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("likesCount").alias("avg_likes"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.avg(F.col("viral").cast("double")).alias("viral_share"),
    ).filter(F.col("posts") >= settings.min_posts_for_ranking).select(
        "tag", F.col("posts").cast("long"), "avg_likes", "avg_engagement_rate", "viral_share"
    )


def media_type(type_col: Column) -> Column:
    """The media type as one spelling: trimmed, first letter upper case and
    the rest lower case (``video`` and ``Video`` are one type); ``Unknown``
    when null or blank."""
    t = F.trim(type_col)
    spelled = F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
    return F.when(F.length(t) > 0, spelled).otherwise(F.lit("Unknown"))


def media_type_performance(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How each media type performs: posts, share of all processed posts,
    mean likes, comments and plays, mean engagement rate (comments per
    like) and the share of posts in the ``Viral`` tier.

    One partially aggregated ``groupBy`` per type; the share divides by a
    one-row total joined on a constant key (a broadcast of one row), so the
    result never passes through a single task whatever the number of types.
    """
    engagement = F.when(F.col("likesCount") > 0, F.col("commentsCount") / F.col("likesCount")) \
        .otherwise(F.lit(0.0))
    typed = posts.select(
        media_type(F.col("type")).alias("media_type"), "likesCount", "commentsCount",
        "videoPlayCount", engagement.alias("engagement_rate"),
        F.coalesce(F.col("like_category") == "Viral", F.lit(False)).cast("double").alias("viral"),
    )
    per_type = typed.groupBy("media_type").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("likesCount").alias("avg_likes"),
        F.avg("commentsCount").alias("avg_comments"),
        F.avg("videoPlayCount").alias("avg_plays"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.avg("viral").alias("viral_share"),
    ).withColumn("_one", F.lit(1))
    total = typed.agg(F.count(F.lit(1)).alias("_all")).withColumn("_one", F.lit(1))
    return per_type.join(F.broadcast(total), "_one").select(
        "media_type", F.col("posts").cast("long"),
        (100.0 * F.col("posts") / F.col("_all")).alias("pct_posts"),
        "avg_likes", "avg_comments", "avg_plays", "avg_engagement_rate", "viral_share",
    )


def rising_tags(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Hashtags gaining use: posts of the latest window against the window before.

    Days count back from the newest posting date D of any timed processed
    post: the recent window is the ``rising_window_days`` days up to D, the
    previous one the same number of days before it. Per tag seen in either
    window (a post counts once per tag): posts in each, ``growth`` = recent
    over previous (null without previous posts) and ``rising`` when recent
    posts reach ``min_posts_for_ranking`` and ``rising_factor`` times the
    previous ones.

    Posts are first counted per (tag, day) with partial aggregation and that
    small table is materialised; D is read from it as one value, and the two
    windows are a conditional count over it.
    """
    timed = posts.filter(F.col("timestamp").isNotNull()).select(
        F.explode_outer(F.array_distinct("hashtags")).alias("tag"),
        F.to_date("timestamp").alias("day"),
    )
    daily = materialize(timed.groupBy("tag", "day").agg(F.count(F.lit(1)).alias("posts")))
    newest = daily.agg(F.max("day").alias("d")).first()["d"]
    schema = "tag string, recent_posts bigint, previous_posts bigint, growth double, rising boolean"
    if newest is None:
        return posts.sparkSession.createDataFrame([], schema)
    span = settings.rising_window_days
    age = F.datediff(F.lit(newest), F.col("day"))
    counts = daily.filter(F.col("tag").isNotNull() & (age < 2 * span)).groupBy("tag").agg(
        F.sum(F.when(age < span, F.col("posts")).otherwise(0)).cast("long").alias("recent_posts"),
        F.sum(F.when(age >= span, F.col("posts")).otherwise(0)).cast("long").alias("previous_posts"),
    )
    growth = F.when(F.col("previous_posts") > 0, F.col("recent_posts") / F.col("previous_posts"))
    rising = (F.col("recent_posts") >= settings.min_posts_for_ranking) & (
        F.col("recent_posts") >= F.lit(settings.rising_factor) * F.col("previous_posts"))
    return counts.select("tag", "recent_posts", "previous_posts", growth.alias("growth"),
                         rising.alias("rising"))


def top_users_by_nationality(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per label, the accounts with the highest mean likes among those with
    enough posts of that label."""
    per = (
        posts.filter(F.col(USER).isNotNull() & F.col("nationality").isin(*settings.nationality_labels))
        .groupBy("nationality", USER)
        .agg(F.avg("likesCount").alias("avg_likes"), F.count(F.lit(1)).alias("posts"))
        .filter(F.col("posts") >= settings.min_posts_for_ranking)
    )
    top = top_k_per_group(per, ["nationality"], [F.col("avg_likes").desc(), F.col(USER).asc()],
                          settings.top_n)
    return top.select("nationality", "rank", USER, "avg_likes", F.col("posts").cast("long"))


def top_users_by_likes(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    totals = posts.filter(F.col(USER).isNotNull()).groupBy(USER).agg(
        F.sum("likesCount").alias("total_likes")
    )
    order = [F.col("total_likes").desc(), F.col(USER).asc()]
    top = totals.orderBy(*order).limit(settings.top_n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      USER, "total_likes")


def nationality_share(posts: DataFrame) -> DataFrame:
    counts = posts.groupBy("nationality").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy(F.lit(0)))
    return counts.select("nationality", F.col("posts").cast("long"),
                         (100.0 * F.col("posts") / total).alias("pct"))


def like_category_counts(posts: DataFrame, tiers: DataFrame) -> DataFrame:
    counts = posts.filter(F.col("like_category").isNotNull()).groupBy("like_category").agg(
        F.count(F.lit(1)).alias("posts")
    )
    return tiers.select("tier", "tier_rank").join(
        counts, tiers["tier"] == counts["like_category"], "left"
    ).select("tier", F.col("tier_rank").cast("int"),
             F.coalesce(F.col("posts"), F.lit(0)).cast("long").alias("posts"))


def top_hashtags(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return top_tags(posts, settings.top_n)


def top_patterns_by_size(patterns: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    top = top_k_per_group(patterns, ["size"], [F.col("support").desc(), F.col("itemset").asc()],
                          settings.top_n)
    return top.select("size", "rank", "itemset", (100.0 * F.col("support")).alias("support_pct"),
                      "count")


def top_patterns(families: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """The n strongest patterns of each family across all sizes."""
    parts = [df.select(F.lit(name).alias("family"), "itemset", "support", "count", "size")
             for name, df in families.items()]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    top = top_k_per_group(allp, ["family"], [F.col("support").desc(), F.col("size").asc(),
                                             F.col("itemset").asc()], n)
    return top.select("family", "rank", "itemset", "support", "count", "size")


def likes_vs_engagement(scored_posts: DataFrame) -> DataFrame:
    return scored_posts.select("row_id", "likesCount", "engagement_rate", "is_anomaly")


def top_outlier_authors(scored_posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    counts = scored_posts.filter(F.col("is_anomaly") & F.col(USER).isNotNull()).groupBy(USER).agg(
        F.count(F.lit(1)).alias("outliers")
    )
    order = [F.col("outliers").desc(), F.col(USER).asc()]
    top = counts.orderBy(*order).limit(settings.top_n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      USER, F.col("outliers").cast("long"))


def general_stats(raw: DataFrame) -> DataFrame:
    """Rows loaded, rows processed (likes above 0, or all rows of posts without a
    like count) and distinct raw accounts, in one aggregation over the raw posts."""
    raw, absent = conform_columns(raw)
    liked = F.lit(True) if "likesCount" in absent else coerce_number(F.col("likesCount")) > 0
    return raw.agg(
        F.count(F.lit(1)).cast("long").alias("rows_loaded"),
        F.count_if(liked).cast("long").alias("rows_processed"),
        F.count_distinct(USER).cast("long").alias("users_raw"),
    )
