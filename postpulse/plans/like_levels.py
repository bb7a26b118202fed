"""When an account's usual number of likes changed most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.ranking import with_totals_before
from postpulse.settings import DEFAULT_SETTINGS, Settings


def like_level_shifts(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The split of each account's posts into earlier and later ones that explains most of how
    their likes vary, on a logarithmic scale.

    ``posts`` holds each processed post once. Posts without account, time or finite likes are
    passed over, and posts of the same moment stay together. Each side of a split has at least
    ``level_min_posts`` posts, so one viral post is no shift. Accounts with fewer posts, or with
    equal likes throughout, have no row. The earliest of equally good splits is taken.

    Posts are summed by account and moment first. Sums over all earlier moments then tell how good
    a split is, so no task needs to hold an account's posts.
    """
    dated = posts.filter("ownerUsername is not null and timestamp is not null and likesCount > 0 and likesCount < double('inf')")
    dated = dated.select("ownerUsername", "timestamp", "likesCount", F.log10("likesCount").alias("y"))
    accounts = dated.groupBy("ownerUsername").agg(
        F.count("*").alias("n"), F.avg("y").alias("mean"), F.var_pop("y").alias("variance"),
        F.min("likesCount").alias("least"), F.max("likesCount").alias("most"),
    ).filter((F.col("n") >= 2 * settings.level_min_posts) & (F.col("least") < F.col("most"))).drop("least", "most")
    moments = dated.groupBy("ownerUsername", "timestamp").agg(F.count("*").alias("posts"), F.sum("y").alias("total"))
    splits = with_totals_before(moments, "ownerUsername", ["timestamp"], ["posts", "total"]).join(accounts, "ownerUsername")
    before, after = F.col("posts_before"), F.col("n") - F.col("posts_before")
    splits = splits.filter((before >= settings.level_min_posts) & (after >= settings.level_min_posts))
    # How far the earlier posts' sum is from what the account's mean would give settles both sides' squares.
    apart = F.col("total_before") - before * F.col("mean")
    explained = apart * apart / (before * after * F.col("variance"))
    found = F.struct(
        F.round(explained, 12).alias("rounded"), (-F.unix_micros(F.col("timestamp").cast("timestamp"))).alias("earliness"),
        F.col("timestamp").alias("shifted_at"), before.alias("posts_before"), after.alias("posts_after"),
        F.pow(F.lit(10.0), F.col("total_before") / before).alias("likes_before"),
        F.pow(F.lit(10.0), F.col("mean") - apart / after).alias("likes_after"), explained.alias("explained"))
    return splits.groupBy("ownerUsername").agg(F.max(found).alias("best")).select(
        "ownerUsername", "best.shifted_at", "best.posts_before", "best.posts_after", "best.likes_before", "best.likes_after", "best.explained")
