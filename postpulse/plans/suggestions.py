"""Hashtags that an account does not use yet but accounts with similar hashtags do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.ranking import top_k_per_group
from postpulse.session import materialize
from postpulse.settings import DEFAULT_SETTINGS, Settings


def tag_closeness(used: DataFrame) -> DataFrame:
    """(tag, other, closeness) of every two tags that an account uses both, in both directions.

    ``used`` holds each account's tags once. Closeness is the cosine of the tags' sets of accounts:
    those using both, divided by the root of the product of those using either.
    """
    users = used.groupBy("tag").agg(F.count("*").alias("n"))
    a, b = used.alias("a"), used.alias("b")
    both = (a.join(b, (F.col("a.ownerUsername") == F.col("b.ownerUsername")) & (F.col("a.tag") < F.col("b.tag")))
            .groupBy(F.col("a.tag").alias("tag"), F.col("b.tag").alias("other")).agg(F.count("*").alias("shared")))
    sized = both.join(users, "tag").join(users.select(F.col("tag").alias("other"), F.col("n").alias("m")), "other")
    pairs = sized.select("tag", "other", (F.col("shared") / F.sqrt(F.col("n").cast("double") * F.col("m"))).alias("closeness"))
    ways = F.array(F.struct("tag", "other"), F.struct(F.col("other").alias("tag"), F.col("tag").alias("other")))
    return pairs.select(F.explode(ways).alias("way"), "closeness").select("way.tag", "way.other", "closeness")


def suggest_hashtags(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Up to ``suggested_tags`` new tags for each account, best first.

    A tag's score is the sum of its closeness to every tag that the account uses. Equal scores
    are ordered by tag. Accounts without tags, and posts without an account, give no row.
    """
    used = materialize(posts.filter("ownerUsername is not null").select("ownerUsername", F.explode("hashtags").alias("tag")).distinct())
    # Accounts are dealt to parts, and each part gets the tags close to those that its accounts use. So a popular
    # tag's neighbours travel once a part instead of once an account, and scores are summed and ranked where they arise.
    parts = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = used.select(F.pmod(F.hash("ownerUsername"), F.lit(parts)).alias("part"), "ownerUsername", F.col("tag").alias("other"))
    needed = dealt.select("part", "other").distinct()
    close = needed.join(tag_closeness(used), "other").select("part", "other", "tag", "closeness")
    # A tag without closeness to itself marks the tags in use within the same aggregation.
    close = close.unionByName(needed.select("part", "other", F.col("other").alias("tag"), F.lit(None).cast("double").alias("closeness")))
    # Merged, the rows stay dealt to their parts; a broadcast of either side would have them shuffled once more.
    scored = dealt.repartitionById(parts, "part").join(close.repartitionById(parts, "part").hint("merge"), ["part", "other"])
    new = scored.groupBy("part", "ownerUsername", "tag").agg(
        F.round(F.sum("closeness"), 9).alias("score"), F.bool_or(F.col("closeness").isNull()).alias("in_use")).filter("not in_use and score > 0")
    return top_k_per_group(new, ["part", "ownerUsername"], [F.col("score").desc(), F.col("tag")], settings.suggested_tags).select(
        "ownerUsername", "rank", "tag", "score")
