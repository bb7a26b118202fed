"""The scraper feed as a stream, kept in plain Parquet tables.

Streams only append: Spark's file sink records each micro-batch together with the checkpoint,
so a stopped query resumes at the next unread file and no row is lost or written twice. No
stream keeps state. Which capture of a post is the latest, and how often a tag was used, is
settled when a table is read, by one aggregation over what has been written so far. Rows may
therefore arrive in any order and however late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.hashtags import normalize_tags
from postpulse.functions.numbers import coerce_typed_number

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("ownerUsername", T.StringType()),
        T.StructField("likesCount", T.LongType()),
        T.StructField("commentsCount", T.LongType()),
        T.StructField("videoPlayCount", T.LongType()),
        T.StructField("videoViewCount", T.LongType()),
        T.StructField("videoDuration", T.DoubleType()),
        T.StructField("caption", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("type", T.StringType()),
        T.StructField("videoUrl", T.ArrayType(T.StructType([T.StructField("url", T.StringType())]))),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

COUNT_COLUMNS = ("likesCount", "commentsCount", "videoPlayCount", "videoViewCount", "videoDuration")
LATE_AFTER = "INTERVAL 24 HOURS"


def read_feed_stream(spark: SparkSession, path: str, glob: str | None = None,
                     files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of typed rows from Parquet files under ``path``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def start_append(rows: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the rows of a stream to a Parquet table, each exactly once. With
    ``available_now`` the query ends when all files present at its start are read."""
    writer = rows.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_captures(spark: SparkSession, table_path: str) -> DataFrame:
    """The feed rows that ``start_append`` has written, as they came."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path)


def latest_captures(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per id: the capture with the latest ``received_at`` (ties to the larger
    ``feed_seq``) and the number of captures. Counts become doubles (null as 0), tags are
    normalised like export tags; ``keep`` names further columns taken as they are."""
    caps = feed.select(
        "feed_seq", "id", "received_at", "ownerUsername",
        *[coerce_typed_number(F.col(c)).alias(c) for c in COUNT_COLUMNS],
        normalize_tags(F.col("hashtags")).alias("hashtags"), "timestamp", "type", *keep,
    )
    agg = caps.groupBy("id").agg(
        F.max_by(F.struct(*[c for c in caps.columns if c != "id"]), F.struct("received_at", "feed_seq")).alias("c"),
        F.count(F.lit(1)).alias("captures"),
    )
    return agg.select("id", *[f"c.{c}" for c in caps.columns if c != "id"], F.col("captures").cast("long"))


def user_totals(latest: DataFrame) -> DataFrame:
    """Per account, from each post's latest capture only."""
    return latest.filter(F.col("ownerUsername").isNotNull()).groupBy("ownerUsername").agg(
        F.count(F.lit(1)).cast("long").alias("posts"),
        F.sum("likesCount").alias("total_likes"),
        F.sum("commentsCount").alias("total_comments"),
        F.max("received_at").alias("last_received_at"),
    )


def is_late(received_at: Column, posted_at: Column) -> Column:
    return received_at > posted_at + F.expr(LATE_AFTER)


def hourly_tag_posts(feed: DataFrame) -> DataFrame:
    """(hour of posting, tag, post) of timely rows, once per row."""
    timely = feed.filter(F.col("timestamp").isNotNull() & ~is_late(F.col("received_at"), F.col("timestamp")))
    return timely.select(
        F.concat(F.substring(F.col("timestamp").cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz").alias("window_start"),
        F.explode(F.array_distinct(normalize_tags(F.col("hashtags")))).alias("tag"),
        "id",
    )


def late_rows(feed: DataFrame) -> DataFrame:
    """Rows that arrived too late for the hourly tags."""
    return feed.filter(F.col("timestamp").isNotNull() & is_late(F.col("received_at"), F.col("timestamp")))


def read_hashtag_trends(spark: SparkSession, table_path: str) -> DataFrame:
    """Posts per hour and tag from a table of ``hourly_tag_posts``; a post captured
    twice counts once."""
    uses = spark.read.schema("window_start timestamp_ntz, tag string, id string").parquet(table_path)
    return uses.distinct().groupBy("window_start", "tag").agg(F.count("id").cast("long").alias("posts"))
