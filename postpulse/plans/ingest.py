"""Merging repeated exports into current posts, and auditing each export."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.numbers import coerce_number, is_number_text
from postpulse.functions.timefmt import parse_posting_time
from postpulse.operators.ranking import with_previous_row
from postpulse.sources.exports import POST_SHEET

POST_ID_PATTERN = r"^\d+$"

CURRENT_COLUMNS = ("id", "row_id", "export_id", "loaded_at", "versions", "likesCount")


_SHIFT = Decimal(2 ** 64)
_ROW_OFFSET = Decimal(2 ** 63)
# Below every wall-clock time of years 1 to 9999 in microseconds.
_NO_TIME = -(2 ** 62)


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` as written,
    from calendar parts so no time zone (and no daylight-saving gap) enters."""
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400_000_000)
        + (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * F.lit(1_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def winner_key(loaded_at: Column, row_id: Column) -> Column:
    """(loaded_at, row_id) packed into one decimal(38,0) with the same order,
    a null time lowest. Fixed width, so the winner of each id is taken by a
    hash aggregation rather than a sort of every task's rows."""
    micros = F.coalesce(wall_clock_micros(loaded_at), F.lit(_NO_TIME))
    return (micros.cast("decimal(38,0)") * F.lit(_SHIFT)
            + (row_id.cast("decimal(38,0)") + F.lit(_ROW_OFFSET)))


def _winner_columns(key: Column) -> list[Column]:
    return [F.max_by(c, key).alias(c) for c in ("row_id", "export_id", "loaded_at", "likesCount")]


def current_versions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per post id in ``raw``, quarantined rows).

    The key is the id with surrounding spaces removed; only all-digit ids
    are keys. The winner is the latest ``loaded_at``, ties to the larger
    ``row_id``; ``max_by`` over the packed key is partially aggregated in a
    hash map, so an id exported many times costs one partial row per task.
    """
    key = F.trim(F.col("id"))
    valid = F.coalesce(key.rlike(POST_ID_PATTERN), F.lit(False))
    keyed = raw.withColumn("key", key)
    quarantine = keyed.filter(~valid).drop("key")
    candidates = keyed.filter(valid).select(
        "key", "row_id", "export_id", "loaded_at",
        coerce_number(F.col("likesCount")).alias("likesCount"),
        winner_key(F.col("loaded_at"), F.col("row_id")).alias("order"),
    )
    winners = (
        candidates.groupBy("key")
        .agg(*_winner_columns(F.col("order")), F.count(F.lit(1)).alias("versions"))
        .select(F.col("key").alias("id"), "row_id", "export_id", "loaded_at",
                F.col("versions").cast("long"), "likesCount")
    )
    return winners, quarantine


def upsert_current_posts(
    current: DataFrame | None,
    applied_exports: DataFrame | None,
    raw_batch: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge a batch of raw export rows into the current-posts table.

    Returns (new current table, new list of applied export ids, quarantined
    rows of the batch). Exports already applied are skipped as a whole, so
    applying the same exports again, in any order or split into batches,
    leaves the table unchanged. ``versions`` adds up across batches because
    each raw row belongs to exactly one export.
    """
    batch = raw_batch
    if applied_exports is not None:
        batch = batch.join(applied_exports.select("export_id"), "export_id", "left_anti")
    fresh, quarantine = current_versions(batch)
    batch_exports = batch.select("export_id").distinct()
    if current is None:
        merged = fresh
        applied = batch_exports
    else:
        merged = fold_current(current.select(*CURRENT_COLUMNS).unionByName(fresh.select(*CURRENT_COLUMNS)))
        applied = applied_exports.select("export_id").unionByName(batch_exports).distinct()
    return merged, applied, quarantine


def fold_current(versions: DataFrame) -> DataFrame:
    """One row per id from several current-post rows per id (from different
    exports): the winner's columns under the latest-load order and the sum
    of ``versions``, by one partially aggregated hash aggregation."""
    order = winner_key(F.col("loaded_at"), F.col("row_id"))
    return versions.withColumn("order", order).groupBy("id").agg(
        *_winner_columns(F.col("order")), F.sum("versions").alias("versions"),
    ).select("id", "row_id", "export_id", "loaded_at", F.col("versions").cast("long"), "likesCount")


def export_load_audit(export_files: DataFrame, raw: DataFrame, sheet: str = POST_SHEET) -> DataFrame:
    """Per export file: rows read, rows kept, unusable likes and timestamps.

    One aggregation over the raw posts, then a left join from the file list
    so files without rows report zeros.
    """
    ts = parse_posting_time(F.col("timestamp"))
    per_file = raw.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(coerce_number(F.col("likesCount")) > 0).alias("rows_kept"),
        F.count_if(F.col("likesCount").isNotNull() & ~is_number_text(F.col("likesCount"))).alias(
            "bad_likes"
        ),
        F.count_if(ts.isNull()).alias("bad_timestamp"),
    )
    files = export_files.select(
        "export_id", "file_name",
        F.coalesce(F.array_contains("sheet_names", F.lit(sheet)), F.lit(False)).alias("has_videos"),
    )
    zero = F.lit(0).cast("long")
    return files.join(per_file, "export_id", "left").select(
        "export_id", "file_name", "has_videos",
        *[F.coalesce(F.col(c).cast("long"), zero).alias(c)
          for c in ("rows_read", "rows_kept", "bad_likes", "bad_timestamp")],
    )


def feed_export_drift(raw: DataFrame, latest_feed: DataFrame) -> DataFrame:
    """Per post id in both sources: the latest export row against the latest
    feed capture.

    The export side is the current-posts winner of each id (latest load);
    the feed side is each id's latest capture. Both are aggregates keyed by
    id, so the inner join reuses their partitioning instead of shuffling
    either side again. ``likes_diff`` is feed likes minus export likes.
    """
    exports, _quarantine = current_versions(raw)
    feed = latest_feed.select(
        "id", F.col("likesCount").alias("feed_likes"),
        F.col("received_at").alias("feed_received_at"),
        F.col("captures").alias("feed_captures"),
    )
    joined = exports.select(
        "id", F.col("likesCount").alias("export_likes"),
        F.col("loaded_at").alias("export_loaded_at"),
        F.col("versions").alias("export_versions"),
    ).join(feed, "id")
    return joined.select(
        "id", "export_likes", "feed_likes",
        (F.col("feed_likes") - F.col("export_likes")).alias("likes_diff"),
        "export_loaded_at", "feed_received_at", "export_versions", "feed_captures",
    )


def post_like_gains(raw: DataFrame) -> DataFrame:
    """How many likes each post gained between one export and the next, and how fast.

    Captures are raw rows (with ``loaded_at``) whose id is all digits and whose like count is a
    finite number of at least 0; others are passed over, so an unusable count never looks like
    a fall or a jump. One row per capture but a post's first; ``likes_per_day`` is null
    where both were loaded at the same time.
    """
    key, likes = F.trim("id"), coerce_number(F.col("likesCount"))
    captures = raw.filter(F.coalesce(key.rlike(POST_ID_PATTERN), F.lit(False)) & is_number_text(F.col("likesCount"))).select(
        key.alias("id"), "row_id", "ownerUsername", likes.alias("likes"), wall_clock_micros(F.col("loaded_at")).alias("loaded"))
    captures = captures.filter((F.col("likes") >= 0) & (F.col("likes") < float("inf")))
    days = (F.col("loaded") - F.col("previous.loaded")) / 86_400_000_000
    gained = F.col("likes") - F.col("previous.likes")
    return with_previous_row(captures, "id", ["loaded", "row_id"], ["row_id", "likes", "loaded"]).filter("previous is not null").select(
        "id", "row_id", F.col("previous.row_id").alias("previous_row_id"), "ownerUsername", gained.alias("likes_gained"), days.alias("days"),
        F.when(days != 0, gained / days).alias("likes_per_day"))
