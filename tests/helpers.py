"""Builders of small raw-post tables for tests."""

from __future__ import annotations

from postpulse.plans.prepare import prepare_posts
from postpulse.sources.exports import POST_TEXT_COLUMNS

RAW_SCHEMA = "row_id bigint, export_id bigint, sheet_row int, " + ", ".join(
    f"{c} string" for c in POST_TEXT_COLUMNS
)

TIERS = [("Very Low", 1, float("-inf"), 100.0), ("Low", 2, 100.0, 1000.0),
         ("Medium", 3, 1000.0, 5000.0), ("High", 4, 5000.0, 10000.0),
         ("Viral", 5, 10000.0, float("inf"))]


def raw_posts(spark, rows):
    """``rows`` are dicts of post cells; missing cells are null."""
    data = []
    for i, r in enumerate(rows):
        data.append((r.get("row_id", i + 1), r.get("export_id", 1), i + 2,
                     *[None if r.get(c) is None else str(r.get(c)) for c in POST_TEXT_COLUMNS]))
    return spark.createDataFrame(data, RAW_SCHEMA)


def tiers(spark):
    return spark.createDataFrame(TIERS, "tier string, tier_rank int, min_likes double, max_likes double")


def posts(spark, rows):
    return prepare_posts(raw_posts(spark, rows), tiers(spark))
