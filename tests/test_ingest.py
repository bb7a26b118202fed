"""Current-posts upsert, export audit and export loading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postpulse.plans.ingest import export_load_audit, post_like_gains, upsert_current_posts, winner_key
from postpulse.sources.exports import files_missing_sheet, load_export_posts

T0 = dt.datetime(2025, 1, 1)


def _raw(spark, rows):
    return spark.createDataFrame(
        rows, "row_id bigint, export_id bigint, id string, likesCount string, loaded_at timestamp_ntz"
    )


def _rows():
    # Post ids and counts made up for the test.
    return [
        (1, 10, "111", "5", T0),
        (2, 10, " 222 ", "7", T0),
        (3, 11, "111", "9", T0 + dt.timedelta(days=1)),
        (4, 11, "222", "abc", T0),
        (5, 12, "111", "-1", T0 + dt.timedelta(days=1)),
        (6, 12, None, "3", T0),
        (7, 12, "3.1e+18", "3", T0),
        (8, 12, "12a", "3", T0),
    ]


def _table(df):
    return sorted(tuple(r) for r in df.orderBy("id").collect())


def test_one_batch(spark):
    current, applied, quarantine = upsert_current_posts(None, None, _raw(spark, _rows()))
    got = {r["id"]: r for r in current.collect()}
    assert set(got) == {"111", "222"}
    assert (got["111"]["row_id"], got["111"]["versions"], got["111"]["likesCount"]) == (5, 3, -1.0)
    assert (got["222"]["row_id"], got["222"]["versions"], got["222"]["likesCount"]) == (4, 2, 0.0)
    assert quarantine.count() == 3
    assert applied.count() == 3


def test_batches_in_any_order_and_replays_give_the_same_table(spark):
    raw = _raw(spark, _rows())
    once, _, _ = upsert_current_posts(None, None, raw)
    want = _table(once)
    current, applied = None, None
    for export_id in (12, 10, 11, 10, 12):
        batch = raw.filter(F.col("export_id") == export_id)
        current, applied, _ = upsert_current_posts(current, applied, batch)
        current, applied = current.cache(), applied.cache()
    assert _table(current) == want
    again, _, _ = upsert_current_posts(current, applied, raw)
    assert _table(again) == want


def test_export_loading_and_audit(spark):
    files = spark.createDataFrame(
        [(1, "a.xlsx", ["videos", "Sheet1"]), (2, "b.xlsx", ["Videos"]), (3, "c.xlsx", ["videos"])],
        "export_id bigint, file_name string, sheet_names array<string>",
    )
    cells = ", ".join(f"{c} string" for c in ("id", "ownerUsername", "likesCount", "commentsCount",
                                              "videoPlayCount", "videoViewCount", "videoDuration",
                                              "caption", "hashtags", "timestamp", "type", "videoUrl"))
    rows = spark.createDataFrame(
        [
            (1, 1, "videos", 2, "1", " u", "10", None, None, None, None, None, None, "2025-01-01 10:00:00", None, None),
            (2, 1, "videos", 3, "2", "u", "abc", None, None, None, None, None, None, "bad", None, None),
            (3, 1, "Sheet1", 2, "3", "u", "10", None, None, None, None, None, None, None, None, None),
            (4, 2, "Videos", 2, "4", "u", "10", None, None, None, None, None, None, None, None, None),
            (5, 9, "videos", 2, "5", "u", "10", None, None, None, None, None, None, None, None, None),
        ],
        f"row_id bigint, export_id bigint, sheet string, sheet_row int, {cells}",
    )
    raw = load_export_posts(files, rows)
    assert sorted(r["row_id"] for r in raw.collect()) == [1, 2]
    assert raw.filter("row_id = 1").first()["ownerUsername"] == " u"
    assert [r["export_id"] for r in files_missing_sheet(files).collect()] == [2]
    audit = {r["export_id"]: r for r in export_load_audit(files, raw).collect()}
    assert (audit[1]["rows_read"], audit[1]["rows_kept"], audit[1]["bad_likes"], audit[1]["bad_timestamp"]) == (2, 1, 1, 1)
    assert (audit[2]["has_videos"], audit[2]["rows_read"]) == (False, 0)
    assert (audit[3]["has_videos"], audit[3]["rows_read"], audit[3]["bad_likes"]) == (True, 0, 0)


def test_winner_key_orders_like_load_time_then_row(spark):
    times = [None, dt.datetime(1, 1, 1), dt.datetime(1969, 12, 31, 23, 59, 59, 999999),
             dt.datetime(1970, 1, 1), dt.datetime(2024, 3, 10, 2, 30),
             dt.datetime(2024, 3, 10, 3, 15), dt.datetime(2024, 3, 10, 3, 15, 0, 1),
             dt.datetime(2024, 11, 3, 1, 30), dt.datetime(9999, 12, 31, 23, 59, 59, 999999)]
    rows = [(t, r) for t in times for r in (-(2 ** 63), -5, 0, 7, 2 ** 63 - 1)]
    df = spark.createDataFrame(rows, "loaded_at timestamp_ntz, row_id bigint")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        # A zone with a daylight-saving gap must not change the order.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [(r["loaded_at"], r["row_id"]) for r in
               df.orderBy(winner_key(F.col("loaded_at"), F.col("row_id"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or dt.datetime(1, 1, 1), r[1]))
    assert got == want


def test_like_gains_of_a_post_with_very_many_captures(spark):
    """Nine tenths of the rows are one post's; unusable counts and ids are passed over."""
    rows = [(i, "7", str(i * i), i // 2) for i in range(900)] + [(1000 + i, str(i), "5", i) for i in range(100, 200)]
    rows += [(2000, "7", "NaN", 100), (2001, "7", "-1", 100), (2002, "7", "inf", 100), (2003, "7", "1,000", 100), (2004, "x7", "5", 3), (2005, None, "5", 3),
             (2006, " 100 ", "8", 300)]
    raw = spark.createDataFrame(rows, "row_id long, id string, likesCount string, day int").repartition(5).select(
        "*", F.lit("a").alias("ownerUsername"), F.expr("timestamp_ntz'2025-01-01' + make_interval(0, 0, 0, day)").alias("loaded_at"))
    got = {r["row_id"]: r for r in post_like_gains(raw).collect()}
    assert len(got) == 900
    for i in range(1, 900):
        r = got[i]
        assert (r["previous_row_id"], r["likes_gained"], r["days"]) == (i - 1, 2 * i - 1, (i + 1) % 2)
        assert r["likes_per_day"] == (None if i % 2 else 2 * i - 1)
    assert tuple(got[2006])[:6] == ("100", 2006, 1100, "a", 3.0, 200.0)
    tasks = post_like_gains(raw)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id" not in tasks
