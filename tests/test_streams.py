"""Feed streams over several files, in any batching, and after a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff_frames
from conftest import data_dir
from postpulse.operators.forest import FittedForest
from postpulse.plans import anomalies as an
from postpulse.plans.prepare import with_engagement_ratios
from postpulse.streaming import feed as fd
from postpulse.streaming import scores as sc


@pytest.fixture(scope="module")
def feed(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.001"), "post_feed.parquet"))


@pytest.fixture(scope="module")
def folder(spark, feed):
    """The small feed split into four files by arrival order."""
    path = tempfile.mkdtemp(prefix="run-feed-")
    feed.repartitionByRange(4, "feed_seq").write.mode("append").parquet(path)
    return path


def append(spark, folder, base, transform=lambda rows: rows, per_trigger=1):
    stream = fd.read_feed_stream(spark, folder, files_per_trigger=per_trigger)
    fd.start_append(transform(stream), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return f"{base}/table"


def in_two_runs(spark, feed, transform=lambda rows: rows):
    """Half of the feed, a stop, then the other half in a second run of the stream."""
    path, base = tempfile.mkdtemp(prefix="run-halves-"), tempfile.mkdtemp(prefix="run-resume-")
    for half in (0, 1):
        feed.filter(F.col("feed_seq") % 2 == half).coalesce(2).write.mode("append").parquet(path)
        table = append(spark, path, base, transform)
    return table


def test_latest_capture_in_any_batching(spark, feed, folder):
    want = fd.latest_captures(feed).toPandas()
    for per_trigger in (1, 4):
        table = append(spark, folder, tempfile.mkdtemp(prefix="run-latest-"), per_trigger=per_trigger)
        assert not diff_frames(fd.latest_captures(fd.read_captures(spark, table)).toPandas(), want)


def test_restart_resumes_without_losing_or_repeating_rows(spark, feed):
    got = fd.read_captures(spark, in_two_runs(spark, feed))
    assert sorted(r[0] for r in got.select("feed_seq").collect()) == sorted(r[0] for r in feed.select("feed_seq").collect())


def test_hashtag_trends_drop_late_rows(spark, feed):
    want = (fd.hourly_tag_posts(feed).distinct().groupBy("window_start", "tag").count()
            .withColumnRenamed("count", "posts").toPandas())
    got = fd.read_hashtag_trends(spark, in_two_runs(spark, feed, fd.hourly_tag_posts)).toPandas()
    assert not diff_frames(got, want)
    late = feed.filter("timestamp is not null and received_at > timestamp + interval 24 hours").count()
    assert fd.late_rows(feed).count() == late > 0


def posts(spark, rows):
    return spark.createDataFrame([(i, float(a), float(b), float(c)) for i, (a, b, c) in enumerate(rows)],
                                 "row_id long, likesCount double, commentsCount double, videoPlayCount double")


def test_saved_detector_scores_feed_posts_like_exported_ones(spark, feed):
    exported = posts(spark, [(10 + i % 37, i % 7, 100 + i % 11) for i in range(400)] + [(9e6, 1, 2)])
    path = tempfile.mkdtemp(prefix="run-detector-") + "/detector"
    an.fit_post_detector(exported).save(spark, path)
    detector = FittedForest.load(spark, path)
    want = {r["row_id"]: (r["anomaly_score"], r["is_anomaly"]) for r in an.post_anomalies(exported).collect()}
    again = with_engagement_ratios(exported).select("row_id", detector.score(spark).alias("s"))
    assert {r["row_id"]: (r["s"], r["s"] < 0) for r in again.collect()} == want

    # The same counts as feed captures; post "0" is captured again later, post "1" has lost its likes.
    base = feed.limit(1).drop("feed_seq", "id", "likesCount", "commentsCount", "videoPlayCount", "received_at")
    rows = exported.select(F.col("row_id").alias("feed_seq"), F.col("row_id").cast("string").alias("id"),
                           *[F.col(c).cast("long") for c in ("likesCount", "commentsCount", "videoPlayCount")],
                           F.lit("2025-01-01").cast("timestamp_ntz").alias("received_at"))
    later = [(1000, "0", 9_000_000, 1, 2), (1001, "1", None, 3, 4), (1002, "2", 5, None, None)]
    later = spark.createDataFrame(later, "feed_seq long, id string, likesCount long, commentsCount long, videoPlayCount long").withColumn(
        "received_at", F.expr("timestamp_ntz'2025-01-02' - make_interval(0, 0, 0, if(id = '2', 9, 0))"))
    captures = rows.unionByName(later).crossJoin(base).select(*feed.columns)
    got = {r["id"]: (r["anomaly_score"], r["is_anomaly"]) for r in
           sc.read_scores(spark, in_two_runs(spark, captures, lambda f: sc.score_captures(f, detector))).collect()}
    expected = {str(k): v for k, v in want.items() if k != 1} | {"0": want[400]}
    assert got == expected


def test_a_detector_needs_rows(spark):
    with pytest.raises(ValueError, match="without rows"):
        an.fit_post_detector(posts(spark, []))
