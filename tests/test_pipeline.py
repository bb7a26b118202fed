"""The whole run and the per-run writers."""

from __future__ import annotations

import tempfile

from conftest import data_dir
from postpulse.plans.pipeline import STAGES, run_analysis
from postpulse.sources import exports as ex
from postpulse.sources import sinks


def test_whole_run_reports_every_stage_and_reruns_replace(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-pipeline-")
    args = (ex.read_export_files(spark, root), ex.read_post_rows(spark, root), ex.read_like_tiers(spark, root))
    first = {r["stage"]: r for r in run_analysis(*args, out, "r1").collect()}
    assert set(first) == set(STAGES)
    assert all(r["status"] == "ok" for r in first.values())
    findings = sinks.read_findings(spark, out, "r1").count()
    patterns = sinks.read_patterns(spark, out, "r1").count()
    again = {r["stage"]: r["rows"] for r in run_analysis(*args, out, "r1").collect()}
    assert again == {k: v["rows"] for k, v in first.items()}
    assert sinks.read_findings(spark, out, "r1").count() == findings
    assert sinks.read_patterns(spark, out, "r1").count() == patterns


def test_failed_detector_keeps_the_others_and_leaves_no_old_rows(spark, monkeypatch):
    from postpulse.plans import pipeline

    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-failing-")
    args = (ex.read_export_files(spark, root), ex.read_post_rows(spark, root), ex.read_like_tiers(spark, root), out, "r")
    run_analysis(*args)
    whole = sinks.read_findings(spark, out, "r").groupBy("detector").count().collect()
    counts = {r["detector"]: r["count"] for r in whole}
    assert set(counts) == {"posts", "users", "content"}

    def fail(*_):
        raise RuntimeError("made to fail by the test")

    monkeypatch.setattr(pipeline, "scored_content", fail)
    monkeypatch.setattr(pipeline, "write_patterns", fail)
    report = {r["stage"]: (r["status"], r["rows"]) for r in run_analysis(*args).collect()}
    assert {s for s, (status, _) in report.items() if status == "failed"} == {
        "content_anomalies", "hashtag_patterns", "user_patterns", "temporal_patterns"}
    left = {r["detector"]: r["count"] for r in sinks.read_findings(spark, out, "r").groupBy("detector").count().collect()}
    assert left == {d: counts[d] for d in ("posts", "users")}
    assert sinks.read_patterns(spark, out, "r").count() == 0
    assert sinks.read_run(spark, out, "content_anomalies", "r").count() == 0
    assert sinks.read_run(spark, out, "anomaly_summary", "r").select("detector").distinct().count() == 2


def test_empty_input_stops_after_preparation(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-empty-")
    rows = ex.read_post_rows(spark, root).limit(0)
    got = run_analysis(ex.read_export_files(spark, root), rows, ex.read_like_tiers(spark, root), out, "e").collect()
    assert [(r["stage"], r["status"], r["rows"]) for r in got] == [("prepare_posts", "failed", 0)]


def test_results_do_not_depend_on_partitioning(spark):
    from compare import diff_frames
    from postpulse.plans.patterns import hashtag_patterns
    from postpulse.plans.prepare import prepare_posts
    from postpulse.plans.profiles import user_stats

    root = data_dir("sf0.001")
    raw = ex.read_raw_posts(spark, root)
    tiers = ex.read_like_tiers(spark, root)
    one = prepare_posts(raw.coalesce(1), tiers)
    many = prepare_posts(raw.repartition(13), tiers)
    for build in (hashtag_patterns, user_stats):
        a, b = build(one).toPandas(), build(many).toPandas()
        a = a.drop(columns=[c for c in a.columns if c == "items"])
        b = b.drop(columns=[c for c in b.columns if c == "items"])
        assert not diff_frames(a, b)


def test_absent_columns_warn_and_fall_back(spark):
    import warnings

    from helpers import raw_posts, tiers
    from postpulse.plans.prepare import prepare_posts

    raw = raw_posts(spark, [{"ownerUsername": "a", "likesCount": "5", "caption": "سلام"}]).drop("hashtags")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        row = prepare_posts(raw, tiers(spark)).first()
    assert any("hashtags" in str(w.message) for w in caught)
    assert row["nationality"] == "Unknown" and row["hashtags"] == []


def test_absent_time_column_marks_posts(spark):
    from helpers import raw_posts, tiers
    from postpulse.plans.dashboards import posts_by_hour
    from postpulse.plans.patterns import temporal_baskets
    from postpulse.plans.prepare import prepare_posts

    raw = raw_posts(spark, [{"ownerUsername": "a", "likesCount": "5"}]).drop("timestamp")
    posts = prepare_posts(raw, tiers(spark))
    row = posts.first()
    assert (row["hour"], row["day_of_week"], row["timestamp"]) == (-1, "Unknown", None)
    assert posts_by_hour(posts).count() == 0
    assert temporal_baskets(posts).count() == 0


def test_absent_likes_and_ids_keep_every_post(spark):
    from helpers import raw_posts, tiers
    from postpulse.plans.prepare import prepare_posts
    from postpulse.plans.profiles import fraud_metrics

    raw = raw_posts(spark, [{"ownerUsername": "a", "commentsCount": "5"}, {"ownerUsername": "a"}]).drop("likesCount", "id")
    posts = prepare_posts(raw, tiers(spark))
    assert [r["like_category"] for r in posts.collect()] == ["Unknown", "Unknown"]
    assert fraud_metrics(posts).first()["post_count"] == 2


def test_typed_posts_run_through_preparation_miner_and_detector(spark):
    from datetime import datetime

    from helpers import tiers
    from postpulse.plans.anomalies import post_anomalies
    from postpulse.plans.patterns import hashtag_patterns
    from postpulse.plans.prepare import prepare_posts

    schema = ("row_id bigint, export_id bigint, id string, ownerUsername string, likesCount bigint, commentsCount bigint, "
              "videoPlayCount bigint, videoViewCount bigint, videoDuration double, caption string, hashtags array<string>, "
              "timestamp timestamp_ntz, type string, videoUrl array<struct<url:string>>")
    # Posts made up for the test; the last one is far from the others.
    rows = [(i, 1, str(i), f"u{i}", 100 + i % 7, 3, 500, 500, 9.5, "text", ["#Latte", "it's", "", None], datetime(2024, 5, 6, 7, 8, 9),
             "Video", [("x/1",), (None,), ("x/2",)]) for i in range(60)]
    rows.append((60, 1, "60", "far", 900_000, 80_000, 5, 5, 9.5, None, None, None, "Image", []))
    posts = prepare_posts(spark.createDataFrame(rows, schema), tiers(spark))
    first, last = posts.where("row_id = 0").first(), posts.where("row_id = 60").first()
    assert (first["hashtags"], first["videoUrl"], first["hour"]) == (["#latte", "#it's"], "x/1; x/2", 7)
    assert (first["likesCount"], first["videoDuration"]) == (100.0, 9.5)
    assert (last["hashtags"], last["videoUrl"], last["timestamp"]) == ([], None, None)
    tags = {r["itemset"] for r in hashtag_patterns(posts).collect() if "performance" not in r["itemset"]}
    assert tags == {"#latte", "#it's", "#it's + #latte"}
    assert post_anomalies(posts).orderBy("anomaly_score").first()["row_id"] == 60


def test_posts_without_likes_get_every_summary_and_reasons(spark):
    from helpers import raw_posts, tiers
    from postpulse.plans.pipeline import run_analysis_on_raw

    rows = [{"id": i, "ownerUsername": f"u{i % 5}", "commentsCount": i % 9, "videoPlayCount": 100 + i % 7, "caption": "x" * (i % 5),
             "hashtags": "#a #b", "timestamp": "2025-01-01 10:00:00", "type": "Video"} for i in range(40)]
    out = tempfile.mkdtemp(prefix="run-nolikes-")
    raw = raw_posts(spark, rows)
    status = {r["stage"]: r["status"] for r in run_analysis_on_raw(raw.drop("likesCount"), tiers(spark), out, "r").collect()}
    assert status == dict.fromkeys(STAGES, "ok")
    tables = {t: spark.read.parquet(sinks.run_location(out, t, "r")) for t in ("general_stats", "top_patterns", "anomaly_summary", "fraud_summary")}
    assert tuple(tables["general_stats"].first())[:2] == (40, 40)
    assert all(t.count() for t in tables.values())

    few = run_analysis_on_raw(raw.drop("likesCount", "commentsCount"), tiers(spark), out, "few").collect()
    assert [r["stage"] for r in few if r["status"] == "failed"] == ["post_anomalies"]
    reasons = {r["stage"]: r["reason"] for r in spark.read.parquet(sinks.run_location(out, "stage_report", "few")).collect()}
    assert "two features" in reasons["post_anomalies"] and reasons["user_anomalies"] is None


def test_feed_analysis_counts_each_post_once(spark):
    from postpulse import jobs
    from postpulse.plans.pipeline import run_feed_analysis
    from postpulse.streaming.feed import FEED_SCHEMA

    root, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-feedrun-")
    feed = spark.read.schema(FEED_SCHEMA).parquet(ex.table_path(root, "post_feed"))
    repeated = feed.unionByName(feed.limit(20))
    report = {r["stage"]: (r["status"], r["rows"]) for r in run_feed_analysis(repeated, ex.read_like_tiers(spark, root), out, "r").collect()}
    assert [s for s, _ in report.values()] == ["ok"] * len(STAGES)
    assert report["prepare_posts"][1] == report["post_anomalies"][1] == jobs.prepare_feed_posts(spark, root).count()


def test_stored_steps_are_deleted_after_success_and_failure(spark):
    import os

    from postpulse.session import materialize, output_root, temporary_tables

    steps = output_root(spark).removeprefix("file:") + "/steps"
    before = set(os.listdir(steps)) if os.path.isdir(steps) else set()
    with temporary_tables(spark):
        kept = materialize(materialize(spark.range(5)), "kept", keep=True)
    try:
        with temporary_tables(spark):
            materialize(spark.range(3))
            raise KeyError("stop")
    except KeyError:
        pass
    assert set(os.listdir(steps)) - before == {"kept"} - before
    assert kept.count() == 5
