"""Outlier category rules on hand-made scored tables, each one non-empty."""

from __future__ import annotations

from postpulse.plans.anomalies import AnomalyRun, anomaly_summary, finding_details, top_findings
from postpulse.plans.dashboards import likes_vs_engagement, top_outlier_authors
from postpulse.settings import DEFAULT_SETTINGS

POSTS = ("row_id bigint, ownerUsername string, likesCount double, commentsCount double, "
         "videoPlayCount double, engagement_rate double, play_rate double, like_category string, "
         "nationality string, videoDuration double, videoUrl string, hashtags array<string>, "
         "anomaly_score double, is_anomaly boolean, has_popular boolean")
USERS = ("ownerUsername string, avg_likes double, post_count bigint, avg_comments double, "
         "avg_plays double, likes_variation_coeff double, avg_engagement_rate double, all_viral boolean, "
         "nationality string, max_likes double, anomaly_score double, is_anomaly boolean")
CONTENT = ("row_id bigint, ownerUsername string, caption_length int, hashtag_count int, likesCount double, "
           "commentsCount double, videoPlayCount double, videoDuration double, likes_per_play double, "
           "like_category string, hashtags array<string>, nationality string, videoUrl string, "
           "content_anomaly_score double, is_content_anomaly boolean")


def _post(row_id, likes, tier, popular, outlier, tags=("#a",)):
    return (row_id, f"u{row_id}", likes, 1.0, 10.0, 0.1, 0.2, tier, "International", 3.0, None,
            list(tags), -0.1 * row_id if outlier else 0.1, outlier, popular)


def _run(spark):
    posts = spark.createDataFrame([
        _post(1, 200_000.0, "Viral", False, True),
        _post(2, 1.0, "Very Low", True, True),
        _post(3, 50.0, "Very Low", True, True),
        _post(4, 200_000.0, "Viral", True, False),
        _post(5, 20_000.0, "Viral", False, True, tags=()),
    ], POSTS)
    users = spark.createDataFrame([
        ("few", 10.0, 2, 9.0, 0.0, 0.1, 0.9, False, "Iranian", 12.0, -0.3, True),
        ("viral", 20000.0, 9, 1.0, 0.0, 0.1, 0.0001, True, "Iranian", 30000.0, -0.2, True),
        ("other", 300.0, 40, 1.0, 0.0, 0.1, 0.0033, False, "International", 500.0, -0.1, True),
        ("calm", 300.0, 40, 1.0, 0.0, 0.1, 0.0033, False, "International", 500.0, 0.1, False),
    ], USERS)
    content = spark.createDataFrame([
        (1, "a", 10, 1, 20_000.0, 1.0, 5.0, 3.0, 0.1, "Viral", ["#a"], "Iranian", None, -0.5, True),
        (2, "b", 10, 0, 200_000.0, 1.0, 5.0, 30.0, 0.1, "Viral", [], "Iranian", None, -0.4, True),
        (3, "c", 10, 1, 50.0, 1.0, 5.0, 30.0, 0.1, "Very Low", ["#a"], "Iranian", None, -0.3, True),
        (4, "d", 10, 1, 20_000.0, 1.0, 5.0, 3.0, 0.1, "Viral", ["#a"], "Iranian", None, 0.2, False),
    ], CONTENT)
    threshold = 0.5
    return AnomalyRun(posts, users, content, threshold, DEFAULT_SETTINGS)


def _ids(df, key):
    return sorted(r[key] for r in df.collect())


def test_post_categories(spark):
    run = _run(spark)
    assert _ids(run.category("high_like_outliers"), "row_id") == [1]
    assert _ids(run.category("viral_without_popular_tags"), "row_id") == [1, 5]
    assert _ids(run.category("low_like_outliers"), "row_id") == [2]
    assert _ids(run.category("popular_tags_low_performance"), "row_id") == [2, 3]


def test_user_categories(spark):
    run = _run(spark)
    assert _ids(run.category("low_activity_high_engagement"), "ownerUsername") == ["few"]
    assert _ids(run.category("all_viral_users"), "ownerUsername") == ["viral"]
    assert _ids(run.category("other_user_outliers"), "ownerUsername") == ["other"]


def test_content_categories(spark):
    run = _run(spark)
    assert _ids(run.category("short_viral_videos"), "row_id") == [1]
    assert _ids(run.category("untagged_high_likes"), "row_id") == [2]
    assert _ids(run.category("other_content_outliers"), "row_id") == [3]


def test_summary_and_top_findings(spark):
    run = _run(spark)
    summary = {(r["detector"], r["category"]): r for r in anomaly_summary(run).collect()}
    assert len(summary) == 10
    assert summary[("posts", "high_like_outliers")]["outliers"] == 4
    assert summary[("posts", "high_like_outliers")]["outlier_pct"] == 80.0
    assert summary[("users", "other_user_outliers")]["category_rows"] == 1
    top = top_findings(run).collect()
    assert {r["category"] for r in top} == {
        "high_like_outliers", "viral_without_popular_tags", "low_like_outliers",
        "popular_tags_low_performance", "low_activity_high_engagement", "all_viral_users",
        "short_viral_videos", "untagged_high_likes"}
    ranks = sorted((r["rank"], r["item_key"]) for r in top if r["category"] == "viral_without_popular_tags")
    assert ranks == [(1, "5"), (2, "1")]


def test_finding_details_rank_and_describe_every_finding(spark):
    rows = {(r["category"], r["rank"]): r for r in finding_details(_run(spark)).collect()}
    assert len(rows) == 12
    best = rows["viral_without_popular_tags", 1]
    assert (best["item_key"], best["identifier"], best["main_metric"], best["score_text"]) == (
        "5", "@u5", "Likes: 20,000.00", "-0.500")
    assert best["details"] == ("Comments: 1.00; Plays: 10.00; Engagement rate: 0.10; Play rate: 0.20; "
                               "Nationality: International; Duration: 3.00")
    assert rows["viral_without_popular_tags", 2]["details"].endswith("Hashtags: #a")
    user = rows["low_activity_high_engagement", 1]
    assert user["main_metric"] == "Avg likes: 10.00" and user["details"].startswith("Posts: 2; Max likes: 12.00")


def test_findings_of_the_detectors_that_ran(spark):
    whole = _run(spark)
    some = AnomalyRun(None, whole.users, None, whole.threshold, whole.settings)
    assert {r["detector"] for r in some.findings().collect()} == {"users"}
    assert anomaly_summary(some).count() == 3


def test_outlier_charts(spark):
    posts = _run(spark).posts
    assert {tuple(r) for r in likes_vs_engagement(posts).collect()} == {
        (1, 200_000.0, 0.1, True), (2, 1.0, 0.1, True), (3, 50.0, 0.1, True), (4, 200_000.0, 0.1, False), (5, 20_000.0, 0.1, True)}
    twice = posts.unionByName(posts.where("row_id = 3"))
    assert [tuple(r) for r in top_outlier_authors(twice).collect()] == [(1, "u3", 2), (2, "u1", 1), (3, "u2", 1), (4, "u5", 1)]
