"""Ready-made jobs: each takes a SparkSession and the folder holding the
input tables (``<dir>/<table>.parquet``) and returns a DataFrame.

Jobs that write (raw and processed posts, pattern files, findings, whole
runs, tables fed by streams) put their outputs under a fresh folder inside
the session's shared ``spark.checkpoint.dir`` (or its warehouse location)
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.forest import FittedForest
from postpulse.plans import anomalies as an
from postpulse.plans import dashboards as db
from postpulse.plans import fraud as fr
from postpulse.plans import ingest as ing
from postpulse.plans import patterns as pt
from postpulse.plans import prepare as pr
from postpulse.plans import profiles as pf
from postpulse.plans import explanations as exp
from postpulse.plans import forecasts as fc
from postpulse.plans import like_levels as lv
from postpulse.plans import suggestions as sg
from postpulse.plans.feed_posts import prepare_feed_posts as prepared_feed
from postpulse.plans.pipeline import run_analysis as run_whole_analysis
from postpulse.plans.pipeline import run_feed_analysis as run_whole_feed_analysis
from postpulse.session import materialize, scratch_path
from postpulse.settings import DEFAULT_SETTINGS
from postpulse.sources import current_posts as cp
from postpulse.sources import exports as ex
from postpulse.sources import sinks
from postpulse.streaming import feed as fd
from postpulse.streaming import scores as sc

DEFAULT_RUN_ID = "latest"
S = DEFAULT_SETTINGS


def raw_posts(spark: SparkSession, root: str) -> DataFrame:
    return ex.read_raw_posts(spark, root)


def processed_posts(spark: SparkSession, root: str) -> DataFrame:
    return pr.prepare_posts(raw_posts(spark, root), ex.read_like_tiers(spark, root), S)


# ------------------------------------------------------------ loading and preparation

def load_export_posts(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw posts table and the report of exports lacking the sheet;
    return the raw posts read back."""
    out = scratch_path(spark, "raw_posts")
    raw_posts(spark, root).write.mode("overwrite").parquet(f"{out}/posts")
    exports_missing_videos_sheet(spark, root).write.mode("overwrite").parquet(f"{out}/missing_sheet")
    return spark.read.parquet(f"{out}/posts")


def exports_missing_videos_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Exports whose sheet list lacks 'videos', with their sheet names."""
    return ex.files_missing_sheet(ex.read_export_files(spark, root))


def prepare_posts(spark: SparkSession, root: str) -> DataFrame:
    """Write the processed posts table (failing on empty input or result) and
    return it read back."""
    prepared = pr.prepare_posts(raw_posts(spark, root), ex.read_like_tiers(spark, root), S,
                                check_nonempty=True)
    out = scratch_path(spark, "processed_posts")
    prepared.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def coerce_metrics(spark: SparkSession, root: str) -> DataFrame:
    return pr.coerce_metrics(raw_posts(spark, root))


def time_features(spark: SparkSession, root: str) -> DataFrame:
    return pr.time_features(raw_posts(spark, root))


def extract_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return pr.hashtag_lists(raw_posts(spark, root))


def has_persian_script(spark: SparkSession, root: str) -> DataFrame:
    return pr.persian_script_flags(raw_posts(spark, root))


def label_nationality(spark: SparkSession, root: str) -> DataFrame:
    return pr.nationality_labels(raw_posts(spark, root), S)


def engagement_ratios(spark: SparkSession, root: str) -> DataFrame:
    return pr.engagement_ratios(processed_posts(spark, root))


def content_features(spark: SparkSession, root: str) -> DataFrame:
    return pr.content_features(processed_posts(spark, root))


def general_stats(spark: SparkSession, root: str) -> DataFrame:
    return db.general_stats(raw_posts(spark, root))


def export_load_audit(spark: SparkSession, root: str) -> DataFrame:
    return ing.export_load_audit(ex.read_export_files(spark, root), raw_posts(spark, root))


def current_posts_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Add every export to a current-posts table in the shared folder and read
    each post's latest row back."""
    table = scratch_path(spark, "current_posts")
    cp.apply_export_batch(spark, table, ex.read_raw_posts(spark, root, keep_loaded_at=True))
    return cp.read_current_posts(spark, table)


def feed_vs_export_drift(spark: SparkSession, root: str) -> DataFrame:
    """Likes of each post in both the exports and the feed, from the latest
    row of each source, to audit the two ingestion paths."""
    raw = ex.read_raw_posts(spark, root, keep_loaded_at=True)
    feed = spark.read.schema(fd.FEED_SCHEMA).parquet(ex.table_path(root, "post_feed"))
    return ing.feed_export_drift(raw, fd.latest_captures(feed))


def upsert_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows the current-posts merge sets aside: null or non-digit ids."""
    table = scratch_path(spark, "current_posts")
    cp.apply_export_batch(spark, table, ex.read_raw_posts(spark, root, keep_loaded_at=True))
    return cp.read_quarantine(spark, table).select("row_id", "export_id", "id", "loaded_at")


def post_like_gains(spark: SparkSession, root: str) -> DataFrame:
    """Likes that each post gained from one export to the next, and how fast."""
    return ing.post_like_gains(ex.read_raw_posts(spark, root, keep_loaded_at=True))


def like_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """When each account's usual number of likes changed most, each post counted at its latest export."""
    latest, _ = ing.current_versions(ex.read_raw_posts(spark, root, keep_loaded_at=True))
    return lv.like_level_shifts(processed_posts(spark, root).join(latest.select("row_id"), "row_id", "left_semi"), S)


def forecast_post_likes(spark: SparkSession, root: str) -> DataFrame:
    """Learn likes from the first four fifths of the posts by time, save the model, and compare the
    later posts with what the saved model expects of them."""
    past, later = fc.split_by_time(processed_posts(spark, root), S)
    if past.isEmpty():
        return later.selectExpr("row_id", "likesCount", "likesCount as expected_likes", "likesCount as performance")
    path = scratch_path(spark, "like_forecast")
    fc.learn_likes(past, S).save(path)
    return fc.LikeForecast.load(spark, path).forecast(later)


# ------------------------------------------------------------ baskets and patterns

def suggest_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags that each account could add, from accounts with similar ones."""
    return sg.suggest_hashtags(processed_posts(spark, root), S)


def hashtag_baskets(spark: SparkSession, root: str) -> DataFrame:
    return pt.hashtag_baskets(processed_posts(spark, root), S)


def user_baskets(spark: SparkSession, root: str) -> DataFrame:
    return pt.user_baskets(processed_posts(spark, root), S)


def temporal_baskets(spark: SparkSession, root: str) -> DataFrame:
    return pt.temporal_baskets(processed_posts(spark, root), S)


def hashtag_patterns(spark: SparkSession, root: str) -> DataFrame:
    return pt.hashtag_patterns(processed_posts(spark, root), S)


def pattern_lift(spark: SparkSession, root: str) -> DataFrame:
    """Confidence and lift of the hashtag patterns' one-item rules."""
    return pt.pattern_lift(pt.hashtag_patterns(processed_posts(spark, root), S))


def user_patterns(spark: SparkSession, root: str) -> DataFrame:
    return pt.user_patterns(processed_posts(spark, root), S)


def temporal_patterns(spark: SparkSession, root: str) -> DataFrame:
    return pt.temporal_patterns(processed_posts(spark, root), S)


def brand_itemsets(spark: SparkSession, root: str) -> DataFrame:
    lineitem = spark.read.parquet(ex.table_path(root, "lineitem"))
    part = spark.read.parquet(ex.table_path(root, "part"))
    return pt.brand_itemsets(lineitem, part, S)


def _families(posts: DataFrame) -> dict[str, DataFrame]:
    return {
        "hashtags": pt.hashtag_patterns(posts, S),
        "users": pt.user_patterns(posts, S),
        "temporal": pt.temporal_patterns(posts, S),
    }


def write_patterns(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "patterns")
    sinks.write_patterns(_families(materialize(processed_posts(spark, root))), out, DEFAULT_RUN_ID)
    return sinks.read_patterns(spark, out, DEFAULT_RUN_ID)


def top_patterns(spark: SparkSession, root: str) -> DataFrame:
    return db.top_patterns(_families(materialize(processed_posts(spark, root))))


def top_patterns_by_size(spark: SparkSession, root: str) -> DataFrame:
    return db.top_patterns_by_size(hashtag_patterns(spark, root), S)


# ------------------------------------------------------------ accounts and tags

def modal_hour(spark: SparkSession, root: str) -> DataFrame:
    return pf.modal_hour(processed_posts(spark, root))


def popular_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return pf.popular_hashtags(processed_posts(spark, root), S)


def has_popular_hashtag(spark: SparkSession, root: str) -> DataFrame:
    return pf.has_popular_hashtag(processed_posts(spark, root), S)


def attach_nationality(spark: SparkSession, root: str) -> DataFrame:
    return pf.attach_nationality(processed_posts(spark, root))


def user_stats(spark: SparkSession, root: str) -> DataFrame:
    return pf.user_stats(processed_posts(spark, root))


def fraud_metrics(spark: SparkSession, root: str) -> DataFrame:
    return pf.fraud_metrics(processed_posts(spark, root), S)


def account_growth(spark: SparkSession, root: str) -> DataFrame:
    """Weekly posts and likes of each account against its previous week."""
    return fr.account_growth(processed_posts(spark, root), S)


def engagement_threshold(spark: SparkSession, root: str) -> DataFrame:
    return pf.engagement_threshold(materialize(user_stats(spark, root)), S)


def approx_engagement_threshold(spark: SparkSession, root: str) -> DataFrame:
    return pf.approx_engagement_threshold(user_stats(spark, root), S)


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    return pf.user_profiles(processed_posts(spark, root), S)


# ------------------------------------------------------------ fraud rules

def _rule(spark: SparkSession, root: str, rule: str) -> DataFrame:
    return fr.rule_matches(fraud_metrics(spark, root), rule, S)


def consistent_likes(spark: SparkSession, root: str) -> DataFrame:
    return _rule(spark, root, "consistent_likes")


def like_fraud(spark: SparkSession, root: str) -> DataFrame:
    return _rule(spark, root, "like_fraud")


def view_fraud(spark: SparkSession, root: str) -> DataFrame:
    return _rule(spark, root, "view_fraud")


def like_spikes(spark: SparkSession, root: str) -> DataFrame:
    return _rule(spark, root, "like_spikes")


def comment_fraud(spark: SparkSession, root: str) -> DataFrame:
    return _rule(spark, root, "comment_fraud")


def suspicious_users(spark: SparkSession, root: str) -> DataFrame:
    return fr.suspicious_users(fraud_metrics(spark, root), S)


def monthly_fraud_changes(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that became suspicious, stayed so or were cleared, month by month."""
    return fr.monthly_fraud_changes(processed_posts(spark, root), ex.read_export_files(spark, root), S)


def fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    return fr.fraud_summary(fraud_metrics(spark, root), S)


# ------------------------------------------------------------ dashboards

def likes_histogram(spark: SparkSession, root: str) -> DataFrame:
    return db.likes_histogram(processed_posts(spark, root), S)


def duration_vs_likes(spark: SparkSession, root: str) -> DataFrame:
    return db.duration_vs_likes(processed_posts(spark, root), S)


def posts_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return db.posts_by_hour(processed_posts(spark, root))


def likes_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return db.likes_by_weekday(processed_posts(spark, root))


def top_users_by_nationality(spark: SparkSession, root: str) -> DataFrame:
    return db.top_users_by_nationality(processed_posts(spark, root), S)


def top_users_by_likes(spark: SparkSession, root: str) -> DataFrame:
    return db.top_users_by_likes(processed_posts(spark, root), S)


def nationality_share(spark: SparkSession, root: str) -> DataFrame:
    return db.nationality_share(processed_posts(spark, root))


def like_category_counts(spark: SparkSession, root: str) -> DataFrame:
    return db.like_category_counts(processed_posts(spark, root), ex.read_like_tiers(spark, root))


def top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return db.top_hashtags(processed_posts(spark, root), S)


def posting_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Posts and mean likes per weekday and hour, every cell listed."""
    return db.posting_heatmap(processed_posts(spark, root))


def rising_tags(spark: SparkSession, root: str) -> DataFrame:
    """Per hashtag, posts of the latest four weeks against the four weeks before."""
    return db.rising_tags(processed_posts(spark, root), S)


def media_type_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per media type (Video, Image, Sidecar, ...): posts, share and mean engagement."""
    return db.media_type_performance(processed_posts(spark, root), S)


def tag_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per hashtag used by enough posts: posts, mean likes, engagement, viral share."""
    return db.tag_performance(processed_posts(spark, root), S)


# ------------------------------------------------------------ detectors

def post_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return an.post_anomalies(processed_posts(spark, root), S)


def explain_post_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Which features made each outlier post one, and by how much."""
    return exp.explain_post_anomalies(processed_posts(spark, root), S)


def user_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return an.user_anomalies(processed_posts(spark, root), S)


def content_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return an.content_anomalies(processed_posts(spark, root), S)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    return an.standardize_features(processed_posts(spark, root))


def _run(spark: SparkSession, root: str, *detectors: str) -> an.AnomalyRun:
    posts = materialize(processed_posts(spark, root))
    return an.AnomalyRun.compute(posts, S, detectors or ("posts", "users", "content"))


def high_like_outliers(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "posts").category("high_like_outliers")


def viral_without_popular_tags(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "posts").category("viral_without_popular_tags")


def low_like_outliers(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "posts").category("low_like_outliers")


def popular_tags_low_performance(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "posts").category("popular_tags_low_performance")


def low_activity_high_engagement(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "users").category("low_activity_high_engagement")


def all_viral_users(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "users").category("all_viral_users")


def other_user_outliers(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "users").category("other_user_outliers")


def short_viral_videos(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "content").category("short_viral_videos")


def untagged_high_likes(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "content").category("untagged_high_likes")


def other_content_outliers(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "content").category("other_content_outliers")


def likes_vs_engagement(spark: SparkSession, root: str) -> DataFrame:
    return db.likes_vs_engagement(_run(spark, root, "posts").posts)


def top_outlier_authors(spark: SparkSession, root: str) -> DataFrame:
    return db.top_outlier_authors(_run(spark, root, "posts").posts, S)


def anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    return an.anomaly_summary(_run(spark, root))


def top_findings(spark: SparkSession, root: str) -> DataFrame:
    return an.top_findings(_run(spark, root))


def finding_details(spark: SparkSession, root: str) -> DataFrame:
    return an.finding_details(_run(spark, root))


def write_findings(spark: SparkSession, root: str) -> DataFrame:
    posts = materialize(processed_posts(spark, root))
    run = an.AnomalyRun.compute(posts, S)
    out = scratch_path(spark, "findings")
    sinks.write_findings(run.findings(), out, DEFAULT_RUN_ID)
    sinks.write_summary(an.anomaly_summary(run), out, "anomaly_summary", DEFAULT_RUN_ID)
    sinks.write_summary(fr.fraud_summary(pf.fraud_metrics(posts, S), S), out, "fraud_summary",
                        DEFAULT_RUN_ID)
    return sinks.read_findings(spark, out, DEFAULT_RUN_ID)


def run_analysis(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "runs")
    return run_whole_analysis(ex.read_export_files(spark, root), ex.read_post_rows(spark, root),
                              ex.read_like_tiers(spark, root), out, DEFAULT_RUN_ID, S)


# ------------------------------------------------------------ feed streams

def _feed_stream(spark: SparkSession, root: str) -> DataFrame:
    return fd.read_feed_stream(spark, f"{root}/post_feed.parquet*")


def _captures(spark: SparkSession, root: str) -> DataFrame:
    """The whole feed, read as a stream into a table of captures."""
    base = scratch_path(spark, "feed")
    fd.start_append(_feed_stream(spark, root), f"{base}/captures", f"{base}/checkpoint").awaitTermination()
    return fd.read_captures(spark, f"{base}/captures")


def feed_posts_stream(spark: SparkSession, root: str) -> DataFrame:
    return fd.latest_captures(_captures(spark, root))


def feed_user_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    return fd.user_totals(fd.latest_captures(_captures(spark, root)))


def feed_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows that the hourly hashtag trends leave out as late."""
    return fd.late_rows(_captures(spark, root)).agg(F.count(F.lit(1)).alias("late_rows"))


def feed_hashtag_trends_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "feed_trends")
    fd.start_append(fd.hourly_tag_posts(_feed_stream(spark, root)), f"{base}/uses", f"{base}/checkpoint").awaitTermination()
    return fd.read_hashtag_trends(spark, f"{base}/uses")


def prepare_feed_posts(spark: SparkSession, root: str) -> DataFrame:
    """Processed posts of the feed, each at its latest capture."""
    return prepared_feed(_captures(spark, root), ex.read_like_tiers(spark, root), S)


def run_feed_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The whole analysis on the feed's posts."""
    return run_whole_feed_analysis(_captures(spark, root), ex.read_like_tiers(spark, root), scratch_path(spark, "runs"), DEFAULT_RUN_ID, S)


def score_feed_posts(spark: SparkSession, root: str) -> DataFrame:
    """Fit the post detector on exported posts, save it, and score the feed's posts with the saved
    model as they arrive."""
    base = scratch_path(spark, "feed_scores")
    an.fit_post_detector(processed_posts(spark, root), S).save(spark, f"{base}/detector")
    scored = sc.score_captures(_feed_stream(spark, root), FittedForest.load(spark, f"{base}/detector"))
    fd.start_append(scored, f"{base}/scores", f"{base}/checkpoint").awaitTermination()
    return sc.read_scores(spark, f"{base}/scores")
