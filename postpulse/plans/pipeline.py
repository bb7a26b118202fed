"""The whole analysis over one set of exports, as one Spark application.

Preparation is a single narrow stage whose result is written once and read
by every later stage. Each miner and detector runs in its own guard, so a
failing stage is reported and the others still run and write all their
outputs. Every output of the run is written under
``<out_root>/<table>/run_id=<run>/``. A rerun of the same run id replaces those
folders; where a stage fails in the rerun, its tables are left without rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postpulse.plans.anomalies import AnomalyRun, anomaly_summary, scored_content, scored_posts, scored_users
from postpulse.plans.dashboards import general_stats, top_patterns
from postpulse.plans.fraud import fraud_summary
from postpulse.plans.patterns import hashtag_patterns, temporal_patterns, user_patterns
from postpulse.plans.feed_posts import prepare_feed_posts
from postpulse.plans.prepare import EmptyInputError, conform_columns, prepare_posts
from postpulse.plans.profiles import engagement_threshold_value, fraud_metrics
from postpulse.session import materialize, temporary_tables
from postpulse.settings import DEFAULT_SETTINGS, Settings
from postpulse.sources.exports import load_export_posts
from postpulse.sources.sinks import (
    empty_run,
    read_patterns,
    run_location,
    write_findings,
    write_patterns,
    write_summary,
)
from postpulse.streaming.feed import latest_captures

log = logging.getLogger(__name__)

STAGES = (
    "prepare_posts",
    "hashtag_patterns",
    "user_patterns",
    "temporal_patterns",
    "post_anomalies",
    "user_anomalies",
    "content_anomalies",
    "fraud_metrics",
)
DETECTOR_STAGES = {"posts": "post_anomalies", "users": "user_anomalies", "content": "content_anomalies"}
FAMILIES = (("hashtags", "hashtag_patterns", hashtag_patterns),
            ("users", "user_patterns", user_patterns),
            ("temporal", "temporal_patterns", temporal_patterns))
OUTPUT_TABLES = ("posts", "patterns", "top_patterns", *DETECTOR_STAGES.values(), "findings", "anomaly_summary",
                 "fraud_metrics", "fraud_summary", "general_stats", "stage_report")


def _save(df: DataFrame, out_root: str, table: str, run_id: str) -> int:
    df.write.mode("overwrite").parquet(run_location(out_root, table, run_id))
    return df.sparkSession.read.parquet(run_location(out_root, table, run_id)).count()


def run_analysis(
    export_files: DataFrame,
    post_rows: DataFrame,
    tiers: DataFrame,
    out_root: str,
    run_id: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run every stage on the decoded exports and return one
    ``(stage, status, rows)`` row per stage."""
    return run_analysis_on_raw(load_export_posts(export_files, post_rows), tiers, out_root, run_id, settings)


def run_analysis_on_raw(
    raw: DataFrame,
    tiers: DataFrame,
    out_root: str,
    run_id: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run every stage on raw posts from any source (decoded exports, a
    folder of workbooks) and return one ``(stage, status, rows)`` row per
    stage."""
    absent = tuple(conform_columns(raw)[1])
    return analyse(lambda: prepare_posts(raw, tiers, settings, check_nonempty=True), lambda: general_stats(raw),
                   raw.sparkSession, out_root, run_id, settings, absent)


def run_feed_analysis(feed: DataFrame, tiers: DataFrame, out_root: str, run_id: str,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Run every stage on the typed feed, each post counted once at its latest capture. The
    capture's ``feed_seq`` stands for the row number of an export."""

    def prepare() -> DataFrame:
        posts = prepare_feed_posts(feed, tiers, settings).withColumnRenamed("feed_seq", "row_id")
        if posts.isEmpty():
            raise EmptyInputError("no feed post has likes above 0")
        return posts

    latest = latest_captures(feed)
    return analyse(prepare, lambda: general_stats(latest.withColumnRenamed("feed_seq", "row_id")), feed.sparkSession, out_root, run_id, settings)


def analyse(
    prepared: Callable[[], DataFrame],
    stats: Callable[[], DataFrame],
    spark: SparkSession,
    out_root: str,
    run_id: str,
    settings: Settings = DEFAULT_SETTINGS,
    absent: tuple[str, ...] = (),
) -> DataFrame:
    """Run every stage on the processed posts that ``prepared`` gives and write all outputs.

    Returns one ``(stage, status, rows)`` row per stage, and one more for each summary that could not
    be written. The table ``stage_report`` adds the reason of every failure. ``absent`` names the
    columns that the source lacks, so that detectors leave out what cannot be known. Tables
    stored on the way are deleted at the end, also after a failure.
    """
    with temporary_tables(spark):
        report = _analyse(prepared, stats, spark, out_root, run_id, settings, absent)
    write_summary(spark.createDataFrame(report, "stage string, status string, rows bigint, reason string"), out_root, "stage_report", run_id)
    return spark.createDataFrame([r[:3] for r in report], "stage string, status string, rows bigint")


def _analyse(prepared, stats, spark: SparkSession, out_root: str, run_id: str, settings: Settings, absent: tuple[str, ...]) -> list[tuple]:
    reasons: dict[str, str] = {}

    def attempt(name: str, step, *tables: str):
        """What ``step`` returns; if it fails, None, with no rows of an earlier
        run of this id left in the ``tables`` it writes."""
        try:
            return step()
        except Exception as error:
            log.exception("%s failed", name)
            reasons[name] = f"{type(error).__name__}: {error}".split("\n")[0]
            for table in tables:
                empty_run(spark, out_root, table, run_id)
            return None

    def prepare() -> int:
        return _save(prepared(), out_root, "posts", run_id)

    n_posts = attempt("prepare_posts", prepare, *OUTPUT_TABLES)
    if n_posts is None:
        return [("prepare_posts", "failed", 0, reasons["prepare_posts"])]
    posts = spark.read.parquet(run_location(out_root, "posts", run_id))

    def mine(miner) -> DataFrame:
        return materialize(miner(posts, settings))

    def score(detector: str, scorer) -> tuple[DataFrame, int]:
        df = scorer(posts, settings, absent)
        keys = ["ownerUsername"] if detector == "users" else ["row_id"]
        flag = "is_content_anomaly" if detector == "content" else "is_anomaly"
        value = "content_anomaly_score" if detector == "content" else "anomaly_score"
        return df, _save(df.select(*keys, value, flag), out_root, DETECTOR_STAGES[detector], run_id)

    def fraud() -> int:
        rows = _save(fraud_metrics(posts, settings), out_root, "fraud_metrics", run_id)
        metrics = spark.read.parquet(run_location(out_root, "fraud_metrics", run_id))
        write_summary(fraud_summary(metrics, settings), out_root, "fraud_summary", run_id)
        return rows

    # Miners, detectors and fraud rules are independent: their jobs are
    # submitted from parallel threads so small stages overlap on the cluster.
    with ThreadPoolExecutor(max_workers=7) as pool:
        def submit(*call):
            return pool.submit(copy_context().run, *call)

        mining = {family: submit(attempt, stage, partial(mine, miner)) for family, stage, miner in FAMILIES}
        scoring = {d: submit(attempt, DETECTOR_STAGES[d], partial(score, d, scorer), DETECTOR_STAGES[d])
                   for d, scorer in (("posts", scored_posts), ("users", scored_users), ("content", scored_content))}
        fraud_job = submit(attempt, "fraud_metrics", fraud, "fraud_metrics", "fraud_summary")
    families = {family: job.result() for family, job in mining.items() if job.result() is not None}
    scored = {detector: job.result() for detector, job in scoring.items() if job.result() is not None}

    def save_patterns() -> dict[str, int]:
        write_patterns(families, out_root, run_id)
        counts = read_patterns(spark, out_root, run_id).groupBy("family").count().collect()
        return dict.fromkeys(families, 0) | {r["family"]: r["count"] for r in counts}

    def save_findings() -> bool:
        tables = {detector: df for detector, (df, _) in scored.items()}
        users = tables.get("users")
        threshold = engagement_threshold_value(users, settings) if users is not None else None
        found = AnomalyRun(tables.get("posts"), users, tables.get("content"), threshold, settings)
        write_findings(found.findings(), out_root, run_id)
        write_summary(anomaly_summary(found), out_root, "anomaly_summary", run_id)
        return True

    patterns = attempt("writing patterns", save_patterns, "patterns") or {}
    attempt("top_patterns", lambda: write_summary(top_patterns(families), out_root, "top_patterns", run_id), "top_patterns")
    found = attempt("writing findings", save_findings, "findings", "anomaly_summary")
    attempt("general_stats", lambda: write_summary(stats(), out_root, "general_stats", run_id), "general_stats")

    rows = {"prepare_posts": n_posts, "fraud_metrics": fraud_job.result()}
    rows |= {stage: patterns.get(family) for family, stage, _ in FAMILIES}
    rows |= {DETECTOR_STAGES[detector]: n for detector, (_, n) in scored.items() if found}
    written = {"writing patterns": [stage for _, stage, _ in FAMILIES], "writing findings": list(DETECTOR_STAGES.values())}
    for step, stages in written.items():
        if step in reasons:
            reasons |= {stage: reasons.get(stage, reasons[step]) for stage in stages}
            del reasons[step]
    report = [(stage, "failed" if rows.get(stage) is None else "ok", rows.get(stage) or 0, reasons.get(stage)) for stage in STAGES]
    return report + [(name, "failed", 0, reason) for name, reason in reasons.items() if name not in STAGES]
