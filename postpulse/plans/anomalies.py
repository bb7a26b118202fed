"""Isolation-forest detectors for posts, accounts and content, and the
outlier categories, summaries and findings built on them.

Each detector scores every row and flags outliers; categories only ever
look at flagged rows and may overlap. The scored tables are materialised
once per run, so every category, summary and finding of a run sees the
same flags.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.forest import FittedForest, fit_detector, isolation_forest
from postpulse.operators.ranking import full_rank_per_group, top_k_per_group
from postpulse.plans.prepare import with_content_features, with_engagement_ratios
from postpulse.plans.profiles import (
    account_aggregates,
    engagement_threshold_value,
    popular_tag_list,
    user_stats_from,
    with_popular_flag,
)
from postpulse.session import materialize
from postpulse.settings import DEFAULT_SETTINGS, Settings

POST_FEATURES = ["likesCount", "commentsCount", "videoPlayCount", "engagement_rate", "play_rate"]
USER_FEATURES = ["avg_likes", "post_count", "avg_comments", "avg_plays",
                 "likes_variation_coeff", "avg_engagement_rate"]
CONTENT_FEATURES = ["caption_length", "hashtag_count", "likesCount", "commentsCount",
                    "videoPlayCount", "videoDuration", "likes_per_play"]

POST_CATEGORIES = ("high_like_outliers", "viral_without_popular_tags",
                   "low_like_outliers", "popular_tags_low_performance")
USER_CATEGORIES = ("low_activity_high_engagement", "all_viral_users", "other_user_outliers")
CONTENT_CATEGORIES = ("short_viral_videos", "untagged_high_likes", "other_content_outliers")
# Categories made of what the named ones leave over; not reported as top findings.
REMAINDER_CATEGORIES = ("other_user_outliers", "other_content_outliers")

POST_CATEGORY_COLUMNS = ("row_id", "ownerUsername", "likesCount", "like_category", "anomaly_score")
USER_CATEGORY_COLUMNS = ("ownerUsername", "post_count", "avg_likes", "avg_engagement_rate",
                         "anomaly_score")
CONTENT_CATEGORY_COLUMNS = ("row_id", "ownerUsername", "likesCount", "videoDuration",
                            "hashtag_count", "content_anomaly_score")


def _forest(df: DataFrame, keys: list[str], features: list[str], contamination: float,
            settings: Settings, carry: tuple[str, ...], score_col: str, flag_col: str) -> DataFrame:
    return isolation_forest(
        df, keys, features, contamination, seed=settings.seed, n_trees=settings.n_trees,
        max_samples=settings.max_samples, score_col=score_col, flag_col=flag_col, carry=carry,
    )


class TooFewFeatures(ValueError):
    """Raised when fewer than two features of a detector can be told from the posts."""


#: What each feature is computed from, where that is not the column itself.
FEATURE_SOURCES = {
    "engagement_rate": ("likesCount", "commentsCount"), "play_rate": ("likesCount", "videoPlayCount"),
    "likes_per_play": ("likesCount", "videoPlayCount"), "caption_length": ("caption",), "hashtag_count": ("hashtags",),
    "post_count": (), "avg_likes": ("likesCount",), "avg_comments": ("commentsCount",), "avg_plays": ("videoPlayCount",),
    "likes_variation_coeff": ("likesCount",), "avg_engagement_rate": ("likesCount", "commentsCount"),
}


def known_features(features: list[str], absent: tuple[str, ...]) -> list[str]:
    """The features that do not need any of the ``absent`` columns; at least two."""
    known = [f for f in features if not set(FEATURE_SOURCES.get(f, (f,))) & set(absent)]
    if len(known) < 2:
        raise TooFewFeatures(f"a detector needs two features or more, but posts lack {', '.join(absent)}; left: {', '.join(known) or 'none'}")
    return known


def scored_posts(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS, absent: tuple[str, ...] = ()) -> DataFrame:
    """Stored processed posts with engagement ratios, the post detector's
    ``anomaly_score`` / ``is_anomaly`` and the popular-tag flag.

    The popular tags are counted on the scored table, which is already
    materialised, so preparation is not repeated for them. ``absent`` names
    columns that the raw posts lacked; features made from them are left out.
    """
    base = with_engagement_ratios(posts)
    carry = ("ownerUsername", *POST_FEATURES, "like_category", "nationality",
             "videoDuration", "videoUrl", "hashtags")
    scored = _forest(base, ["row_id"], known_features(POST_FEATURES, absent), settings.post_contamination, settings,
                     carry, "anomaly_score", "is_anomaly")
    return with_popular_flag(scored, popular_tag_list(scored, settings))


def post_anomalies(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The post detector's score and flag alone, from the features alone."""
    return _forest(with_engagement_ratios(posts), ["row_id"], POST_FEATURES, settings.post_contamination,
                   settings, (), "anomaly_score", "is_anomaly")


def fit_post_detector(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> FittedForest:
    """The post detector as fitted on ``posts``, to be saved and applied to later posts."""
    return fit_detector(with_engagement_ratios(posts), ["row_id"], POST_FEATURES, settings.post_contamination,
                        settings.seed, settings.n_trees, settings.max_samples)


def scored_users(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS, absent: tuple[str, ...] = ()) -> DataFrame:
    """Per-account statistics with the account detector's score and flag."""
    stats = materialize(user_stats_from(account_aggregates(posts), keep=("all_viral", "nationality")))
    carry = (*USER_FEATURES, "all_viral", "nationality", "max_likes")
    return _forest(stats, ["ownerUsername"], known_features(USER_FEATURES, absent), settings.user_contamination,
                   settings, carry, "anomaly_score", "is_anomaly")


def user_anomalies(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return scored_users(posts, settings).select("ownerUsername", "anomaly_score", "is_anomaly")


def scored_content(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS, absent: tuple[str, ...] = ()) -> DataFrame:
    """Stored processed posts with content features and the content detector's
    ``content_anomaly_score`` / ``is_content_anomaly``."""
    base = with_content_features(with_engagement_ratios(posts))
    carry = ("ownerUsername", *CONTENT_FEATURES, "like_category", "hashtags", "nationality",
             "videoUrl")
    return _forest(base, ["row_id"], known_features(CONTENT_FEATURES, absent), settings.content_contamination, settings,
                   carry, "content_anomaly_score", "is_content_anomaly")


def content_anomalies(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The content detector's score and flag alone, from the features alone."""
    return _forest(with_content_features(with_engagement_ratios(posts)), ["row_id"], CONTENT_FEATURES,
                   settings.content_contamination, settings, (), "content_anomaly_score", "is_content_anomaly")


def standardize_features(posts: DataFrame) -> DataFrame:
    """The post detector's features standardised with population deviation.

    Means and deviations come from one aggregation whose single row is read
    back as literals. A constant feature gives 0.
    """
    from postpulse.functions.numbers import finite_or_zero

    base = with_engagement_ratios(posts).select(
        "row_id", *[finite_or_zero(F.col(c)).alias(c) for c in POST_FEATURES]
    )
    stats = base.agg(
        *[F.avg(c).alias(f"m_{c}") for c in POST_FEATURES],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in POST_FEATURES],
    ).first()

    def scaled(c: str) -> Column:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or sd is None or not sd > 0:
            return F.lit(0.0).alias(c)
        return ((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c)

    return base.select("row_id", *[scaled(c) for c in POST_FEATURES])


# ---------------------------------------------------------------- categories


def post_category_condition(name: str, settings: Settings = DEFAULT_SETTINGS) -> Column:
    likes = F.col("likesCount")
    tier = F.col("like_category")
    conditions = {
        "high_like_outliers": likes > settings.high_likes,
        "viral_without_popular_tags": (tier == "Viral") & ~F.col("has_popular"),
        "low_like_outliers": likes <= settings.low_likes,
        "popular_tags_low_performance": tier.isin("Very Low", "Low") & F.col("has_popular"),
    }
    return F.col("is_anomaly") & F.coalesce(conditions[name], F.lit(False))


def user_category_condition(name: str, threshold: float | None,
                            settings: Settings = DEFAULT_SETTINGS) -> Column:
    low_activity = (F.col("post_count") <= settings.low_activity_posts) & (
        F.col("avg_engagement_rate") >= F.lit(threshold)
    ) if threshold is not None else F.lit(False)
    low_activity = F.coalesce(low_activity, F.lit(False))
    viral = F.coalesce(F.col("all_viral"), F.lit(False))
    conditions = {
        "low_activity_high_engagement": low_activity,
        "all_viral_users": viral,
        "other_user_outliers": ~low_activity & ~viral,
    }
    return F.col("is_anomaly") & conditions[name]


def content_category_condition(name: str, settings: Settings = DEFAULT_SETTINGS) -> Column:
    dur = F.col("videoDuration")
    short_viral = F.coalesce(
        (F.col("like_category") == "Viral") & (dur > 0) & (dur < settings.short_video_seconds),
        F.lit(False),
    )
    untagged = (F.size("hashtags") == 0) & (F.col("likesCount") > settings.high_likes)
    conditions = {
        "short_viral_videos": short_viral,
        "untagged_high_likes": untagged,
        "other_content_outliers": ~short_viral & ~untagged,
    }
    return F.col("is_content_anomaly") & conditions[name]


@dataclass
class AnomalyRun:
    """The three scored tables of one run plus the engagement threshold."""

    posts: DataFrame
    users: DataFrame
    content: DataFrame
    threshold: float | None
    settings: Settings

    @classmethod
    def compute(cls, posts: DataFrame, settings: Settings = DEFAULT_SETTINGS,
                detectors: tuple[str, ...] = ("posts", "users", "content")) -> AnomalyRun:
        """Score with the requested detectors; they are independent, so their
        Spark jobs are submitted from parallel threads and share the cluster."""
        scorers = {"posts": scored_posts, "users": scored_users, "content": scored_content}
        wanted = [d for d in scorers if d in detectors]
        with ThreadPoolExecutor(max_workers=max(1, len(wanted))) as pool:
            futures = {d: pool.submit(scorers[d], posts, settings) for d in wanted}
            done = {d: f.result() for d, f in futures.items()}
        su = done.get("users")
        threshold = engagement_threshold_value(su, settings) if su is not None else None
        return cls(done.get("posts"), su, done.get("content"), threshold, settings)

    def category(self, name: str) -> DataFrame:
        s = self.settings
        if name in POST_CATEGORIES:
            return self.posts.filter(post_category_condition(name, s)).select(*POST_CATEGORY_COLUMNS)
        if name in USER_CATEGORIES:
            cond = user_category_condition(name, self.threshold, s)
            return self.users.filter(cond).select(*USER_CATEGORY_COLUMNS)
        if name in CONTENT_CATEGORIES:
            cond = content_category_condition(name, s)
            return self.content.filter(cond).select(*CONTENT_CATEGORY_COLUMNS)
        raise KeyError(name)

    def detectors(self) -> Iterator[tuple[str, DataFrame, str, dict[str, Column]]]:
        """Name, scored table, flag column and category conditions of each
        detector that was run."""
        s = self.settings
        if self.posts is not None:
            yield "posts", self.posts, "is_anomaly", {n: post_category_condition(n, s) for n in POST_CATEGORIES}
        if self.users is not None:
            yield "users", self.users, "is_anomaly", {
                n: user_category_condition(n, self.threshold, s) for n in USER_CATEGORIES}
        if self.content is not None:
            yield "content", self.content, "is_content_anomaly", {
                n: content_category_condition(n, s) for n in CONTENT_CATEGORIES}

    def findings(self) -> DataFrame:
        """Long table of every category row: detector, category, item key,
        account, main metric, score and the columns behind the details.

        Each scored table is read once; a row appears once for every category
        it falls in.
        """
        parts = []
        for detector, scored, flag, conditions in self.detectors():
            names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in conditions.items()]))
            rows = scored.filter(F.col(flag)).withColumn("category", F.explode(names))
            parts.append(rows.select(F.lit(detector).alias("detector"), "category", *_finding_columns(detector)))
        return reduce(DataFrame.unionByName, parts)


def _finding_columns(detector: str) -> list[Column]:
    if detector == "users":
        item, row, likes = F.col("ownerUsername"), F.lit(None).cast("long"), F.col("avg_likes")
    else:
        item, row, likes = F.col("row_id").cast("string"), F.col("row_id"), F.col("likesCount")
    score = F.col("content_anomaly_score" if detector == "content" else "anomaly_score")
    details = {"posts": _post_details, "users": _user_details, "content": _content_details}[detector]()
    return [item.alias("item_key"), row.alias("row_id"), F.col("ownerUsername"), likes.alias("likes"),
            score.alias("score"), details.alias("details")]


# ---------------------------------------------------------------- details


def _num(label: str, value: Column, decimals: int = 2) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{label}: "), F.format_number(value, decimals)))


def _text(label: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{label}: "), value))


def _url(value: Column) -> Column:
    """A long link is cut to 100 characters plus '...'."""
    cut = F.when(F.length(value) > 100, F.concat(F.substring(value, 1, 100), F.lit("...")))
    return _text("URL", F.coalesce(cut, value))


def _tags(value: Column) -> Column:
    return F.when(F.size(value) > 0, F.concat(F.lit("Hashtags: "), F.array_join(value, ", ")))


def _post_details() -> Column:
    return F.concat_ws(
        "; ",
        _num("Comments", F.col("commentsCount")), _num("Plays", F.col("videoPlayCount")),
        _num("Engagement rate", F.col("engagement_rate")), _num("Play rate", F.col("play_rate")),
        _text("Nationality", F.col("nationality")), _num("Duration", F.col("videoDuration")),
        _url(F.col("videoUrl")), _tags(F.col("hashtags")),
    )


def _user_details() -> Column:
    return F.concat_ws(
        "; ",
        _num("Posts", F.col("post_count"), 0), _num("Max likes", F.col("max_likes")),
        _num("Engagement rate", F.col("avg_engagement_rate")),
        _num("Likes variation", F.col("likes_variation_coeff")),
        _text("Nationality", F.col("nationality")),
    )


def _content_details() -> Column:
    return F.concat_ws(
        "; ",
        _num("Plays", F.col("videoPlayCount")), _num("Caption length", F.col("caption_length"), 0),
        _num("Hashtags", F.col("hashtag_count"), 0), _num("Likes per play", F.col("likes_per_play")),
        _text("Nationality", F.col("nationality")), _url(F.col("videoUrl")),
        _num("Duration", F.col("videoDuration")),
    )


# ---------------------------------------------------------------- reports


def anomaly_summary(run: AnomalyRun) -> DataFrame:
    """Per (detector, category): rows analysed, outliers, share and category size.

    One aggregation per detector with a conditional count per category.
    """
    parts = []
    for detector, scored, flag, conditions in run.detectors():
        agg = scored.agg(
            F.count(F.lit(1)).alias("analysed"),
            F.count_if(F.col(flag)).alias("outliers"),
            *[F.count_if(cond).alias(name) for name, cond in conditions.items()],
        )
        stack = ", ".join(f"'{c}', `{c}`" for c in conditions)
        parts.append(agg.selectExpr(
            f"'{detector}' as detector",
            f"stack({len(conditions)}, {stack}) as (category, category_rows)",
            "analysed", "outliers",
        ))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "detector", "category",
        F.col("analysed").cast("long"), F.col("outliers").cast("long"),
        F.when(F.col("analysed") > 0, 100.0 * F.col("outliers") / F.col("analysed"))
        .otherwise(F.lit(0.0)).alias("outlier_pct"),
        F.col("category_rows").cast("long"),
    )


def top_findings(run: AnomalyRun, n: int = 5) -> DataFrame:
    """The n lowest-scored rows of each non-empty named category."""
    named = run.findings().filter(~F.col("category").isin(*REMAINDER_CATEGORIES))
    findings = materialize(named.drop("details"))
    totals = findings.groupBy("detector", "category").agg(
        F.count(F.lit(1)).alias("category_total")
    )
    top = top_k_per_group(
        findings, ["detector", "category"],
        [F.col("score").asc(), F.col("row_id").asc_nulls_last(), F.col("ownerUsername").asc()], n,
    )
    return top.join(F.broadcast(totals), ["detector", "category"]).select(
        "detector", "category", "rank", "item_key", "ownerUsername", "likes", "score",
        F.col("category_total").cast("long"),
    )


def finding_details(run: AnomalyRun) -> DataFrame:
    """Every finding ranked by rising score within its category, with a
    readable identifier, main metric and detail text."""
    findings = materialize(run.findings().withColumn("_row", F.monotonically_increasing_id()))
    keys = findings.select("detector", "category", "_row", "score", F.coalesce(
        F.lpad(F.col("row_id").cast("string"), 20, "0"), F.col("ownerUsername")).alias("_tiebreak"))
    # Only keys and scores are sorted over the cluster; the text joins its rank afterwards.
    ranks = full_rank_per_group(keys, ["detector", "category"], ["score", "_tiebreak"]).select("_row", "rank")
    ranked = findings.join(ranks, "_row")
    identifier = F.when(F.col("ownerUsername").isNotNull(),
                        F.concat(F.lit("@"), F.col("ownerUsername"))).otherwise(
        F.concat(F.lit("Item Index: "), F.col("item_key")))
    metric_label = F.when(F.col("detector") == "users", F.lit("Avg likes: ")).otherwise(F.lit("Likes: "))
    return ranked.select(
        "detector", "category", "rank", "item_key",
        identifier.alias("identifier"),
        F.concat(metric_label, F.format_number("likes", 2)).alias("main_metric"),
        F.format_number("score", 3).alias("score_text"),
        "details", "score",
    )
