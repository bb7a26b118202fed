"""Five fraud rules over per-account metrics, their union and a summary.

The rules are strict comparisons on ``fraud_metrics`` columns. Each rule is
a filter; the union of all five is one pass with OR-ed flags, which equals
a distinct union without its shuffle.

``account_growth`` looks at the time axis the rules ignore: each account's
weekly posts and likes against its previous calendar week.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.plans.profiles import account_aggregates, fraud_metrics_from
from postpulse.settings import DEFAULT_SETTINGS, Settings


def _over(column: str, limit) -> Column:
    """Greater than, with NaN (which sorts above every number) never over a limit."""
    return (F.col(column) > limit) & ~F.isnan(F.col(column).cast("double"))


def _consistent(s: Settings) -> Column:
    return (
        (F.col("consistency_score") < s.consistency_max)
        & _over("post_count", s.consistency_min_posts)
        & _over("avg_likes", s.consistency_min_avg_likes)
    )


def _like_fraud(s: Settings) -> Column:
    return _over("like_to_play_ratio", s.like_to_play_max) & (
        _over("avg_likes", s.like_fraud_min_avg_likes)
    )


def _view_fraud(s: Settings) -> Column:
    return _over("play_to_like_ratio", s.play_to_like_max) & (
        _over("avg_plays", s.view_fraud_min_avg_plays)
    )


def _like_spikes(s: Settings) -> Column:
    return (F.col("avg_likes") > 0) & _over("like_spread", s.spike_factor * F.col("avg_likes"))


def _comment_fraud(s: Settings) -> Column:
    return _over("comment_to_play_ratio", s.comment_to_play_max) & (
        _over("avg_comments", s.comment_fraud_min_avg_comments)
    )


# (rule name, report order, condition on fraud_metrics columns)
RULES: tuple[tuple[str, int, Callable[[Settings], Column]], ...] = (
    ("consistent_likes", 1, _consistent),
    ("like_fraud", 2, _like_fraud),
    ("view_fraud", 3, _view_fraud),
    ("like_spikes", 4, _like_spikes),
    ("comment_fraud", 5, _comment_fraud),
)

RULE_COLUMNS = {
    "consistent_likes": ("ownerUsername", "post_count", "avg_likes", "consistency_score"),
    "like_fraud": ("ownerUsername", "avg_likes", "avg_plays", "like_to_play_ratio"),
    "view_fraud": ("ownerUsername", "avg_likes", "avg_plays", "play_to_like_ratio"),
    "like_spikes": ("ownerUsername", "avg_likes", "like_spread"),
    "comment_fraud": ("ownerUsername", "avg_comments", "avg_plays", "comment_to_play_ratio"),
}


def _condition(name: str, settings: Settings) -> Column:
    for rule, _, cond in RULES:
        if rule == name:
            return cond(settings)
    raise KeyError(name)


def rule_matches(metrics: DataFrame, rule: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Accounts meeting one rule, with the columns that rule reads."""
    return metrics.filter(_condition(rule, settings)).select(*RULE_COLUMNS[rule])


def with_rule_flags(metrics: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    flags = {name: F.coalesce(cond(settings), F.lit(False)) for name, _, cond in RULES}
    flagged = metrics.withColumns(flags)
    hits = sum((F.col(name).cast("int") for name, _, _ in RULES), F.lit(0))
    return flagged.withColumn("rules_hit", hits.cast("int"))


def suspicious_users(metrics: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Accounts hit by at least one rule, once each, with all five flags."""
    return (
        with_rule_flags(metrics, settings)
        .filter(F.col("rules_hit") > 0)
        .select("ownerUsername", *[name for name, _, _ in RULES], "rules_hit")
    )


def fraud_summary(metrics: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Five rows: accounts per rule, accounts analysed, suspicious share and
    the most prevalent rule (earliest wins a tie; none when all are 0).

    One aggregation pass over the metrics, then work on five rows.
    """
    flagged = with_rule_flags(metrics, settings)
    totals = flagged.agg(
        *[F.count_if(F.col(name)).alias(name) for name, _, _ in RULES],
        F.count(F.lit(1)).alias("users_analysed"),
        F.count_if(F.col("rules_hit") > 0).alias("suspicious_users"),
    )
    stack = ", ".join(f"'{name}', {order}, `{name}`" for name, order, _ in RULES)
    rows = totals.selectExpr(
        f"stack({len(RULES)}, {stack}) as (rule, rule_order, users)",
        "users_analysed",
        "suspicious_users",
    )
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("users").desc(), F.col("rule_order"))
    return rows.select(
        "rule",
        F.col("rule_order").cast("int"),
        F.col("users").cast("long"),
        F.col("users_analysed").cast("long"),
        F.col("suspicious_users").cast("long"),
        F.when(F.col("users_analysed") > 0,
               100.0 * F.col("suspicious_users") / F.col("users_analysed"))
        .otherwise(F.lit(0.0)).alias("suspicious_pct"),
        ((F.row_number().over(order) == 1) & (F.col("users") > 0)).alias("most_prevalent"),
    )


def account_growth(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per account and week (Monday start), posts and likes against the
    previous calendar week.

    Only posts with an account and a posting time count. ``prev_posts`` and
    ``prev_likes`` are 0 when the account did not post the week before;
    ``likes_ratio`` is this week's likes over last week's (null without
    likes last week), and ``sudden_growth`` marks a ratio of at least
    ``growth_factor``.

    Posts are first summed per (account, week) with partial aggregation;
    the window then sees one row per active week of an account, so even an
    account holding a third of all posts adds only its number of weeks to a
    window partition.
    """
    timed = posts.filter(F.col("ownerUsername").isNotNull() & F.col("timestamp").isNotNull())
    weekly = timed.groupBy(
        "ownerUsername", F.trunc(F.to_date("timestamp"), "week").alias("week_start")
    ).agg(F.count(F.lit(1)).alias("posts"), F.sum("likesCount").alias("total_likes"))
    day = F.unix_date("week_start")
    previous = Window.partitionBy("ownerUsername").orderBy(day).rangeBetween(-7, -7)
    prev_posts = F.coalesce(F.sum("posts").over(previous), F.lit(0)).cast("long")
    prev_likes = F.coalesce(F.sum("total_likes").over(previous), F.lit(0.0))
    with_prev = weekly.select(
        "ownerUsername", "week_start", F.col("posts").cast("long").alias("posts"), "total_likes",
        prev_posts.alias("prev_posts"), prev_likes.alias("prev_likes"),
    )
    ratio = F.when(F.col("prev_likes") > 0, F.col("total_likes") / F.col("prev_likes"))
    return with_prev.withColumn("likes_ratio", ratio).withColumn(
        "sudden_growth", F.coalesce(F.col("likes_ratio") >= F.lit(settings.growth_factor),
                                    F.lit(False)))


def monthly_fraud_changes(posts: DataFrame, export_files: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Accounts that became suspicious, stayed so or were cleared, month by month.

    The rules judge each calendar month of exports on its own. A month is compared with the
    latest one before it that has any posts. ``rules_hit`` counts the rules met in the month,
    0 for a cleared account, whether or not it posted again. Posts without an account only
    show that their month has posts.

    Posts are summed per month and account before anything is compared; a suspicious account then
    puts one row into its month and one into the next, so months need no join with each other.
    """
    months = export_files.select("export_id", F.to_date(F.trunc("exported_at", "month")).alias("month"))
    dated = posts.join(months, "export_id")
    metrics = fraud_metrics_from(account_aggregates(dated, by=("month",)), settings, keep=("month",))
    suspicious = with_rule_flags(metrics, settings).filter("rules_hit > 0").select("month", "ownerUsername", "rules_hit")
    # One row per calendar month, however many posts there are.
    following = dated.select("month").distinct().select("month", F.lead("month").over(Window.orderBy("month")).alias("next"))
    later = suspicious.join(F.broadcast(following), "month").filter("next is not null").select(
        F.col("next").alias("month"), "ownerUsername", F.lit(None).cast("int").alias("rules_hit"))
    both = suspicious.unionByName(later).groupBy("month", "ownerUsername").agg(
        F.max("rules_hit").alias("hits"), F.bool_or(F.col("rules_hit").isNull()).alias("before"))
    change = F.when(F.col("hits").isNull(), "cleared").when(F.col("before"), "continued").otherwise("new")
    return both.select("month", "ownerUsername", change.alias("change"), F.coalesce("hits", F.lit(0)).alias("rules_hit"))
