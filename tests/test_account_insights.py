"""Level shifts, tag suggestions, explained outliers and like forecasts, by their laws on small posts."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest

from helpers import posts
from postpulse.operators.quantiles import value_reached_by
from postpulse.operators.ranking import with_totals_before
from postpulse.plans.anomalies import POST_FEATURES, post_anomalies
from postpulse.plans.explanations import explain_post_anomalies
from postpulse.plans.forecasts import LikeForecast, learn_likes, split_by_time
from postpulse.plans.like_levels import like_level_shifts
from postpulse.plans.suggestions import suggest_hashtags


def _series(owner, likes, first_day=1):
    return [{"ownerUsername": owner, "likesCount": n, "timestamp": f"2025-01-{first_day + i:02d}T10:00:00.000Z"} for i, n in enumerate(likes)]


@pytest.fixture
def many_ranges(spark):
    """Keep small shuffles in as many tasks as large ones would have."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_totals_carry_over_the_borders_of_tasks(spark, many_ranges):
    random = np.random.default_rng(3)
    owners = random.choice(["hot", "b", "c", "d"], 900, p=[0.8, 0.1, 0.05, 0.05])
    frame = pd.DataFrame({"owner": owners, "at": random.permutation(900), "n": random.integers(0, 50, 900)})
    got = with_totals_before(spark.createDataFrame(frame), "owner", ["at"], ["n"]).toPandas().sort_values("at")
    frame = frame.sort_values("at")
    want = frame.groupby("owner")["n"].cumsum() - frame["n"]
    assert got["n_before"].tolist() == want.tolist()


def test_value_reached_by_counts_ties(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 2, 2, 9]], "v int")
    assert [value_reached_by(df, "v", p) for p in (20, 21, 80, 81, 100)] == [1, 2, 2, 9, 9]
    assert value_reached_by(df.filter("v > 9"), "v", 80) is None


def test_lasting_shift_is_found_and_a_single_viral_post_is_none(spark):
    rows = _series("grew", [10] * 6 + [1000] * 7) + _series("even", [50] * 12) + _series("few", [1, 100] * 4)
    rows += _series(None, [10] * 6 + [1000] * 7) + [{"ownerUsername": "grew", "likesCount": 5}]
    got = like_level_shifts(posts(spark, rows)).collect()
    assert [(r.ownerUsername, str(r.shifted_at), r.posts_before, r.posts_after) for r in got] == [("grew", "2025-01-07 10:00:00", 6, 7)]
    assert (got[0].likes_before, got[0].likes_after, got[0].explained) == pytest.approx((10, 1000, 1))
    viral = like_level_shifts(posts(spark, _series("once", [10] * 11 + [100_000]))).first()
    assert viral.posts_after >= 5 and viral.explained < 0.2


def test_posts_of_one_moment_stay_on_one_side(spark):
    rows = _series("a", [10] * 5) + [{"ownerUsername": "a", "likesCount": n, "timestamp": "2025-02-01T00:00:00Z"} for n in [10, 999, 999, 999, 999, 999]]
    got = like_level_shifts(posts(spark, rows)).collect()
    assert [(r.posts_before, r.posts_after) for r in got] == [(5, 6)]


def test_suggested_tags_come_from_accounts_with_shared_tags(spark):
    rows = [{"ownerUsername": "A", "likesCount": 1, "hashtags": "['tea', 'milk']"}, {"ownerUsername": "A", "likesCount": 1, "hashtags": "['tea']"},
            {"ownerUsername": "B", "likesCount": 1, "hashtags": "['tea']"}, {"ownerUsername": "C", "likesCount": 1, "hashtags": "['alone']"},
            {"ownerUsername": "D", "likesCount": 1}, {"likesCount": 1, "hashtags": "['tea', 'alone']"}]
    got = [tuple(r) for r in suggest_hashtags(posts(spark, rows)).collect()]
    assert got == [("B", 1, "#milk", round(2 ** -0.5, 9))]


def test_suggestions_equal_their_definition_also_with_null_and_repeated_tags(spark):
    random = np.random.default_rng(7)
    rows = [(None if i % 20 == 0 else f"u{i % 40}", [None if t == 0 else f"#t{t}" for t in random.geometric(0.15, i % 5) - 1]) for i in range(120)]
    rows += [("u1", None), ("u2", []), ("", ["#t1", "#t1", ""]), ("everything", [f"#t{t}" for t in range(1, 12)])]
    tags = {}
    for owner, used in rows:
        if owner is not None:
            tags.setdefault(owner, set()).update(t for t in used or [] if t is not None)
    users = {t: {o for o, used in tags.items() if t in used} for t in set().union(*tags.values())}
    want = set()
    for owner, used in tags.items():
        scores = {t: round(sum(len(users[t] & users[u]) / (len(users[t]) * len(users[u])) ** 0.5 for u in used), 9) for t in users if t not in used}
        best = sorted((-s, t) for t, s in scores.items() if s > 0)[:5]
        want |= {(owner, rank, t, -s) for rank, (s, t) in enumerate(best, 1)}
    got = suggest_hashtags(spark.createDataFrame(rows, "ownerUsername string, hashtags array<string>")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_suggestions_are_scored_and_ranked_without_another_shuffle(spark):
    rows = [{"ownerUsername": "A", "likesCount": 1, "hashtags": "['tea', 'milk']"}, {"ownerUsername": "B", "likesCount": 1, "hashtags": "['tea']"}]
    plan = suggest_hashtags(posts(spark, rows))._jdf.queryExecution().executedPlan().toString()
    after_scoring_join = re.split(r"\w+Join", plan)[0]
    assert "HashAggregate" in after_scoring_join and "Exchange" not in after_scoring_join


def _mixed_posts(n):
    random = np.random.default_rng(5)
    likes = np.round(10 ** random.normal(2, 0.4, n)).astype(int) + 1
    rows = [{"ownerUsername": f"u{i % 9}", "likesCount": v, "commentsCount": v // 9, "videoPlayCount": v * 7} for i, v in enumerate(likes)]
    rows[7] |= {"commentsCount": 10 ** 7}
    return rows


def test_planted_feature_explains_its_outlier(spark):
    base = posts(spark, _mixed_posts(300))
    got = explain_post_anomalies(base).toPandas()
    flagged = {r.row_id for r in post_anomalies(base).filter("is_anomaly").collect()}
    assert set(got["row_id"]) == flagged and len(got) == len(flagged) * len(POST_FEATURES)
    planted = got[got["row_id"] == 8].set_index("rank")
    assert {planted.loc[1, "feature"], planted.loc[2, "feature"]} == {"commentsCount", "engagement_rate"}
    assert (got.loc[got["value"] == got["typical"], "effect"] == 0).all()
    assert all(g.sort_values("rank")["effect"].is_monotonic_decreasing for _, g in got.groupby("row_id"))
    again = explain_post_anomalies(base.repartition(7)).toPandas()
    keys = ["row_id", "feature"]
    pd.testing.assert_frame_equal(got.sort_values(keys, ignore_index=True), again.sort_values(keys, ignore_index=True))


def test_nothing_to_explain_without_posts(spark):
    assert explain_post_anomalies(posts(spark, _mixed_posts(20)).limit(0)).count() == 0


def _dated_posts(n, later_factor=1):
    random = np.random.default_rng(11)
    rows = []
    for i in range(n):
        owner = None if i % 50 == 0 else "late" if i == n - 1 else f"u{i % 10}"
        likes = int(10 ** (1 + (i % 10) * 0.4 + random.normal(0, 0.1))) + 1
        rows.append({"ownerUsername": owner, "likesCount": likes * (later_factor if i >= n * 0.8 else 1), "type": "Video",
                     "timestamp": f"2025-{1 + i // 28 % 12:02d}-{1 + i % 28:02d}T{i // 336:02d}:00:00Z"})
    return sorted(rows[:336], key=lambda r: r["timestamp"])


def test_forecasts_beat_the_median_and_ignore_later_likes(spark, tmp_path):
    past, later = split_by_time(posts(spark, _dated_posts(336)))
    assert (past.count(), later.count()) == (269, 67)
    model = learn_likes(past)
    model.save(f"{tmp_path}/model")
    got = LikeForecast.load(spark, f"{tmp_path}/model").forecast(later).toPandas().sort_values("row_id")
    assert np.isfinite(got["expected_likes"]).all() and (got["expected_likes"] > 0).all() and len(got) == 67
    median = past.selectExpr("median(likesCount)").first()[0]
    seen = np.log10(got["likesCount"] + 1)
    assert (np.log10(got["expected_likes"] + 1) - seen).abs().mean() < 0.6 * (np.log10(median + 1) - seen).abs().mean()
    other_past, other_later = split_by_time(posts(spark, _dated_posts(336, later_factor=40)))
    other = learn_likes(other_past).forecast(other_later).toPandas().sort_values("row_id")
    np.testing.assert_allclose(other["expected_likes"], got["expected_likes"], rtol=1e-9)


def test_forecast_from_a_single_post(spark):
    past, later = split_by_time(posts(spark, _series("a", [7])))
    assert later.count() == 0
    stranger = posts(spark, _series("b", [3], first_day=9))
    assert learn_likes(past).forecast(stranger).first().expected_likes == pytest.approx(7)
