"""Fraud rules at their boundaries."""

from __future__ import annotations

import pytest

from helpers import posts
from postpulse.plans.fraud import fraud_summary, rule_matches, suspicious_users
from postpulse.plans.profiles import fraud_metrics, user_stats


def _user(name, likes, plays=None, comments=None, ids=True):
    rows = []
    for i, lk in enumerate(likes):
        rows.append({"id": (str(1000 + i) if ids is True or (ids and i not in ids) else None),
                     "ownerUsername": name, "likesCount": lk,
                     "videoPlayCount": None if plays is None else plays[i % len(plays)],
                     "commentsCount": None if comments is None else comments[i % len(comments)]})
    return rows


def _flagged(spark, rows, rule):
    metrics = fraud_metrics(posts(spark, rows))
    return sorted(r["ownerUsername"] for r in rule_matches(metrics, rule).collect())


CASES = [
    ("consistent_likes", _user("six", [200] * 6), ["six"]),
    ("consistent_likes", _user("five", [200] * 5), []),
    ("consistent_likes", _user("noid", [200] * 6, ids={0}), []),
    ("like_fraud", _user("u", [201], plays=[100]), ["u"]),
    ("like_fraud", _user("u", [200], plays=[100]), []),
    ("like_fraud", _user("u", [500], plays=[0]), []),
    ("view_fraud", _user("u", [100], plays=[5001]), ["u"]),
    ("view_fraud", _user("u", [100], plays=[5000]), []),
    ("view_fraud", _user("u", [1], plays=[1000]), []),
    ("like_spikes", _user("u", [1] * 10 + [10000]), ["u"]),
    ("like_spikes", _user("u", [1] * 9 + [10000]), []),
    ("comment_fraud", _user("u", [5], plays=[40], comments=[21]), ["u"]),
    ("comment_fraud", _user("u", [5], plays=[42], comments=[21]), []),
    ("comment_fraud", _user("u", [5], plays=[10], comments=[20]), []),
]


@pytest.mark.parametrize("rule,rows,expected", CASES)
def test_rule_boundaries(spark, rule, rows, expected):
    assert _flagged(spark, rows, rule) == expected


def test_union_and_summary(spark):
    rows = (_user("a", [100], plays=[5001]) + _user("b", [1] * 10 + [10000])
            + _user("c", [50, 60]) + [{"ownerUsername": None, "likesCount": 5}])
    metrics = fraud_metrics(posts(spark, rows))
    sus = {r["ownerUsername"]: r["rules_hit"] for r in suspicious_users(metrics).collect()}
    assert sus == {"a": 1, "b": 1}
    summary = {r["rule"]: r for r in fraud_summary(metrics).collect()}
    assert summary["view_fraud"]["users"] == 1 and summary["like_spikes"]["users"] == 1
    assert summary["view_fraud"]["users_analysed"] == 3
    assert summary["view_fraud"]["suspicious_pct"] == pytest.approx(200 / 3)
    prevalent = [r for r, v in summary.items() if v["most_prevalent"]]
    assert prevalent == ["view_fraud"]


def test_summary_without_hits_marks_nothing(spark):
    metrics = fraud_metrics(posts(spark, _user("c", [50, 60])))
    assert not any(r["most_prevalent"] for r in fraud_summary(metrics).collect())


def test_user_stats_sample_deviation(spark):
    # Two-post accounts made up for the test.
    rows = _user("p", [543, 742]) + _user("q", [200, 600]) + _user("solo", [7])
    stats = {r["ownerUsername"]: r for r in user_stats(posts(spark, rows)).collect()}
    assert stats["p"]["avg_likes"] == 642.5
    assert round(stats["p"]["likes_variation_coeff"], 2) == 0.22
    assert round(stats["q"]["likes_variation_coeff"], 2) == 0.71
    assert stats["solo"]["std_likes"] == 0.0


def test_accounts_become_suspicious_stay_so_or_are_cleared(spark):
    """February has no posts, so March is compared with January; "gone" posts only once."""
    from datetime import date, datetime

    from postpulse.plans.fraud import monthly_fraud_changes

    def month(export, *users):
        return [r | {"export_id": export} for u, bad in users for r in _user(u, [500, 500], plays=[10 if bad else 5000])]

    rows = month(1, ("stays", True), ("gone", True), ("late", False)) + month(3, ("stays", True), ("late", True)) + month(4, ("late", False), (None, True))
    files = spark.createDataFrame([(i, datetime(2025, i, 9, 3)) for i in (1, 2, 3, 4)], "export_id long, exported_at timestamp_ntz")
    got = {tuple(r) for r in monthly_fraud_changes(posts(spark, rows), files).collect()}
    jan, mar, apr = date(2025, 1, 1), date(2025, 3, 1), date(2025, 4, 1)
    assert got == {(jan, "stays", "new", 1), (jan, "gone", "new", 1), (mar, "stays", "continued", 1), (mar, "gone", "cleared", 0),
                   (mar, "late", "new", 1), (apr, "stays", "cleared", 0), (apr, "late", "cleared", 0)}
