"""Frequent itemsets against a brute-force count."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from postpulse.operators.itemsets import frequent_itemsets


def brute_force(baskets, min_support, max_size):
    sets = [frozenset(b) for b in baskets]
    n = len(sets)
    if n == 0:
        return {}
    min_count = max(1, math.floor(min_support * n))
    items = sorted(set().union(*sets))
    out = {}
    for k in range(1, max_size + 1):
        for combo in itertools.combinations(items, k):
            c = sum(1 for s in sets if s.issuperset(combo))
            if c >= min_count:
                out[" + ".join(combo)] = c
    return out


def mine(spark, baskets, method, min_support=0.5, max_size=7):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "bid int, items array<string>")
    rows = frequent_itemsets(df, "items", min_support, max_size, method).collect()
    return {r["itemset"]: r["count"] for r in rows}, rows


@pytest.mark.parametrize("method", ["explode", "levels", "fpgrowth"])
def test_floor_of_minimum_count(spark, method):
    baskets = [["a", "b", "c"], ["a", "b"], ["a", "c"], ["a"], ["d"]]
    got, rows = mine(spark, baskets, method)
    assert got == {"a": 4, "b": 2, "c": 2, "a + b": 2, "a + c": 2}
    support = {r["itemset"]: r["support"] for r in rows}
    assert support["a"] == pytest.approx(0.8) and support["a + b"] == pytest.approx(0.4)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("method", ["explode", "levels", "fpgrowth", "auto"])
def test_matches_brute_force(spark, seed, method):
    rng = random.Random(seed)
    alphabet = ["a", "B", "b", "#x", "é", "z z", "y"]
    baskets = [rng.sample(alphabet, rng.randint(1, 6)) + (["a"] if rng.random() < 0.3 else [])
               for _ in range(60)]
    got, _ = mine(spark, baskets, method, min_support=0.15, max_size=3)
    assert got == brute_force(baskets, 0.15, 3)


def test_no_baskets(spark):
    got, _ = mine(spark, [], "auto")
    assert got == {}


def test_semi_join_pruning_path(spark, monkeypatch):
    from postpulse.operators import itemsets

    monkeypatch.setattr(itemsets, "MAX_INLINE_ITEMS", 1)
    rng = random.Random(9)
    baskets = [rng.sample(["p", "q", "r", "s", "t"], rng.randint(1, 4)) for _ in range(40)]
    got, _ = mine(spark, baskets, "auto", min_support=0.2, max_size=4)
    assert got == brute_force(baskets, 0.2, 4)
