"""Exact quantiles and distributed ranks against local computations."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postpulse.operators import quantiles
from postpulse.operators.quantiles import approx_quantile, exact_quantile
from postpulse.operators.ranking import full_rank_per_group


def _values(n, seed, ties=False):
    rng = random.Random(seed)
    return [float(rng.randint(0, 20)) if ties else rng.uniform(-5, 5) for _ in range(n)]


@pytest.mark.parametrize("ties", [False, True])
@pytest.mark.parametrize("q", [0.05, 0.1, 0.75])
def test_exact_quantile_with_histogram_passes(spark, monkeypatch, ties, q):
    monkeypatch.setattr(quantiles, "LOCAL_SORT_LIMIT", 50)
    monkeypatch.setattr(quantiles, "HISTOGRAM_BUCKETS", 8)
    vals = _values(3000, 3, ties)
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    assert exact_quantile(df, "x", q) == pytest.approx(float(np.percentile(vals, 100 * q)), abs=1e-12)


def test_exact_quantile_empty_and_nulls(spark):
    df = spark.createDataFrame([(None,), (2.0,)], "x double")
    assert exact_quantile(df.limit(0), "x", 0.5) is None
    assert exact_quantile(df, "x", 0.5) == 2.0


def test_approx_quantile_rank_bound(spark):
    vals = _values(5000, 4)
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    t = approx_quantile(df, "x", 0.75).first()["threshold"]
    rank = sum(v <= t for v in vals)
    assert abs(rank - 0.75 * len(vals)) <= 0.01 * len(vals) + 1
    assert t in vals


def test_full_rank_matches_window(spark):
    rng = random.Random(5)
    rows = [(rng.choice("abc"), rng.randint(0, 30), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, s int, k int")
    got = full_rank_per_group(df, ["g"], ["s", "k"], partitions=6)
    want = df.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy("s", "k")))
    joined = got.join(want, ["g", "s", "k"])
    assert joined.count() == 500
    assert joined.filter(F.col("rank") != F.col("want")).count() == 0
