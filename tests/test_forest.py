"""Isolation forest laws: planted outliers, flag counts, ties, determinism."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from postpulse.operators.forest import isolation_forest


def _frame(spark, rows, partitions=None):
    df = spark.createDataFrame(rows, "k bigint, a double, b double")
    return df.repartition(partitions) if partitions else df


def _cluster_with_outliers(n=400, seed=7):
    rng = random.Random(seed)
    rows = [(i, rng.gauss(0, 1), rng.gauss(0, 1)) for i in range(n)]
    rows += [(n + 1, 40.0, -35.0), (n + 2, -50.0, 45.0), (n + 3, 60.0, 60.0)]
    return rows


def test_planted_outliers_score_lowest(spark):
    scored = isolation_forest(_frame(spark, _cluster_with_outliers()), ["k"], ["a", "b"], 0.05)
    lowest = [r["k"] for r in scored.orderBy("anomaly_score").limit(3).collect()]
    assert sorted(lowest) == [401, 402, 403]


def test_flag_count_follows_contamination(spark):
    rows = _cluster_with_outliers()
    n = len(rows)
    pdf = isolation_forest(_frame(spark, rows), ["k"], ["a", "b"], 0.1).toPandas()
    tied = n - pdf["anomaly_score"].nunique()
    flagged = int(pdf["is_anomaly"].sum())
    # Exact with distinct scores; each tie can move the cut by one row.
    assert abs(flagged - math.ceil(0.1 * (n - 1))) <= tied


def test_identical_rows_flag_nothing(spark):
    rows = [(i, 1.0, 2.0) for i in range(50)]
    pdf = isolation_forest(_frame(spark, rows), ["k"], ["a", "b"], 0.1).toPandas()
    assert pdf["anomaly_score"].nunique() == 1
    assert not pdf["is_anomaly"].any()


def test_same_scores_under_any_partitioning(spark):
    rows = _cluster_with_outliers(300)
    one = isolation_forest(_frame(spark, rows, 1), ["k"], ["a", "b"], 0.1)
    many = isolation_forest(_frame(spark, list(reversed(rows)), 7), ["k"], ["a", "b"], 0.1)
    joined = one.alias("x").join(many.alias("y"), "k")
    assert joined.filter(F.col("x.anomaly_score") != F.col("y.anomaly_score")).count() == 0


def test_tiny_and_dirty_inputs(spark):
    rows = [(1, 1.0, None), (2, float("nan"), 3.0), (3, float("inf"), 0.0)]
    assert isolation_forest(_frame(spark, rows[:1]), ["k"], ["a", "b"], 0.1).count() == 1
    assert isolation_forest(_frame(spark, rows), ["k"], ["a", "b"], 0.1).count() == 3
    assert isolation_forest(_frame(spark, rows).limit(0), ["k"], ["a", "b"], 0.1).count() == 0


def test_prefiltered_pool_equals_plain_top_k(spark):
    from postpulse.operators.forest import _lowest_hash_rows

    df = _frame(spark, _cluster_with_outliers(2000), 5)
    got = [r["k"] for r in _lowest_hash_rows(df, ["k"], 42, 50, df.count()).collect()]
    plain = (df.withColumn("pool_draw", F.xxhash64(F.lit(42), "k"))
             .withColumn("tiebreak", F.xxhash64(F.lit(43), "k"))
             .orderBy("pool_draw", "tiebreak", "k").limit(50))
    assert got == [r["k"] for r in plain.collect()]


def test_small_forest_with_prefiltered_pool(spark):
    pdf = isolation_forest(_frame(spark, _cluster_with_outliers()), ["k"], ["a", "b"], 0.05,
                           n_trees=10, max_samples=32).toPandas()
    assert len(pdf) == 403
    # Ten trees of 32 rows are a coarse forest: the planted points rank among
    # the lowest few, not necessarily the lowest three.
    assert {401, 402, 403} <= set(pdf.nsmallest(6, "anomaly_score")["k"])


def test_two_rows_and_a_constant_column(spark):
    two = isolation_forest(_frame(spark, [(1, 0.0, 5.0), (2, 10.0, 5.0)]), ["k"], ["a", "b"], 0.1).toPandas()
    assert len(two) == 2 and two["anomaly_score"].notna().all()
    # Column b never varies; the planted row differs in a only.
    rng = random.Random(3)
    rows = [(i, rng.gauss(0, 1), 7.0) for i in range(300)] + [(999, 50.0, 7.0)]
    scored = isolation_forest(_frame(spark, rows), ["k"], ["a", "b"], 0.05)
    assert scored.orderBy("anomaly_score").first()["k"] == 999
