"""Inputs at the edge: wide baskets, infinite values, feeds in folders, single rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse import jobs
from postpulse.operators import quantiles
from postpulse.operators.forest_kernels import mean_path_length
from postpulse.operators.itemsets import frequent_itemsets
from postpulse.plans.fraud import _like_spikes
from postpulse.settings import DEFAULT_SETTINGS
from postpulse.sources import sinks
from postpulse.streaming.feed import hourly_tag_posts


@pytest.mark.parametrize("max_size", [1, 2, 3])
def test_wide_baskets_lose_no_itemset(spark, max_size):
    rows = [([f"i{k:02d}" for k in range(20 + b % 21)],) for b in range(12)] + [(["i00"],)] * 40
    baskets = spark.createDataFrame(rows, "items array<string>")
    found = [{tuple(r["items"]): r["count"] for r in frequent_itemsets(baskets, "items", 0.15, max_size, how).collect()}
             for how in ("auto", "levels")]
    assert found[0] == found[1] and len(found[0]) > 10


def test_quantile_ends_with_infinite_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "LOCAL_SORT_LIMIT", 10)
    values = [float(i) for i in range(100)] + [math.inf] * 20 + [-math.inf] * 5 + [math.nan]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert quantiles.exact_quantile(df, "x", 0.4) == np.sort(values)[50]
    assert quantiles.exact_quantile(df, "x", 0.96) == math.inf


def test_path_lengths_do_not_depend_on_the_batch():
    random = np.random.default_rng(1)
    model = {"feature": np.tile([0, -1, -1], (100, 1)), "threshold": random.random((100, 3)), "left": np.ones((100, 3), int),
             "right": np.full((100, 3), 2), "value": random.random((100, 3)) * 9}
    x = random.random((50, 1))
    assert mean_path_length(model, x, 3).tolist() == [mean_path_length(model, x[i : i + 1], 3)[0] for i in range(50)]


def test_an_unknown_spread_is_no_spike(spark):
    metrics = spark.createDataFrame([("a", math.inf, math.nan), ("b", 1.0, 50.0)], "ownerUsername string, avg_likes double, like_spread double")
    assert [r["ownerUsername"] for r in metrics.where(_like_spikes(DEFAULT_SETTINGS)).collect()] == ["b"]


def test_hours_are_cut_as_written(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        feed = spark.sql("select '1' id, timestamp_ntz'2024-03-10 02:30:00' timestamp, timestamp_ntz'2024-03-10 02:40:00' received_at, array('tea') hashtags")
        assert str(hourly_tag_posts(feed).select(F.col("window_start").cast("string")).first()[0]) == "2024-03-10 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_feed_may_be_a_file_or_a_folder(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    spark.read.parquet(f"{root}/post_feed.parquet").repartition(3).write.parquet(f"{tmp_path}/post_feed.parquet")
    one, many = (sorted(map(str, jobs.feed_user_totals_stream(spark, r).collect())) for r in (root, str(tmp_path)))
    assert one == many and one


def test_a_run_without_findings_reads_as_empty(spark, tmp_path):
    none = spark.createDataFrame([], "detector string, category string, item_key string, score double")
    sinks.write_findings(none, str(tmp_path), "r")
    assert sinks.read_findings(spark, str(tmp_path), "r").count() == 0
