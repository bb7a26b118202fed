"""The current-posts table kept batch by batch: same rows as one merge of
everything, and idempotent."""

from __future__ import annotations

import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import diff_frames
from conftest import data_dir
from postpulse.plans.ingest import upsert_current_posts
from postpulse.sources import current_posts as cp
from postpulse.sources import exports as ex


def _raw(spark, scale):
    return ex.read_raw_posts(spark, data_dir(scale), keep_loaded_at=True)


def _exports_in_thirds(raw):
    """The raw rows split into three batches by export id range."""
    ids = sorted(r[0] for r in raw.select("export_id").distinct().collect())
    third = max(1, len(ids) // 3)
    cuts = [ids[third], ids[min(2 * third, len(ids) - 1)]]
    return [raw.filter(F.col("export_id") < cuts[0]),
            raw.filter((F.col("export_id") >= cuts[0]) & (F.col("export_id") < cuts[1])),
            raw.filter(F.col("export_id") >= cuts[1])]


def _want(raw):
    current, _, quarantine = upsert_current_posts(None, None, raw)
    return current.toPandas(), quarantine.count()


def test_batches_give_the_one_shot_table_and_reapplying_changes_nothing(spark):
    for scale in ("sf0.001", "odd"):
        raw = _raw(spark, scale)
        want, quarantined = _want(raw)
        table = tempfile.mkdtemp(prefix="run-current-")
        # Later exports first: the latest load wins whatever the order.
        numbers = [cp.apply_export_batch(spark, table, b) for b in reversed(_exports_in_thirds(raw))]
        assert sum(numbers) == raw.select("export_id").distinct().count()
        assert cp.apply_export_batch(spark, table, raw) == 0
        got = cp.read_current_posts(spark, table).toPandas()
        assert not diff_frames(got[want.columns.tolist()], want), scale
        assert cp.read_quarantine(spark, table).count() == quarantined


def test_a_new_table_is_empty(spark):
    table = tempfile.mkdtemp(prefix="run-current-none-") + "/none"
    assert cp.read_current_posts(spark, table).count() == cp.read_quarantine(spark, table).count() == 0


@settings(max_examples=4, deadline=None)
@given(st.randoms(use_true_random=False), st.integers(min_value=1, max_value=3))
def test_any_order_and_grouping_of_exports_gives_one_table(spark, rng, n_batches):
    raw = _raw(spark, "odd")
    ids = sorted(r[0] for r in raw.select("export_id").distinct().collect())
    rng.shuffle(ids)
    groups = [ids[i::n_batches] for i in range(n_batches)]
    table = tempfile.mkdtemp(prefix="run-current-prop-")
    for group in groups:
        cp.apply_export_batch(spark, table, raw.filter(F.col("export_id").isin(group)))
    # Re-applying an arbitrary group must change nothing.
    cp.apply_export_batch(spark, table, raw.filter(F.col("export_id").isin(groups[0])))
    want, _ = _want(raw)
    got = cp.read_current_posts(spark, table).toPandas()
    assert not diff_frames(got[want.columns.tolist()], want)
