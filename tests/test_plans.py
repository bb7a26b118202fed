"""Physical plans: pushdown, pruning and where Python runs."""

from __future__ import annotations

from conftest import data_dir
from postpulse import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sheet_filter_and_columns_reach_the_scan(spark):
    plan = _plan(jobs.raw_posts(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(sheet), EqualTo(sheet,videos)" in plan
    assert "loaded_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_preparation_stays_in_the_jvm(spark):
    plan = _plan(jobs.processed_posts(spark, data_dir("sf0.001")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "Exchange" not in plan.split("BroadcastExchange")[0] or "SortMergeJoin" not in plan


def test_account_aggregates_are_partial(spark):
    plan = _plan(jobs.user_profiles(spark, data_dir("sf0.001")))
    assert "partial_" in plan
    assert "ArrowEvalPython" not in plan


def test_top_k_per_group_limits_before_shuffle(spark):
    plan = _plan(jobs.top_users_by_nationality(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


# Plans where one task takes the rows of a step over a bounded input other
# than a global total: the handful of popular tags, one count per label, one row
# per task of a sort, one row per calendar month.
BOUNDED_SINGLE_TASK = {"popular_hashtags", "nationality_share", "post_like_gains", "monthly_fraud_changes"}
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _unbounded_single_task(plan: str) -> bool:
    """A single-partition exchange fed by anything but an ungrouped partial
    aggregate (which sends one row per task)."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "HashAggregate(keys=[]" not in child:
                return True
    return False


def test_relational_queries_stay_in_the_jvm_and_spread(spark):
    """Every query outside the isolation forest and the workbook reader runs
    without Python, and none gathers an unbounded input in one task."""
    from postpulse.plans.sql import names

    root = data_dir("sf0.001")
    python, single = [], []
    for name in sorted(names()):
        plan = _plan(getattr(jobs, name)(spark, root))
        if [p for p in PYTHON_NODES if p in plan]:
            python.append(name)
        if name not in BOUNDED_SINGLE_TASK and _unbounded_single_task(plan):
            single.append(name)
    assert python == [] and single == []
