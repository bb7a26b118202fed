"""Every query with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import os

import pytest

from compare import diff_frames
from conftest import data_dir, duck_for
from postpulse import jobs
from postpulse.plans.sql import names, statement

SCALES = ("sf0.001", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", names())
def test_query_matches_reference_sql(spark, scale, name):
    root = data_dir(scale)
    if not os.path.exists(os.path.join(root, "post_rows.parquet")):
        pytest.skip(f"no tables in {root}")
    got = getattr(jobs, name)(spark, root).toPandas()
    want = duck_for(root).sql(statement(name)).df()
    problems = diff_frames(got, want)
    assert not problems, "\n".join(problems)
