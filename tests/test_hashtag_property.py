"""Tags written in any of the usual ways are read back."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions.hashtags import extract_hashtags

tags = st.lists(st.sampled_from(["tea", "milk", "latte_art", "v60", "چای", "قهوه"]), min_size=1, max_size=6)
STYLES = {
    "json": lambda found: json.dumps(found, ensure_ascii=False),
    "json with signs": lambda found: json.dumps(["#" + t for t in found], ensure_ascii=False),
    "python list": lambda found: "[" + ", ".join(f"'{t.upper()}'" for t in found) + "]",
    "free text": lambda found: "new! " + " and ".join("#" + t for t in found) + ", enjoy",
}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(st.tuples(tags, st.sampled_from(sorted(STYLES))), min_size=1, max_size=30))
def test_written_tags_are_read_back(spark, batch):
    df = spark.createDataFrame([(i, STYLES[style](found)) for i, (found, style) in enumerate(batch)], "i int, t string")
    got = {r["i"]: r["tags"] for r in df.select("i", extract_hashtags(F.col("t")).alias("tags")).collect()}
    for i, (found, _) in enumerate(batch):
        assert got[i] == ["#" + t for t in found]
