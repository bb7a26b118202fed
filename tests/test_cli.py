"""The command-line run: settings from flags, outputs under one run id."""

from __future__ import annotations

import dataclasses
import os
import tempfile

import pytest

from conftest import data_dir
from postpulse import jobs
from postpulse.__main__ import main, parse_args
from postpulse.plans import patterns as pt
from postpulse.sources import current_posts as cp
from postpulse.settings import DEFAULT_SETTINGS


def test_flags_override_settings_and_need_a_source():
    args = parse_args(["--tables", "/x", "--min-support", "0.04", "--max-itemset-size", "3"])
    assert (args.min_support, args.max_itemset_size, args.seed) == (0.04, 3, None)
    with pytest.raises(SystemExit):
        parse_args(["--min-support", "0.04"])
    with pytest.raises(SystemExit):
        parse_args(["--workbooks", "/x"])


def test_whole_run_from_the_command_line(spark, capsys):
    out = tempfile.mkdtemp(prefix="run-cli-")
    table = tempfile.mkdtemp(prefix="run-cli-current-")
    status = main(["--tables", data_dir("sf0.001"), "--out", out, "--run-id", "cli",
                   "--min-support", "0.1", "--max-itemset-size", "3", "--current-table", table], spark)
    printed = capsys.readouterr().out
    assert status == 0
    assert "prepare_posts\tok\t" in printed and "run_id=cli" in printed
    assert "new exports in " + table in printed
    assert cp.read_current_posts(spark, table).count() == jobs.current_posts_upsert(spark, data_dir("sf0.001")).count()
    patterns = spark.read.parquet(os.path.join(out, "patterns", "run_id=cli"))
    hashtags = {r["itemset"] for r in patterns.filter("family = 'hashtags'").collect()}
    settings = dataclasses.replace(DEFAULT_SETTINGS, min_support=0.1, max_itemset_size=3)
    want = pt.hashtag_patterns(jobs.processed_posts(spark, data_dir("sf0.001")), settings)
    assert hashtags == {r["itemset"] for r in want.collect()}
    assert patterns.agg({"size": "max"}).first()[0] <= 3


def test_run_from_workbooks_reports_skipped_files(spark, capsys):
    # Made-up posts for the test: 40 rows over four accounts, one file without the sheet.
    from test_workbooks import inline, make_workbook

    head = '<row r="1">' + "".join(inline(f"{c}1", name) for c, name in
                                   zip("ABCDEF", ["id", "ownerUsername", "likesCount", "commentsCount",
                                                  "hashtags", "timestamp"])) + "</row>"
    rows = "".join(
        f'<row r="{r}"><c r="A{r}"><v>{r}</v></c>' + inline(f"B{r}", f"user{r % 4}")
        + f'<c r="C{r}"><v>{100 * r}</v></c><c r="D{r}"><v>{r % 7}</v></c>'
        + inline(f"E{r}", "[&quot;#coffee&quot;, &quot;#latte&quot;]")
        + inline(f"F{r}", f"2024-03-{1 + r % 28:02d} {r % 24:02d}:15:00") + "</row>"
        for r in range(2, 42))
    d = tempfile.mkdtemp(prefix="run-cli-books-")
    make_workbook(f"{d}/march.xlsx", [("videos", head + rows)])
    make_workbook(f"{d}/other.xlsx", [("stories", head)])
    out = tempfile.mkdtemp(prefix="run-cli-out-")
    status = main(["--workbooks", d, "--tiers", os.path.join(data_dir("sf0.001"), "like_tiers.parquet"),
                   "--out", out, "--run-id", "books"], spark)
    printed = capsys.readouterr().out
    assert status == 0
    assert "prepare_posts\tok\t40" in printed
    assert "skipped 1 workbooks" in printed
    skipped = spark.read.parquet(os.path.join(out, "workbooks_missing_sheet", "run_id=books")).collect()
    assert [r["file_name"].rsplit("/", 1)[1] for r in skipped] == ["other.xlsx"]
