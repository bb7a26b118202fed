"""Run the whole analysis from the command line.

On a cluster, ship the package and submit this file::

    spark-submit --py-files postpulse.zip postpulse/__main__.py \\
        --tables /data/exports --out hdfs:///shared/runs --min-support 0.04

or read the exports as the scraper wrote them::

    spark-submit --py-files postpulse.zip postpulse/__main__.py \\
        --workbooks /data/exports/xlsx --tiers /data/exports/like_tiers.parquet

Every output (processed posts, pattern files, scores, findings, summaries)
goes under ``<out>/<table>/run_id=<run id>/``; the stage report is printed
as ``stage status rows`` lines, and the exit status is 1 if a stage failed.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import sys

from pyspark.sql import SparkSession

from postpulse.plans.pipeline import run_analysis_on_raw
from postpulse.session import require_shared_dir
from postpulse.settings import DEFAULT_SETTINGS
from postpulse.sources import current_posts as cp
from postpulse.sources import exports as ex
from postpulse.sources import workbooks as wb
from postpulse.sources.sinks import write_report

# Command-line flags that override a setting of the run.
SETTING_FLAGS = {
    "min_support": float,
    "max_itemset_size": int,
    "post_contamination": float,
    "user_contamination": float,
    "content_contamination": float,
    "seed": int,
    "n_trees": int,
}


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="postpulse", description="Run the whole engagement analysis.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder with export_files, post_rows and like_tiers as Parquet")
    source.add_argument("--workbooks", help="folder of .xlsx exports (searched recursively)")
    parser.add_argument("--tiers", help="like-tier table (default: <tables>/like_tiers.parquet)")
    parser.add_argument("--sheet", default=ex.POST_SHEET, help="worksheet holding the posts")
    parser.add_argument("--out", help="output folder (default: <spark.checkpoint.dir>/runs)")
    parser.add_argument("--run-id", help="name of this run (default: the UTC start time)")
    parser.add_argument("--current-table", help="also merge the exports into this current-posts table")
    for name, kind in SETTING_FLAGS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=kind, dest=name,
                            help=f"default {getattr(DEFAULT_SETTINGS, name)}")
    args = parser.parse_args(argv)
    if args.workbooks and not args.tiers:
        parser.error("--workbooks needs --tiers")
    return args


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName("postpulse").getOrCreate()
    overrides = {k: getattr(args, k) for k in SETTING_FLAGS if getattr(args, k) is not None}
    settings = dataclasses.replace(DEFAULT_SETTINGS, **overrides)
    if args.workbooks:
        raw = wb.load_workbook_posts(spark, args.workbooks, args.sheet)
    else:
        raw = ex.load_export_posts(ex.read_export_files(spark, args.tables),
                                   ex.read_post_rows(spark, args.tables), args.sheet)
    tiers_path = args.tiers or ex.table_path(args.tables, "like_tiers")
    tiers = spark.read.schema(ex.LIKE_TIERS_SCHEMA).parquet(tiers_path)
    out = args.out or f"{require_shared_dir(spark)}/runs"
    run_id = args.run_id or datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%d_%H%M%S")
    report = run_analysis_on_raw(raw, tiers, out, run_id, settings).collect()
    for row in report:
        print(f"{row['stage']}\t{row['status']}\t{row['rows']}")
    if args.workbooks:
        # Workbooks without the sheet, or that cannot be opened, give no posts.
        path = write_report(wb.workbooks_missing_sheet(spark, args.workbooks, args.sheet), out,
                            "workbooks_missing_sheet", run_id)
        skipped = spark.read.parquet(path).count()
        if skipped:
            print(f"skipped {skipped} workbooks without sheet {args.sheet!r} or unreadable: {path}")
    if args.current_table:
        if args.workbooks:
            loaded = wb.load_workbook_posts(spark, args.workbooks, args.sheet, keep_loaded_at=True)
        else:
            loaded = ex.load_export_posts(ex.read_export_files(spark, args.tables),
                                          ex.read_post_rows(spark, args.tables), args.sheet,
                                          keep_loaded_at=True)
        number = cp.apply_export_batch(spark, args.current_table, loaded)
        print(f"current posts: {number or 'no'} new exports in {args.current_table}")
    print(f"outputs: {out} (run_id={run_id})")
    return 0 if all(row["status"] == "ok" for row in report) else 1


if __name__ == "__main__":
    sys.exit(main())
