"""The current-posts table: every export's rows, from which the latest one per post is read.

A batch of exports appends the few columns that matter to a plain Parquet table. Exports that the
table already holds are skipped, so applying the same exports again changes nothing. Reading
takes the latest row of each post id in one aggregation. One writer at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from postpulse.plans.ingest import current_versions

SCHEMA = "row_id bigint, export_id bigint, id string, likesCount string, loaded_at timestamp_ntz"
COLUMNS = ("row_id", "export_id", "id", "likesCount", "loaded_at")


def read_export_rows(spark: SparkSession, table: str) -> DataFrame:
    """All rows applied so far; none if there is no table yet."""
    try:
        return spark.read.schema(SCHEMA).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMA)


def apply_export_batch(spark: SparkSession, table: str, raw_batch: DataFrame) -> int:
    """Add raw export rows (with ``loaded_at``) to the table; returns how many exports were new."""
    known = read_export_rows(spark, table).select("export_id").distinct()
    fresh = raw_batch.select(*COLUMNS).join(known, "export_id", "left_anti").select(*COLUMNS)
    exports = fresh.select("export_id").distinct().count()
    if exports:
        fresh.write.mode("append").parquet(table)
    return exports


def read_current_posts(spark: SparkSession, table: str) -> DataFrame:
    """One row per post id, the latest load winning."""
    return current_versions(read_export_rows(spark, table))[0]


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Rows that no post can be told from: null or non-digit ids."""
    return current_versions(read_export_rows(spark, table))[1]
