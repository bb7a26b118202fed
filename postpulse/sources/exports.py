"""Readers for exported workbooks and the like-tier dimension.

Workbook exports arrive as one row per worksheet row (``post_rows``), with
one row per exported file in ``export_files``. Everything is read under an
explicit schema so a drifting file cannot change column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POST_SHEET = "videos"

EXPORT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_names", T.ArrayType(T.StringType())),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]
)

# Cells of a post sheet, all as text, in sheet order.
POST_TEXT_COLUMNS = (
    "id",
    "ownerUsername",
    "likesCount",
    "commentsCount",
    "videoPlayCount",
    "videoViewCount",
    "videoDuration",
    "caption",
    "hashtags",
    "timestamp",
    "type",
    "videoUrl",
)

POST_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("export_id", T.LongType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in POST_TEXT_COLUMNS],
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

LIKE_TIERS_SCHEMA = T.StructType(
    [
        T.StructField("tier", T.StringType()),
        T.StructField("tier_rank", T.IntegerType()),
        T.StructField("min_likes", T.DoubleType()),
        T.StructField("max_likes", T.DoubleType()),
    ]
)

RAW_POST_COLUMNS = ("row_id", "export_id", "sheet_row", *POST_TEXT_COLUMNS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_export_files(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(EXPORT_FILES_SCHEMA).parquet(table_path(root, "export_files"))


def read_post_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(POST_ROWS_SCHEMA).parquet(table_path(root, "post_rows"))


def read_like_tiers(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LIKE_TIERS_SCHEMA).parquet(table_path(root, "like_tiers"))


def load_export_posts(
    export_files: DataFrame,
    post_rows: DataFrame,
    sheet: str = POST_SHEET,
    keep_loaded_at: bool = False,
) -> DataFrame:
    """Raw posts: the rows of sheet ``sheet`` (exact name) of listed exports.

    Cells are copied as written. The sheet filter reaches the Parquet scan;
    the file list is a semi-join, which AQE broadcasts while it is small.
    """
    rows = post_rows.filter(F.col("sheet") == F.lit(sheet))
    listed = rows.join(export_files.select("export_id"), "export_id", "left_semi")
    cols = list(RAW_POST_COLUMNS) + (["loaded_at"] if keep_loaded_at else [])
    return listed.select(*cols)


def files_missing_sheet(export_files: DataFrame, sheet: str = POST_SHEET) -> DataFrame:
    """Exports whose sheet list lacks ``sheet``: they contribute no posts."""
    has_sheet = F.coalesce(F.array_contains("sheet_names", F.lit(sheet)), F.lit(False))
    return export_files.filter(~has_sheet).select("export_id", "file_name", "sheet_names")


def read_raw_posts(spark: SparkSession, root: str, keep_loaded_at: bool = False) -> DataFrame:
    return load_export_posts(
        read_export_files(spark, root), read_post_rows(spark, root), keep_loaded_at=keep_loaded_at
    )
