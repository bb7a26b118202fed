"""Session helpers: shared folders, lineage cuts and bounded broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Folder of the innermost ``temporary_tables`` block.
_steps_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, or else the
    checkpoint folder set on the SparkContext, if any."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    return value or spark.sparkContext.getCheckpointDir() or None


def output_root(spark: SparkSession) -> str:
    """Where jobs put the tables they write: the shared checkpoint folder, or
    else a folder under the session's warehouse location (shared storage on
    a cluster, like every table the session creates)."""
    path = shared_dir(spark)
    if path:
        return path.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/postpulse-outputs"


def require_shared_dir(spark: SparkSession) -> str:
    path = shared_dir(spark)
    if not path:
        raise ValueError(
            f"{CHECKPOINT_CONF} is not set; the job needs a shared folder for its outputs"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh location for a job's outputs, unique to this call."""
    return "/".join([output_root(spark), *parts, uuid.uuid4().hex])


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` writes in this block when it ends,
    also after a failure. What the block returns must not read them any more:
    store it with ``materialize(df, keep=True)``. Threads started in the block need
    a copy of its context."""
    folder = scratch_path(spark, "steps")
    outer = _steps_folder.set(folder)
    try:
        yield
    finally:
        _steps_folder.reset(outer)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, name: str = "table", keep: bool = False) -> DataFrame:
    """Compute ``df`` once: write it as Parquet to the job's shared folder and
    read it back. A lost executor forces no recomputation, and later steps read
    only the columns they need. In a ``temporary_tables`` block the table goes
    with the block unless ``keep`` is set."""
    spark = df.sparkSession
    folder = _steps_folder.get()
    path = scratch_path(spark, "steps", name) if keep or not folder else f"{folder}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a result whose size is bounded by construction, checking it."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows
