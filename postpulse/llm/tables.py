"""Reading corpus tables and cutting lineage between the steps of a job."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from postpulse.session import materialize, temporary_tables


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back: later steps
    restart from the files when an executor is lost, and read only the columns
    they need. Inside an operator marked with ``deletes_steps`` the table goes when the operator
    returns, unless ``keep`` is set because the result still reads it."""
    return materialize(df, name, keep)


def deletes_steps(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator, whose first argument is a DataFrame, delete the tables it stored on its way."""

    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        with temporary_tables(docs.sparkSession):
            return operator(docs, *args, **options)

    return run


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
