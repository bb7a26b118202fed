"""Writers for pattern files, findings and run summaries.

Every output of a run lives under ``<root>/<table>/run_id=<run>/``. A
rerun overwrites exactly that folder, so other runs are never touched and
nothing is appended twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.ranking import full_rank_per_group


def run_location(root: str, table: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{table}/run_id={run_id}"


def _write_run(df: DataFrame, root: str, table: str, run_id: str,
               partition_by: tuple[str, ...] = ()) -> str:
    path = run_location(root, table, run_id)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def empty_run(spark: SparkSession, root: str, table: str, run_id: str) -> None:
    """Replace one run's rows of a table by none, if the table has that run."""
    path = run_location(root, table, run_id)
    try:
        schema = spark.read.parquet(path).schema
    except AnalysisException:
        return
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def read_run(spark: SparkSession, root: str, table: str, run_id: str) -> DataFrame:
    """One run's rows of a table, with ``run_id`` as a column."""
    df = spark.read.parquet(run_location(root, table, run_id))
    return df.select(F.lit(run_id).alias("run_id"), *df.columns)


def ranked_patterns(families: dict[str, DataFrame]) -> DataFrame:
    """All families in one table, ranked within (family, size) by falling
    support, ties by itemset; support rounded to 4 decimals, half to even."""
    parts = [df.select(F.lit(name).alias("family"), "size", "itemset", "support", "count")
             for name, df in families.items()]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    ranked = full_rank_per_group(
        allp.withColumn("neg_support", -F.col("support")), ["family", "size"],
        ["neg_support", "itemset"],
    )
    return ranked.select(
        "family", F.col("size").cast("int"), F.col("rank").cast("int"), "itemset",
        (F.rint(F.col("support") * 10_000.0) / 10_000.0).alias("support"),
        F.col("count").cast("long"),
    )


def write_patterns(families: dict[str, DataFrame], root: str, run_id: str) -> str:
    """One output per family and itemset size, records in rank order."""
    ranked = ranked_patterns(families)
    laid_out = ranked.repartition("family", "size").sortWithinPartitions("family", "size", "rank")
    return _write_run(laid_out, root, "patterns", run_id, ("family", "size"))


def read_patterns(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    schema = "family string, size int, rank int, itemset string, support double, count bigint"
    return spark.read.schema(schema).parquet(run_location(root, "patterns", run_id)).select(
        "family", "size", "rank", "itemset", "support", "count")


def write_findings(findings: DataFrame, root: str, run_id: str) -> str:
    """Every category row of every detector, partitioned by detector."""
    rows = findings.select("detector", "category", "item_key", "score")
    return _write_run(rows, root, "findings", run_id, ("detector",))


def read_findings(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    schema = "detector string, category string, item_key string, score double"
    df = spark.read.schema(schema).parquet(run_location(root, "findings", run_id))
    return df.select(F.lit(run_id).alias("run_id"), "detector", "category", "item_key", "score")


def write_report(df: DataFrame, root: str, table: str, run_id: str) -> str:
    """A report table of the run, written as its partitions come."""
    return _write_run(df, root, table, run_id)


def write_summary(df: DataFrame, root: str, table: str, run_id: str) -> str:
    return _write_run(df.coalesce(1), root, table, run_id)
