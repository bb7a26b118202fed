"""Ranks and neighbours within groups that never gather a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import materialize


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows 1..k of each group under ``order`` (which must be a total order).

    ``row_number() <= k`` over a partitioned window is planned with a
    per-task group limit before the shuffle, so each group sends at most k
    rows per task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


def full_rank_per_group(df: DataFrame, groups: list[str], order: list[str],
                        partitions: int | None = None, rank_col: str = "rank") -> DataFrame:
    """1-based row number of every row within its group, ordered ascending by
    ``order`` (a total order within each group).

    A plain window would send each group to one task, however large. Here the
    rows are range-partitioned on ``groups + order`` and sorted within each
    partition; each partition counts its rows per group, a small table of
    those counts gives every (partition, group) its offset, and the global
    rank is that offset plus the row's position in its partition.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*groups, *order]
    ranged = materialize(
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    counts = ranged.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ranged.join(F.broadcast(offsets.select("_part", *groups, "_offset", "_first")),
                         ["_part", *groups])
    rank = F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1
    return joined.withColumn(rank_col, rank.cast("long")).drop("_part", "_pos", "_offset", "_first")


def with_previous_row(df: DataFrame, group: str, order: list[str], columns: list[str], name: str = "previous") -> DataFrame:
    """``df`` with a struct of the ``columns`` of the row before in the same group, under
    ``order`` (a total order within each group); null for a group's first row.

    Rows are range-partitioned by group and order, so a group with very many rows spreads over
    several tasks. Each range looks back within itself; only its first row needs the last
    row of the range before, and those are one row per task.
    """
    keys = [group, *order]
    ranged = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("_pos", F.monotonically_increasing_id())).withColumn("_range", F.shiftright("_pos", 33))
    row = F.struct(F.col(group).alias("group"), F.struct(*columns).alias("values"))
    last = ranged.groupBy("_range").agg(F.max_by(row, "_pos").alias("last"))
    borders = last.select("_range", F.lag("last").over(Window.orderBy("_range")).alias("_border"))
    here = F.lag(row).over(Window.partitionBy("_range").orderBy("_pos"))
    joined = ranged.withColumn("_before", here).join(F.broadcast(borders), "_range")
    before = F.coalesce("_before", "_border")
    return joined.withColumn(name, F.when(before["group"] == F.col(group), before["values"])).drop("_pos", "_range", "_before", "_border")


def with_totals_before(df: DataFrame, group: str, order: list[str], columns: list[str]) -> DataFrame:
    """``df`` with ``<column>_before`` for each of the ``columns``: its sum over the rows before in
    the same group, under ``order`` (a total order within each group); 0 for a group's first row.

    Rows are range-partitioned by group and order, so a group with very many rows spreads over
    several tasks. Only the group that a range begins with can have rows in ranges before it, so
    what is carried over the borders is at most one row per range.
    """
    keys = [group, *order]
    ranged = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("_pos", F.monotonically_increasing_id())).withColumn("_range", F.shiftright("_pos", 33))
    parts = ranged.groupBy(group, "_range").agg(*[F.sum(c).alias(c) for c in columns])
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(F.col(group).alias("_group"), F.col("_range").alias("_to"), F.count("*").over(earlier).alias("_ranges"),
                           *[F.sum(c).over(earlier).alias(f"_carried_{c}") for c in columns]).filter("_ranges > 0")
    here = Window.partitionBy("_range", group).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.select("*", *[F.coalesce(F.sum(c).over(here), F.lit(0)).alias(f"{c}_before") for c in columns])
    joined = summed.join(F.broadcast(carried), (F.col("_range") == F.col("_to")) & (F.col(group) == F.col("_group")), "left")
    return joined.select(*df.columns, *[(F.col(f"{c}_before") + F.coalesce(f"_carried_{c}", F.lit(0))).alias(f"{c}_before") for c in columns])
