"""Exact frequent-itemset mining with a size cap.

An itemset is frequent when at least ``max(1, floor(min_support * N))`` of
the N baskets contain all of its items (the floor is taken in doubles, so
support can fall below ``min_support``). Two exact strategies share one
front end that drops rare items:

* narrow baskets (few frequent items each, judged by a histogram of basket
  widths: both the widest basket's and the mean number of subsets are
  bounded): every basket emits its subsets up to the size cap, and one
  ``groupBy`` with map-side partial aggregation counts them. The shuffle
  carries at most one row per distinct subset per task.
* wide baskets: level-wise extension of frequent prefixes with joins on the
  basket id, stopping at the size cap (MLlib's parallel FP-growth is also
  available; it has no size cap, so results above it are dropped after).

Both give the same rows; the choice only affects speed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.session import collect_bounded, materialize

PATTERN_SCHEMA = T.StructType(
    [
        T.StructField("itemset", T.StringType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("support", T.DoubleType()),
        T.StructField("count", T.LongType()),
        T.StructField("size", T.IntegerType()),
    ]
)

# Frequent items are at most (total item occurrences / minimum count). Up to
# this many are inlined into the plan as a literal list; beyond it rare items
# are dropped with a semi-join instead.
MAX_INLINE_ITEMS = 1_000
# Largest number of subsets that the explode path may enumerate for one basket,
# before the size cap drops any (so baskets of up to 12 frequent items), and the
# average number per basket the whole explode may emit; beyond either the
# level-wise path runs instead.
MAX_SUBSETS_PER_BASKET = 4_096
MAX_MEAN_SUBSETS = 64


def minimum_count(min_support: float, n_baskets: int) -> int:
    return max(1, int(math.floor(float(min_support) * float(n_baskets))))


def subsets_per_basket(width: int, max_size: int) -> int:
    return sum(math.comb(width, k) for k in range(1, min(width, max_size) + 1))


def _empty(spark) -> DataFrame:
    return spark.createDataFrame([], PATTERN_SCHEMA)


def _finish(counted: DataFrame, n_baskets: int) -> DataFrame:
    items = F.array_sort(F.col("items"))
    return counted.select(
        F.array_join(items, " + ").alias("itemset"),
        items.alias("items"),
        (F.col("count") / F.lit(float(n_baskets))).alias("support"),
        F.col("count").cast("long").alias("count"),
        F.size("items").cast("int").alias("size"),
    )


def _explode_subsets(pruned: DataFrame, max_size: int) -> DataFrame:
    """Count every subset of up to ``max_size`` items over sorted baskets.

    Subsets are enumerated as bit masks over each basket, entirely with
    built-in higher-order functions.
    """
    subsets = F.expr(
        "transform("
        f"filter(sequence(1L, shiftleft(1L, size(items)) - 1), m -> bit_count(m) <= {int(max_size)}), "
        "m -> filter(items, (x, i) -> (shiftright(m, i) & 1) = 1))"
    )
    return pruned.select(F.explode(subsets).alias("items")).groupBy("items").count()


def _fp_growth(pruned: DataFrame, n_pruned: int, min_count: int, max_size: int) -> DataFrame:
    from pyspark.ml.fpm import FPGrowth

    # FP-growth takes the ceiling of support x transactions; half a basket
    # below the floor-based minimum count makes the ceiling land on it.
    support = (min_count - 0.5) / float(n_pruned)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(pruned)
    found = model.freqItemsets.select("items", F.col("freq").alias("count"))
    return found.filter((F.size("items") <= max_size) & (F.col("count") >= min_count))


def _extend_levels(pruned: DataFrame, min_count: int, max_size: int, width: int) -> DataFrame:
    """Level-wise mining that stops at the size cap.

    Occurrences of frequent (k-1)-itemsets in each basket are extended by a
    later item of the same basket (a join on the basket id, co-partitioned
    once), counted with partial aggregation, and only frequent k-itemsets
    are kept for the next level, so no basket ever emits an infrequent
    prefix's extensions.
    """
    with_id = pruned.withColumn("basket", F.monotonically_increasing_id())
    items = materialize(
        with_id.select("basket", F.posexplode("items").alias("pos", "item")).repartition("basket")
    )
    current = items.select("basket", F.array("item").alias("items"), F.col("pos").alias("last"))
    levels = [current.groupBy("items").count()]
    held = []
    for _ in range(2, min(max_size, width) + 1):
        nxt = items.select("basket", F.col("pos").alias("next_pos"), F.col("item").alias("next_item"))
        grown = current.join(nxt, "basket").filter(F.col("next_pos") > F.col("last")).select(
            "basket", F.array_append("items", F.col("next_item")).alias("items"),
            F.col("next_pos").alias("last"),
        )
        # At most max_size levels, so lineage stays short: persisting suffices.
        counted = grown.groupBy("items").count().filter(F.col("count") >= min_count).persist()
        held.append(counted)
        if counted.isEmpty():
            break
        levels.append(counted)
        # AQE broadcasts the frequent itemsets when their measured size allows.
        current = grown.join(counted.select("items"), "items", "left_semi").persist()
        held.append(current)
    out = levels[0].filter(F.col("count") >= min_count)
    for level in levels[1:]:
        out = out.unionByName(level)
    out = materialize(out)
    for df in held:
        df.unpersist()
    return out


def frequent_itemsets(
    baskets: DataFrame,
    items_col: str = "items",
    min_support: float = 0.08,
    max_size: int = 7,
    method: str = "auto",
) -> DataFrame:
    """Every itemset of 1 to ``max_size`` items with count >= the minimum.

    Returns ``itemset`` (sorted items joined by `` + ``), ``items`` (sorted
    by code point), ``support`` = count / N, ``count`` and ``size``. Items
    repeated within a basket count once. ``method`` is ``auto``, ``explode``,
    ``levels`` or ``fpgrowth``.
    """
    spark = baskets.sparkSession
    distinct = materialize(
        baskets.select(F.array_distinct(F.col(items_col)).alias("items"))
    )
    n = distinct.count()
    if n == 0:
        return _empty(spark)
    min_count = minimum_count(min_support, n)
    frequent = materialize(
        distinct.select(F.explode("items").alias("item"))
        .groupBy("item").count()
        .filter(F.col("count") >= min_count)
        .select("item")
    )
    n_frequent = frequent.count()
    if n_frequent == 0:
        return _empty(spark)
    if n_frequent <= MAX_INLINE_ITEMS:
        items = sorted(r["item"] for r in collect_bounded(frequent, MAX_INLINE_ITEMS, "frequent items"))
        keep = F.array(*[F.lit(i) for i in items])
        kept = distinct.select(F.array_sort(F.array_intersect("items", keep)).alias("items"))
    else:
        with_id = distinct.withColumn("basket", F.monotonically_increasing_id())
        kept = (
            with_id.select("basket", F.explode("items").alias("item"))
            .join(frequent, "item", "left_semi")
            .groupBy("basket")
            .agg(F.array_sort(F.collect_list("item")).alias("items"))
            .select("items")
        )
    pruned = materialize(kept.filter(F.size("items") > 0))
    width, n_pruned = pruned.agg(F.coalesce(F.max(F.size("items")), F.lit(0)), F.count(F.lit(1))).first()
    if method == "auto":
        narrow = 1 << width <= MAX_SUBSETS_PER_BASKET
        if narrow:
            widths = pruned.groupBy(F.size("items").alias("w")).count().collect()
            narrow = sum(r["count"] * subsets_per_basket(r["w"], max_size) for r in widths) <= MAX_MEAN_SUBSETS * n_pruned
        method = "explode" if narrow else "levels"
    if method == "explode":
        counted = _explode_subsets(pruned, max_size).filter(F.col("count") >= min_count)
    elif method == "levels":
        counted = _extend_levels(pruned, min_count, max_size, width)
    elif method == "fpgrowth":
        counted = _fp_growth(pruned, n_pruned, min_count, max_size)
    else:
        raise ValueError(f"unknown method {method!r}")
    return _finish(counted, n)
