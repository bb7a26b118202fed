"""Distributed isolation forest (Liu, Ting and Zhou, ICDM 2008).

Plan, for N rows and T trees of psi = min(256, N) samples each:

1. Features are cleaned (null, NaN and infinities become 0) and read from a
   stored table.
2. A pool of at most T x psi rows is drawn with the lowest hash of
   ``(seed, key)``: one bounded top-k pass, no copy of the table per tree.
3. Each tree takes psi pool rows without replacement, drawn by a generator
   seeded with ``(seed, tree)`` over the pool in its fixed hash order, so
   every tree sees a uniform sample. ``groupBy("group").applyInPandas``
   grows the trees in a few parallel groups, each holding one pool copy.
4. The node table (at most T x 511 rows) is broadcast and every row is
   scored in Arrow batches by a vectorised pandas UDF.
5. The contamination quantile of the raw scores is found exactly (see
   ``quantiles``) and subtracted; rows below 0 are outliers.

All draws are hashes or seeded generators of the tree number, so scores do
not depend on partitioning, row order or retries of lost tasks. Scaling the
features would not change the trees (thresholds are uniform within each
node's range), so features are used as they are.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.numbers import finite_or_zero
from postpulse.operators import forest_kernels
from postpulse.operators.forest_kernels import (
    make_fitter,
    make_scorer,
    pack_model,
    tree_depth_limit,
)
from postpulse.operators.quantiles import exact_quantile
from postpulse.session import collect_bounded, materialize

# The kernels travel with the tasks instead of being imported there.
cloudpickle.register_pickle_by_value(forest_kernels)

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.LongType()),
        T.StructField("node", T.LongType()),
        T.StructField("feature", T.LongType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.LongType()),
        T.StructField("right", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class FittedForest:
    """Grown trees and the cut-off of a detector, ready for rows that it has never seen."""

    nodes: pd.DataFrame
    n_trees: int
    psi: int
    depth: int
    features: tuple[str, ...] = ()
    cutoff: float | None = None

    def raw_score(self, spark: SparkSession, features: list[Column]) -> Column:
        """The score before the cut-off is taken off; ``features`` must be cleaned."""
        model = spark.sparkContext.broadcast(pack_model(self.nodes, self.n_trees))
        return F.pandas_udf(make_scorer(model, self.psi, self.depth), T.DoubleType())(*features)

    def score(self, spark: SparkSession) -> Column:
        """Score of any row that has the ``features`` columns; below 0 it is an outlier."""
        return self.raw_score(spark, [finite_or_zero(F.col(c)) for c in self.features]) - F.lit(self.cutoff)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as two small tables to a new folder."""
        spark.createDataFrame(self.nodes, NODE_SCHEMA).coalesce(1).write.parquet(f"{path}/nodes")
        row = (self.n_trees, self.psi, self.depth, list(self.features), self.cutoff)
        spark.createDataFrame([row], PARAMETERS).coalesce(1).write.parquet(f"{path}/parameters")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedForest:
        p = spark.read.schema(PARAMETERS).parquet(f"{path}/parameters").first()
        rows = collect_bounded(spark.read.schema(NODE_SCHEMA).parquet(f"{path}/nodes"), p["n_trees"] * (2 ** (p["depth"] + 1) - 1), "forest node table")
        nodes = pd.DataFrame([r.asDict() for r in rows], columns=NODE_SCHEMA.fieldNames())
        return cls(nodes, p["n_trees"], p["psi"], p["depth"], tuple(p["features"]), p["cutoff"])


def feature_names(features: list[str]) -> list[str]:
    """Internal names of the cleaned copies of the features."""
    return [f"_feature{i}" for i in range(len(features))]


PARAMETERS = "n_trees int, psi int, depth int, features array<string>, cutoff double"


def clean_features(df: DataFrame, keep: list[str], features: list[str]) -> DataFrame:
    """``keep`` columns as they are plus cleaned copies of the features."""
    cleaned = [finite_or_zero(F.col(c)).alias(n) for c, n in zip(features, feature_names(features))]
    return df.select(*dict.fromkeys(keep), *cleaned)


HASH_SPAN = 2.0 ** 64


def _lowest_hash_rows(features: DataFrame, keys: list[str], seed: int, k: int, n_rows: int) -> DataFrame:
    """The ``k`` rows with the lowest hash of ``(seed, key)``.

    A sort-and-limit would merge every task's k best rows in one task. Rows
    are first kept only when their hash falls below a threshold expected to
    pass about 1.5 k of them (doubled until at least k pass); the exact
    top-k then runs on that small set, and equals the top-k of all rows.
    """
    drawn = features.withColumn("pool_draw", F.xxhash64(F.lit(seed), *keys)).withColumn(
        "tiebreak", F.xxhash64(F.lit(seed + 1), *keys)
    )
    fraction = min(1.0, 1.5 * k / max(n_rows, 1))
    while fraction < 1.0:
        threshold = int(-(2.0 ** 63) + fraction * HASH_SPAN)
        candidates = drawn.filter(F.col("pool_draw") < F.lit(threshold))
        if candidates.count() >= k:
            drawn = candidates
            break
        fraction = min(1.0, fraction * 2)
    return drawn.orderBy("pool_draw", "tiebreak", *keys).limit(k)


def fit_forest(
    features: DataFrame,
    keys: list[str],
    feature_cols: list[str],
    n_rows: int,
    seed: int = 42,
    n_trees: int = 100,
    max_samples: int = 256,
) -> FittedForest:
    """Grow the trees; the result has no cut-off yet.

    The pool (at most ``n_trees * psi`` rows, whatever the table size) is a
    bounded top-k by hash; a few groups each receive the pool and grow every
    ``n_groups``-th tree, so fitting cost does not grow with the data.
    """
    psi = min(max_samples, n_rows)
    depth = tree_depth_limit(psi)
    n_groups = max(1, min(n_trees, features.sparkSession.sparkContext.defaultParallelism))
    pool = _lowest_hash_rows(features, keys, seed, n_trees * psi, n_rows).select(
        "pool_draw", "tiebreak", *feature_cols
    )
    per_group = pool.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
    nodes = per_group.groupBy("group").applyInPandas(
        make_fitter(feature_cols, seed, depth, n_trees, n_groups, psi), schema=NODE_SCHEMA
    )
    max_nodes = n_trees * (2 ** (depth + 1) - 1)
    rows = collect_bounded(nodes, max_nodes, "isolation forest node table")
    table = pd.DataFrame([r.asDict() for r in rows], columns=NODE_SCHEMA.fieldNames())
    return FittedForest(table, n_trees, psi, depth)


def isolation_forest(
    df: DataFrame,
    keys: list[str],
    feature_cols: list[str],
    contamination: float,
    seed: int = 42,
    n_trees: int = 100,
    max_samples: int = 256,
    score_col: str = "anomaly_score",
    flag_col: str = "is_anomaly",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Score every row of ``df`` and flag the outliers.

    Returns ``keys`` plus ``score_col`` (raw score minus its interpolated
    ``contamination`` quantile; lower is more anomalous) and ``flag_col``
    (score below 0), plus the ``carry`` columns passed through unchanged
    (features included, uncleaned), which saves joining the scores back.

    ``df`` is read several times. Without ``carry`` its keys and features are
    stored first; with ``carry`` it should be a stored table itself, so that
    wide rows are not written once more before they are scored.
    """
    spark = df.sparkSession
    carry = tuple(c for c in dict.fromkeys(carry) if c not in keys)
    features = clean_features(df, [*keys, *carry], feature_cols)
    if not carry:
        features = materialize(features)
    feature_cols = feature_names(feature_cols)
    n = features.count()
    if n == 0:
        return features.select(
            *keys, *carry, F.lit(None).cast("double").alias(score_col), F.lit(None).cast("boolean").alias(flag_col)
        ).limit(0)
    forest = fit_forest(features, keys, feature_cols, n, seed, n_trees, max_samples)
    raw = materialize(features.select(*keys, *carry, forest.raw_score(spark, [F.col(c) for c in feature_cols]).alias("raw")))
    offset = exact_quantile(raw, "raw", contamination)
    score = F.col("raw") - F.lit(offset)
    return raw.select(*keys, *carry, score.alias(score_col), (score < 0).alias(flag_col))


def fit_detector(df: DataFrame, keys: list[str], feature_cols: list[str], contamination: float, seed: int = 42,
                 n_trees: int = 100, max_samples: int = 256) -> FittedForest:
    """The forest that ``isolation_forest`` scores ``df`` with, and its cut-off, to be kept."""
    features = materialize(clean_features(df, keys, feature_cols))
    names, n = feature_names(feature_cols), features.count()
    if n == 0:
        raise ValueError("a detector cannot be fitted without rows")
    forest = fit_forest(features, keys, names, n, seed, n_trees, max_samples)
    raw = materialize(features.select(forest.raw_score(df.sparkSession, [F.col(c) for c in names]).alias("raw")))
    return replace(forest, features=tuple(feature_cols), cutoff=exact_quantile(raw, "raw", contamination))
