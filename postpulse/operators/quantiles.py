"""Exact and approximate quantiles that never gather a column in one task.

Spark's exact ``percentile`` keeps every distinct value of the column in one
aggregation buffer. ``exact_quantile`` instead narrows the rank it needs
with histogram passes (one small ``groupBy`` each) until the candidate
range is small enough to sort with a bounded top-k.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTOGRAM_BUCKETS = 1024
LOCAL_SORT_LIMIT = 50_000
APPROX_ACCURACY = 10_000


def _kth_smallest(values: DataFrame, k: int, lo: float, hi: float, below: int, count: int) -> float:
    """The 0-based ``k``-th smallest value, knowing that ``below`` values are
    smaller than ``lo`` and ``count`` values lie in ``[lo, hi]``, the answer
    among them."""
    while True:
        if lo == hi:
            return lo
        window = values.filter((F.col("x") >= F.lit(lo)) & (F.col("x") <= F.lit(hi)))
        if not math.isfinite(lo) or not math.isfinite(hi):
            # Set infinite values and NaN (the largest) apart, so that the rest has a finite range.
            kind = (F.when(F.isnan("x"), 3).when(F.col("x") == math.inf, 2).when(F.col("x") == -math.inf, 0).otherwise(1))
            for r in sorted(window.groupBy(kind.alias("b")).agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"),
                                                                F.max("x").alias("hi")).collect(), key=lambda r: r["b"]):
                if below + r["n"] > k:
                    break
                below += r["n"]
            lo, hi, count = float(r["lo"]), float(r["hi"]), int(r["n"])
            if r["b"] != 1:
                return lo
            continue
        if count <= LOCAL_SORT_LIMIT:
            # A bounded top-k per task; only the wanted value reaches the driver.
            return float(window.orderBy("x").offset(k - below).limit(1).first()["x"])
        bucket = F.least(
            F.floor((F.col("x") - F.lit(lo)) / F.lit(hi - lo) * HISTOGRAM_BUCKETS),
            F.lit(HISTOGRAM_BUCKETS - 1),
        ).cast("int")
        hist = sorted(
            window.groupBy(bucket.alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
            .collect(),
            key=lambda r: r["b"],
        )
        seen = below
        for r in hist:
            if seen + r["n"] > k:
                lo, hi, below, count = float(r["lo"]), float(r["hi"]), seen, int(r["n"])
                break
            seen += r["n"]
        else:
            raise RuntimeError("rank outside the value range")


def exact_quantile(df: DataFrame, column: str, q: float) -> float | None:
    """Linearly interpolated quantile over the non-null values of ``column``.

    With the N values sorted as v0..v(N-1) and p = q (N - 1), returns
    ``v[floor p] + (p - floor p) (v[ceil p] - v[floor p])``; None for N = 0.
    Callers should pass a materialised input: each pass re-reads it.
    """
    values = df.select(F.col(column).cast("double").alias("x")).filter(F.col("x").isNotNull())
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"),
                       F.max("x").alias("hi")).first()
    n = int(stats["n"])
    if n == 0:
        return None
    pos = q * (n - 1)
    k_lo, k_hi = int(math.floor(pos)), int(math.ceil(pos))
    lo, hi = float(stats["lo"]), float(stats["hi"])
    v_lo = _kth_smallest(values, k_lo, lo, hi, 0, n)
    v_hi = v_lo if k_hi == k_lo else _kth_smallest(values, k_hi, lo, hi, 0, n)
    return v_lo if v_lo == v_hi else v_lo + (pos - k_lo) * (v_hi - v_lo)


def value_reached_by(df: DataFrame, column: str, percent: int) -> float | None:
    """The smallest value of ``column`` that at least ``percent`` % of its non-null values do not
    exceed; None without values. Callers should pass a materialised input."""
    values = df.select(F.col(column).cast("double").alias("x")).filter(F.col("x").isNotNull())
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if not stats["n"]:
        return None
    k = -(-percent * stats["n"] // 100) - 1
    return _kth_smallest(values, max(k, 0), stats["lo"], stats["hi"], 0, stats["n"])


def approx_quantile(df: DataFrame, column: str, q: float,
                    accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One-row ``threshold``: a value of ``column`` whose rank is within
    N / ``accuracy`` of q N, from a mergeable sketch (partial aggregation,
    no shuffle of the values)."""
    return df.agg(
        F.percentile_approx(F.col(column).cast("double"), q, accuracy).alias("threshold")
    )
