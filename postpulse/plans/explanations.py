"""Why the post detector flagged a post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.numbers import finite_or_zero
from postpulse.operators.forest import fit_detector
from postpulse.operators.quantiles import exact_quantile
from postpulse.plans.anomalies import POST_FEATURES
from postpulse.plans.prepare import with_engagement_ratios
from postpulse.session import materialize
from postpulse.settings import DEFAULT_SETTINGS, Settings


def explain_post_anomalies(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per outlier post and feature: how much less unusual the post would be if that
    feature alone had its median over all posts.

    ``effect`` is the same detector's score with the median put in, minus the post's own score;
    the largest effect has ``rank`` 1, and equal ones are ordered by feature name. Only outliers
    are scored again, and each one's features are ranked within its row, without a shuffle.
    Without posts the result is empty.
    """
    spark = posts.sparkSession
    features = materialize(with_engagement_ratios(posts).select("row_id", *[finite_or_zero(F.col(c)).alias(c) for c in POST_FEATURES]))
    typical = {c: exact_quantile(features, c, 0.5) for c in POST_FEATURES}
    if typical[POST_FEATURES[0]] is None:
        return spark.createDataFrame([], "row_id bigint, feature string, value double, typical double, effect double, rank int")
    detector = fit_detector(features, ["row_id"], POST_FEATURES, settings.post_contamination, settings.seed, settings.n_trees, settings.max_samples)
    outliers = materialize(features.withColumn("own_score", detector.score(spark)).filter("own_score < 0"))

    def score_with_typical(feature: str):
        row = [F.lit(typical[c]) if c == feature else F.col(c) for c in POST_FEATURES]
        return detector.raw_score(spark, row) - F.lit(detector.cutoff)

    scored = outliers.select("*", *[score_with_typical(c).alias(f"{c}_score") for c in POST_FEATURES])
    effects = F.array(*[F.struct((F.col("own_score") - F.col(f"{c}_score")).alias("fall"), F.lit(c).alias("feature"),
                                 F.col(c).alias("value"), F.lit(typical[c]).alias("typical")) for c in POST_FEATURES])
    return scored.select("row_id", F.posexplode(F.array_sort(effects)).alias("place", "e")).select(
        "row_id", "e.feature", "e.value", "e.typical", (F.lit(0.0) - F.col("e.fall")).alias("effect"), (F.col("place") + 1).alias("rank"))
