"""How many likes a new post should get, learnt from past posts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.quantiles import value_reached_by
from postpulse.plans.ingest import wall_clock_micros
from postpulse.session import materialize
from postpulse.settings import DEFAULT_SETTINGS, Settings

RANGE = "mean double, least double, most double"
LEVELS = "ownerUsername string, level double"


def _known_at_posting(posts: DataFrame, *extra: str | Column) -> DataFrame:
    """What can be told of a post when it appears, as model inputs."""
    traits = F.array(F.concat(F.lit("type="), F.lower(F.trim("type"))), F.concat(F.lit("day="), F.dayofweek("timestamp").cast("string")),
                     F.concat(F.lit("hour="), F.hour("timestamp").cast("string")))
    length = F.when((F.col("videoDuration") > 0) & (F.col("videoDuration") < float("inf")), F.log1p("videoDuration"))
    return posts.select(
        "row_id", "ownerUsername", "likesCount", F.array_compact(F.concat(traits, F.coalesce("hashtags", F.array().cast("array<string>")))).alias("traits"),
        F.coalesce(length, F.lit(0.0)).alias("video_length"), F.log1p(F.coalesce(F.length("caption"), F.lit(0))).alias("caption_size"), *extra)


@dataclass(frozen=True)
class LikeForecast:
    """Usual likes of each account, and how a post's traits move them; on a logarithmic scale."""

    traits: PipelineModel
    levels: DataFrame
    mean: float
    least: float
    most: float

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        spark = self.levels.sparkSession
        self.traits.save(f"{path}/traits")
        self.levels.write.parquet(f"{path}/levels")
        spark.createDataFrame([(self.mean, self.least, self.most)], RANGE).coalesce(1).write.parquet(f"{path}/range")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LikeForecast:
        known = spark.read.schema(RANGE).parquet(f"{path}/range").first()
        return cls(PipelineModel.load(f"{path}/traits"), spark.read.schema(LEVELS).parquet(f"{path}/levels"), *known)

    def forecast(self, posts: DataFrame) -> DataFrame:
        """``expected_likes`` of each processed post with a time. An account never seen, or none, counts
        as a usual one. Forecasts stay within the range of likes that was learnt from."""
        level = F.coalesce("level", F.lit(self.mean)) + F.col("trait_effect")
        expected = F.pow(F.lit(10.0), F.least(F.greatest(level, F.lit(self.least)), F.lit(self.most)))
        effects = self.traits.transform(_known_at_posting(posts))
        return effects.join(self.levels, "ownerUsername", "left").select(
            "row_id", "likesCount", expected.alias("expected_likes"), (F.col("likesCount") / expected).alias("performance"))


def learn_likes(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> LikeForecast:
    """Learn from processed posts that have a time and finite likes; at least one.

    Traits (type, weekday, hour, hashtags, lengths) are fitted to how posts differ from their own
    account's mean, so that a trait typical of popular accounts is not taken for a cause. An account's
    level is the mean of what the traits leave, drawn towards the mean of accounts as if it had
    ``forecast_prior_posts`` more posts there.
    """
    y = F.log10("likesCount")
    known = materialize(_known_at_posting(posts, y.alias("y")))
    accounts = known.groupBy("ownerUsername").agg(F.avg("y").alias("usual"))
    centred = known.join(accounts, known["ownerUsername"].eqNullSafe(accounts["ownerUsername"])).select(
        "traits", "video_length", "caption_size", (F.col("y") - F.col("usual")).alias("difference"))
    model = Pipeline(stages=[
        HashingTF(inputCol="traits", outputCol="hashed", numFeatures=settings.forecast_trait_slots, binary=True),
        VectorAssembler(inputCols=["hashed", "video_length", "caption_size"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="difference", predictionCol="trait_effect", regParam=settings.forecast_ridge, solver="normal"),
    ]).fit(centred)
    left = model.transform(known).groupBy("ownerUsername").agg(
        F.sum(F.col("y") - F.col("trait_effect")).alias("total"), F.count("*").alias("n"), F.min("y").alias("least"), F.max("y").alias("most"))
    left = materialize(left)
    mean, least, most = left.agg(F.avg(F.col("total") / F.col("n")), F.min("least"), F.max("most")).first()
    prior = settings.forecast_prior_posts
    levels = left.filter("ownerUsername is not null").select(
        "ownerUsername", ((F.col("total") + F.lit(prior * mean)) / (F.col("n") + F.lit(prior))).alias("level"))
    return LikeForecast(model, levels, mean, least, most)


def split_by_time(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> tuple[DataFrame, DataFrame]:
    """Posts with a time and finite likes, as those to learn from (the first ``forecast_learn_percent``
    by time, with all posts of the last moment) and the later ones."""
    dated = materialize(posts.filter("timestamp is not null and likesCount > 0 and likesCount < double('inf')")
                        .withColumn("posted", wall_clock_micros(F.col("timestamp"))))
    last = value_reached_by(dated, "posted", settings.forecast_learn_percent)
    border = F.lit(None if last is None else int(last)).cast("long")
    return dated.filter(F.col("posted") <= border).drop("posted"), dated.filter(F.col("posted") > border).drop("posted")
