"""Mixes sources to target weights by repeating documents a Poisson number of times.

A source's rate is its target share of the text divided by its actual share. Each
document draws its number of copies from a Poisson distribution with that mean, by
inverting the distribution at a number hashed from the document, so a rerun or a
lost executor changes nothing. The copies are then put in a global random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import free_name, stored

LARGEST_MEAN = 700


def _uniform(*columns) -> Column:
    """A number from 0 up to 1, fixed by the columns' values."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11)).cast("double") / float(1 << 53)


def poisson_steps(mean: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2, ... until what is left is below
    any double, as an array. A number from 0 up to 1 is inverted by counting the
    steps below it."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 30)
    none = F.exp(-mean)

    def add(s: Column, k: Column) -> Column:
        p = s["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(s["steps"], F.array(F.element_at(s["steps"], -1) + p)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), F.struct(none.alias("p"), F.array(none).alias("steps")), add, lambda s: s["steps"])


def source_rates(docs: DataFrame, targets: DataFrame | None, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(source, weight, chars, rate) per source of ``docs``. ``targets`` holds (source,
    weight); without it all sources weigh the same. A source it lacks gets weight 0."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(F.coalesce(F.length(text_col), F.lit(0))).alias("chars"))
    if targets is None:
        sizes = sizes.withColumn("weight", F.lit(1.0))
    else:
        goal = targets.groupBy(F.col("source").alias("goal")).agg(F.sum("weight").cast("double").alias("weight"))
        sizes = (sizes.join(goal, F.col("source").eqNullSafe(F.col("goal")), "left")
                 .select("source", "chars", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    total = sizes.where("chars > 0").agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    return sizes.crossJoin(F.broadcast(total)).select(
        "source", "weight", "chars",
        F.coalesce(F.when(F.col("chars") > 0, F.col("weight") / F.col("all_weight") * F.col("all_chars") / F.col("chars")), F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, targets: DataFrame | None = None, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as it was drawn, in a global random order.

    Columns stay as they are; the expected amount of text is that of ``docs``, shared
    among sources by weight. A null source is a source of its own. Rows equal in id
    and text draw the same number. A source without any text is left out.
    """
    rate, copy, key = (free_name(docs, n) for n in ("rate", "copy", "order_key"))
    # Beyond the largest mean that a double can start from, whole copies are given to all.
    whole = F.greatest(F.floor("rate") - LARGEST_MEAN, F.lit(0))
    rates = source_rates(docs, targets, source_col, text_col).select(
        F.col("source").alias(key), F.struct(whole.alias("whole"), poisson_steps(F.col("rate") - whole).alias("steps")).alias(rate))
    # Stored, so that Spark knows the table's size and needs no shuffle of the documents to join a small one.
    rates = stored(rates, "source_rates", keep=True)
    drawn = docs.join(rates, docs[source_col].eqNullSafe(rates[key])).drop(key)
    uniform = _uniform(F.lit(seed), id_col, text_col)
    count = (F.col(rate)["whole"] + F.size(F.filter(F.col(rate)["steps"], lambda s: s < uniform))).cast("int")
    copies = drawn.withColumn(copy, F.explode(F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))))
    return copies.withColumn(key, F.xxhash64(F.lit(seed + 1), id_col, copy)).orderBy(key).select(*docs.columns)
