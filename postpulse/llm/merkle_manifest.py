"""A Merkle tree over a data set, and a proof for every row.

Every row has a digest, its leaf. Each group of rows (a source) has a tree of its
own; the groups' roots are the leaves of the tree above them, whose root stands
for the whole data set. Built levels are stored as rows that link each run of
siblings to the run above. A recursive query then climbs from every leaf to the root,
noting the siblings that it passes and folding in the digest that was found for the
row later: where the climb ends elsewhere than at the root, the row was changed.

Digests are stored as 32 bytes and hashed as lower-case hexadecimal text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import materialize, temporary_tables

ROW_LIMIT_CONF = "spark.sql.cteRecursionRowLimit"
#: The tree above the groups; groups are numbered from 0.
TOP = -1

#: Levels that one step of the climb takes, so that fewer steps shuffle all leaves.
STRIDE = 3

CLIMB = """
WITH RECURSIVE climb (number, step, id, leaf, group_root, siblings, digest, tree, level, place, at) AS (
  SELECT number, 0, id, leaf, IF(size = 1, leaf, NULL), CAST(NULL AS BINARY), found, up.tree, up.level, up.place, up.at
  FROM {leaves}
  UNION ALL
  SELECT number, step + 1, {no_id}, CAST(NULL AS BINARY), group_root, passed.siblings, passed.digest, up.tree, up.level, up.place, up.at
  FROM (
    SELECT c.number, c.step, r.group_root, r.up,
           AGGREGATE(r.runs, STRUCT(X'' AS siblings, c.digest AS digest, c.at AS at), (below, run) -> STRUCT(
             CONCAT(below.siblings, SUBSTRING(run.children, 1, 32 * below.at), SUBSTRING(run.children, 32 * below.at + 33)) AS siblings,
             UNHEX(SHA2(LOWER(HEX(CONCAT(SUBSTRING(run.children, 1, 32 * below.at), below.digest, SUBSTRING(run.children, 32 * below.at + 33)))), 256)) AS digest,
             run.at AS at)) AS passed
    FROM climb c JOIN {ladders} r ON c.tree = r.tree AND c.level = r.level AND c.place = r.place)
)
SELECT number, step, id, leaf, group_root, siblings, digest FROM climb
"""


def row_digest(values: list[Column]) -> Column:
    """sha256 of a row's values: ``-`` for a null, else its UTF-8 length, ``:`` and its text."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``number`` from 0 in the given order, nulls first. Every task
    sorts one range; only the ranges' sizes meet in one place."""
    ranges = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("in_range", F.monotonically_increasing_id()))
    ranges = materialize(ranges, "ranges").withColumn("range", F.shiftright("in_range", 33))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task of the sort, however many rows there are.
    sizes = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    return (ranges.join(F.broadcast(sizes), "range")
            .withColumn("number", F.col("before") + F.col("in_range").bitwiseAND((1 << 33) - 1))
            .drop("range", "in_range", "before"))


def _above(fan_out: int, groups: int) -> Column:
    """Where a node of (tree, level, place, size) hangs: its run of siblings and its place in it.
    ``size`` counts the nodes of its tree's level; a group's root hangs in the tree above."""

    def run(tree, level, place):
        return F.struct(tree.cast("bigint").alias("tree"), level.cast("int").alias("level"),
                        F.floor(place / fan_out).alias("place"), (place % fan_out).cast("int").alias("at"))

    in_top = (F.col("tree") != TOP) & F.lit(groups > 1)
    return F.when(F.col("size") > 1, run(F.col("tree"), F.col("level") + 1, F.col("place"))).when(
        in_top, run(F.lit(TOP), F.lit(1), F.col("tree")))


def _levels(nodes: DataFrame, size: int, fan_out: int) -> list[DataFrame]:
    """The runs of siblings of each level above ``nodes``, lowest first; ``size`` is that of the largest tree."""
    levels: list[DataFrame] = []
    while size > 1:
        run = nodes.where("size > 1").groupBy("tree", "size", F.floor(F.col("place") / fan_out).alias("place"))
        children = F.transform(F.sort_array(F.collect_list(F.struct(F.col("place").alias("p"), "digest"))), lambda c: F.hex(c["digest"]))
        nodes = (run.agg(F.lower(F.array_join(children, "")).alias("text"))
                 .select("tree", F.lit(len(levels) + 1).alias("level"), "place", F.ceil(F.col("size") / fan_out).alias("size"),
                         F.unhex("text").alias("children"), F.unhex(F.sha2("text", 256)).alias("digest")))
        nodes = materialize(nodes, "level")
        levels.append(nodes)
        size = -(-size // fan_out)
    return levels


def _ladders(runs: DataFrame) -> DataFrame:
    """For every run of siblings at which a step of the climb can begin: itself and the runs
    above it that the step passes, and where the next step begins."""
    ladders = runs.where(f"tree = {TOP} OR level % {STRIDE} = 1").select(
        "tree", "level", "place", "up", F.array(F.struct("children", F.coalesce("up.at", F.lit(0)).alias("at"))).alias("runs"), "group_root")
    above = runs.select(F.struct("tree", "level", "place").alias("key"), F.col("up").alias("next"), "children", F.col("group_root").alias("root_above"))
    for _ in range(STRIDE - 1):
        joined = ladders.join(above, F.struct("up.tree", "up.level", "up.place") == F.col("key"), "left")
        ladders = joined.select(
            "tree", "level", "place", F.col("next").alias("up"), F.coalesce("group_root", "root_above").alias("group_root"),
            F.when(F.col("key").isNull(), F.col("runs")).otherwise(
                F.concat("runs", F.array(F.struct("children", F.coalesce("next.at", F.lit(0)).alias("at"))))).alias("runs"))
    return ladders


def prove_rows(rows: DataFrame, fields: list[str], found: dict[str, str] | None = None, id_col: str = "doc_id",
               group_col: str = "source", fan_out: int = 3) -> DataFrame:
    """For every row its ``leaf``, its group's ``subroot``, the ``root``, ``proof_sha256`` (the digest
    of all siblings from leaf to root), ``folded_root`` and ``verified``.

    A leaf covers the values of ``fields``. ``found`` names, for some fields, the column that
    holds the value found later; ``folded_root`` is the root that these values lead to, and
    ``verified`` tells whether it is still the same. Leaves follow each other by id within a
    group, groups by name, nulls first; every ``fan_out`` neighbours form a node, the last run
    also with fewer, until one node is left.

    Rows that share an id are put in the order of their leaves, and equal rows give equal
    results but for their place. Null ids, groups and values count like others. An empty table
    gives no rows. Columns outside ``fields`` are ignored.
    """
    spark = rows.sparkSession
    later = found or {}
    leaves = rows.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), row_digest([F.col(f) for f in fields]).alias("leaf"),
                         row_digest([F.col(later.get(f, f)) for f in fields]).alias("found"))
    limit = spark.conf.get(ROW_LIMIT_CONF)
    with temporary_tables(spark):
        placed = numbered(materialize(leaves, "leaves"), ["group", "id", "leaf", "found"])
        groups = placed.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("size"))
        groups = materialize(numbered(groups, ["first"]).select(F.col("group").alias("name"), F.col("number").alias("tree"), "first", "size"), "groups")
        n_groups, largest = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
        leaves = placed.join(groups, F.col("group").eqNullSafe(F.col("name"))).select(
            "number", "id", "leaf", "found", "tree", F.lit(0).alias("level"), (F.col("number") - F.col("first")).alias("place"), "size")
        leaves = materialize(leaves.withColumn("up", _above(fan_out, n_groups)), "placed")

        levels = _levels(leaves.withColumnRenamed("leaf", "digest"), largest, fan_out)
        columns = ["tree", "level", "place", "size", "children", "digest"]
        none = spark.createDataFrame([], "tree bigint, level int, place bigint, size bigint, children binary, digest binary")
        inner = reduce(DataFrame.unionByName, (x.select(*columns) for x in levels), none)
        ends = inner.where("size = 1").select("tree", "digest").unionByName(leaves.where("size = 1").select("tree", F.col("leaf").alias("digest")))
        top = _levels(ends.select(F.lit(TOP).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(n_groups).cast("bigint").alias("size"), "digest"),
                      n_groups, fan_out)
        runs = reduce(DataFrame.unionByName, (x.select(*columns) for x in top), inner).withColumn("up", _above(fan_out, n_groups))
        runs = materialize(runs.withColumn("group_root", F.when((F.col("tree") != TOP) & (F.col("size") == 1), F.col("digest"))), "runs")
        ladders = materialize(_ladders(runs), "ladders")
        root = (top[-1] if top else ends).select("digest").first()

        kind = leaves.schema["id"].dataType.simpleString()
        spark.conf.set(ROW_LIMIT_CONF, "-1")
        try:
            climb = spark.sql(CLIMB.replace("{no_id}", f"CAST(NULL AS {kind})"), leaves=leaves, ladders=ladders)
            siblings = F.transform(F.sort_array(F.collect_list(F.struct("step", "siblings"))), lambda s: F.hex(s["siblings"]))
            ends = climb.groupBy("number").agg(
                F.max("id").alias("id"), F.max("leaf").alias("leaf"), F.max("group_root").alias("subroot"),
                F.sha2(F.lower(F.array_join(siblings, "")), 256).alias("proof_sha256"), F.max_by("digest", "step").alias("folded"))
            return materialize(ends.select(
                F.col("id").alias(id_col), *(F.lower(F.hex(c)).alias(c) for c in ("leaf", "subroot")), F.lit(root and root[0].hex()).alias("root"),
                "proof_sha256", F.lower(F.hex("folded")).alias("folded_root"),
                (F.lower(F.hex("folded")) == F.lit(root and root[0].hex())).alias("verified")), "proofs", keep=True)
        finally:
            spark.conf.set(ROW_LIMIT_CONF, limit)
