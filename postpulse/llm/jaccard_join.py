"""Near-duplicate documents by an exact set join on word shingles.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a percentage. That bounds the number of shingles in which linked sets of
a given size differ. Every set is cut by the values of its hashes into more parts
than that, so linked sets have a whole part in common. A part holds several
shingles; texts that merely use the same phrases hardly ever share one.
Documents with the same set are one class and are compared once.

Large families of copies never become all pairs: each set is first verified
against one hub per part, the set that shares most with others. Only pairs that those links
leave in different components are then compared, all of them, so no link between components is missed.
A bitmap of every set, each bit the parity of the shingles that hash to it, tells a least number of
shingles in which two sets differ; it rules most pairs out before whole sets are loaded. Bitmaps grow with
their sets, as a short one says nothing about long texts. Pairs are first judged by bitmaps folded to one short length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.components import connected_components
from postpulse.llm.tables import deletes_steps, free_name, stored
from postpulse.llm.words import distinct_shingles, mix, shingle_hashes, text_words

#: The largest size in a class of set sizes, as a multiple of the smallest.
SIZE_STEP = 1.5
#: 64-bit words of the shortest parity bitmap. Larger sets have at least a bit for each shingle.
PARITY_WORDS = 8


class SizeClasses:
    """How sets are cut into parts, by the size of the larger one of two linked sets.

    ``first`` has the smallest size of each class, ``differ`` the most shingles in which
    linked sets of the class differ, and ``parts`` the number of parts: so many that
    a set usually has shingles in more than ``differ`` of them.
    """

    def __init__(self, percent: int) -> None:
        step, first = max(SIZE_STEP, 100 / percent), [1]
        while first[-1] < 1 << 40:
            first.append(max(first[-1] + 1, math.ceil(step * first[-1])))
        self.percent, self.first = percent, np.array(first)
        self.differ = (100 - percent) * 2 * (self.first[1:] - 1) // (100 + percent)
        least = self.first[:-1] * percent / 100
        self.parts = self.differ + 1
        for _ in range(8):
            self.parts = np.ceil((self.differ + 2) / -np.expm1(-least / self.parts)).astype(np.int64)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, sizes, "right") - 1

    def keys(self, rows: np.ndarray, h: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, key) such that linked sets that are not equal have a key in common. ``h`` are the
        hashes of all sets, ascending in each row, and ``n`` the sets' sizes."""
        own, next_up = self.of(np.maximum(n, 1)), self.of(np.maximum(n, 1) * 100 // self.percent)
        found = [self._keys(rows, h, n, own, n > 0), self._keys(rows, h, n, next_up, next_up > own)]
        rows, keys = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(rows, kind="stable")
        return rows[order], keys[order]

    def _keys(self, rows: np.ndarray, h: np.ndarray, n: np.ndarray, classes: np.ndarray, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.arange(len(h)) - (np.cumsum(n) - n)[rows]
        # Linked sets that may not differ at all are one class already.
        has = (some & (self.differ[classes] > 0))[rows]
        rows, h, place = rows[has], h[has], place[has]
        if not len(h):
            return rows, h
        tags = mix(classes.astype(np.uint64) + np.uint64(1))
        # A part is a range of hash values, so its shingles are neighbours.
        part = ((h >> np.uint64(32)) * self.parts[classes[rows]].astype(np.uint64)) >> np.uint64(32)
        edges = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (part[1:] != part[:-1])))
        owners = rows[edges]
        keys = mix(np.add.reduceat(mix(h ^ np.uint64(0x2545F4914F6CDD1D)), edges) ^ tags[owners])
        # Two sets with few filled parts may differ in all of them. They have a shingle in common
        # among the first ones of each.
        few = np.bincount(owners, minlength=len(n)) <= self.differ[classes]
        single = few[rows] & (place <= (n - (self.percent * n + 99) // 100)[rows])
        return np.append(owners, rows[single]), np.append(keys, mix(h[single] + tags[rows[single]]))


def _signatures(h: np.ndarray, first: np.ndarray) -> pa.Array:
    """One 64-bit value for each set of hashes, whatever its order."""
    total = np.zeros(len(h) + 1, np.uint64)
    np.cumsum(mix(h ^ np.uint64(0x5851F42D4C957F2D)), out=total[1:])
    return pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64))


def _parities(rows: np.ndarray, h: np.ndarray, n: np.ndarray) -> pa.Array:
    """For each row's set, of ``n`` hashes, the 64-bit words of its bitmap; every bit is the parity of the hashes
    that fall on it. The number of words is a power of two, so that a bitmap folds to any shorter one."""
    h = mix(h)
    sizes = np.maximum(PARITY_WORDS, 1 << np.ceil(np.log2(np.maximum(n, 1) / 64)).clip(0).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(sizes)])
    words = first[rows] + ((h >> np.uint64(6)).astype(np.int64) & (sizes[rows] - 1))
    order = np.argsort(words, kind="stable")
    words, bits = words[order], (np.uint64(1) << (h[order] & np.uint64(63)))
    out = np.zeros(first[-1], np.uint64)
    if len(words):
        edges = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        out[words[edges]] = np.bitwise_xor.reduceat(bits, edges)
    return pa.ListArray.from_arrays(first.astype(np.int32), out.view(np.int64))


def _folded(parity: Column, words: Column) -> Column:
    """The bitmap that the same set has with only ``words`` words."""
    return F.transform(F.sequence(F.lit(0), words - 1), lambda i: F.aggregate(
        F.sequence(i, F.size(parity) - 1, words), F.lit(0).cast("bigint"), lambda x, k: x.bitwiseXOR(F.get(parity, k))))


def _differing(x: Column, y: Column) -> Column:
    """A least number of shingles in which the sets of two bitmaps of any length differ."""
    words = F.least(F.size(x), F.size(y))
    both = F.zip_with(_folded(x, words), _folded(y, words), lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(both, F.lit(0), lambda total, bits: total + bits)


def _keyed_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(id, text_hash, n, set_id, parity, keys) for each (id, text) row: the set's size, a
    64-bit signature and the parity bitmap of the set, and the keys that it shares with linked sets."""
    classes = SizeClasses(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, words in text_words(batch.column(1), lower=True):
                rows, h = distinct_shingles(words, width)
                n = np.bincount(rows, minlength=hi - lo)
                first = np.concatenate([[0], np.cumsum(n)])
                owners, keys = classes.keys(rows, h, n)
                ends = np.searchsorted(owners, np.arange(hi - lo + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), batch.column(2).slice(lo, hi - lo), pa.array(n.astype(np.int64)),
                     _signatures(h, first), _parities(rows, h, n), pa.ListArray.from_arrays(ends, keys.view(np.int64))],
                    names=["id", "text_hash", "n", "set_id", "parity", "keys"])

    return texts.select("id", "text", F.xxhash64("text")).mapInArrow(
        run, f"id {texts.schema['id'].dataType.simpleString()}, text_hash bigint, n bigint, set_id bigint, parity array<bigint>, "
             "keys array<bigint>")


def _whole_sets(texts: DataFrame, width: int) -> DataFrame:
    """(set_id, shingles) of each (id, text) row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, words in text_words(batch.column(1), lower=True):
                rows, h = distinct_shingles(words, width)
                first = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=hi - lo))])
                yield pa.RecordBatch.from_arrays(
                    [_signatures(h, first), pa.ListArray.from_arrays(first.astype(np.int32), h.view(np.int64))],
                    names=["set_id", "shingles"])

    return texts.mapInArrow(run, "set_id bigint, shingles array<bigint>")


def _similar(pairs: DataFrame, one: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The (a, b) pairs of set ids whose whole sets are similar enough. ``one`` has a row for each set."""
    def named(side: str) -> DataFrame:
        return one.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("parity").alias(f"parity_{side}"))

    # Whole sets are large, and a set may be in many pairs: the whole bitmaps leave few pairs but similar ones.
    pairs = stored(pairs.join(named("a"), "a").join(named("b"), "b")
                   .where((100 + percent) * _differing(F.col("parity_a"), F.col("parity_b")) <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
                   .select("a", "b"), "pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = stored(one.select("set_id", "id").join(needed, "set_id"), "wanted")
    found = texts.join(wanted.select(F.col("id").alias("wanted_id")).distinct(),
                       F.col("id").eqNullSafe(F.col("wanted_id")), "left_semi")
    sets = stored(_whole_sets(found, width).join(wanted.select("set_id"), "set_id", "left_semi"), "sets").dropDuplicates(["set_id"])
    shared = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("sb")), "b")
            .join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("sa")), "a")
            .where((100 + percent) * shared >= percent * (F.size("sa") + F.size("sb")))
            .select("a", "b"))


@deletes_steps
def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its id, ``text_hash``, ``n_shingles`` and ``component_id``.

    A set holds the distinct runs of ``width`` words, A-Z folded to lower case;
    a shorter text is one shingle. Documents link when 100 * shared shingles >=
    ``percent`` * shingles in either. ``component_id`` is the smallest id that a
    document reaches by links, its own included.

    Texts that are null, empty or without words link with nothing and keep their
    own id. Rows that repeat an id are judged by their own text. Rows without an
    id take part; a component with no id at all has a null ``component_id``.
    Other columns are ignored. ``text_hash`` (xxhash64) tells apart rows that
    share an id. Sets are told apart by 64-bit signatures.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(_keyed_sets(texts, width, percent), "keyed_sets")
    some = rows.where("n > 0")
    one = stored(some.groupBy("set_id").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("parity").alias("parity")), "distinct_sets")
    names, bitmaps = one.select("set_id", "id"), one.select("set_id", "n", _folded(F.col("parity"), F.lit(PARITY_WORDS)).alias("parity"))

    # The keys that different sets have in common.
    by_key = Window.partitionBy("key")
    shared = stored(some.select("set_id", "keys").dropDuplicates(["set_id"]).select("set_id", F.explode("keys").alias("key"))
                    .select("key", "set_id", F.count("*").over(by_key).alias("sets")).where("sets > 1"), "shared")

    def may_link(x: str, y: str) -> Column:
        differing = sum((F.bit_count(F.col(f"{x}.parity")[i].bitwiseXOR(F.col(f"{y}.parity")[i])) for i in range(PARITY_WORDS)), F.lit(0))
        return (100 + percent) * differing <= (100 - percent) * (F.col(f"{x}.n") + F.col(f"{y}.n"))

    # Hubs first: of the sets with one key, the one that shares most keys with others,
    # a copy near the middle of its family.
    typical = shared.groupBy("set_id").agg(F.sum("sets").alias("typical"))
    near = (shared.join(typical, "set_id").select("set_id", F.max(F.struct("typical", "set_id")).over(by_key)["set_id"].alias("hub_id"))
            .where("set_id <> hub_id").select(F.least("set_id", "hub_id").alias("a"), F.greatest("set_id", "hub_id").alias("b")).distinct())
    first = (near.join(bitmaps.alias("x"), F.col("a") == F.col("x.set_id")).join(bitmaps.alias("y"), F.col("b") == F.col("y.set_id"))
             .where(may_link("x", "y")).select("a", "b"))
    parts = stored(connected_components(_similar(first, one, texts, width, percent)), "parts")

    # Then all sets with a common key that are still in different components.
    placed = shared.join(parts, shared["set_id"] == parts["node"], "left").select("key", "set_id", F.coalesce("component", "set_id").alias("part"))
    apart = stored(placed.withColumns({"lo": F.min("part").over(by_key), "hi": F.max("part").over(by_key)}).where("lo < hi")
                   .select("key", "set_id", "part").join(bitmaps, "set_id"), "apart")
    rest = (apart.alias("x").join(apart.alias("y"), "key")
            .where((F.col("x.set_id") < F.col("y.set_id")) & (F.col("x.part") != F.col("y.part")) & may_link("x", "y"))
            .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct())
    more = stored(_similar(rest, one, texts, width, percent), "more_links")
    whole = parts if more.isEmpty() else stored(connected_components(parts.toDF("a", "b").unionByName(more)), "components")

    named = (names.join(whole, names["set_id"] == whole["node"], "left")
             .select("set_id", "id", F.coalesce("component", "set_id").alias("part")))
    lowest = named.groupBy("part").agg(F.min("id").alias("component_id"))
    named = named.join(lowest, "part").select("set_id", "component_id")
    return stored(rows.join(named, "set_id", "left").select(
        F.col("id").alias(id_col), "text_hash", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")), "groups", keep=True)


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group that
    ``near_duplicate_groups`` finds, the row with the smallest id stays, and of equal
    rows one. Texts without words are no duplicates of each other; all of them stay."""
    groups = near_duplicate_groups(docs, id_col, text_col, width, percent)
    first = (groups.where("n_shingles > 0").groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("text_hash")).alias("alone"))
             .agg(F.min(F.struct(F.col(id_col).isNull(), id_col, "text_hash")).alias("first")).select(F.col(f"first.{id_col}").alias("first_id"), "first.text_hash"))
    empty = groups.where("n_shingles = 0").select(F.col(id_col).alias("first_id"), "text_hash").distinct()
    stay = first.withColumn("single", F.lit(True)).unionByName(empty.withColumn("single", F.lit(False)))
    joined = docs.join(stay, docs[id_col].eqNullSafe(stay["first_id"]) & (F.xxhash64(docs[text_col]) == stay["text_hash"]))
    place, single = free_name(docs, "place"), free_name(docs, "is_single")
    rows = joined.select(*(docs[c] for c in docs.columns), stay["single"].alias(single),
                         F.row_number().over(Window.partitionBy(stay["first_id"], stay["text_hash"]).orderBy(stay["text_hash"])).alias(place))
    return rows.where(~F.col(single) | (F.col(place) == 1)).select(*docs.columns)
