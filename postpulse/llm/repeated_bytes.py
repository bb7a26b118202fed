"""Removes long byte strings that occur more than once anywhere in a corpus.

Every window of ``length`` bytes picks the run of 64 bytes with the smallest
hash inside it as its anchor. Equal windows pick the same anchor, so two places
can only repeat each other around anchors with the same run. Only anchors whose
run occurs again keep their surroundings, and those meet by run.

There the bytes after the anchors, and those before them read backwards, are
sorted as suffixes: a merge sort whose comparisons find the common extension of
two strings by binary search over prefix hashes, in logarithmic time. Neighbours'
extensions are verified byte by byte. A window is repeated if another anchor
agrees with it far enough on both sides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import deletes_steps, stored
from postpulse.llm.words import _BYTE_VALUES, mix, power_tables, slices, text_buffer

RUN = 64
#: Anchors sorted together; a run with more is sorted on its own.
CHUNK = 4096


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and run hashes of the anchors of all windows inside the texts."""
    starts = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)) >= length
    if not starts.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    up, down = power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    runs = mix((total[RUN:] - total[:-RUN]) * down[: len(total) - RUN])
    bits = np.uint64(max(24, int(len(data)).bit_length()))
    # The position in the low bits makes the first of equal runs the smallest.
    ranked = (runs >> bits << bits) | np.arange(len(runs), dtype=np.uint64)
    width = length - RUN + 1
    blocks = -(-len(ranked) // width) + 1
    grid = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    grid[: len(ranked)] = ranked
    grid = grid.reshape(blocks, width)
    behind = np.minimum.accumulate(grid, axis=1).ravel()
    ahead = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    begin = np.flatnonzero(starts)
    least = np.minimum(ahead[begin], behind[begin + width - 1]) & np.uint64((1 << int(bits)) - 1)
    place = np.unique(least[np.append(True, least[1:] != least[:-1])].astype(np.int64))
    return place, runs[place].view(np.int64)


def suffix_order(strings: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of the rows of ``strings`` (``sizes`` bytes each), and the length
    that each has in common with the one before it."""
    n, width = strings.shape
    up, _ = power_tables(width)
    total = np.zeros((n, width + 1), np.uint64)
    np.cumsum(_BYTE_VALUES[strings] * up[:width], axis=1, out=total[:, 1:])
    total, flat, step = total.ravel(), strings.ravel(), width + 1

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.zeros(len(a), np.int64), np.minimum(sizes[a], sizes[b])
        for _ in range(int(width).bit_length()):
            middle = (low + high + 1) >> 1
            same = total[a * step + middle] == total[b * step + middle]
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """a < b; of equal strings, the lower row is first."""
        at = common(a, b)
        ends_a, ends_b = at == sizes[a], at == sizes[b]
        x, y = flat[a * width + np.minimum(at, width - 1)], flat[b * width + np.minimum(at, width - 1)]
        return np.where(ends_a | ends_b, np.where(ends_a & ends_b, a < b, ends_a), x < y)

    order, run = np.arange(n), 1
    while run < n:
        # Each string's place in the merged run: its own rank plus the smaller ones of the other half.
        at = np.arange(n)
        other = np.minimum((at // run ^ 1) * run, n)
        low, high = other.copy(), np.minimum(other + run, n)
        for _ in range(int(run).bit_length()):
            open_ = low < high
            middle = np.minimum((low + high) >> 1, n - 1)
            less = before(order[middle], order)
            low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
        merged = np.empty(n, np.int64)
        merged[at // (2 * run) * (2 * run) + at % run + low - other] = order
        order, run = merged, run * 2
    shared = np.zeros(n, np.int64)
    shared[1:] = common(order[:-1], order[1:])
    equal = strings[order[1:]] == strings[order[:-1]]
    real = np.where(equal.all(axis=1), width, np.argmin(equal, axis=1))
    if (np.minimum(real, np.minimum(sizes[order[1:]], sizes[order[:-1]])) != shared[1:]).any():
        raise ArithmeticError("two different strings have one hash")
    return order, shared


def repeated_offsets(after: tuple[np.ndarray, np.ndarray], ahead: tuple[np.ndarray, np.ndarray],
                     several: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest distance from a repeated window's start to each
    anchor (-1: none). ``several`` marks surroundings that occur more than once."""
    n = len(several)
    right, right_shared = suffix_order(*after)
    left, left_shared = suffix_order(*ahead)
    least, most = np.full(n, -1), np.full(n, -1)
    a, b = np.empty(n, np.int64), np.empty(n, np.int64)
    for d in range(length - RUN + 1):
        a[right] = np.cumsum(right_shared < length - d)
        b[left] = np.cumsum(left_shared < d) if d else 0
        both = a * (n + 1) + b
        order = np.argsort(both)
        same = both[order][1:] == both[order][:-1]
        hit = several & (after[1] >= length - d) & (ahead[1] >= d)
        hit[order[1:][same]] = hit[order[:-1][same]] = True
        most[hit] = d
        least[hit & (least < 0)] = d
    return least, most


def _matrix(parts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in parts])
    return np.frombuffer(b"".join(p.ljust(width, b"\0") for p in parts), np.uint8).reshape(len(parts), width), sizes


@deletes_steps
def remove_repeated_bytes(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``, ``kept``) for every row.

    Each byte is removed that lies in a string of ``length`` UTF-8 bytes which also
    starts anywhere else, in the same text or another; overlaps count, and strings
    never cross texts. ``n_spans`` counts the maximal removed runs, and ``kept``
    is the rest as bytes (a cut may split a character).
    A null text counts as empty. Repeated rows repeat each other, whatever their ids.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.md5("text"))
    long = texts.where(F.octet_length("text") >= length)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for lo, hi in slices(offsets):
                at = offsets[lo : hi + 1] - offsets[lo]
                place, runs = anchors(data[offsets[lo] : offsets[hi]], at, length)
                ends = np.searchsorted(place, at)
                local = place - np.repeat(at[:-1], np.diff(ends))
                ends = ends.astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.ListArray.from_arrays(ends, runs),
                     pa.ListArray.from_arrays(ends, local.astype(np.int32))], names=["key", "runs", "places"])

    # Equal texts are one text that occurs several times.
    found = stored(long.select("key", "text").mapInArrow(find, "key string, runs array<bigint>, places array<int>"), "anchors")
    copies = stored(long.groupBy("key").agg(F.count("*").alias("copies"), F.min("id").alias("first_id")), "copies")
    each = found.select("key", F.explode(F.arrays_zip("runs", "places")).alias("a")).select("key", "a.runs", "a.places").distinct()
    each = stored(each, "places")
    again = each.groupBy("runs").count().where("count > 1").select("runs")
    wanted = stored(each.join(again, "runs").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("places", "runs"))).alias("at"))
                    .join(copies, "key"), "wanted")

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                key, text, spots = batch.column(0)[i].as_py(), batch.column(1)[i].as_py().encode(), batch.column(2)[i].values
                places, runs = spots.field(0).to_numpy(), spots.field(1).to_numpy()
                seen: dict[tuple[bytes, bytes], list[int]] = {}
                for k, p in enumerate(places.tolist()):
                    seen.setdefault((text[max(0, p - length + RUN) : p], text[p : p + length]), []).append(k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs[[v[0] for v in seen.values()]]), pa.array([key] * len(seen)),
                     pa.array([places[v].tolist() for v in seen.values()], pa.list_(pa.int32())),
                     pa.array([a[::-1] for a, _ in seen], pa.binary()), pa.array([b for _, b in seen], pa.binary())],
                    names=["run", "key", "places", "ahead", "after"])

    chosen = (long.join(wanted, "key").where(F.col("id").eqNullSafe(F.col("first_id")))
              .select("key", "text", "at").mapInArrow(surround, "run bigint, key string, places array<int>, ahead binary, after binary"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def judged(table: pa.Table) -> Iterator[pa.RecordBatch]:
            if not len(table):
                return
            places = table.column("places").to_pylist()
            least, most = repeated_offsets(_matrix(table.column("after").to_pylist(), length),
                                           _matrix(table.column("ahead").to_pylist(), length - RUN),
                                           np.array([len(p) > 1 for p in places]), length)
            keys = table.column("key").to_pylist()
            rows = [(keys[i], p - int(most[i]), p - int(least[i]) + length) for i in np.flatnonzero(most >= 0) for p in places[i]]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32()),
                                              pa.array([r[2] for r in rows], pa.int32())], names=["key", "start", "stop"])

        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                held.append(batch.slice(at, CHUNK))
                table = pa.Table.from_batches(held)
                runs = table.column("run").to_numpy()
                cut = int(np.searchsorted(runs, runs[-1]))
                if cut >= CHUNK // 2:
                    yield from judged(table.slice(0, cut))
                    held = table.slice(cut).to_batches()
        if held:
            yield from judged(pa.Table.from_batches(held))

    spans = (chosen.repartition("run").sortWithinPartitions("run").mapInArrow(compare, "key string, start int, stop int")
             .groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")))
    whole = copies.where("copies > 1").select("key", F.lit(True).alias("whole"))
    marks = stored(spans.join(whole, "key", "full"), "spans", keep=True)

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(len(batch)):
                text, spans = batch.column(1)[i].as_py().encode(), batch.column(2)[i].as_py() or []
                if batch.column(3)[i].as_py():
                    spans = [{"start": 0, "stop": len(text)}]
                kept, end, removed, count = [], 0, 0, 0
                for span in spans:
                    if span["start"] > end or not count:
                        count += 1
                        kept.append(text[end : span["start"]])
                    removed += max(0, span["stop"] - max(end, span["start"]))
                    end = max(end, span["stop"])
                kept.append(text[end:])
                rest = b"".join(kept)
                rows.append((len(text), removed, count, hashlib.sha256(rest).hexdigest(), rest))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             names=[id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    return texts.join(marks, "key", "left").select("id", "text", "spans", "whole").mapInArrow(
        cut_out, f"{id_col} {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
