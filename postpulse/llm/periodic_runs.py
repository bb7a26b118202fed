"""Stretches of text that repeat one phrase again and again, and the text without the repeats.

A run is a stretch of consecutive words in which every word equals the one ``period``
words before, for at least four periods. Periods are handled by octave: for periods
from P up to 2 P a document is cut into overlapping tiles with a boundary every P words.
A run of such a period holds one boundary with the 2 P words behind it and sees them again one
period later, so tiles without such a boundary are left out. Every other tile is a row
of its own: Z-functions forwards and backwards from each boundary give all periods'
matches at once, whatever the rest of the document says. These fragments are shuffled by
document and period and stitched where they touch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.words import mix, power_tables, slices, split_words, text_buffer, Words
from postpulse.session import materialize, temporary_tables

#: Periods that a run must hold; the tiles are laid out for it.
LEAST_PERIODS = 4
#: Words between the first boundaries of two tiles, at least.
TILE = 1024


def z_function(words: list) -> list[int]:
    """For every place, how many words from there on equal those from the beginning on."""
    n, left, right = len(words), 0, 0
    z = [0] * n
    for i in range(1, n):
        k = min(z[i - left], right - i) if i < right else 0
        if i + k >= right:
            while i + k < n and words[k] == words[i + k]:
                k += 1
            left, right = i, i + k
        z[i] = k
    return z


def boundary_matches(words: list, at: int, octave: int) -> Iterator[tuple[int, int, int]]:
    """(period, start, stop) for each period from ``octave`` up to twice that with which the
    words around the boundary ``at`` repeat: words ``start`` to ``stop`` equal those one period on.

    A period whose phrase is itself a repeated shorter one is left out, as the shorter period
    covers the same stretch.
    """
    ahead = z_function(words[at : at + 5 * octave])
    found, shorter = [], 1
    for period in range(octave, min(2 * octave, len(ahead))):
        if ahead[period] >= 2 * octave:
            while shorter + ahead[shorter] < period:
                shorter += 1
            if shorter >= period or period % shorter:
                found.append(period)
    if found:
        before, end = words[max(0, at - octave) : at][::-1], min(at + 2 * octave, len(words))
        back = z_function([*before, None, *words[at:end][::-1]])
        for period in found:
            yield period, at - back[len(before) + 1 + end - at - period], at + ahead[period]


def repeating_boundaries(words: Words) -> Iterator[tuple[int, np.ndarray]]:
    """(octave, word numbers) of all boundaries whose next two octaves of words come again one
    period later, judged by hashes; words are numbered over all texts."""
    counts = words.counts
    # A word that occurs nowhere else ends each text, so nothing repeats across texts.
    place = np.arange(len(words.starts)) + words.rows
    line = mix(np.arange(len(place) + len(counts), dtype=np.uint64) + np.uint64(1 << 63))
    line[place] = words.hashes()
    up, down = power_tables(len(line))
    total = np.zeros(len(line) + 1, np.uint64)
    np.cumsum(line * up[: len(line)], out=total[1:])
    number = np.full(len(line), -1)
    number[place] = np.arange(len(place))
    octave, longest = 1, int(counts.max(initial=0))
    while LEAST_PERIODS * octave <= longest:
        ahead = (total[2 * octave :] - total[: -2 * octave]) * down[: len(total) - 2 * octave]
        # One row for each boundary: the places from one octave behind it up to two.
        here = np.arange(0, len(ahead) - octave, octave)
        later = np.pad(ahead[octave:], (0, len(here) * octave - len(ahead) + octave)).reshape(-1, octave)
        some = here[(later == ahead[here][:, None]).any(axis=1)]
        yield octave, number[some][number[some] >= 0]
        octave *= 2


def _parts(texts: pa.Array) -> Iterator[tuple[int, int, Words, list[tuple[int, np.ndarray]], np.ndarray]]:
    """(first row, end row, words, boundaries by octave, which texts have any) for slices of a batch."""
    data, offsets = text_buffer(texts)
    for lo, hi in slices(offsets):
        words = split_words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        found, some = list(repeating_boundaries(words)), np.zeros(hi - lo, bool)
        for _, at in found:
            some[np.searchsorted(words.first, at, "right") - 1] = True
        yield lo, hi, words, found, some


def _tiles(words: Words, octave: int, boundaries: np.ndarray, names: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(text, first word, words, boundaries) of the tiles that hold the boundaries; the last
    two count from the text's and the tile's first word."""
    text = np.searchsorted(words.first, boundaries, "right") - 1
    tile = (boundaries - words.first[text]) // max(TILE, 2 * octave)
    edges = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(tile) != 0)))
    for a, b in zip(edges, np.append(edges[1:], len(boundaries))):
        begin, end = words.first[text[a]], words.first[text[a] + 1]
        lo, hi = max(begin, boundaries[a] - octave), min(end, boundaries[b - 1] + 5 * octave)
        yield int(text[a]), int(lo - begin), names[lo:hi], boundaries[a:b] - lo


def _with_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (row, id, text): every text that may repeat, then its tiles, as rows of one table."""
    for batch in batches:
        for lo, hi, words, found, some in _parts(batch.column(2)):
            take = pa.array(lo + np.flatnonzero(some))
            rows, kind = batch.column(0).take(take), batch.schema.field(1).type
            tile_type = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows, batch.column(1).take(take), batch.column(2).take(take), pa.nulls(len(take), pa.int32()),
                 pa.nulls(len(take), pa.int64()), pa.nulls(len(take), tile_type), pa.nulls(len(take), tile_type)],
                names=["row", "id", "text", "octave", "first", "words", "boundaries"])
            names = np.unique(words.hashes(), return_inverse=True)[1].astype(np.int32) if some.any() else None
            for octave, at in found:
                tiles = []
                for tile in _tiles(words, octave, at, names) if len(at) else ():
                    tiles.append(tile)
                    if len(tiles) * max(TILE, 6 * octave) > 1 << 20:
                        yield _tile_rows(batch.column(0), lo, kind, octave, tiles)
                        tiles = []
                if tiles:
                    yield _tile_rows(batch.column(0), lo, kind, octave, tiles)


def _tile_rows(rows: pa.Array, lo: int, kind: pa.DataType, octave: int, tiles: list) -> pa.RecordBatch:
    n, tile_type = len(tiles), pa.list_(pa.int32())
    return pa.RecordBatch.from_arrays(
        [rows.take(pa.array([lo + t[0] for t in tiles])), pa.nulls(n, kind), pa.nulls(n, pa.string()), pa.array([octave] * n, pa.int32()),
         pa.array([t[1] for t in tiles], pa.int64()), pa.array([t[2] for t in tiles], tile_type), pa.array([t[3] for t in tiles], tile_type)],
        names=["row", "id", "text", "octave", "first", "words", "boundaries"])


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (row, octave, first, words, boundaries) tiles: their matches, in words of the text."""
    for batch in batches:
        found = []
        for row, octave, first, words, boundaries in zip(*(c.to_pylist() for c in batch.columns)):
            for at in boundaries:
                found += [(row, period, first + a, first + b) for period, a, b in boundary_matches(words, at, octave)]
        columns = np.array(found, np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "period", "start", "stop"])


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (id, text, runs): the words that no run repeats, joined by single spaces."""
    for batch in batches:
        n_words, texts = [], []
        for text, runs in zip(batch.column(1), batch.column(2)):
            words = text.as_py().encode().split()
            keep = np.ones(len(words), bool)
            for run in runs.as_py() or ():
                keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
            n_words.append(len(words))
            texts.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]).decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), batch.column(2), pa.array(texts, pa.string())],
                                         names=["id", "n_words", "runs", "collapsed"])


def _unrepeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (id, text): the texts that have no tile, with single spaces between their words."""
    for batch in batches:
        for lo, hi, words, _, some in _parts(batch.column(1)):
            take = np.flatnonzero(~some)
            texts = [b" ".join((t.as_py() or "").encode().split()).decode() for t in batch.column(1).take(pa.array(lo + take))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(lo + take)), pa.array(words.counts[take]), pa.array(texts, pa.string())],
                                             names=["id", "n_words", "collapsed"])


def stitched(fragments: DataFrame) -> DataFrame:
    """(row, period, start, stop) fragments of one row and period, joined where they touch."""
    order = Window.partitionBy("row", "period").orderBy("start", "stop")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = fragments.withColumn("fresh", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int")).withColumn(
        "island", F.sum("fresh").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy("row", "period", "island").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("island")


def collapse_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 6) -> DataFrame:
    """The id, ``n_words``, ``runs`` and ``collapsed`` text of every row of ``docs``.

    ``runs`` lists (start, length, period) in words, by start and period: the longest stretches
    of at least ``min_length`` words and four periods, each with its smallest period.
    ``collapsed`` holds the words outside runs and each run's first period, joined by single spaces.

    A null or empty text has no words and no runs. Repeated rows and rows without an id are
    judged one by one. A document of any length is cut into tiles that different tasks solve.
    Other columns are ignored. The result reads ``docs`` again for texts without any repeats.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    run_type = "array<struct<start:bigint,length:bigint,period:bigint>>"
    with temporary_tables(spark):
        table = materialize(texts.select(F.monotonically_increasing_id().alias("row"), "id", "text").mapInArrow(
            _with_tiles, f"row bigint, id {kind}, text string, octave int, first bigint, words array<int>, boundaries array<int>"), "tiles")
        tiles = table.where("octave is not null").select("row", "octave", "first", "words", "boundaries")
        fragments = tiles.repartition("row", "octave", "first").mapInArrow(_fragments, "row bigint, period bigint, start bigint, stop bigint")
        length = F.col("stop") - F.col("start") + F.col("period")
        runs = (stitched(fragments).where((length >= min_length) & (length >= LEAST_PERIODS * F.col("period")))
                .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", length.alias("length"), "period"))).alias("runs")))
        # By start, then period: runs that start together differ in length as well.
        runs = runs.withColumn("runs", F.array_sort("runs", lambda a, b: F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
                                                    .otherwise(F.signum(a["period"] - b["period"])).cast("int")))
        repeated = materialize(table.where("octave is null").join(runs, "row", "left").select("id", "text", F.coalesce("runs", F.array().cast(run_type)).alias("runs"))
                               .mapInArrow(_collapsed, f"id {kind}, n_words bigint, runs {run_type}, collapsed string"), "repeated", keep=True)
    plain = texts.mapInArrow(_unrepeated, f"id {kind}, n_words bigint, collapsed string")
    return (repeated.unionByName(plain.select("id", "n_words", F.array().cast(run_type).alias("runs"), "collapsed"))
            .withColumnRenamed("id", id_col))
