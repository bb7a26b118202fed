"""Quality rules for documents: fixed limits on length and repetition, then a
log-likelihood ratio between trusted text and the raw corpus.

Every run of four bytes is hashed into one of 2^18 buckets. Bucket counts over
the trusted documents and over the whole corpus give two multinomials; a
document's score is the mean log ratio of its runs, so length does not matter.
Text that looks like the corpus at large scores about 0; text made of runs that
trusted documents lack scores far below. The same threshold decides for every
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import LOWER, Words, shingle_hashes, slices, split_words, text_buffer

BUCKET_BITS = 18
#: Weight of the whole corpus in the trusted shares, so runs new to them are not ruled out.
PRIOR = 0.1
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _runs(data: np.ndarray) -> np.ndarray:
    """The bucket of the four bytes at each position (the last three have none)."""
    low = LOWER[data].astype(np.uint32)
    if len(low) < 4:
        return np.zeros(0, np.int64)
    four = low[:-3] | low[1:-2] << 8 | low[2:-1] << 16 | low[3:] << 24
    return ((four * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def _row_sums(values: np.ndarray, offsets: np.ndarray, tail: int = 0) -> np.ndarray:
    """Sum of ``values`` in each text, without its last ``tail`` positions."""
    total = np.concatenate([[0], np.cumsum(values)])
    stop = np.maximum(offsets[1:] - tail, offsets[:-1])
    return total[np.minimum(stop, len(values))] - total[np.minimum(offsets[:-1], len(values))]


def run_log_ratios(texts: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's share in trusted text to its share in all text,
    from (text, trusted) rows. Trusted shares are smoothed towards those of all text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            trusted = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for lo, hi in slices(offsets):
                part, at = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
                buckets = _runs(part)
                inside = np.ones(len(part), bool)
                for back in (1, 2, 3):
                    inside[np.maximum(at[1:] - back, at[:-1])[np.diff(at) > 0]] = False
                inside = inside[: len(buckets)]
                good = np.repeat(trusted[lo:hi], np.diff(at))[: len(buckets)]
                total[0] += np.bincount(buckets[inside], minlength=1 << BUCKET_BITS)
                total[1] += np.bincount(buckets[inside & good], minlength=1 << BUCKET_BITS)
        yield from rows(total)

    def rows(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for v in batch.column(0):
                total += np.frombuffer(v.as_buffer(), np.int64).reshape(total.shape)
        yield from rows(total)

    parts = texts.mapInArrow(count, "counts binary").repartition(8).mapInArrow(add, "counts binary").collect()
    every, good = sum((np.frombuffer(r["counts"], np.int64).reshape(2, -1) for r in parts),
                      np.zeros((2, 1 << BUCKET_BITS), np.int64))
    if not good.sum():
        return np.zeros(1 << BUCKET_BITS)
    share = (every + 0.01) / (every + 0.01).sum()
    return np.log((good / good.sum() + PRIOR * share) / (1 + PRIOR) / share)


def repeated_lines(data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(offsets[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    row = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[row + 1])
    ends = ends - ((ends > starts) & (data[ends - 1] == 10))
    lines = Words(data, starts, ends, np.searchsorted(starts, offsets))
    some = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    row, h = row[some], lines.hashes()[some]
    order = np.lexsort((h, row))
    again = np.zeros(len(h), bool)
    again[1:] = (np.diff(row[order]) == 0) & (h[order][1:] == h[order][:-1])
    return np.bincount(row[order][again], minlength=len(offsets) - 1)


def repeated_words(words: Words, width: int = 3) -> np.ndarray:
    """Words of each text in runs of ``width`` words that it holds twice or more."""
    counts = words.counts
    rows, h = shingle_hashes(words, width)
    full = counts[rows] >= width
    rows, h = rows[full], h[full]
    place = words.first[rows] + np.arange(len(rows)) - np.searchsorted(rows, rows)
    order = np.lexsort((h, rows))
    same = np.zeros(len(h) + 1, bool)
    same[1:-1] = (np.diff(rows[order]) == 0) & (h[order][1:] == h[order][:-1])
    hit = place[order][same[:-1] | same[1:]]
    covered = np.zeros(len(words.starts) + width, bool)
    for k in range(width):
        covered[hit + k] = True
    return np.bincount(words.rows[covered[: len(words.starts)]], minlength=len(counts))


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = 50, max_repeat_percent: int = 50, min_log_ratio: float = -0.35,
                        most_trusted: int = 20_000) -> DataFrame:
    """Counts, score and verdict for each row of ``docs``; ``trusted`` lists the ids of
    documents whose text is known to be good; up to ``most_trusted`` ids are learnt from, those
    with the smallest hash.

    A document fails the base rules with fewer than ``min_words`` words or with over
    ``max_repeat_percent`` of its words in repeated three-word runs. It is kept if it
    passes them and its mean log ratio is at least ``min_log_ratio``. A null text
    counts as empty, scores 0 and fails. Repeated rows are judged one by one, rows
    without an id too (as not trusted). Without trusted documents every ratio is 0.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    good = trusted.select(F.col(id_col).alias("good_id")).where("good_id is not null").distinct()
    # Few enough to be sent to every task, so that no text is moved.
    good = F.broadcast(good.orderBy(F.xxhash64("good_id"), "good_id").limit(most_trusted))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = texts.join(good, texts["id"] == good["good_id"], "left").select("text", F.col("good_id").isNotNull())
    ratios = spark.sparkContext.broadcast(run_log_ratios(marked))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for lo, hi in slices(offsets):
                part, at = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
                words = split_words(part, at)
                chars = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
                in_words = np.concatenate([[0], np.cumsum(chars[words.ends] - chars[words.starts])])
                score = _row_sums(ratios.value[_runs(part)], at, 3) / np.maximum(np.diff(at) - 3, 1)
                values = [words.counts, np.diff(in_words[words.first]), _row_sums(_SYMBOLS[part], at),
                          repeated_lines(part, at, words), repeated_words(words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), *(pa.array(v.astype(np.int64)) for v in values), pa.array(score)],
                    names=[id_col, *columns, "log_ratio"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = texts.mapInArrow(run, f"{id_col} {kind}, " + ", ".join(f"{c} bigint" for c in columns) + ", log_ratio double")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return scored.select(id_col, *columns, failed.alias("base_failed"),
                         (~failed & (F.col("log_ratio") >= min_log_ratio)).alias("kept"), "log_ratio")
