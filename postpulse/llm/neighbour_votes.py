"""Text quality by votes of the nearest labelled documents.

Each text becomes two blocks of hashed terms: its words, weighted by how rare
they are, and the shapes of its words (capitals, symbols, repetition). A
truncated singular value decomposition of labelled texts turns both into a
short latent vector. The labelled vectors are broadcast; every document is
compared with all of them in blocked matrix products, and its nearest ones
vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from postpulse.llm.tables import deletes_steps, stored
from postpulse.llm.words import Words, shingle_hashes, text_words

WORD_TERMS, SHAPE_TERMS = 2048, 200
_KIND = np.zeros(256, np.int64)
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("a") : ord("z") + 1] = 2
_KIND[0x80:] = 2
_KIND[ord("0") : ord("9") + 1] = 3
_KIND[[*b".,;:'\"()-?"]] = 4


def _shapes(words: Words) -> np.ndarray:
    """A number for each word: kinds of its first and last byte, more than one
    capital or not, same word as before or not, in a repeated run of three or not."""
    h, rows = words.hashes(), words.rows
    capitals = np.concatenate([[0], np.cumsum(_KIND[words.data] == 1)])
    shape = _KIND[words.data[words.starts]] * 5 + _KIND[words.data[words.ends - 1]]
    shape = shape * 2 + (capitals[words.ends] - capitals[words.starts] > 1)
    again = np.zeros(len(h), bool)
    again[1:] = (h[1:] == h[:-1]) & (rows[1:] == rows[:-1])
    run_rows, runs = shingle_hashes(words, 3)
    order = np.lexsort((runs, run_rows))
    same = np.zeros(len(runs), bool)
    same[order[1:]] = (np.diff(run_rows[order]) == 0) & (runs[order][1:] == runs[order][:-1])
    seen = np.zeros(len(h), bool)
    place = words.first[run_rows] + np.arange(len(runs)) - np.searchsorted(run_rows, run_rows)
    seen[place[same]] = True
    return (shape * 2 + again) * 2 + seen


def _parts(words: Words, size: int = 256) -> Iterator[tuple[int, Words]]:
    """The words of ``size`` texts at a time, with the first text's place; bounds the
    term matrix of very short texts."""
    for at in range(0, len(words.counts), size):
        first = words.first[at : at + size + 1]
        lo, hi = (words.starts[first[0]], words.ends[first[-1] - 1]) if first[-1] > first[0] else (0, 0)
        cut = slice(first[0], first[-1])
        yield at, Words(words.data[lo:hi], words.starts[cut] - lo, words.ends[cut] - lo, first - first[0])


def text_terms(words: Words) -> np.ndarray:
    """Rows of term weights: damped word counts, then root shares of word shapes."""
    n, rows = len(words.counts), words.rows
    buckets = (words.hashes() >> np.uint64(64 - 11)).astype(np.int64)
    counts = np.bincount(rows * WORD_TERMS + buckets, minlength=n * WORD_TERMS).reshape(n, -1)
    shapes = np.bincount(rows * SHAPE_TERMS + _shapes(words), minlength=n * SHAPE_TERMS).reshape(n, -1)
    return np.hstack([np.log1p(counts), np.sqrt(shapes / np.maximum(words.counts, 1)[:, None])]).astype(np.float32)


def _weighted(terms: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Apply rarity to the word terms and give both blocks length 1 (0 if empty)."""
    terms = terms.copy()
    terms[:, :WORD_TERMS] *= rarity
    for block in (terms[:, :WORD_TERMS], terms[:, WORD_TERMS:]):
        block /= np.maximum(np.linalg.norm(block, axis=1, keepdims=True), 1e-9)
    return terms


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = 2000, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """(text, label) of up to ``most`` labelled ids of each label, those with the smallest
    hash. Only these ids travel; the texts of ``docs`` stay where they are."""
    ids = [labels.where(F.col(label_col) == label).select(F.col(id_col).alias("known_id"), F.lit(label).alias("label"))
           .where("known_id is not null").distinct().orderBy(F.xxhash64("known_id"), "known_id").limit(most) for label in (0, 1)]
    known = F.broadcast(ids[0].unionByName(ids[1]))
    return stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(known, F.col("id") == F.col("known_id"))
                  .select("text", "label"), "labelled")


@deletes_steps
def vote_on_quality(docs: DataFrame, labelled: DataFrame, label_col: str = "label", id_col: str = "doc_id",
                    text_col: str = "text", most_labelled: int = 2000, rank: int = 48, neighbours: int = 25,
                    keep: list[str] | None = None, score_col: str = "score") -> DataFrame:
    """The ``keep`` columns (default: the id) and a score for every row of ``docs``;
    the score is 0 to 1, higher: label 1 likelier.

    ``labelled`` holds texts with a 0 or 1 label; up to ``most_labelled`` distinct
    texts of each label are learnt from, those with the smallest text hash. All
    ``docs`` are compared with all of them. Neighbours tied with the last one vote
    too, so a score depends on the text only. A text without words scores 0.
    If only one label has texts, it wins every vote; without any labelled
    text every score is 0.5. Null labels are left out; other columns are ignored.
    """
    spark = docs.sparkSession
    kept = [id_col] if keep is None else keep

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, words in text_words(batch.column(0)):
                for at, part in _parts(words):
                    rows = [row.tobytes() for row in text_terms(part)]
                    yield pa.RecordBatch.from_arrays([batch.column(1).slice(lo + at, len(rows)), pa.array(rows, pa.binary())],
                                                     names=["label", "terms"])

    known = []
    for label in (0, 1):
        chosen = (labelled.where(F.col(label_col) == label).select(F.col(text_col).alias("text"), F.lit(label).alias("label"))
                  .where("text is not null").withColumn("h", F.xxhash64("text")))
        least = chosen.select("h").distinct().orderBy("h").limit(most_labelled)
        known += chosen.join(F.broadcast(least), "h").dropDuplicates(["h"]).select("text", "label").mapInArrow(
            terms, "label int, terms binary").collect()
    labels = np.array([r["label"] for r in known], np.float64)
    if known:
        found = np.stack([np.frombuffer(r["terms"], np.float32) for r in known])
        rarity = np.log((1 + len(found)) / (1 + (found[:, :WORD_TERMS] > 0).sum(axis=0))).astype(np.float32) + 0.1
        found = _weighted(found, rarity)
        # Subspace iteration: the leading right singular vectors of the labelled terms.
        basis = np.linalg.qr(found.T @ np.random.default_rng(5).normal(size=(len(found), rank + 16)).astype(np.float32))[0]
        for _ in range(4):
            basis = np.linalg.qr(found.T @ (found @ basis))[0]
        turn = np.linalg.svd(found @ basis, full_matrices=False)[2]
        basis = (basis @ turn.T)[:, :rank].astype(np.float32)
        model = (rarity, basis, _unit(found @ basis).T.copy())
    else:
        model = None
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, words in text_words(batch.column(len(kept))):
                score = np.full(hi - lo, 0.5)
                for at, part in _parts(words) if shared.value else ():
                    rarity, basis, latent = shared.value
                    to = at + len(part.counts)
                    near = np.round(_unit(_weighted(text_terms(part), rarity) @ basis) @ latent, 4)
                    k = min(neighbours, near.shape[1])
                    last = np.partition(near, -k, axis=1)[:, -k]
                    weight = np.where(near >= last[:, None], np.maximum(near, 0) ** 4 + 1e-9, 0)
                    score[at:to] = weight @ labels / weight.sum(axis=1)
                    score[at:to][part.counts == 0] = 0
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(lo, hi - lo) for i in range(len(kept))), pa.array(np.clip(score, 0, 1))], names=[*kept, score_col])

    columns = [docs[c] for c in kept]
    schema = StructType([*(docs.schema[c] for c in kept), StructField(score_col, DoubleType())])
    return docs.select(*columns, F.col(text_col).alias("scored text")).mapInArrow(run, schema)
