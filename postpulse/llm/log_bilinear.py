"""Scores documents with a log-bilinear language model trained on the corpus.

The model predicts a word's class from the two words before it: the context
vectors of both are added and multiplied with the vector of every class. The
most frequent words are classes of their own; all others share a class with
the words that end in the same bytes and are drawn within it by their corpus
counts, so every text has a normalised probability, unknown words included.
How many words are classes or contexts of their own grows with the fourth root
of the training tokens.

Training is noise-contrastive estimation in numpy. A hash spreads the texts over
units that do not depend on how the data is partitioned. In every round each unit
is passed over once from the same weights, and the results are averaged by steps
in whole numbers, so that their order changes nothing. Pairs of contexts are few
enough that their normalisers are computed once, as blocked matrix products, and
looked up for each token.

Word counts cover the whole training text. Up to 2^20 frequent words are sent
to the tasks; the counts of the rest reach their documents through a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.tables import stored
from postpulse.llm.words import Words, text_words

SENT_WORDS = 1 << 20
#: Words with a class, and with a context, of their own for each fourth root of the tokens.
TOP_GROWTH, CONTEXT_GROWTH = 32, 4
ENDINGS, WIDTH = 64, 16
NOISE, BATCH, RATE, ROUNDS = 64, 2048, 0.1, 4
#: Tokens that a unit learns from for each weight of the model.
UNIT_TOKENS = 16
#: Weights are averaged as multiples of 2^-24.
FINENESS = float(1 << 24)
END = np.uint64(0x632BE59BD9B4E019)


@dataclass
class Lexicon:
    """Frequent words (sorted hashes, counts, classes) and what the classes hold."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    context_of: np.ndarray
    class_tokens: np.ndarray
    tail_sizes: np.ndarray
    tokens: int
    distinct: int

    @property
    def top_words(self) -> int:
        return len(self.class_tokens) - ENDINGS

    @property
    def start(self) -> int:
        """The context before a text's first word; it follows all others."""
        return int(self.context_of.max()) + 1

    @property
    def sizes(self) -> tuple[tuple[int, int], ...]:
        """Shapes of the weights: class vectors, class biases, and vectors of the last and last but one word."""
        return (len(self.class_tokens), WIDTH), (len(self.class_tokens), 1), (self.start + 1, WIDTH), (self.start + 1, WIDTH)


def _with_ends(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and ending of every token: the words of each text and one end."""
    n_texts, at = len(words.counts), np.arange(len(words.starts)) + words.rows
    hashes = np.full(len(at) + n_texts, END, np.uint64)
    hashes[at] = words.hashes()
    rows = np.repeat(np.arange(n_texts), words.counts + 1)
    last = words.data[words.ends - 1].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0)
    endings = np.zeros(len(hashes), np.int64)
    endings[at] = (last * 37 + before * 11) % ENDINGS
    return hashes, rows, endings


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, n): how often each word occurs in the text column, by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, ...]] = []
        held = 0

        def merged() -> tuple[np.ndarray, ...]:
            words, first, which = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_inverse=True)
            counts = np.bincount(which, np.concatenate([p[2] for p in parts])).astype(np.int64)
            return words, np.concatenate([p[1] for p in parts])[first], counts

        def rows(part: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(part[0].view(np.int64)), pa.array(part[1].astype(np.int32)),
                                               pa.array(part[2])], names=["word", "ending", "n"])

        for batch in batches:
            for _, _, words in text_words(batch.column(0), lower=True):
                hashes, _, endings = _with_ends(words)
                found, first, n = np.unique(hashes, return_index=True, return_counts=True)
                parts.append((found, endings[first], n))
                held += len(found)
                if held > 2_000_000:
                    parts = [merged()]
                    held = len(parts[0][0])
                    if held > 1_000_000:
                        yield rows(parts.pop())
                        held = 0
        if parts:
            yield rows(merged())

    return texts.mapInArrow(run, "word bigint, ending int, n bigint").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def build_lexicon(counts: DataFrame) -> tuple[Lexicon, float]:
    """The lexicon of a count table, and the count that a sent word must reach."""
    octave = F.floor(4 * F.log2("n"))
    steps = sorted((r[0], r[1]) for r in counts.groupBy(octave).count().collect())
    least, size = math.inf, 0
    for step, n in reversed(steps):
        if size + n > SENT_WORDS:
            break
        least, size = step, size + n
    sent = counts.where(octave >= least).select("word", "ending", "n").toArrow() if size else None
    word, ending, n = ((sent.column(i).to_numpy() for i in range(3)) if sent is not None
                       else (np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64)))
    word = word.view(np.uint64)
    per = {r["ending"]: (r["t"], r["v"]) for r in counts.groupBy("ending").agg(F.sum("n").alias("t"), F.count("*").alias("v")).collect()}
    tokens = np.array([per.get(k, (0, 0))[0] for k in range(ENDINGS)])
    sizes = np.array([per.get(k, (0, 0))[1] for k in range(ENDINGS)])
    total, distinct = int(tokens.sum()), int(sizes.sum())
    n_top, n_contexts = (int(growth * max(total, 1) ** 0.25) for growth in (TOP_GROWTH, CONTEXT_GROWTH))
    top = np.lexsort((word, -n))[:n_top]
    classes = n_top + ending.astype(np.int64)
    classes[top] = np.arange(len(top))
    context_of = np.concatenate([np.full(n_top, n_contexts), n_contexts + np.arange(ENDINGS)])
    context_of[: len(top)] = np.where(np.arange(len(top)) < n_contexts, np.arange(len(top)), n_contexts + ending[top])
    tokens -= np.bincount(ending[top], n[top], ENDINGS).astype(np.int64)
    sizes -= np.bincount(ending[top], minlength=ENDINGS)
    class_tokens = np.zeros(n_top + ENDINGS, np.int64)
    class_tokens[: len(top)] = n[top]
    class_tokens[n_top:] = tokens
    order = np.argsort(word)
    return Lexicon(word[order], n[order], classes[order], context_of, class_tokens, sizes, total, distinct), least


def _look_up(lexicon: Lexicon, words: Words) -> tuple[np.ndarray, ...]:
    """(text, hash, count or -1 if not sent, class) of every token."""
    hashes, rows, endings = _with_ends(words)
    found, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    counts, classes = np.full(len(found), -1, np.int64), lexicon.top_words + endings[first]
    if len(lexicon.words):
        at = np.minimum(np.searchsorted(lexicon.words, found), len(lexicon.words) - 1)
        known = lexicon.words[at] == found
        counts[known], classes[known] = lexicon.counts[at[known]], lexicon.classes[at[known]]
    return rows, hashes, counts[which], classes[which]


def _contexts(lexicon: Lexicon, classes: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contexts one and two tokens before each; ``opens`` are the places where texts begin."""
    before = np.full(len(classes) + 2, lexicon.start)
    before[2:] = lexicon.context_of[classes]
    one, two = before[1:-1].copy(), before[:-2].copy()
    one[opens] = two[opens] = lexicon.start
    two[np.minimum(opens + 1, len(two) - 1)] = lexicon.start
    return one, two


def _first_weights(lexicon: Lexicon) -> list[np.ndarray]:
    random = np.random.default_rng(7)
    weights = [random.normal(0, 0.1, size).astype(np.float32) for size in lexicon.sizes]
    share = (lexicon.class_tokens + 0.5) / (lexicon.class_tokens + 0.5).sum()
    weights[1] = np.log(share).astype(np.float32)[:, None]
    return weights


def _sums(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` indices the sum of its rows of ``values``."""
    width = values.shape[1]
    cells = (index * width)[:, None] + np.arange(width)
    total = np.zeros(size * width, np.float32)
    np.add.at(total, cells.ravel(), values.ravel())
    return total.reshape(size, width)


class NoiseContrast:
    """Adagrad steps that tell the corpus's next class from drawn ones."""

    def __init__(self, lexicon: Lexicon, weights: list[np.ndarray], seed: tuple[int, ...]) -> None:
        self.weights = [w.copy() for w in weights]
        self.squares = [np.full(w.shape, 0.1, np.float32) for w in weights]
        self.noise = (lexicon.class_tokens + 0.5) / (lexicon.class_tokens + 0.5).sum()
        self.cumulative = np.cumsum(self.noise)
        self.offset = np.log(NOISE * self.noise).astype(np.float32)
        self.random = np.random.default_rng(seed)

    def step(self, target: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
        vectors, bias, first, second = self.weights
        drawn = np.minimum(np.searchsorted(self.cumulative, self.random.random(NOISE) * self.cumulative[-1]), len(bias) - 1)
        query = first.take(one, axis=0) + second.take(two, axis=0)
        next_words, noise = vectors.take(target, axis=0), vectors[drawn]
        true = np.einsum("ij,ij->i", query, next_words) + bias[target, 0] - self.offset[target]
        pull = 1 / (1 + np.exp(np.clip(true, -30, 30)))[:, None]
        # -1 / (1 + exp(-x)) for every token and drawn class, in one table.
        push = query @ noise.T
        push += bias[drawn, 0] - self.offset[drawn]
        np.negative(push, out=push)
        np.minimum(push, 30, out=push)
        np.exp(push, out=push)
        push += 1
        np.divide(-1, push, out=push)
        back = pull * next_words + push @ noise
        all_classes = np.concatenate([target, drawn])
        slopes = [_sums(all_classes, np.concatenate([pull * query, push.T @ query]), len(bias)),
                  _sums(all_classes, np.concatenate([pull, push.sum(axis=0)[:, None]]), len(bias)),
                  _sums(one, back, len(first)), _sums(two, back, len(second))]
        for weights, squares, slope in zip(self.weights, self.squares, slopes):
            slope /= len(target)
            slope *= 64
            squares += slope * slope
            slope *= RATE
            slope /= np.sqrt(squares)
            weights += slope


def training_units(texts: DataFrame, lexicon: Broadcast) -> DataFrame:
    """(unit, classes): the token classes of all texts, (id, text), spread over units by hash.

    A unit is one row of little-endian 32-bit numbers. The end of a text is stored as the complement
    of its class. Within a unit, texts are in the order of their hashes.
    """
    weights = sum(a * b for a, b in lexicon.value.sizes)
    units = -(-lexicon.value.tokens // (UNIT_TOKENS * weights))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, words in text_words(batch.column(1), lower=True):
                rows, _, _, classes = _look_up(lexicon.value, words)
                bounds = np.searchsorted(rows, np.arange(hi - lo + 1))
                classes[bounds[1:] - 1] = ~classes[bounds[1:] - 1]
                raw = pa.Array.from_buffers(pa.large_binary(), hi - lo, [None, pa.py_buffer(bounds * 4), pa.py_buffer(classes.astype("<i4"))])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), raw.cast(pa.binary())], names=["key", "classes"])

    def join(table: pa.Table) -> pa.Table:
        parts = table.sort_by("key").column("classes").to_pylist()
        return pa.table({"unit": table.column("unit")[:1], "classes": pa.array([b"".join(parts)], pa.binary())})

    keyed = texts.select(F.xxhash64("id", "text").alias("key"), "text").mapInArrow(classify, "key bigint, classes binary")
    return keyed.withColumn("unit", F.pmod(F.xxhash64("key"), F.lit(max(units, 1)))).groupBy("unit").applyInArrow(join, "unit bigint, classes binary")


def train_round(units: DataFrame, lexicon: Broadcast, weights: list[np.ndarray], turn: int) -> list[np.ndarray]:
    """One pass of every unit from the same weights; the mean of what they end with, by steps."""
    start = units.sparkSession.sparkContext.broadcast(weights)

    def pack(total: np.ndarray, steps: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([steps], pa.int64())], names=["total", "steps"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, steps = 0, 0
        for batch in batches:
            for unit, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                classes = np.frombuffer(raw.as_buffer(), "<i4").astype(np.int64)
                ends = np.flatnonzero(classes < 0)
                classes[ends] = ~classes[ends]
                one, two = _contexts(lexicon.value, classes, np.append(0, ends[:-1] + 1))
                model = NoiseContrast(lexicon.value, start.value, (turn, unit))
                places = range(0, len(classes), BATCH)
                for at in places:
                    model.step(classes[at : at + BATCH], one[at : at + BATCH], two[at : at + BATCH])
                flat = np.concatenate([w.ravel() for w in model.weights]).astype(np.float64)
                total, steps = total + np.rint(flat * FINENESS).astype(np.int64) * len(places), steps + len(places)
        if steps:
            yield pack(total, steps)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, steps = 0, 0
        for batch in batches:
            for flat, n in zip(batch.column(0), batch.column(1).to_pylist()):
                total, steps = total + np.frombuffer(flat.as_buffer(), np.int64), steps + n
        if steps:
            yield pack(total, steps)

    schema = "total binary, steps bigint"
    parts = units.mapInArrow(learn, schema).repartition(8).mapInArrow(add, schema).collect()
    start.destroy()
    if not parts:
        return weights
    flat = sum(np.frombuffer(r["total"], np.int64) for r in parts) / sum(r["steps"] for r in parts) / FINENESS
    cuts = np.cumsum([a * b for a, b in lexicon.value.sizes])[:-1]
    return [w.reshape(size).astype(np.float32) for w, size in zip(np.split(flat, cuts), lexicon.value.sizes)]


def train(texts: DataFrame, lexicon: Broadcast) -> list[np.ndarray]:
    """Weights fitted to all ``texts`` (id, text), the same however they are partitioned."""
    units = stored(training_units(texts, lexicon), "training_units")
    weights = _first_weights(lexicon.value)
    for turn in range(ROUNDS):
        weights = train_round(units, lexicon, weights, turn)
    return weights


def normalisers(spark: SparkSession, weights: list[np.ndarray]) -> np.ndarray:
    """Log of the summed class weights for every pair of contexts, computed in rows on the cluster."""
    shared = spark.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, bias, first, second = shared.value
        for batch in batches:
            rows = [np.log(np.exp((first[i] + second) @ vectors.T + bias[:, 0]).sum(axis=1)).tobytes() for i in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["id", "logs"])

    rows = spark.range(len(weights[2])).mapInArrow(run, "id bigint, logs binary").collect()
    return np.stack([np.frombuffer(r["logs"], np.float32) for r in sorted(rows, key=lambda r: r["id"])])


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of each text of ``docs``; rows with ``held_out`` are not learnt from.

    Returns id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (words drawn one by one with 0.1 added to every count) and
    ``score`` (the model; the same however ``docs`` is partitioned). Tokens are words, A-Z folded to lower case, and one end a
    text. A null text counts as empty: its end alone. A null ``held_out`` counts as
    false. Rows that repeat an id are scored one by one. Without training text both
    scores rest on smoothing alone. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learnt = texts.where(~F.col("held_out"))
    counts = stored(word_counts(learnt.select("text")), "word_counts")
    lexicon, least = build_lexicon(counts)
    shared = spark.sparkContext.broadcast(lexicon)
    weights = train(learnt, shared)
    model = spark.sparkContext.broadcast((weights, normalisers(spark, weights)))
    base_total = math.log10(lexicon.tokens + 0.1 * (lexicon.distinct + 1))
    tail_total = np.log10((lexicon.class_tokens[lexicon.top_words:] + 0.1 * (lexicon.tail_sizes + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (vectors, bias, first, second), norms = model.value
        part, row = TaskContext.get().partitionId(), 0
        for batch in batches:
            for lo, hi, words in text_words(batch.column(1), lower=True):
                rows, hashes, n, classes = _look_up(shared.value, words)
                one, two = _contexts(shared.value, classes, np.searchsorted(rows, np.arange(hi - lo)))
                sent = n >= 0
                logs = np.where(sent, np.log10(np.maximum(n, 0) + 0.1), 0)
                chosen = np.empty(len(rows))
                for at in range(0, len(rows), 1 << 16):
                    cut = slice(at, at + (1 << 16))
                    query = first[one[cut]] + second[two[cut]]
                    chosen[cut] = np.einsum("ij,ij->i", query, vectors[classes[cut]]) + bias[classes[cut], 0] - norms[one[cut], two[cut]]
                chosen /= math.log(10)
                tail = classes >= shared.value.top_words
                chosen[tail] += logs[tail] - tail_total[classes[tail] - shared.value.top_words]
                size = hi - lo
                rare = np.bincount(rows[~sent], minlength=size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, size), batch.column(2).slice(lo, size), pa.array((part << 40) + row + np.arange(size)),
                     pa.array(words.counts + 1), pa.array(np.bincount(rows[sent], minlength=size)),
                     pa.array(np.bincount(rows, logs - base_total, size)), pa.array(np.bincount(rows, chosen, size)),
                     pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(rare)]).astype(np.int32), hashes[~sent].view(np.int64))],
                    names=["id", "held_out", "row", "n_tokens", "n_sent", "base", "model", "rare"])
                row += size

    kind = docs.schema[id_col].dataType.simpleString()
    scored = stored(texts.mapInArrow(run, f"id {kind}, held_out boolean, row bigint, n_tokens bigint, n_sent bigint, base double, "
                                          "model double, rare array<bigint>"), "scores")
    few = counts.where(F.floor(4 * F.log2("n")) < least) if least < math.inf else counts
    rare = (scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
            .join(few.select("word", "n"), "word", "left").groupBy("row")
            .agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1))).alias("more"),
                 F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("found")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_sent") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(lexicon.tokens).cast("bigint").alias("train_tokens"), (F.col("base") + more).alias("base_score"),
        (F.col("model") + more).alias("score"))
