"""Token ids of a corpus in compressed blocks (patched frame of reference).

Ids are cut into blocks of 1,024. A block stores its minimum, the differences
from it packed at the width that holds 95% of them, and a list of exceptions:
position and whole difference of the rest. Every segment begins with the start
of each of its blocks, so a range of ids is read by unpacking its blocks only.
Segments are rows of a Parquet table in document order, written by Spark, so
they live on any storage and survive lost executors.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.words import slices, split_words, text_buffer

BLOCK = 1024
#: Share of a block's differences that the packed width must hold.
WIDTH_QUANTILE = 0.95
#: Words whose ids a worker remembers between texts; only a cache.
REMEMBERED_WORDS = 1_600_000


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 * k values below 2^width as rows of width * k 64-bit words."""
    lanes = values.reshape(-1, 64).T.astype(np.uint64)
    out = np.zeros((width, lanes.shape[1]), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        out[word] |= lanes[i] << np.uint64(shift)
        if shift + width > 64:
            out[word + 1] |= lanes[i] >> np.uint64(64 - shift)
    return out.T.reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    lanes = words.reshape(-1, width).T
    out = np.empty((64, lanes.shape[1]), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        out[i] = lanes[word] >> np.uint64(shift)
        if shift + width > 64:
            out[i] |= lanes[word + 1] << np.uint64(64 - shift)
    out &= np.uint64((1 << width) - 1)
    return out.T.reshape(len(words), -1)


def encode_ids(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids. Layout, little-endian: count (8 bytes); for each
    block minimum (4), width (4), start of its packed words (8) and end of its
    exceptions (8); exception positions (2 each) and differences (4 each); words."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    grid = np.zeros((blocks, BLOCK), np.uint32)
    grid.reshape(-1)[:n] = ids
    if n % BLOCK:
        grid[-1, n % BLOCK :] = ids[-1]
    least = grid.min(axis=1, initial=2**32 - 1).astype(np.uint32)
    grid -= least[:, None]
    cut = int(WIDTH_QUANTILE * (BLOCK - 1))
    limit = np.partition(grid, cut, axis=1)[:, cut] if blocks else np.zeros(0, np.uint32)
    width = np.ceil(np.log2(limit.astype(np.float64) + 1)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum(width.astype(np.int64) * (BLOCK // 64))])
    packed = np.zeros(starts[-1], np.uint64)
    over = grid.astype(np.uint64) >> width[:, None].astype(np.uint64) > 0
    places, values = np.nonzero(over)[1].astype(np.uint16), grid[over]
    grid[over] = 0
    for w in np.unique(width[width > 0]):
        which = np.flatnonzero(width == w)
        packed[starts[which][:, None] + np.arange(int(w) * (BLOCK // 64))] = _pack(grid[which], int(w))
    ends = np.cumsum(over.sum(axis=1), dtype=np.int64)
    return b"".join([np.int64(n).tobytes(), least.tobytes(), width.tobytes(), starts[:-1].tobytes(), ends.tobytes(),
                     places.tobytes(), values.tobytes(), packed.tobytes()])


def decode_ids(data: bytes | memoryview, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop`` of what ``encode_ids`` wrote."""
    n = int(np.frombuffer(data, np.int64, 1)[0])
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.zeros(0, np.uint32)
    blocks, at = -(-n // BLOCK), 8
    parts = []
    for kind in (np.uint32, np.uint32, np.int64, np.int64):
        parts.append(np.frombuffer(data, kind, blocks, at))
        at += parts[-1].nbytes
    least, width, starts, ends = parts
    places = np.frombuffer(data, np.uint16, ends[-1], at)
    values = np.frombuffer(data, np.uint32, ends[-1], at + places.nbytes)
    packed = np.frombuffer(data, np.uint64, offset=at + places.nbytes + values.nbytes)
    a, b = start // BLOCK, -(-stop // BLOCK)
    grid = np.zeros((b - a, BLOCK), np.uint32)
    for w in np.unique(width[a:b][width[a:b] > 0]):
        which = np.flatnonzero(width[a:b] == w)
        grid[which] = _unpack(packed[starts[a + which][:, None] + np.arange(int(w) * (BLOCK // 64))], int(w))
    lo = ends[a - 1] if a else 0
    owner = np.repeat(np.arange(b - a), np.diff(ends[a:b], prepend=lo))
    grid[owner, places[lo : ends[b - 1]]] = values[lo : ends[b - 1]]
    grid += least[a:b, None]
    return grid.reshape(-1)[start - a * BLOCK : stop - a * BLOCK]


class WordEncoder:
    """Encodes whole texts by encoding each distinct word once.

    Valid for a tokenizer that splits at white space and drops it, so that no
    token depends on text beyond its word; ``tests/llm`` compares the ids with
    those of whole texts.
    """

    #: What is remembered of each token.
    kind = np.uint32

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._clear()

    def _clear(self) -> None:
        #: Hashes of the known words in ascending order, and the number of each word.
        self.known, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids = np.zeros(1 << 20, self.kind)
        self.ends = np.zeros(1 << 18, np.int64)
        self.words = 0

    def _token_values(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, texts: list[str], keys: np.ndarray, places: np.ndarray) -> None:
        """Remember the words ``texts``, whose ``keys`` belong at ``places`` among the known ones."""
        found = self._token_values(texts)
        flat = np.fromiter(chain.from_iterable(found), self.kind)
        at = self.ends[self.words]
        ends = at + np.cumsum(list(map(len, found)), dtype=np.int64)
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.words + len(found) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[at : ends[-1]] = flat
        self.ends[self.words + 1 : self.words + 1 + len(found)] = ends
        self.known = np.insert(self.known, places, keys)
        self.number = np.insert(self.number, places, np.arange(self.words, self.words + len(found)))
        self.words += len(found)

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, ``end_id`` after each, and ids per text."""
        words = split_words(data, offsets)
        keys, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if self.words + len(keys) > REMEMBERED_WORDS:
            self._clear()
        places = np.searchsorted(self.known, keys)
        new = np.ones(len(keys), bool)
        inside = places < len(self.known)
        new[inside] = self.known[places[inside]] != keys[inside]
        if new.any():
            raw = data.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            self._learn([raw[a:b].decode() for a, b in spans], keys[new], places[new])
            # Each new word moves those behind it by one place.
            places += np.cumsum(new) - new
        slot = self.number[places][which]
        begin, size = self.ends[slot], self.ends[slot + 1] - self.ends[slot]
        self.last_word_sizes = size
        done = np.concatenate([[0], np.cumsum(size)])
        rows = len(offsets) - 1
        # Word i of text r goes behind the ids of all words before it and r end ids.
        source = np.repeat(begin - done[:-1], size) + np.arange(done[-1])
        out = np.full(done[-1] + rows, end_id, self.kind)
        out[np.arange(done[-1]) + np.repeat(words.rows, size)] = self.ids[source]
        return out, np.diff(done[words.first]) + 1


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_token_table(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of every text to ``path``, in ascending order of ids.

    Texts are encoded whole, without special tokens, and ``end_id`` follows each;
    a null or empty text is its end id alone. Rows that share an id follow each
    other in the order of their text's hash; rows without an id come first. Other
    columns are ignored, and no rows give an empty table. ``tokenizer_file`` must
    be readable under that path on every executor. Each segment's row says how many
    ids of its part come ``before`` it.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for lo, hi in slices(offsets):
                ids, sizes = encoder.encode(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], end_id)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([len(ids)], pa.int64()),
                     pa.ListArray.from_arrays(pa.array([0, hi - lo], pa.int32()), batch.column(0).slice(lo, hi - lo)),
                     pa.array([sizes.tolist()], pa.list_(pa.int64())), pa.array([encode_ids(ids)], pa.binary())],
                    names=["part", "before", "n_ids", "ids", "sizes", "blocks"])
                before += len(ids)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    ordered.mapInArrow(run, f"part int, before bigint, n_ids bigint, ids array<{kind}>, sizes array<bigint>, "
                            "blocks binary").write.parquet(path)


def read_token_table(spark: SparkSession, path: str, schema: str,
                     values: Callable[[np.ndarray, np.ndarray], list[pa.Array]], id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, *schema) per document from a token table. ``values``
    gets the ids of a segment and the bounds of its documents, and returns a column
    for each entry of ``schema``. ``start`` counts the ids of all documents before."""
    table = spark.read.parquet(path)
    kind = table.schema["ids"].dataType.elementType.simpleString()
    sums = table.groupBy("part").agg(F.sum("n_ids").alias("ids_in_part"))
    # One row a partition, so this window and the broadcast below stay small whatever the corpus holds.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("part", F.coalesce(F.sum("ids_in_part").over(earlier), F.lit(0)).alias("base"))
    names = [c.split()[0] for c in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                sizes = batch.column(2)[i].values.to_numpy()
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                ids = decode_ids(batch.column(3)[i].as_buffer())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[i].values, pa.array(bounds[:-1] + batch.column(0)[i].as_py()), pa.array(sizes),
                     *values(ids, bounds)], names=[id_col, "start", "n_tokens", *names])

    placed = table.join(F.broadcast(sums), "part").select((F.col("base") + F.col("before")).alias("base"), "ids", "sizes", "blocks")
    return placed.mapInArrow(run, f"{id_col} {kind}, start bigint, n_tokens bigint, {schema}")


def document_ids(ids: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """The ids themselves, as ``token_ids array<bigint>``."""
    return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int64)))]
