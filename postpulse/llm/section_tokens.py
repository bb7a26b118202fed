"""Token counts of the sections of texts that are encoded once, as a whole.

A tokenizer reports which characters each token covers. Joining those spans with
the sections' spans gives every section its tokens, without encoding the parts
again, whose tokens would differ. A token that crosses a border goes to the
section that holds most of its characters, and to the first of them on a tie, so
the sections' counts add up to the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.token_blocks import WordEncoder
from postpulse.llm.words import slices, split_words, text_buffer


class SpanEncoder(WordEncoder):
    """Remembers the character span of each token within its word instead of its id."""

    kind = np.uint64

    def _token_values(self, texts: list[str]) -> list[list[int]]:
        return [[a << 32 | b for a, b in e.offsets] for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First character, end and text of every token; characters count from the
        start of ``data``."""
        packed, sizes = self.encode(data, offsets, 0)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        words = split_words(data, offsets)
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        inner = np.ones(len(packed), bool)
        inner[np.cumsum(sizes) - 1] = False
        base = np.repeat(chars[words.starts], self.last_word_sizes)
        packed = packed[inner].astype(np.int64)
        return base + (packed >> 32), base + (packed & 0xFFFFFFFF), rows[inner]


@lru_cache(maxsize=1)
def _encoder(path: str) -> SpanEncoder:
    return SpanEncoder(path)


def sections_of_tokens(start: np.ndarray, stop: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The section of each token; section k covers characters borders[k] to borders[k + 1]."""
    first = np.searchsorted(borders, start, "right") - 1
    last = np.maximum(np.searchsorted(borders, np.maximum(stop - 1, start), "right") - 1, first)
    for i in np.flatnonzero(last > first):
        edges = np.clip(borders[first[i] : last[i] + 2], start[i], stop[i])
        first[i] += int(np.argmax(np.diff(edges)))
    return first


def count_section_tokens(docs: DataFrame, tokenizer_file: str, lengths_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``section``, ``start``, ``n_chars``, ``n_tokens``) for every section of every row.

    ``lengths_col`` is an array with the character lengths of a text's sections, in
    order; whatever they leave over at the end belongs to the last one. A text with a
    null or empty list is one section; null lengths count as 0. A null text counts as empty: its sections
    have no tokens. Repeated rows are counted each; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for lo, hi in slices(offsets):
                part, at = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
                lengths = [x or [0] for x in batch.column(2).slice(lo, hi - lo).to_pylist()]
                chars = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])[at]
                counts = np.array([len(x) for x in lengths])
                flat = np.array([n or 0 for x in lengths for n in x], np.int64)
                row, first = np.repeat(np.arange(hi - lo), counts), np.cumsum(counts) - counts
                ends = np.cumsum(flat)
                local = ends - flat - (ends - flat)[first][row]
                size = np.diff(chars)[row]
                begin = np.minimum(local, size)
                borders = chars[:-1][row] + begin
                stop = np.append(borders[1:], chars[-1])
                starts, stops, _ = encoder.spans(part, at)
                tokens = np.bincount(sections_of_tokens(starts, stops, np.append(borders, chars[-1])), minlength=len(row))[: len(row)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(lo + row)), pa.array(np.arange(len(row)) - first[row]), pa.array(begin),
                     pa.array(stop - borders), pa.array(tokens)], names=[id_col, "section", "start", "n_chars", "n_tokens"])

    return docs.select(id_col, text_col, F.col(lengths_col).cast("array<bigint>")).mapInArrow(
        run, f"{id_col} {kind}, section bigint, start bigint, n_chars bigint, n_tokens bigint")
