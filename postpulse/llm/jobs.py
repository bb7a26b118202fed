"""Corpus jobs over the tables of one folder, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.benchmark_leaks import find_leaks
from postpulse.llm.jaccard_join import near_duplicate_groups, one_of_each_group
from postpulse.llm.log_bilinear import score_texts
from postpulse.llm.neighbour_votes import labelled_texts, vote_on_quality
from postpulse.llm.page_language import identify_languages
from postpulse.llm.quality_rules import apply_quality_rules
from postpulse.llm.repeated_bytes import remove_repeated_bytes
from postpulse.llm.section_tokens import count_section_tokens
from postpulse.llm.source_mix import mix_sources
from postpulse.llm.tables import free_name, read_table
from postpulse.llm.token_blocks import read_token_table, write_token_table
from postpulse.session import scratch_path, temporary_tables


def id_remainder(column: str, modulus: int):
    """crc32 of the id as text, modulo ``modulus``: a fold that never moves."""
    return F.crc32(F.col(column).cast("string")) % modulus


def id_checksums(ids: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """crc32 of each document's ids as little-endian unsigned 32-bit integers."""
    raw = memoryview(ids.astype("<u4")).cast("B")
    return [pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.int64())]


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by 90% Jaccard similarity of three-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicate_groups(docs, width=3, percent=90).select("doc_id", "n_shingles", "component_id")


def token_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, read them back and give each
    document's place and checksum. The tokenizer comes from TOKENIZER_DIR."""
    return write_training_tokens(spark, read_table(spark, tables_dir, "documents"), tables_dir)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict of every document; labelled good documents are the trusted text."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    return apply_quality_rules(read_table(spark, tables_dir, "documents"), good)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by votes of labelled ones; a quarter of the ids is held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False)))
    with temporary_tables(spark):
        scored = vote_on_quality(docs, labelled_texts(docs, labels))
    return scored.select(
        "doc_id", F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of the ids is held out of training."""
    return score_texts(read_table(spark, tables_dir, "documents"), id_remainder("doc_id", 10) == 0)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 400-byte strings that occur elsewhere."""
    out = remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    # A cut inside a character leaves a replacement character in the text.
    return out.withColumn("kept", F.make_valid_utf8(F.col("kept").cast("string")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or paraphrased."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, repeated so that every source gives the same amount of text."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded once."""
    docs = read_table(spark, tables_dir, "documents")
    lines = F.transform(F.split("text", "\n"), lambda line: F.length(line) + 1)
    return count_section_tokens(docs.select("doc_id", "text", lines.alias("line_lengths")),
                                os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "line_lengths")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page, learnt from the documents' languages."""
    return identify_languages(read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "documents").select("text", "lang"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that labelled neighbours vote good (score of at least 0.7)."""
    score = free_name(docs, "score")
    with temporary_tables(spark):
        scored = vote_on_quality(docs, labelled_texts(docs, read_table(spark, tables_dir, "labels")), keep=docs.columns, score_col=score)
    return scored.where(F.col(score) >= 0.7).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with 80% equal five-word shingles."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("text_hash").distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["text_hash"], "left_anti")


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that every source gives the same amount of text."""
    return mix_sources(docs)


def write_training_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token blocks; their places and checksums, read back."""
    path = scratch_path(spark, "corpus", "token_ids")
    write_token_table(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_table(spark, path, "ids_crc32 bigint", id_checksums)
