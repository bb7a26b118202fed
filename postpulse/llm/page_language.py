"""Language of web pages from three kinds of evidence, fused by Bayes' rule.

The text's likelihood comes from hashed four-byte runs of documents of known
language. The language a page declares in its markup and the suffix of its
address are judged by how often they go with each language over all pages. The
prior is the page's host: language counts of the host's other pages, smoothed by
those of its registered domain, smoothed by those of all pages. All counts are
grouped aggregations with one column per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.quality_rules import BUCKET_BITS, _row_sums, _runs
from postpulse.llm.tables import stored
from postpulse.llm.words import slices, text_buffer
from postpulse.session import collect_bounded

MOST_LANGUAGES = 200
#: Neighbouring runs overlap in three of four bytes, so each counts as a quarter.
RUN_WEIGHT = 0.25


def language_profiles(known: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of the (text, lang) rows, and the log share of each run in each."""
    names = sorted(r[0] for r in collect_bounded(known.where("lang is not null").select("lang").distinct(), MOST_LANGUAGES, "languages"))
    place = {name: k for k, name in enumerate(names)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            langs = np.array([place.get(x, -1) for x in batch.column(1).to_pylist()])
            for lo, hi in slices(offsets):
                buckets = _runs(data[offsets[lo] : offsets[hi]])
                owner = np.repeat(langs[lo:hi], np.diff(offsets[lo : hi + 1]))[: len(buckets)]
                for k in np.unique(owner[owner >= 0]):
                    total[k] += np.bincount(buckets[owner == k], minlength=1 << BUCKET_BITS)
        some = [k for k in range(len(names)) if total[k].any()]
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array([total[k].tobytes() for k in some], pa.binary())], names=["lang", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, v in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[k] = sums.get(k, 0) + np.frombuffer(v.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], names=["lang", "counts"])

    schema = "lang int, counts binary"
    counts = np.full((len(names), 1 << BUCKET_BITS), 0.1)
    for r in known.select("text", "lang").mapInArrow(run, schema).repartition(8, "lang").mapInArrow(add, schema).toLocalIterator():
        counts[r["lang"]] += np.frombuffer(r["counts"], np.int64)
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def visible_text(html: Column) -> Column:
    """The text a page shows, without scripts, styles, comments, menus and tags."""
    body = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style|nav|footer|head)\b.*?</\1\s*>", " ")
    body = F.regexp_replace(body, r"<[^>]*>", " ")
    for name, sign in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&nbsp;", " "), ("&amp;", "&")):
        body = F.replace(body, F.lit(name), F.lit(sign))
    return F.trim(F.regexp_replace(body, r"\s+", " "))


def identify_languages(pages: DataFrame, known: DataFrame, id_col: str = "page_id", url_col: str = "url",
                       html_col: str = "html", host_pages: float = 5.0) -> DataFrame:
    """(id, ``declared``, ``text_language``, ``language``, ``probability``) per row of ``pages``.

    ``known`` holds (text, lang) rows to learn from; null languages are left out. A host
    counts like ``host_pages`` pages of its domain until it has pages of its own, a
    domain likewise of all pages. A page without text is judged by the other evidence;
    missing markup, address or host are values like any other. Ties go to the first
    language in alphabetical order. Repeated rows are judged each; other columns are
    ignored. Without any known language the result's languages are null.
    """
    names, profiles = language_profiles(known)
    host = F.lower(F.regexp_extract(url_col, r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    parts = pages.select(
        F.col(id_col).alias("id"), F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(F.lower(F.regexp_extract(html_col, r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})", 1)), F.lit("")).alias("declared"),
        F.coalesce(visible_text(F.col(html_col)), F.lit("")).alias("text"))
    kind = pages.schema[id_col].dataType.simpleString()
    if not names:
        return parts.select(F.col("id").alias(id_col), "declared", F.lit(None).cast("string").alias("text_language"),
                            F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))
    shared = pages.sparkSession.sparkContext.broadcast(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(3))
            for lo, hi in slices(offsets):
                at = offsets[lo : hi + 1] - offsets[lo]
                buckets = _runs(data[offsets[lo] : offsets[hi]])
                logs = RUN_WEIGHT * np.stack([_row_sums(p[buckets], at, 3) for p in shared.value], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(lo, hi - lo) for i in range(3)), pa.array(logs.argmax(axis=1).astype(np.int32)),
                     pa.array(logs.tolist(), pa.list_(pa.float64()))], names=["id", "host", "declared", "best", "logs"])

    scored = stored(parts.mapInArrow(run, f"id {kind}, host string, declared string, best int, logs array<double>"), "page_text")
    scored = scored.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)).withColumn("suffix", F.regexp_extract("host", r"([^.]+)$", 1))
    tallies = [F.sum((F.col("best") == k).cast("double")) for k in range(len(names))]

    def counted(key: str) -> DataFrame:
        return scored.groupBy(F.col(key).alias(f"{key}_")).agg(F.array(*tallies).alias(f"{key}_n"))

    rows = scored
    for key in ("host", "domain", "suffix", "declared"):
        rows = rows.join(counted(key), F.col(key) == F.col(f"{key}_"))
    rows = rows.crossJoin(F.broadcast(scored.agg(F.array(*tallies).alias("all_n"))))

    def total(column: str) -> Column:
        return F.aggregate(column, F.lit(0.0), lambda a, x: a + x)

    n, fused = len(names), []
    for k in range(n):
        own = (F.col("best") == k).cast("double")
        everywhere = (F.col("all_n")[k] + 1) / (total("all_n") + n)
        domain = (F.col("domain_n")[k] - own + host_pages * everywhere) / (total("domain_n") - 1 + host_pages)
        prior = (F.col("host_n")[k] - own + host_pages * domain) / (total("host_n") - 1 + host_pages)
        evidence = [F.log((F.col(c)[k] - own + 0.5) / (F.col("all_n")[k] - own + 1)) for c in ("declared_n", "suffix_n")]
        fused.append(F.col("logs")[k] + F.log(prior) + evidence[0] + evidence[1])
    rows = rows.select("id", "declared", "best", F.array(*fused).alias("fused")).withColumn("top", F.array_max("fused"))
    label = F.array(*map(F.lit, names))
    spread = reduce(lambda a, b: a + b, [F.exp(F.col("fused")[k] - F.col("top")) for k in range(n)])
    return rows.select(F.col("id").alias(id_col), "declared", label[F.col("best")].alias("text_language"),
                       label[F.array_position("fused", F.col("top")).cast("int") - 1].alias("language"), (1 / spread).alias("probability"))
