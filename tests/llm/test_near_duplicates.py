"""How near-duplicate search finds its candidates, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from postpulse.llm import jaccard_join
from postpulse.llm.words import mix


def test_common_phrases_are_not_indexed_again_and_again(spark, monkeypatch):
    """Texts put together from the same phrases, none a copy of another: steps must not hold many rows for each."""
    pick = random.Random(4)
    phrases = [" ".join(f"w{pick.randrange(5000)}" for _ in range(60)) for _ in range(100)]
    texts = [(i, " ".join(pick.sample(phrases, 4))) for i in range(300)]
    rows, store = {}, jaccard_join.stored

    def counted(df, name, keep=False):
        out = store(df, name, keep)
        rows[name] = max(rows.get(name, 0), out.count())
        return out

    monkeypatch.setattr(jaccard_join, "stored", counted)
    found = jaccard_join.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), width=3, percent=90)
    assert all(r["component_id"] == r["doc_id"] for r in found.collect())
    assert max(rows.values()) <= len(texts), rows


def test_long_texts_with_common_phrases_are_told_apart_by_bitmaps(spark, monkeypatch):
    """Long texts made up of the same phrases, two of them near copies: only those two are loaded as whole sets."""
    pick = random.Random(5)
    phrases = [" ".join(f"w{pick.randrange(5000)}" for _ in range(50)) for _ in range(80)]
    texts = [(i, " ".join(pick.sample(phrases, 40))) for i in range(30)]
    texts.append((30, texts[7][1] + " and some more"))
    loaded, load = [], jaccard_join._whole_sets

    def noted(found, width):
        loaded.extend(r["id"] for r in found.select("id").collect())
        return load(found, width)

    monkeypatch.setattr(jaccard_join, "_whole_sets", noted)
    groups = jaccard_join.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in groups} == {i: 7 if i == 30 else i for i, _ in texts}
    assert sorted(loaded) == [7, 30]


def test_bitmaps_never_tell_more_differences_than_there_are(spark):
    """Pairs of made-up sets of many sizes, so that bitmaps of different lengths meet."""
    random_numbers, sets, differ = np.random.default_rng(3), [], []
    for size in (0, 1, 60, 500, 520, 1000, 1100, 5000):
        for share in (0, 0.1, 0.2, 0.5):
            union = random_numbers.integers(0, 1 << 62, size).astype(np.uint64)
            sets += [union, union[int(share * size):]]
            differ.append(int(share * size))
    n = np.array([len(s) for s in sets])
    words = jaccard_join._parities(np.repeat(np.arange(len(sets)), n), np.concatenate(sets), n).to_pylist()
    pairs = spark.createDataFrame(list(zip(range(len(differ)), words[::2], words[1::2])), "k int, x array<long>, y array<long>")
    told = [r[0] for r in pairs.orderBy("k").select(jaccard_join._differing(pairs["x"], pairs["y"])).collect()]
    assert all(d / 3 <= t <= d for t, d in zip(told, differ)), list(zip(told, differ))


@pytest.mark.parametrize("percent", [50, 80, 90, 97])
def test_linked_sets_have_a_key_in_common(percent):
    """Pairs of sets that are just similar enough, of all small and some large sizes."""
    random_numbers, classes = np.random.default_rng(percent), jaccard_join.SizeClasses(percent)
    sets = []
    for size in [*range(1, 120), *range(120, 3000, 97)] * 6:
        union = mix(random_numbers.integers(0, 1 << 62, size).astype(np.uint64))
        differ = size - -(-percent * size // 100)
        left = random_numbers.integers(0, differ + 1)
        sets += [np.sort(union[left:]), np.sort(np.append(union[:left], union[differ:]))]
    n = np.array([len(s) for s in sets])
    rows, keys = classes.keys(np.repeat(np.arange(len(sets)), n), np.concatenate(sets), n)
    of = np.split(keys, np.searchsorted(rows, np.arange(1, len(sets))))
    lost = [k for k in range(0, len(sets), 2) if not np.array_equal(sets[k], sets[k + 1]) and not np.isin(of[k], of[k + 1]).any()]
    assert not lost
