"""Periodic runs against a plain search, on words made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from postpulse.llm.periodic_runs import boundary_matches, collapse_repeats, z_function


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All (start, length, period) runs, period by period, word by word."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i + period - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def plain(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = plain_runs(words)
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def texts() -> list[str | None]:
    pick = random.Random(4)
    out: list[str | None] = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "a b " * 3, "a b " * 4, "a\xa0b é  " * 9]
    for n in range(1, 90, 4):
        out.append(" ".join(pick.choice("ab") for _ in range(n * 2)))
    for period in (1, 2, 3, 5, 8, 13, 16, 17, 31, 32, 33, 100, 257):
        phrase = [f"w{pick.randrange(40)}" for _ in range(period)]
        whole = [f"x{i}" for i in range(pick.randrange(50))] + (phrase * 9)[: pick.randrange(3 * period, 9 * period)]
        out.append("\n".join(whole + [f"y{i}" for i in range(pick.randrange(20))] + (phrase[::-1] * 5)))
    out.append(" ".join(["again"] * 3000))
    out.append(" ".join((["p", "q"] * 3 + ["r"]) * 60))
    return out


def test_runs_and_collapsed_text_equal_a_plain_search(spark):
    rows = [(i, t, i, "x") for i, t in enumerate(texts())]
    rows += [rows[7], (None, "b b b b b b b", 1, "x"), (7, "c d", 2, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long, runs string").repartition(3)
    got = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(((r[0], *plain(r[1])) for r in rows), key=str)


def test_no_rows(spark):
    assert collapse_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("word", ["", "aaaa", "abaab", "abcabcab"])
def test_z_function(word):
    assert z_function(list(word))[1:] == [next((k for k in range(len(word) - i) if word[k] != word[i + k]), len(word) - i) for i in range(1, len(word))]


def test_a_boundary_sees_the_shortest_phrase_only():
    words = list("xx" + "ab" * 12 + "yy")
    assert [*boundary_matches(words, 4, 2)] == [(2, 2, 12)]
    assert [*boundary_matches(words, 8, 4)] == []
