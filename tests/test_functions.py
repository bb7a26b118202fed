"""Column functions on hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postpulse.functions.hashtags import extract_hashtags
from postpulse.functions.numbers import coerce_number, round2
from postpulse.functions.text import has_persian_script, nationality_label
from postpulse.functions.timefmt import daypart, parse_posting_time, weekday_name

HASHTAG_CASES = [
    (None, []),
    ("", []),
    ("[]", []),
    ("['Tea', '#Milk ']", ["#tea", "#milk"]),
    ('["a", "A"]', ["#a", "#a"]),
    ("['a', None, 1, true, '#', '']", ["#a"]),
    ("['two words']", ["#two words"]),
    ('["NoneSuch"]', ["#nullsuch"]),
    ('["it\'s", "tea"]', []),
    ("[#a, #B]", ["#a", "#b"]),
    ('["a"] #x', ["#x"]),
    ("hot #Tea_1! #چای", ["#tea_1", "#چای"]),
    ("tea, milk", []),
    ('["#espresso", "espresso", "#espresso"]', ["#espresso", "#espresso", "#espresso"]),
    ("#a\u200cb", ["#a"]),
]


def _one(spark, value, expr, schema="v string"):
    df = spark.createDataFrame([(value,)], schema)
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", HASHTAG_CASES)
def test_extract_hashtags(spark, text, expected):
    assert _one(spark, text, extract_hashtags) == expected


NUMBER_CASES = [
    (" 12 ", 12.0), ("1e3", 1000.0), ("12.0", 12.0), ("-1", -1.0), ("3.560e+02", 356.0),
    (".5", 0.5), ("1,000", 0.0), ("abc", 0.0), ("NaN", 0.0), ("1d", 0.0), ("2.3K", 0.0),
    ("--", 0.0), ("", 0.0), (None, 0.0), ("\t7\n", 7.0), ("Infinity", float("inf")),
    ("-inf", float("-inf")),
]


@pytest.mark.parametrize("text,expected", NUMBER_CASES)
def test_coerce_number(spark, text, expected):
    assert _one(spark, text, coerce_number) == expected


TIME_CASES = [
    ("2025-01-01T10:00:00+03:30", dt.datetime(2025, 1, 1, 10, 0), 10, "Wednesday"),
    ("2024-02-11T08:47:13.351Z", dt.datetime(2024, 2, 11, 8, 47, 13, 351000), 8, "Sunday"),
    ("  2025-12-30 19:11:17 ", dt.datetime(2025, 12, 30, 19, 11, 17), 19, "Tuesday"),
    ("45658.5", dt.datetime(2025, 1, 1, 12, 0), 12, "Wednesday"),
    ("bad", None, None, None),
    ("2025-13-40 99:00", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]


@pytest.mark.parametrize("text,ts,hour,day", TIME_CASES)
def test_parse_posting_time(spark, text, ts, hour, day):
    df = spark.createDataFrame([(text,)], "v string").select(parse_posting_time(F.col("v")).alias("t"))
    row = df.select("t", F.hour("t").alias("h"), weekday_name(F.col("t")).alias("d")).first()
    assert (row["t"], row["h"], row["d"]) == (ts, hour, day)


@pytest.mark.parametrize("hour,part", [(-1, "night"), (5, "night"), (6, "morning"), (12, "afternoon"),
                                       (18, "evening"), (23, "evening"), (None, None)])
def test_daypart(spark, hour, part):
    assert _one(spark, hour, daypart, "v int") == part


def test_nationality_label(spark):
    # Captions and usernames made up for the test.
    rows = [
        ("سلام", None, "anna", "Iranian"),
        ("TEHRAN mornings", None, "bob", "Iranian"),
        ("hello", None, "miranda", "Iranian"),
        ("hello", None, "علی", "International"),
        (None, None, None, "International"),
        (None, "#Farsi", "x", "Iranian"),
    ]
    df = spark.createDataFrame(rows, "c string, h string, u string, want string")
    got = df.select(nationality_label(F.col("c"), F.col("h"), F.col("u")).alias("n"), "want").collect()
    assert [r["n"] for r in got] == [r["want"] for r in got]


def test_persian_script_ignores_zero_width_non_joiner(spark):
    assert _one(spark, "a\u200cb", has_persian_script) is False
    assert _one(spark, None, has_persian_script) is False
    assert _one(spark, "\ufb50", has_persian_script) is True


def test_round2_is_half_even_on_doubles(spark):
    assert _one(spark, 1.015, round2, "v double") == 1.01
    assert _one(spark, 642.5, round2, "v double") == 642.5


@pytest.mark.parametrize("text,expected", [("\u00a012\u3000", 12.0), ("\u2003 5e1 ", 50.0)])
def test_coerce_number_strips_unicode_space(spark, text, expected):
    assert _one(spark, text, coerce_number) == expected
