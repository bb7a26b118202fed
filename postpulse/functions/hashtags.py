"""Hashtag parsing: list literals, JSON arrays and free ``#tag`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# '#' then one or more letters, digits or underscores of any script.
FREE_TAG_PATTERN = r"#([\p{L}\p{N}_]+)"


def _json_string_elements(text: Column) -> Column:
    """String elements of ``text`` read as exactly one JSON array, else null.

    Single quotes become double quotes and ``None`` becomes ``null`` first
    (also inside tags), so Python list literals parse. Wrapping the text in
    one more array and requiring exactly one element rejects trailing text.
    """
    as_json = F.replace(F.replace(text, F.lit("'"), F.lit('"')), F.lit("None"), F.lit("null"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), as_json, F.lit("]")))
    outer = F.try_variant_get(wrapped, "$", "array<variant>")
    inner = F.when(F.size(outer) == 1, F.try_variant_get(wrapped, "$[0]", "array<variant>"))
    strings = F.filter(inner, lambda v: F.schema_of_variant(v) == F.lit("STRING"))
    return F.transform(strings, lambda v: F.variant_get(v, "$", "string"))


def normalize_tags(tags: Column) -> Column:
    """Strip '#' and spaces at both ends, drop empties, lower-case, prefix '#'.

    Order and duplicates are kept; a null list gives an empty one.
    """
    # A tag that strips to nothing becomes exactly "#", so one pass prefixes
    # and a second drops those, instead of strip, filter and prefix passes.
    prefixed = F.transform(F.coalesce(tags, F.array().cast("array<string>")),
                           lambda t: F.concat(F.lit("#"), F.lower(F.btrim(t, F.lit("# ")))))
    return F.filter(prefixed, lambda t: t.isNotNull() & (t != F.lit("#")))


def extract_hashtags(text: Column) -> Column:
    """Parse raw hashtag text into a normalised ``array<string>``.

    Text starting with '[' is read as a list literal; otherwise, or when that
    fails, every ``#word`` of the original text is taken.
    """
    json_tags = _json_string_elements(text)
    free_tags = F.regexp_extract_all(text, F.lit(FREE_TAG_PATTERN), 1)
    # coalesce parses the JSON once and falls back to free tags only when it
    # is null; null text gives null here and an empty list after normalising.
    tags = F.coalesce(F.when(F.startswith(text, F.lit("[")), json_tags), free_tags)
    return normalize_tags(tags)
