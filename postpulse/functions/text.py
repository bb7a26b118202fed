"""Script and keyword heuristics over post text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.settings import NATIONALITY_KEYWORDS, PERSIAN_SCRIPT_CLASS

_SEPARATOR = "\u0001"


def has_persian_script(text: Column) -> Column:
    """True if the text holds a code point of the Arabic-script blocks.

    Null and empty text give false; the zero-width non-joiner alone does not
    count.
    """
    return F.coalesce(text.rlike(PERSIAN_SCRIPT_CLASS), F.lit(False))


def nationality_label(
    caption: Column,
    hashtags_text: Column,
    username: Column,
    keywords: Sequence[str] = NATIONALITY_KEYWORDS,
    labels: tuple[str, str] = ("Iranian", "International"),
) -> Column:
    """Label a post by script and keywords in its text.

    This is a heuristic about the post's text, not a fact about a person:
    Arabic or Urdu script matches, and so does any username that merely
    contains a keyword (``miranda`` contains ``iran``). The first label is
    given when the caption or hashtag text has Arabic script, or a keyword
    is a substring of the lower-cased hashtag text, caption or username;
    the second label otherwise. Null columns count as empty text.
    """
    script = has_persian_script(caption) | has_persian_script(hashtags_text)
    joined = F.lower(
        F.concat_ws(
            _SEPARATOR,
            F.coalesce(hashtags_text, F.lit("")),
            F.coalesce(caption, F.lit("")),
            F.coalesce(username, F.lit("")),
        )
    )
    keyword_hit = F.lit(False)
    for kw in keywords:
        keyword_hit = keyword_hit | joined.contains(kw.lower())
    return F.when(script | keyword_hit, F.lit(labels[0])).otherwise(F.lit(labels[1]))
