"""Number parsing for metric cells that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point and
# fraction (or a leading point), optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Infinity with optional sign, already lower-cased.
INFINITY_PATTERN = r"^[+-]?(inf|infinity)$"
# White space in the Unicode sense, as Python's str.isspace() sees it: the
# ASCII controls, the information separators, NEL, NBSP, the Unicode space
# separators and the line and paragraph separators.
SPACE_CHARACTERS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_spaces(text: Column) -> Column:
    """Remove white space at both ends (tabs and line breaks included).

    A character-set trim, not a regular expression, so it stays cheap on the
    per-row path of every metric cell.
    """
    return F.btrim(text, F.lit(SPACE_CHARACTERS))


def is_number_text(text: Column) -> Column:
    """True when the trimmed text is a decimal number or an infinity."""
    t = strip_spaces(text)
    return F.coalesce(
        t.rlike(DECIMAL_PATTERN) | F.lower(t).rlike(INFINITY_PATTERN), F.lit(False)
    )


def coerce_number(text: Column) -> Column:
    """Parse metric text to a double; anything unusable becomes 0.

    Accepts blank padding, signs, fractions, exponents and infinities.
    Rejects thousands separators, unit suffixes (``2.3K``, ``1d``), ``NaN``
    and words. Never returns null or NaN.
    """
    t = strip_spaces(text)
    low = F.lower(t)
    parsed = (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(
            low.rlike(INFINITY_PATTERN),
            F.when(low.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
        )
    )
    return F.coalesce(parsed, F.lit(0.0))


def coerce_typed_number(value: Column) -> Column:
    """A typed numeric cell as a double, null and NaN becoming 0."""
    d = value.cast("double")
    return F.coalesce(F.nanvl(d, F.lit(0.0)), F.lit(0.0))


def safe_ratio(numerator: Column, denominator: Column, epsilon: float = 0.0) -> Column:
    """``n / (d + epsilon)`` when ``d > 0``, else 0."""
    den = denominator + F.lit(epsilon) if epsilon else denominator
    return F.when(denominator > 0, numerator / den).otherwise(F.lit(0.0))


def round2(value: Column) -> Column:
    """Round to 2 decimals, half to even on ``x * 100`` (1.015 gives 1.01)."""
    return F.rint(value * 100.0) / 100.0


def finite_or_zero(value: Column) -> Column:
    """Null, NaN and infinities become 0."""
    d = value.cast("double")
    return (
        F.when(d.isNull() | F.isnan(d), F.lit(0.0))
        .when(d.isin(float("inf"), float("-inf")), F.lit(0.0))
        .otherwise(d)
    )
