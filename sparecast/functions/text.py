"""Text cleaning helpers and strict parsers that return null for malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace; ``trim`` alone would leave tabs, CRs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_to_null(text: Column | str) -> Column:
    """Strip the text, returning null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def is_label(text: Column | str, label: str) -> Column:
    """Check whether the text equals an ASCII label, ignoring case and surrounding whitespace; false for null."""
    padding = r"\p{IsWhite_Space}*"
    return F.coalesce(
        F.rlike(text, F.lit(rf"(?i)\A{padding}\Q{label}\E{padding}\z")), F.lit(False)
    )


def mentions(text: Column | str, word: str) -> Column:
    """Check whether the text contains the ASCII substring ``word``, ignoring case; false for null."""
    return F.coalesce(F.rlike(text, F.lit(rf"(?i)\Q{word}\E")), F.lit(False))


def full_match_or_empty(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise an empty string."""
    return F.regexp_extract(text, rf"\A(?:{pattern})\z", 0)


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal as a double. A cast alone would also accept ``NaN``, ``1e5`` and ``2d``."""
    return full_match_or_empty(text, r"[+-]?[0-9]+(?:\.[0-9]+)?").try_cast("double")


def parse_integer(text: Column) -> Column:
    """Parse a plain integer as an int, returning null on overflow."""
    return full_match_or_empty(text, r"[+-]?[0-9]+").try_cast("int")


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage, such as ``12.5%``."""
    return F.when(fraction.isNotNull(), F.format_string("%.1f%%", fraction * 100))
