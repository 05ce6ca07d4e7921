"""Text expressions: case, positions, CJK detection and cleaning.

Patterns use Java's Unicode classes (``(?U)``) so that, for example, the
ideographic space counts as white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CJK unified ideographs, U+4E00 to U+9FFF.
CJK_PATTERN = "[一-鿿]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_cjk(c) -> Column:
    """True if any character is a CJK unified ideograph."""
    return _col(c).rlike(CJK_PATTERN)


def underscore_whitespace(c) -> Column:
    """Each run of Unicode white space becomes one '_'."""
    return F.regexp_replace(_col(c), r"(?U)\s+", "_")


def strip_punctuation(c) -> Column:
    """Remove Unicode punctuation and symbols; letters, digits, marks and spaces stay."""
    return F.regexp_replace(_col(c), r"[\p{P}\p{S}]", "")


def first_char(c) -> Column:
    """First code point ('' for an empty string)."""
    return F.substring(_col(c), 1, 1)


def n_chars(c) -> Column:
    """Length in code points."""
    return F.char_length(_col(c))


def word_terms(c) -> Column:
    """Lower-cased runs of two or more word characters (Unicode aware)."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(r"(?U)\b\w\w+\b"), 0)
