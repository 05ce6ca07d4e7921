"""Raw measurement text: canonical forms, number tests and lenient parsing.

Health-check values arrive as free text: plain numbers, numbers with ``<`` or
``>``, padded or full-width digits, signs, words and long findings. These
Column functions normalise them on the executors, with no Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical words: negative, positive and normal.
NEGATIVE = "阴性"
POSITIVE = "阳性"
NORMAL = "正常"

# Exact replacements applied after '<' and '>' are removed.
DEFAULT_EXACT = {"-": NEGATIVE, "+": POSITIVE, "Normal": NORMAL}
# Prefix rules: text starting with the key becomes the value.
DEFAULT_PREFIXES = {NEGATIVE: NEGATIVE, POSITIVE: POSITIVE}

FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

_DIGIT = "[0-9０-９]"
NUMBER_PATTERN = (rf"^[+-]?({_DIGIT}+\.?{_DIGIT}*|\.{_DIGIT}+)([eE][+-]?{_DIGIT}+)?$"
                  r"|^(?i)[+-]?(inf|infinity|nan)$")
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
FIRST_NUMBER_PATTERN = r"([0-9]+(\.[0-9]+)?)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c) -> Column:
    """Strip leading and trailing Unicode white space (the ideographic space too)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def normalize_value(c, exact: Mapping[str, str] = DEFAULT_EXACT,
                    prefixes: Mapping[str, str] = DEFAULT_PREFIXES) -> Column:
    """Canonical text of a raw value.

    Null becomes 'nan'; every '<' and '>' is removed; then exact matches of
    ``exact`` keys, and text starting with a ``prefixes`` key, are replaced.
    Case and inner white space are kept.
    """
    text = F.regexp_replace(F.coalesce(_col(c), F.lit("nan")), "[<>]", "")
    out = None
    for key, canonical in exact.items():
        out = (F.when(text == key, F.lit(canonical)) if out is None
               else out.when(text == key, F.lit(canonical)))
    for prefix, canonical in prefixes.items():
        cond = text.startswith(prefix)
        out = F.when(cond, F.lit(canonical)) if out is None else out.when(cond, F.lit(canonical))
    return text if out is None else out.otherwise(text)


def is_number(c) -> Column:
    """True if the trimmed text is a signed decimal number with an optional
    exponent (full-width digits allowed), or inf, infinity or nan in any case."""
    return F.coalesce(trim_unicode(c).rlike(NUMBER_PATTERN), F.lit(False))


def number_value(c) -> Column:
    """The number a text holds when ``is_number``; otherwise null."""
    ascii_text = F.translate(trim_unicode(c), FULL_WIDTH_DIGITS, ASCII_DIGITS)
    return F.when(is_number(c), ascii_text.try_cast("double"))


def lenient_number(c, missing: float = -1.0) -> Column:
    """Parse dirty numeric text: null stays null; a whole number is taken as is;
    otherwise the first run of digits with an optional fraction; otherwise
    ``missing``."""
    text = trim_unicode(c)
    whole = F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double"))
    first = F.regexp_extract(text, FIRST_NUMBER_PATTERN, 1)
    found = F.when(first != "", first.try_cast("double"))
    return F.when(_col(c).isNull(), F.lit(None).cast("double")) \
        .otherwise(F.coalesce(whole, found, F.lit(float(missing))))
