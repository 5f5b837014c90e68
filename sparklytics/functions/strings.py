"""String field helpers built from Spark SQL expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks that end a line of text: CRLF, lone CR, lone LF.
LINE_BREAK = r"\r\n|\r|\n"

# A base-10 integer written with an optional minus sign and digits only.
INTEGER_TEXT = r"^-?[0-9]+\z"

# A plain decimal number: optional sign, digits with an optional fraction,
# or a fraction alone, with an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: Column | str, pattern: str) -> Column:
    """Split like ``java.lang.String.split``: trailing empty pieces are dropped.

    Leading and inner empty pieces are kept. Text without any separator is a
    single piece (so the empty string gives one empty piece), while text made
    only of separators gives an empty array. Spark's own ``split`` keeps
    trailing empty pieces, hence this wrapper: one split, then a slice up to
    the last non-empty piece.
    """
    parts = F.split(_col(text), pattern, -1)
    last_filled = F.array_max(
        F.transform(parts, lambda x, i: F.when(x != F.lit(""), i).otherwise(F.lit(-1))))
    trimmed = F.slice(parts, F.lit(1), last_filled + F.lit(1))
    return F.when(F.size(parts) == 1, parts).otherwise(trimmed)


def text_lines(text: Column | str) -> Column:
    """Array of the lines of a text, split at CRLF, CR or LF (all pieces kept)."""
    return F.split(_col(text), LINE_BREAK, -1)


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optional minus sign followed by digits."""
    return _col(c).rlike(INTEGER_TEXT)


def integer_or_null(c: Column | str) -> Column:
    """64-bit integer of a strict integer text; null otherwise or on overflow."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def decimal_or_null(c: Column | str) -> Column:
    """Finite double of a plain decimal text; null otherwise, also beyond the range of doubles."""
    c = _col(c)
    number = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_TEXT) & (F.abs(number) < float("inf")), number)


def field(parts: Column, index: int) -> Column:
    """1-based field of an array of pieces, or null when absent."""
    return F.try_element_at(parts, F.lit(index))
