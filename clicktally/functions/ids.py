"""User ids as unbounded integers.

Ids arrive as text. An *integer id* is an optional ``+`` or ``-`` followed by ASCII digits only,
of any length (ids of 40 digits occur, beyond ``decimal(38, 0)``). Two texts can denote the same
integer (``007`` and ``7``, ``-0`` and ``0``), so joins that compare ids numerically use:

* :func:`canonical_integer` - the integer written canonically: no ``+``, no leading zeros, ``-``
  only below zero;
* :func:`integer_order_key` - a struct whose natural ordering is the numeric ordering, built from
  the sign, the digit count and the digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def is_integer_text(text: Column) -> Column:
    """True when the text is an optional sign followed by ASCII digits only."""
    return F.coalesce(text.rlike(INTEGER_TEXT), F.lit(False))


def _magnitude(text: Column) -> Column:
    digits = F.regexp_replace(text, r"^[+-]", "")
    return F.regexp_replace(digits, r"^0+", "")


def _negative(text: Column, magnitude: Column) -> Column:
    return text.startswith("-") & (magnitude != "")


def canonical_integer(text: Column) -> Column:
    """Canonical text of an integer id, null when the text is not an integer id."""
    mag = _magnitude(text)
    canon = F.when(mag == "", F.lit("0")).when(_negative(text, mag), F.concat(F.lit("-"), mag)).otherwise(mag)
    return F.when(is_integer_text(text), canon)


def integer_order_key(text: Column) -> Column:
    """Struct ``(sign, size, digits)`` ordered like the integer the text denotes.

    Negative numbers take sign 0, a negated digit count and nine's-complement digits, so that a
    larger magnitude sorts first; zero takes sign 1; positive numbers take sign 2. Null when the
    text is not an integer id.
    """
    mag = _magnitude(text)
    neg = _negative(text, mag)
    sign = F.when(mag == "", F.lit(1)).when(neg, F.lit(0)).otherwise(F.lit(2))
    size = F.when(neg, -F.char_length(mag)).otherwise(F.char_length(mag))
    digits = F.when(neg, F.translate(mag, "0123456789", "9876543210")).otherwise(mag)
    key = F.struct(sign.alias("sign"), size.alias("size"), digits.alias("digits"))
    return F.when(is_integer_text(text), key)
