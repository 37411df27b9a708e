"""Whitespace tokenization of text lines.

A token is a maximal run of characters other than the five separators below. Case, punctuation
and every other character (vertical tab, no-break space, ideographic space, emoji) stay inside the
token, and no Unicode normalization is applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only separators: space, tab, line feed, carriage return, form feed.
TOKEN_SEPARATORS = " \t\n\r\f"

_TOKEN = r"[^ \t\n\r\f]+"


def token_array(text: Column) -> Column:
    """The tokens of a line, in order, as ``array<string>`` (empty for a blank line)."""
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def is_blank_line(text: Column) -> Column:
    """True when the line holds no token."""
    return ~text.rlike(_TOKEN)
