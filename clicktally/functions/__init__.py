"""Column expressions built from Spark's built-in functions only (JVM-side, codegen friendly)."""

from clicktally.functions.logline import (
    FIELD_NAMES,
    field_count,
    fields,
    flag_is_set,
    line_text,
    with_fields,
)
from clicktally.functions.eventtime import valid_epoch_seconds, with_epoch_seconds
from clicktally.functions.ids import canonical_integer, integer_order_key, is_integer_text
from clicktally.functions.tokens import TOKEN_SEPARATORS, is_blank_line, token_array

__all__ = [
    "FIELD_NAMES",
    "TOKEN_SEPARATORS",
    "canonical_integer",
    "field_count",
    "fields",
    "flag_is_set",
    "integer_order_key",
    "is_blank_line",
    "is_integer_text",
    "line_text",
    "token_array",
    "valid_epoch_seconds",
    "with_epoch_seconds",
    "with_fields",
]
