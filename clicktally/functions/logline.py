"""Parsing of headerless, unquoted, comma-separated log lines.

A log line is ``ts,id,flag1,click,flag3,group_key[,extra...]``. Fields are addressed by
position; there is no quoting, escaping or trimming. The rules, shared by every job:

* one trailing carriage return is dropped from the line (files written on some hosts end
  lines with CR LF);
* the line is split on every comma and trailing empty fields are dropped, so ``a,b,,`` has two
  fields and an empty line has none;
* a flag is set only when its field is exactly the text ``1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names given to the six positional fields of a log line, in position order.
FIELD_NAMES = ("ts", "id", "flag1", "click", "flag3", "group_key")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_text(value: str | Column = "value") -> Column:
    """The line with one trailing carriage return removed (byte-exact otherwise)."""
    v = _col(value)
    return F.when(v.endswith("\r"), v.substr(F.lit(1), F.char_length(v) - 1)).otherwise(v)


def _without_trailing_commas(text: Column) -> Column:
    # \z anchors at the very end; $ would also match before a final line terminator.
    return F.regexp_replace(text, r",+\z", "")


def field_count(text: Column) -> Column:
    """Number of comma-separated fields after trailing empty fields are dropped."""
    t = _without_trailing_commas(text)
    commas = F.char_length(t) - F.char_length(F.replace(t, F.lit(","), F.lit("")))
    return F.when(t == "", F.lit(0)).otherwise(commas + 1).cast("int")


def fields(text: Column, n: int = 6) -> list[Column]:
    """The first ``n`` fields of a line as text, null where the line has fewer fields.

    The split is bounded (``limit = n + 1``) so that long trailing fields such as user agents
    are not cut into pieces that are never used.
    """
    t = _without_trailing_commas(text)
    parts = F.split(t, ",", n + 1)
    count = field_count(text)
    return [F.when(count > i, F.get(parts, i)) for i in range(n)]


def flag_is_set(field: Column) -> Column:
    """True exactly when the field is the text ``1``; false for ``01``, `` 1``, ``true`` or null."""
    return F.coalesce(field == F.lit("1"), F.lit(False))


def materialize(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns computed exactly once per row.

    Catalyst pushes filters below projections by copying the projected expressions into the
    filter, so a parsed field read by several filters and projections would re-run its regular
    expressions each time (and can make the generated code exceed the JVM's method size limit).
    A one-row generator (``inline`` of a one-element array) is not something filters are pushed
    through, so the expressions inside it are evaluated once and later steps read the results.
    """
    one = F.struct(*[e.alias(k) for k, e in exprs.items()])
    return df.select("*", F.inline(F.array(one)))


def with_fields(lines: DataFrame, value: str = "value", strip_cr: bool = True, n: int = 6) -> DataFrame:
    """Add ``n_fields`` and the first ``n`` positional fields (named by :data:`FIELD_NAMES`).

    One regular expression drops the trailing carriage return (if ``strip_cr``) and the trailing
    commas; the text is then split once, bounded at ``n + 1`` parts, and its commas are counted
    for the exact field count. Both are materialized once per row.
    """
    trailing = r",*\r?\z" if strip_cr else r",*\z"
    staged = materialize(lines, _lt=F.regexp_replace(F.col(value), trailing, ""))
    commas = F.char_length("_lt") - F.char_length(F.replace(F.col("_lt"), F.lit(","), F.lit("")))
    staged = materialize(
        staged,
        n_fields=F.when(F.col("_lt") == "", F.lit(0)).otherwise(commas + 1).cast("int"),
        _lp=F.split(F.col("_lt"), ",", n + 1),
    )
    out = staged.select(
        "*", *[F.when(F.col("n_fields") > i, F.get("_lp", i)).alias(FIELD_NAMES[i]) for i in range(n)]
    )
    return out.drop("_lt", "_lp")
