"""Conditional counts of flagged log rows per key.

All of these are a single ``groupBy(...).agg(count_if(...))``: Spark aggregates partially in each
map task before the shuffle, so a hot key (one campaign holding an eighth of all lines) sends
one row per task, not its lines, across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.eventtime import with_epoch_seconds
from clicktally.functions.logline import flag_is_set, with_fields
from clicktally.operators.events import is_click

FLAG_FIELDS = ("flag1", "click", "flag3")


def flag_count_columns(flags=FLAG_FIELDS) -> list[Column]:
    return [F.count_if(flag_is_set(F.col(f))).alias(f"n_{f}") for f in flags]


def full_rows(lines: DataFrame, strip_cr: bool = True) -> DataFrame:
    """Parsed lines with at least six fields."""
    return with_fields(lines, strip_cr=strip_cr).where(F.col("n_fields") >= 6)


def flag_counts(lines: DataFrame, key: str = "group_key", flags=FLAG_FIELDS, strip_cr: bool = True) -> DataFrame:
    """Per key, the rows whose flag fields are exactly ``1``; a key with no flag set gets zeros."""
    return full_rows(lines, strip_cr).groupBy(key).agg(*flag_count_columns(flags))


def flag_counts_per_day(lines: DataFrame) -> DataFrame:
    """Per UTC day of a valid event time and group key, the flag counts."""
    rows = with_epoch_seconds(full_rows(lines))
    rows = rows.where(F.col("epoch_s").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("epoch_s") / 86400).cast("int")).alias("day")
    return rows.groupBy(day, "group_key").agg(*flag_count_columns())


def flag_counts_per_id(lines: DataFrame) -> DataFrame:
    """Per id text (byte-exact, the empty id included): rows and flag counts."""
    return full_rows(lines).groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"), *flag_count_columns())


def click_through_per_key(lines: DataFrame) -> DataFrame:
    """Per key with viewed rows: views, clicks and clicks per view (may exceed 1)."""
    counts = flag_counts(lines, flags=("flag1", "click"))
    return counts.where(F.col("n_flag1") > 0).select(
        "group_key", "n_flag1", "n_click", (F.col("n_click") / F.col("n_flag1")).cast("double").alias("ctr")
    )


def distinct_ids_per_key(lines: DataFrame) -> DataFrame:
    """Per key: rows and distinct non-empty id texts.

    Counted as two aggregations: distinct ``(key, id)`` pairs are formed first (partially per
    task), so no task holds a key's whole id set.
    """
    rows = full_rows(lines)
    n_rows = rows.groupBy("group_key").agg(F.count(F.lit(1)).alias("n_rows"))
    pairs = rows.where(F.col("id") != "").select("group_key", "id").distinct()
    n_ids = pairs.groupBy("group_key").agg(F.count(F.lit(1)).alias("n_ids"))
    return n_rows.join(n_ids, "group_key", "left").select(
        "group_key", "n_rows", F.coalesce("n_ids", F.lit(0)).cast("long").alias("n_ids")
    )


def ranked_top(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with a 1-based rank (a distributed top-k, then a rank)."""
    if not isinstance(k, int) or k < 1:
        raise ValueError("k must be a positive integer")
    top = df.orderBy(*order).limit(k)
    # The window sees at most k rows: the limit above is computed per partition and merged first.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_name), *df.columns)


def top_keys_by_clicks(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` group keys with most click rows; ties go to the key first in byte order."""
    counts = full_rows(lines).groupBy("group_key").agg(F.count_if(flag_is_set(F.col("click"))).alias("n_click"))
    return ranked_top(counts, k, [F.col("n_click").desc(), F.col("group_key").asc()]).select(
        F.col("rank").cast("int"), "group_key", "n_click"
    )


def _timed_clicks(lines: DataFrame) -> DataFrame:
    clicks = with_epoch_seconds(with_fields(lines).where(is_click()))
    return clicks.where(F.col("epoch_s").isNotNull())


def id_click_span(lines: DataFrame) -> DataFrame:
    """Per clicking id text: first and last valid click time (whole seconds, UTC) and clicks."""
    return _timed_clicks(lines).groupBy("id").agg(
        F.timestamp_seconds(F.min("epoch_s")).alias("first_click"),
        F.timestamp_seconds(F.max("epoch_s")).alias("last_click"),
        F.count(F.lit(1)).alias("n_clicks"),
    )


def _distinct_ids_per(clicks: DataFrame, key: str) -> DataFrame:
    counts = clicks.groupBy(key).agg(F.count(F.lit(1)).alias("n_clicks"))
    ids = clicks.select(key, "id").distinct().groupBy(key).agg(F.count(F.lit(1)).alias("n_ids"))
    return counts.join(ids, key)


def hourly_click_counts(lines: DataFrame) -> DataFrame:
    """Per UTC hour with clicks: click rows and distinct clicking id texts."""
    clicks = _timed_clicks(lines).withColumn("hour_s", F.col("epoch_s") - F.pmod("epoch_s", F.lit(3600)))
    out = _distinct_ids_per(clicks, "hour_s")
    return out.select(F.timestamp_seconds("hour_s").alias("hour"), "n_clicks", "n_ids")


def burst_seconds(lines: DataFrame, min_ids: int = 5) -> DataFrame:
    """Whole seconds whose click rows carry at least ``min_ids`` distinct id texts."""
    out = _distinct_ids_per(_timed_clicks(lines), "epoch_s").where(F.col("n_ids") >= min_ids)
    return out.select(F.timestamp_seconds("epoch_s").alias("second"), "n_clicks", "n_ids")


def flag_counts_distinct_lines(lines: DataFrame) -> DataFrame:
    """Per key flag counts with each distinct line text counted once (re-uploads collapse)."""
    from clicktally.functions.logline import line_text

    texts = lines.select(line_text(F.col("value")).alias("value")).distinct()
    return flag_counts(texts, strip_cr=False)


def flag_count_subtotals(lines: DataFrame) -> DataFrame:
    """Rows and flag counts for every combination of day, host and group key, with all subtotals.

    Columns that a subtotal sums over are null; the grand total has three. The host is the part of
    ``path`` between its first two slashes. Rows are counted at the finest level first, so that the
    subtotals are sums of these counts.
    """
    rows = with_epoch_seconds(full_rows(lines)).where(F.col("epoch_s").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("epoch_s") / 86400).cast("int")).alias("day")
    steps = F.split("path", "/", 3)
    host = F.when(F.size(steps) > 2, F.get(steps, F.lit(1))).otherwise("").alias("host")
    finest = rows.groupBy(day, host, "group_key").agg(F.count(F.lit(1)).alias("n_rows"), *flag_count_columns())
    counts = ["n_rows", *[f"n_{f}" for f in FLAG_FIELDS]]
    subtotals = finest.cube("day", "host", "group_key").agg(*[F.sum(c).alias(c) for c in counts])
    # Without any row there is no grand total either.
    return subtotals.where(F.col("n_rows") > 0)
