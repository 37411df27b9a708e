"""Event-log parsing, click selection, validation and log-quality reports.

Every function takes a DataFrame of log lines with at least ``value`` (and ``path``, ``offset``,
``file_mtime`` where the output needs them) and returns a DataFrame. All work is built-in column
expressions, so parsing, filtering and projection run in whole-stage code generation and the scan
reads only the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.eventtime import with_epoch_seconds
from clicktally.functions.ids import canonical_integer, is_integer_text
from clicktally.functions.logline import FIELD_NAMES, flag_is_set, line_text, with_fields

REASON_SHORT = "short"
REASON_BAD_TIME = "bad_time"
REASON_BAD_ID = "bad_id"


def parse_event_log(lines: DataFrame, required_fields: int = 6) -> DataFrame:
    """Lines with at least ``required_fields`` fields, as ``path, offset`` and six text fields.

    Header lines are data. Fields a line does not have are null; present empty fields stay empty
    text. Shorter lines, blank ones included, are left out (see :func:`quarantine_lines`).
    """
    if not isinstance(required_fields, int) or required_fields < 1:
        raise ValueError("required_fields must be a positive integer")
    parsed = with_fields(lines)
    return parsed.where(F.col("n_fields") >= required_fields).select("path", "offset", *FIELD_NAMES)


def is_click(parsed: DataFrame | None = None):
    """Click rows: at least four fields, field 3 exactly ``1`` and a non-empty field 1."""
    return (F.col("n_fields") >= 4) & flag_is_set(F.col("click")) & (F.col("id") != "")


def click_rows(lines: DataFrame) -> DataFrame:
    """Parsed click rows of a line table, every row (repeats included) kept."""
    return with_fields(lines).where(is_click())


def select_clicks(lines: DataFrame) -> DataFrame:
    """``path, offset, ts, id`` of every click row; times and ids are not checked."""
    return click_rows(lines).select("path", "offset", "ts", "id")


def typed_clicks(lines: DataFrame) -> DataFrame:
    """Click rows with a valid time, with ``epoch_s`` and ``id_is_integer`` added.

    Click rows without a valid time are left out here and reported by :func:`quarantine_lines`.
    """
    clicks = with_epoch_seconds(click_rows(lines))
    return clicks.where(F.col("epoch_s").isNotNull()).select(
        "path", "offset", "ts", "id", "epoch_s", is_integer_text(F.col("id")).alias("id_is_integer")
    )


def join_clicks(lines: DataFrame, integer_ids: bool) -> DataFrame:
    """Click rows that the time-band joins use: valid time, and an integer id if asked.

    Adds ``epoch_s`` and, for integer ids, ``id_value`` (canonical integer text).
    """
    clicks = with_epoch_seconds(click_rows(lines)).where(F.col("epoch_s").isNotNull())
    if integer_ids:
        clicks = clicks.where(is_integer_text(F.col("id"))).withColumn("id_value", canonical_integer(F.col("id")))
    return clicks


def quarantine_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Every line some job must reject, once per reason: ``path, offset, value, reason`` (and ``keep``).

    ``short``: fewer than six fields. ``bad_time``: a click row without a valid time.
    ``bad_id``: a click row with a valid time whose id is not an integer. A line can carry
    ``short`` and one of the others. One pass over the input; no union of scans.
    """
    parsed = with_epoch_seconds(with_fields(lines))
    epoch = F.col("epoch_s")
    click = is_click()
    reasons = F.array(
        F.when(F.col("n_fields") < 6, F.lit(REASON_SHORT)),
        F.when(click & epoch.isNull(), F.lit(REASON_BAD_TIME)),
        F.when(click & epoch.isNotNull() & ~is_integer_text(F.col("id")), F.lit(REASON_BAD_ID)),
    )
    return parsed.select(
        "path", "offset", "value", *keep, F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason")
    )


def log_validation_summary(lines: DataFrame) -> DataFrame:
    """Per file: rows, short lines, clicks, and clicks rejected for a bad time or a bad id."""
    parsed = with_epoch_seconds(with_fields(lines))
    epoch = F.col("epoch_s")
    click = is_click()
    return parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("n_fields") < 6).alias("n_short"),
        F.count_if(click).alias("n_clicks"),
        F.count_if(click & epoch.isNull()).alias("n_bad_time"),
        F.count_if(click & epoch.isNotNull() & ~is_integer_text(F.col("id"))).alias("n_bad_id"),
    )


def late_log_lines(lines: DataFrame, late_hours: int | float = 36) -> DataFrame:
    """Per file: rows with a valid time, rows far older than the file, and the largest lag.

    A row is late when its whole-second time lies more than ``late_hours`` before the file's
    ``file_mtime``. ``max_lag_s`` is ``file_mtime`` minus the time in whole seconds, rounded down.
    """
    timed = with_epoch_seconds(with_fields(lines.select("path", "value", "file_mtime"), n=1))
    epoch = F.col("epoch_s")
    lag_us = F.unix_micros("file_mtime") - epoch * 1_000_000
    late_us = int(round(late_hours * 3600 * 1_000_000))
    return timed.groupBy("path").agg(
        F.count(epoch).alias("n_timed"),
        F.count_if(lag_us > late_us).alias("n_late"),
        F.max(F.floor(lag_us / 1_000_000).cast("long")).alias("max_lag_s"),
    )


def repeated_log_lines(lines: DataFrame) -> DataFrame:
    """Line texts seen in two or more rows, with their row count and distinct path count."""
    texts = lines.select("path", line_text(F.col("value")).alias("line"))
    return texts.groupBy("line").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("path").alias("n_paths")
    ).where(F.col("n_rows") >= 2)


def numeric_id_variants(lines: DataFrame) -> DataFrame:
    """Integer click ids written in two or more texts, one row per ``(id_value, id_text)``."""
    clicks = click_rows(lines).where(is_integer_text(F.col("id")))
    per_text = clicks.groupBy(canonical_integer(F.col("id")).alias("id_value"), F.col("id").alias("id_text")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    multi = per_text.groupBy("id_value").agg(F.count(F.lit(1)).alias("n_texts")).where(F.col("n_texts") >= 2)
    return per_text.join(multi, "id_value", "left_semi")


def event_table(lines: DataFrame, key_cols=("path", "offset")) -> DataFrame:
    """Typed events of lines with at least six fields.

    ``event_time`` is the whole-second UTC time (null unless valid), flags become booleans that
    are true exactly for ``1``, and ``n_fields`` is kept.
    """
    parsed = with_epoch_seconds(with_fields(lines).where(F.col("n_fields") >= 6))
    return parsed.select(
        *key_cols,
        "ts",
        F.timestamp_seconds("epoch_s").alias("event_time"),
        "id",
        flag_is_set(F.col("flag1")).alias("viewed"),
        flag_is_set(F.col("click")).alias("clicked"),
        flag_is_set(F.col("flag3")).alias("converted"),
        "group_key",
        "n_fields",
    )


def quarantine_trend(lines: DataFrame) -> DataFrame:
    """Per UTC day on which a line landed and reason, the lines that :func:`quarantine_lines` reports."""
    landed = lines.select("path", "offset", "value", F.floor(F.unix_micros("file_mtime") / 86_400_000_000).cast("int").alias("day"))
    rejected = quarantine_lines(landed, "day").groupBy("day", "reason").agg(F.count(F.lit(1)).alias("n_lines"))
    return rejected.select(F.date_from_unix_date("day").alias("day"), "reason", "n_lines")
