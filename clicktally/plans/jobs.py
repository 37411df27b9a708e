"""Batch jobs that run from an input path to an output path.

Each job reads every line under ``input_path`` (a line table in Parquet, or a folder of raw text
files; see :func:`clicktally.sources.textfiles.read_lines`), writes a text report folder at
``output_path`` and refuses to run if that folder exists. Lines a job must reject are written,
with their path, offset and reason, to a quarantine table beside the report
(``<output_path>_quarantine``) instead of failing the job. Any other error propagates: a failed
job never looks like a successful one.

Report line layouts:

=========================  =================================
word count                 ``word TAB n``
flag count                 ``key,n_flag1,n_click,n_flag3 TAB``
one-way close pairs        ``TAB ts_a,id_a,id_b``
directed close pairs       ``ts_a,id_a,id_b TAB``
=========================  =================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators import events, flags, pairs, words
from clicktally.operators.ordering import with_positions
from clicktally.sources import fs
from clicktally.sources.reports import comma_join, tab_line, write_ordered_report, write_report
from clicktally.sources.textfiles import read_lines


def quarantine_path(output_path: str) -> str:
    return output_path.rstrip("/") + "_quarantine"


def _refuse_existing(spark: SparkSession, *paths: str) -> None:
    for p in paths:
        if fs.exists(spark, p):
            raise FileExistsError(f"output folder already exists: {p}")


def _write_quarantine(rejected: DataFrame, path: str) -> None:
    rejected.select("path", "offset", "value", "reason").write.mode("errorifexists").parquet(path)


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Count every whitespace-delimited token of every input line: ``word TAB n`` lines."""
    _refuse_existing(spark, output_path)
    counts = words.word_count(read_lines(spark, input_path))
    write_report(counts, output_path, tab_line(F.col("word"), F.col("n").cast("string")))


def flag_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Per group key, lines with each flag set: ``key,n1,n2,n3 TAB``; short lines quarantined."""
    _refuse_existing(spark, output_path, quarantine_path(output_path))
    lines = read_lines(spark, input_path)
    counts = flags.flag_counts(lines)
    write_report(counts, output_path, tab_line(comma_join("group_key", "n_flag1", "n_click", "n_flag3"), None))
    short = events.quarantine_lines(lines).where(F.col("reason") == events.REASON_SHORT)
    _write_quarantine(short, quarantine_path(output_path))


def close_pairs_job(spark: SparkSession, input_path: str, output_path: str, within_s: int = 2) -> None:
    """One-way close pairs as ``TAB ts_a,id_a,id_b``; clicks with a bad time or id quarantined."""
    _refuse_existing(spark, output_path, quarantine_path(output_path))
    lines = read_lines(spark, input_path)
    out = pairs.close_pairs(events.join_clicks(lines, integer_ids=True), within_s)
    write_report(out, output_path, tab_line(None, comma_join("ts_a", "id_a", "id_b")))
    bad = events.quarantine_lines(lines).where(F.col("reason").isin(events.REASON_BAD_TIME, events.REASON_BAD_ID))
    _write_quarantine(bad, quarantine_path(output_path))


def close_pairs_directed_job(spark: SparkSession, input_path: str, output_path: str, within_s: int = 2) -> None:
    """Directed close pairs as ``ts_a,id_a,id_b TAB``; clicks with a bad time quarantined."""
    _refuse_existing(spark, output_path, quarantine_path(output_path))
    lines = read_lines(spark, input_path)
    out = pairs.close_pairs_directed(events.join_clicks(lines, integer_ids=False), within_s)
    write_report(out, output_path, tab_line(comma_join("ts_a", "id_a", "id_b"), None))
    bad = events.quarantine_lines(lines).where(F.col("reason") == events.REASON_BAD_TIME)
    _write_quarantine(bad, quarantine_path(output_path))


def close_pairs_feed(records: DataFrame, quarantine: str, within_s: int = 2) -> DataFrame:
    """One-way close pairs of feed records; clicks with a bad time or id go to ``quarantine``.

    ``records`` holds each ``(partition, offset)`` once. The quarantine names the feed partition
    as its ``path``.
    """
    named = records.withColumn("path", F.col("partition").cast("string"))
    bad = events.quarantine_lines(named).where(F.col("reason").isin(events.REASON_BAD_TIME, events.REASON_BAD_ID))
    _write_quarantine(bad, quarantine)
    return pairs.close_pairs(events.join_clicks(records, integer_ids=True), within_s)


def sorted_word_counts(lines: DataFrame) -> DataFrame:
    """Word counts with ``pos``, the word's place in UTF-8 byte order."""
    return with_positions(words.word_count(lines), "word").select("pos", "word", "n")


def sorted_flag_counts(lines: DataFrame) -> DataFrame:
    """Per-key flag counts with ``pos``, the key's place in UTF-8 byte order."""
    return with_positions(flags.flag_counts(lines), "group_key").select(
        "pos", "group_key", "n_flag1", "n_click", "n_flag3"
    )


def sorted_word_report_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """One report file of ``word TAB n`` lines in byte order of the word; returns the rows with ``pos``."""
    _refuse_existing(spark, output_path)
    counts = sorted_word_counts(read_lines(spark, input_path))
    write_ordered_report(counts, output_path, tab_line(F.col("word"), F.col("n").cast("string")), "pos")
    return counts


def sorted_flag_report_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """One report file of ``key,n1,n2,n3 TAB`` lines in byte order of the key; returns the rows with ``pos``."""
    _refuse_existing(spark, output_path)
    counts = sorted_flag_counts(read_lines(spark, input_path))
    write_ordered_report(
        counts, output_path, tab_line(comma_join("group_key", "n_flag1", "n_click", "n_flag3"), None), "pos"
    )
    return counts


def write_event_log_text(parsed: DataFrame, output_path: str) -> None:
    """Write six text fields per row as headerless comma-separated lines (no tab, no trailer)."""
    line = F.concat_ws(",", *[F.col(c) for c in ("ts", "id", "flag1", "click", "flag3", "group_key")])
    parsed.select(line.alias("value")).write.mode("errorifexists").text(output_path)


def read_event_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless comma-separated lines with the fixed six-field text schema.

    Lines are split on every comma with the last (possibly empty) field kept, so what
    :func:`write_event_log_text` wrote comes back unchanged.
    """
    parts = F.split(F.col("value"), ",", 6)
    names = ("ts", "id", "flag1", "click", "flag3", "group_key")
    return spark.read.option("lineSep", "\n").text(path).select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def event_log_text_roundtrip(spark: SparkSession, lines: DataFrame, work_path: str) -> DataFrame:
    """Parse lines, write the six fields as text under ``work_path`` and read them back."""
    parsed = events.parse_event_log(lines, 6)
    write_event_log_text(parsed, work_path)
    return read_event_log_text(spark, work_path)
