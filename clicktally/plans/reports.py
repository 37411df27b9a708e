"""The report jobs applied to a folder's tables: each writes its report and returns its rows.

Each function takes ``(spark, folder)``. The report and its quarantine go to a fresh place in the
scratch folder. Unordered reports are read back, so the rows returned are those in the files;
ordered ones return the positioned rows that were written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.plans import jobs
from clicktally.sources.tables import scratch_dir


def _table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _report_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path)


def _pair_columns(line: Column) -> list[Column]:
    return [F.get(F.split(line, ","), i).alias(name) for i, name in enumerate(("ts_a", "id_a", "id_b"))]


def word_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word of the corpus, from the report."""
    report = scratch_dir(spark, "word-count")
    jobs.word_count_job(spark, _table(folder, "corpus_lines"), report)
    parts = F.split("value", "\t")
    return _report_lines(spark, report).select(F.get(parts, 0).alias("word"), F.get(parts, 1).cast("long").alias("n"))


def flag_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flag counts per group key, from the report; short lines are in its quarantine."""
    report = scratch_dir(spark, "flag-count")
    jobs.flag_count_job(spark, _table(folder, "activity_lines"), report)
    parts = F.split(F.expr("left(value, length(value) - 1)"), ",")
    counts = [F.get(parts, i).cast("long").alias(name) for i, name in enumerate(("n_flag1", "n_click", "n_flag3"), 1)]
    return _report_lines(spark, report).select(F.get(parts, 0).alias("group_key"), *counts)


def close_pairs_report(spark: SparkSession, folder: str) -> DataFrame:
    """Close pairs, each once, from the report; clicks with a bad time or id are in its quarantine."""
    report = scratch_dir(spark, "close-pairs")
    jobs.close_pairs_job(spark, _table(folder, "activity_lines"), report)
    return _report_lines(spark, report).select(*_pair_columns(F.expr("substr(value, 2)")))


def close_pairs_directed_report(spark: SparkSession, folder: str) -> DataFrame:
    """Close pairs in both directions, from the report; clicks with a bad time are in its quarantine."""
    report = scratch_dir(spark, "close-pairs-directed")
    jobs.close_pairs_directed_job(spark, _table(folder, "activity_lines"), report)
    return _report_lines(spark, report).select(*_pair_columns(F.expr("left(value, length(value) - 1)")))


def sorted_word_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts with each word's place in the ordered report."""
    return jobs.sorted_word_report_job(spark, _table(folder, "corpus_lines"), scratch_dir(spark, "sorted-words"))


def sorted_flag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flag counts per group key with each key's place in the ordered report."""
    return jobs.sorted_flag_report_job(spark, _table(folder, "activity_lines"), scratch_dir(spark, "sorted-flags"))
