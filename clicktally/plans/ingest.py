"""Loading logs into stored tables, idempotently, and keeping stored counts current.

**Typed event table** (:func:`log_ingest_job`). Rows are keyed by ``(path, offset)``. A run
deduplicates its input on the key, removes keys the table already holds (an anti-join that reads
only the key columns of the table), and appends the rest. Spark's file commit makes each append
all-or-nothing per file, so a run stopped at any point and started again adds exactly the rows
still missing: rerunning never duplicates and resuming never loses. Short lines go to a
quarantine table the same way, keyed by ``(path, offset, reason)``.

**Stored counts** (:func:`merge_word_counts`, :func:`merge_flag_counts`). The state is a series of
versions ``<state>/v=<n>``; each version is one Parquet write holding both the merged counts and
the ledger of paths merged so far, so the two can never disagree. A version counts only once its
write committed (``_SUCCESS`` present). Merging a batch reads the latest committed version, drops
batch lines whose path is in the ledger, adds the batch's counts by key (a full outer join of two
aggregates) and writes the next version. A stop before the commit leaves the previous version
current, and the retried batch is merged once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators import events, flags, words
from clicktally.sources import fs

EVENT_KEY = ["path", "offset"]


def append_new(spark: SparkSession, rows: DataFrame, table_path: str, key: list[str]) -> None:
    rows = rows.dropDuplicates(key)
    if fs.exists(spark, table_path):
        # The schema is given: a first write that was stopped leaves a folder without any file to infer it from.
        have = spark.read.schema(rows.schema).parquet(table_path).select(*key)
        rows = rows.join(have, key, "left_anti")
    rows.write.mode("append").parquet(table_path)


def log_ingest_job(spark: SparkSession, input_path: str, table_path: str, quarantine_table: str | None = None) -> None:
    """Load every line position of the input once into the typed event table at ``table_path``."""
    from clicktally.sources.textfiles import read_lines

    lines = read_lines(spark, input_path)
    ingest_lines(spark, lines, table_path, quarantine_table)


def ingest_lines(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_table: str | None = None) -> None:
    """Append the typed events of ``lines`` not yet in the table, and quarantine short lines."""
    append_new(spark, events.event_table(lines), table_path, EVENT_KEY)
    short = events.quarantine_lines(lines).where(F.col("reason") == events.REASON_SHORT)
    append_new(spark, short, quarantine_table or table_path.rstrip("/") + "_quarantine", ["path", "offset", "reason"])


def read_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path)


# ---- versioned count tables -------------------------------------------------------------------

def committed_versions(spark: SparkSession, state_path: str) -> list[int]:
    out = []
    for name in fs.child_names(spark, state_path):
        if name.startswith("v=") and fs.exists(spark, f"{state_path}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def _latest(spark: SparkSession, state_path: str) -> tuple[int, DataFrame | None]:
    versions = committed_versions(spark, state_path)
    if not versions:
        return 0, None
    v = versions[-1]
    return v, spark.read.parquet(f"{state_path}/v={v}")


def _merge(spark: SparkSession, state_path: str, batch: DataFrame, count_fn, key: str, count_cols: list[str]) -> int:
    """Merge the counts of ``batch`` lines (new paths only) into the state; returns the new version."""
    version, state = _latest(spark, state_path)
    if state is not None:
        ledger = state.where(F.col("kind") == "path").select(F.col("name").alias("path"))
        batch = batch.join(ledger, "path", "left_anti")
        old = state.where(F.col("kind") == "count").select(F.col("name").alias(key), *count_cols)
    else:
        old = None
    fresh = count_fn(batch)
    if old is not None:
        merged = old.join(fresh, key, "full_outer").select(
            key, *[(F.coalesce(old[c], F.lit(0)) + F.coalesce(fresh[c], F.lit(0))).alias(c) for c in count_cols]
        )
        ledger_rows = state.where(F.col("kind") == "path")
    else:
        merged = fresh
        ledger_rows = None
    new_paths = batch.select(F.lit("path").alias("kind"), F.col("path").alias("name")).distinct()
    for c in count_cols:
        new_paths = new_paths.withColumn(c, F.lit(None).cast("long"))
    count_rows = merged.select(F.lit("count").alias("kind"), F.col(key).alias("name"), *count_cols)
    parts = [count_rows, new_paths] + ([ledger_rows] if ledger_rows is not None else [])
    nxt = version + 1
    reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(f"{state_path}/v={nxt}")
    return nxt


def merge_word_counts(spark: SparkSession, state_path: str, batch_lines: DataFrame) -> int:
    """Add the token counts of a batch of corpus lines (paths not merged before) to the state."""
    return _merge(spark, state_path, batch_lines.select("path", "value"), words.word_count, "word", ["n"])


def current_word_counts(spark: SparkSession, state_path: str) -> DataFrame:
    _, state = _latest(spark, state_path)
    if state is None:
        return spark.createDataFrame([], "word string, n bigint")
    return state.where(F.col("kind") == "count").select(F.col("name").alias("word"), F.col("n").cast("long"))


FLAG_COLS = ["n_flag1", "n_click", "n_flag3"]


def merge_flag_counts(spark: SparkSession, state_path: str, batch_lines: DataFrame, quarantine_table: str | None = None) -> int:
    """Add the per-key flag counts of a batch of log lines (new paths only) to the state.

    Short lines of the batch are appended to the quarantine table, keyed so reruns add nothing.
    """
    if quarantine_table:
        short = events.quarantine_lines(batch_lines).where(F.col("reason") == events.REASON_SHORT)
        append_new(spark, short, quarantine_table, ["path", "offset", "reason"])
    return _merge(spark, state_path, batch_lines.select("path", "offset", "value"), flags.flag_counts, "group_key", FLAG_COLS)


def current_flag_counts(spark: SparkSession, state_path: str) -> DataFrame:
    _, state = _latest(spark, state_path)
    if state is None:
        return spark.createDataFrame([], "group_key string, n_flag1 bigint, n_click bigint, n_flag3 bigint")
    return state.where(F.col("kind") == "count").select(F.col("name").alias("group_key"), *FLAG_COLS)
