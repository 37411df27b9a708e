"""Text files read line by line, with each line's file path and byte offset.

Jobs accept either a *line table* - Parquet with ``path``, ``offset`` and ``value`` columns, the
landing format of log and corpus files - or a folder of raw text files. For raw text, Spark's
text source gives lines but not their byte offsets; :func:`read_text_lines` recovers the exact
offsets without moving a whole file through one task:

1. every line is tagged with its file, the start of its input split and a position that grows
   within the split (``monotonically_increasing_id`` is ordered within a partition);
2. per split, the bytes it holds are summed (one small row per split), and a running sum over a
   file's splits gives each split's first offset;
3. within a split, a running sum of ``bytes + 1`` (the line feed) gives each line's offset.

Lines are split on line feed only, so a carriage return before it stays in the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktally.sources import fs


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(path, offset, value, file_mtime)`` for every line of the text files under ``path``."""
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        F.monotonically_increasing_id().alias("row_in_split"),
        F.col("value"),
    ).withColumn("line_bytes", F.octet_length("value").cast("long") + 1)

    split_sizes = raw.groupBy("path", "split_start").agg(F.sum("line_bytes").alias("split_bytes"))
    by_file = Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    split_base = split_sizes.select(
        "path", "split_start", F.coalesce(F.sum("split_bytes").over(by_file), F.lit(0)).alias("base")
    )
    within = Window.partitionBy("path", "split_start").orderBy("row_in_split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    lines = raw.withColumn("before", F.coalesce(F.sum("line_bytes").over(within), F.lit(0)))
    return lines.join(split_base, ["path", "split_start"]).select(
        "path",
        (F.col("base") + F.col("before")).alias("offset"),
        "value",
        "file_mtime",
    )


def read_lines(spark: SparkSession, path: str, fmt: str = "auto") -> DataFrame:
    """Lines with ``path``, ``offset`` and ``value`` from a line table or from raw text files.

    ``fmt`` is ``"parquet"`` for a line table, ``"text"`` for raw files, or ``"auto"``, which takes
    a path as a line table if it, or a file directly in it, ends in ``.parquet``. A table in
    partition folders needs ``"parquet"``.
    """
    if fmt == "auto":
        names = [path.rstrip("/"), *fs.child_names(spark, path)]
        fmt = "parquet" if any(name.endswith(".parquet") for name in names) else "text"
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "text":
        return read_text_lines(spark, path)
    raise ValueError(f"unknown line format {fmt!r}")
