"""Text reports and tables written by the batch jobs.

Report folders hold one text line per result row. An existing output folder is an error: a job
never overwrites or appends to an earlier run's report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tab_line(key: Column | None, value: Column | None) -> Column:
    """``key TAB value``; an absent part is written as empty text, the tab always stays."""
    return F.concat_ws("\t", key if key is not None else F.lit(""), value if value is not None else F.lit(""))


def comma_join(*cols: str | Column) -> Column:
    return F.concat_ws(",", *[F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols])


def write_report(df: DataFrame, path: str, line: Column) -> None:
    """Write one text line per row to a new folder (several part files, written in parallel)."""
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_ordered_report(df: DataFrame, path: str, line: Column, order: str | Column) -> None:
    """Write one report file whose lines follow ``order``.

    Rows are dealt out by ranges of ``order``. One task writes the file: it takes range after range,
    and sorts each by itself, so it never holds more than one range.
    """
    df.orderBy(order).select(line.alias("value")).coalesce(1).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a Parquet table (used for quarantines and staged intermediates)."""
    df.write.mode(mode).parquet(path)
