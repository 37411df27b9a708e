"""Tables that grow by batches, each written at once as one folder under ``<table>/batches``.

A batch holds rows of several kinds, such as results, what later batches need, and the merged paths. A
folder without ``_SUCCESS`` was never finished and is not read, so what a batch added and the record that
it was merged can't disagree, and a batch that was stopped is merged when it is offered again. One job
at a time may add to a table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.sources import fs


def _finished(spark: SparkSession, table: str) -> list[str]:
    base = f"{table.rstrip('/')}/batches"
    return [n for n in fs.child_names(spark, base) if fs.exists(spark, f"{base}/{n}/_SUCCESS")]


def stored(spark: SparkSession, table: str, kind: str, schema: str) -> DataFrame:
    """The rows of one kind in all finished batches, with their ``day`` and the ``batch``, in order of writing."""
    columns = f"{schema}, batch string, kind string, day long"
    base, names = f"{table.rstrip('/')}/batches", _finished(spark, table)
    if not names:
        return spark.createDataFrame([], columns).drop("kind")
    rows = spark.read.schema(columns).option("basePath", base).parquet(*[f"{base}/{n}" for n in names])
    return rows.where(F.col("kind") == kind).drop("kind")


def unmerged(spark: SparkSession, table: str, lines: DataFrame) -> DataFrame:
    """The lines whose path no finished batch has merged."""
    return lines.join(stored(spark, table, "path", "path string").select("path"), "path", "left_anti")


def add_batch(spark: SparkSession, table: str, lines: DataFrame, **kinds: DataFrame) -> None:
    """Write the rows of each kind together with the paths of ``lines``, in a folder for each kind and day."""
    parts = [df.withColumn("kind", F.lit(kind)) for kind, df in (kinds | {"path": lines.select("path").distinct()}).items()]
    batch = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    name = f"{len(_finished(spark, table)):08d}-{uuid.uuid4().hex}"
    # Without this, every task would write a file for every day.
    batch.hint("rebalance", "kind", "day").write.partitionBy("kind", "day").parquet(f"{table.rstrip('/')}/batches/batch={name}")
