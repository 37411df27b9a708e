"""Global positions in byte order, computed without a single-task sort.

A window ``row_number() OVER (ORDER BY key)`` with no partition moves every row into one task.
Instead, :func:`with_positions`:

1. range-partitions the rows on the key and sorts each partition (distributed sort);
2. tags each row with its partition and a within-partition sequence number, and checkpoints
   that table to the shared checkpoint folder, so the range bounds (found by sampling) and the
   tags cannot change between the two passes below, even if executors are lost;
3. counts rows per partition - one small row per partition, broadcast with a bound equal to the
   partition count - and turns the counts into starting offsets;
4. adds each row's offset and sequence number.

Strings compare by their UTF-8 bytes as unsigned values, so ordering by a string column gives
``'10' < '9' < 'B' < 'a' < 'é'`` with a proper prefix first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, key: str, pos: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``pos``, the 1-based position of each row when rows are ordered by ``key``.

    Keys should be distinct; ties get consecutive positions in an unspecified order.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        from clicktally.sources.tables import scratch_dir

        scratch_dir(spark, "positions")
    ranged = df.repartitionByRange(partitions, key) if partitions else df.repartitionByRange(key)
    tagged = ranged.sortWithinPartitions(key).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_seq")
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    # One row per partition: the window below runs over at most the partition count.
    starts = sizes.select(
        "_pid", "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_base"),
    ).fillna(0, subset=["_base"])
    out = tagged.join(F.broadcast(starts), "_pid").withColumn(
        pos, (F.col("_base") + F.col("_seq") - F.col("_first") + 1).cast("long")
    )
    return out.drop("_pid", "_seq", "_first", "_base")
