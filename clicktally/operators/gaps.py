"""How long group keys wait between clicks, from daily summaries that merge into any range of days.

A summary is a KLL sketch of a few kilobytes for each day and key, however many clicks there are.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktally.functions.eventtime import with_epoch_seconds
from clicktally.functions.logline import flag_is_set
from clicktally.operators.flags import full_rows

SKETCH_K = 800  # Values kept at the least; quantiles are then right to about half a percent of the rank.
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def daily_click_gaps(lines: DataFrame) -> DataFrame:
    """``day, group_key, n_gaps, gaps``: the seconds from each click to the key's click before it.

    A gap belongs to the day of its later click. Clicks are put in order within each day; a day's first
    click takes the one before it from the last click of the key's earlier days.
    """
    clicks = with_epoch_seconds(full_rows(lines).where(flag_is_set(F.col("click")))).where(F.col("epoch_s").isNotNull())
    clicks = clicks.select("group_key", F.floor(F.col("epoch_s") / 86400).alias("day_no"), "epoch_s")
    before = F.lag("epoch_s").over(Window.partitionBy("group_key", "day_no").orderBy("epoch_s"))
    days = clicks.groupBy("group_key", "day_no").agg(F.max("epoch_s").alias("last"))
    earlier = F.lag("last").over(Window.partitionBy("group_key").orderBy("day_no"))
    placed = clicks.withColumn("before", before).join(days.select("group_key", "day_no", earlier.alias("earlier")), ["group_key", "day_no"])
    gaps = placed.select("group_key", "day_no", (F.col("epoch_s") - F.coalesce("before", "earlier")).alias("gap")).where("gap IS NOT NULL")
    return gaps.groupBy("day_no", "group_key").agg(
        F.count(F.lit(1)).alias("n_gaps"), F.kll_sketch_agg_bigint("gap", SKETCH_K).alias("gaps")
    ).select(F.date_from_unix_date(F.col("day_no").cast("int")).alias("day"), "group_key", "n_gaps", "gaps")


def store_click_gaps(lines: DataFrame, table: str) -> None:
    """Write the summaries to a new table with a folder for each day."""
    daily_click_gaps(lines).write.partitionBy("day").parquet(table)


def click_gap_quantiles(spark: SparkSession, table: str, from_day: date | None = None, to_day: date | None = None) -> DataFrame:
    """Per group key with a gap in the days from ``from_day`` to ``to_day``: their number and quantiles.

    Only the stored summaries of these days are read.
    """
    kept = spark.read.schema("group_key string, n_gaps long, gaps binary, day date").parquet(table)
    if from_day is not None:
        kept = kept.where(F.col("day") >= F.lit(from_day))
    if to_day is not None:
        kept = kept.where(F.col("day") <= F.lit(to_day))
    merged = kept.groupBy("group_key").agg(F.sum("n_gaps").alias("n_gaps"), F.kll_merge_agg_bigint("gaps", SKETCH_K).alias("gaps"))
    return merged.select("group_key", "n_gaps", *[F.kll_sketch_get_quantile_bigint("gaps", F.lit(q)).alias(n) for n, q in QUANTILES.items()])
