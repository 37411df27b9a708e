"""A stored table of close-click pairs that is kept current as log files land.

Each batch stores the pairs that it completes and its clicks. Only the change is joined: new clicks with
each other and with stored clicks of the same days. Other days are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators import events
from clicktally.operators.pairs import landed_pairs
from clicktally.plans.batchtable import add_batch, stored, unmerged
from clicktally.plans.ingest import append_new
from clicktally.sources.tables import scratch_dir

PAIRS = "ts_a string, id_a string, id_b string, found_at timestamp"
CLICKS = "epoch_s long, ts string, id string, landed timestamp, c long"


def merge_close_pairs(spark: SparkSession, table: str, lines: DataFrame, quarantine: str, within_s: int = 2) -> None:
    """Add the pairs that ``lines`` complete; lines of a path merged before are skipped.

    A path must arrive whole. Clicks with a bad time or id go to the ``quarantine`` table, once.
    """
    lines = unmerged(spark, table, lines)
    # Other lines neither pair nor are rejected here, so the whole batch is parsed only once.
    clicked = scratch_dir(spark, "landed-lines")
    columns = lines.select("path", "offset", "value", "file_mtime")
    events.click_rows(columns).select(columns.columns).write.parquet(clicked)
    clicks = spark.read.schema(columns.schema).parquet(clicked)
    rejected = events.quarantine_lines(clicks).where(F.col("reason").isin(events.REASON_BAD_TIME, events.REASON_BAD_ID))
    append_new(spark, rejected, quarantine, ["path", "offset", "reason"])

    staged = scratch_dir(spark, "landed-clicks")
    day = F.floor(F.col("epoch_s") / 86400).alias("day")
    events.join_clicks(clicks, integer_ids=True).groupBy("epoch_s", "ts", "id", F.col("file_mtime").alias("landed")).agg(
        F.count(F.lit(1)).alias("c")).select("*", day).write.parquet(staged)
    new = spark.read.schema(f"{CLICKS}, day long").parquet(staged)
    near_days = new.select(F.explode(F.array(*[F.floor((F.col("epoch_s") + d) / 86400) for d in (1 - within_s, within_s - 1)]))).distinct()
    # At most one number per day of the calendar that the batch touches.
    days = [d for (d,) in near_days.collect()]
    old = stored(spark, table, "click", CLICKS).where(F.col("day").isin(days)).select(new.columns)
    found = landed_pairs(new, new.unionByName(old), within_s).unionByName(landed_pairs(old, new, within_s))
    add_batch(spark, table, lines, pair=found, click=new)


def stored_close_pairs(spark: SparkSession, table: str) -> DataFrame:
    """``ts_a, id_a, id_b, found_at``: all pairs so far, and when the later of the two clicks landed."""
    return stored(spark, table, "pair", PAIRS).select("ts_a", "id_a", "id_b", "found_at")
