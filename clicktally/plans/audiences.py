"""A stored daily report of rows and distinct users per group key, kept right as log files land.

Late lines change days that were reported before. Each batch stores its users per day and key, and the
new report of just the days that it touches; the latest report of a day is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.functions.eventtime import with_epoch_seconds
from clicktally.functions.logline import flag_is_set, with_fields
from clicktally.operators.events import REASON_BAD_TIME, REASON_SHORT
from clicktally.plans.batchtable import add_batch, stored, unmerged
from clicktally.plans.ingest import append_new
from clicktally.sources.tables import scratch_dir

USERS = "group_key string, id string, n long, clicked boolean, last_landed timestamp"
REPORT = "group_key string, n_rows long, n_ids long, n_click_ids long, last_landed timestamp"
USER_KEY = ["day", "group_key", "id"]
LINE_KEY = ["path", "offset", "value", "reason"]


def refresh_daily_audience(spark: SparkSession, table: str, lines: DataFrame, quarantine: str) -> None:
    """Merge lines of paths that were not merged before, and report the days that they touch anew.

    A path must arrive whole. Lines with fewer than six fields or without a valid time go to the
    ``quarantine`` table, once.
    """
    parsed = with_epoch_seconds(with_fields(unmerged(spark, table, lines)))
    reason = F.when(F.col("n_fields") < 6, REASON_SHORT).when(F.col("epoch_s").isNull(), REASON_BAD_TIME)
    parsed = parsed.withColumn("reason", reason).withColumn("day", F.floor(F.col("epoch_s") / 86400))
    counted, rejected = F.col("reason").isNull(), F.col("reason").isNotNull()
    parsed = parsed.select(
        "path", "reason", "file_mtime", flag_is_set(F.col("click")).alias("click"),
        *[F.when(counted, F.col(c)).alias(c) for c in USER_KEY], *[F.when(rejected, F.col(c)).alias(c) for c in ("offset", "value")],
    )
    # The lines are read and parsed once, for both their users and their paths with the rejected lines.
    staged = scratch_dir(spark, "landed-users")
    landed = parsed.groupingSets([USER_KEY, LINE_KEY], *USER_KEY, *LINE_KEY).agg(
        (F.grouping("path") == 1).alias("is_user"), F.count(F.lit(1)).alias("n"), F.max("click").alias("clicked"),
        F.max("file_mtime").alias("last_landed"),
    )
    landed.write.parquet(staged)
    landed = spark.read.schema(landed.schema).parquet(staged)
    merged = landed.where(~F.col("is_user")).select(*LINE_KEY)
    append_new(spark, merged.where(rejected), quarantine, ["path", "offset"])

    new = landed.where(F.col("is_user") & F.col("day").isNotNull()).select(*USER_KEY, "n", "clicked", "last_landed")
    # At most one number per day of the calendar that the batch touches.
    days = [d for (d,) in new.select("day").distinct().collect()]
    users = new.unionByName(stored(spark, table, "user", USERS).where(F.col("day").isin(days)).select(new.columns))
    users = users.groupBy("day", "group_key", "id").agg(
        F.sum("n").alias("n"), F.max("clicked").alias("clicked"), F.max("last_landed").alias("last_landed"))
    report = users.groupBy("day", "group_key").agg(
        F.sum("n").alias("n_rows"), F.count_if(F.col("id") != "").alias("n_ids"),
        F.count_if((F.col("id") != "") & F.col("clicked")).alias("n_click_ids"), F.max("last_landed").alias("last_landed"),
    )
    add_batch(spark, table, merged, user=new, report=report)


def daily_audience(spark: SparkSession, table: str) -> DataFrame:
    """``day, group_key, n_rows, n_ids, n_click_ids, last_landed`` as of the last finished batch."""
    reports = stored(spark, table, "report", REPORT)
    latest = reports.groupBy("day").agg(F.max("batch").alias("batch"))
    day = F.date_from_unix_date(F.col("day").cast("int")).alias("day")
    return reports.join(latest, ["day", "batch"]).select(day, "group_key", "n_rows", "n_ids", "n_click_ids", "last_landed")
