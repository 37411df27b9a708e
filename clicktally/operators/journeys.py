"""What one user did over time: conversions credited to clicks, and sessions of activity.

Both look back along a user's rows, and a crawler can have a large share of all rows. Rows are therefore
dealt out by user and day, and looked at day by day. What a later day needs of the earlier ones is one
small row per user and day (for sessions: one per stretch of activity), carried on by a second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.eventtime import with_epoch_seconds
from clicktally.functions.logline import flag_is_set
from clicktally.operators.events import click_rows
from clicktally.operators.flags import full_rows

DAY_S = 86_400
_UP_TO_NOW = (Window.unboundedPreceding, Window.currentRow)
_BEFORE = (Window.unboundedPreceding, -1)


def user_rows(lines: DataFrame) -> DataFrame:
    """Rows with six fields or more, a non-empty id and a valid time, with ``epoch_s`` and its ``day``."""
    rows = with_epoch_seconds(full_rows(lines).where(F.col("id") != "")).where(F.col("epoch_s").isNotNull())
    return rows.withColumn("day", F.floor(F.col("epoch_s") / DAY_S))


def conversion_attribution(lines: DataFrame) -> DataFrame:
    """Every conversion with the click that it is credited to: the same id's latest one up to its second.

    A conversion that is a click itself is credited to itself. Of several clicks in the latest second,
    the one with the smallest group key counts. Without a click, ``clicked_at`` and ``click_key`` are null.
    """
    rows = user_rows(lines).select("path", "offset", "id", "day", "epoch_s", "group_key", "flag3", "click")
    clicked, converted = flag_is_set(F.col("click")), flag_is_set(F.col("flag3"))
    # The least of these is the latest click, and of equally late ones that with the smallest key.
    click = F.when(clicked, F.struct((-F.col("epoch_s")).alias("ago"), F.col("group_key").alias("key")))
    rows = rows.where(clicked | converted).select("*", click.alias("own"), converted.alias("converted"))

    today = Window.partitionBy("id", "day").orderBy("epoch_s").rangeBetween(*_UP_TO_NOW)
    seen = rows.withColumn("today", F.min("own").over(today)).where("converted")
    days = rows.groupBy("id", "day").agg(F.min("own").alias("last"))
    earlier = F.min("last").over(Window.partitionBy("id").orderBy("day").rowsBetween(*_BEFORE))
    credited = seen.join(days.select("id", "day", earlier.alias("earlier")), ["id", "day"])
    credited = credited.withColumn("credit", F.coalesce("own", "today", "earlier"))
    return credited.select(
        "path", "offset", "id", F.timestamp_seconds("epoch_s").alias("converted_at"),
        F.timestamp_seconds(-F.col("credit.ago")).alias("clicked_at"), F.col("credit.key").alias("click_key"),
    )


def activity_sessions(lines: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Per id, its rows cut into sessions wherever more than ``gap_s`` seconds pass without one."""
    if isinstance(gap_s, bool) or not isinstance(gap_s, int) or gap_s < 0:
        raise ValueError("gap_s must be a whole number of seconds, 0 or more")
    flags = {f"n_{f}": flag_is_set(F.col(f)).cast("long") for f in ("flag1", "click", "flag3")}
    counts = ["n_rows", *flags]
    spans = user_rows(lines).select(
        "id", "day", F.col("epoch_s").alias("start_s"), F.col("epoch_s").alias("end_s"),
        F.lit(1).cast("long").alias("n_rows"), *[flag.alias(n) for n, flag in flags.items()],
    )

    def joined(spans: DataFrame, *keys: str) -> DataFrame:
        """Spans joined where the time between one's end and the next one's start is short enough.

        Of each joined span only its last row is kept, with the running totals less those of the one before.
        All of this follows one sort: a hash table of spans would need a multiple of its memory.
        """
        by_time = Window.partitionBy(*keys).orderBy("start_s")
        so_far = by_time.rangeBetween(*_UP_TO_NOW)
        starts = F.coalesce(F.col("start_s") - F.lag("end_s").over(by_time) > gap_s, F.lit(True))
        ends = F.coalesce(F.lead("start_s").over(by_time) - F.col("end_s") > gap_s, F.lit(True))
        marked = spans.select("*", F.when(starts, F.col("start_s")).alias("started"), ends.alias("ends"))
        totals = marked.select(
            *keys, "start_s", "end_s", "ends", F.max("started").over(so_far).alias("started"), *[F.sum(n).over(so_far).alias(n) for n in counts]
        )
        own = [(F.col(n) - F.coalesce(F.lag(n).over(by_time), F.lit(0))).alias(n) for n in counts]
        last = totals.where("ends").select(*keys, F.col("started").alias("start_s"), "end_s", *own)
        # Always true: it keeps this step on this side of the next shuffle, where it needs no sort of its own.
        return last.where(F.col("n_rows") > 0)

    return joined(joined(spans, "id", "day").drop("day"), "id").select(
        "id", F.timestamp_seconds("start_s").alias("session_start"), F.timestamp_seconds("end_s").alias("session_end"), *counts
    )


def click_retention(lines: DataFrame) -> DataFrame:
    """Per week of first clicks and each later week, how many of those ids click again.

    Weeks start on Monday, 00:00 UTC. An id is one row per week from the start, so busy ids weigh no more.
    """
    clicks = with_epoch_seconds(click_rows(lines)).where(F.col("epoch_s").isNotNull())
    # 1970-01-05 was a Monday.
    weeks = clicks.select("id", F.floor((F.col("epoch_s") - 4 * DAY_S) / (7 * DAY_S)).alias("week")).distinct()
    cohorts = weeks.withColumn("cohort", F.min("week").over(Window.partitionBy("id")))
    active = cohorts.groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("n_active"))
    size = F.first("n_active").over(Window.partitionBy("cohort").orderBy("week").rowsBetween(*_UP_TO_NOW))
    return active.select(
        F.date_from_unix_date((F.col("cohort") * 7 + 4).cast("int")).alias("cohort_week"),
        (F.col("week") - F.col("cohort")).cast("int").alias("weeks_later"), size.alias("n_cohort"), "n_active",
    )
