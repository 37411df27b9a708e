"""Reports on suspected automation: rings of ids that click together, and clicks by suspected ids.

Clicks are first counted per id, so that an id with very many clicks is a few rows in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.eventtime import with_epoch_seconds
from clicktally.functions.ids import canonical_integer
from clicktally.functions.logline import flag_is_set
from clicktally.operators.events import click_rows
from clicktally.operators.flags import full_rows
from clicktally.operators.model import review_labels


def ring_activity(lines: DataFrame, rings: DataFrame) -> DataFrame:
    """Per ring: its members, their clicks in all and per day, and the group keys that members share.

    ``rings`` has one row per member: ``id`` (a canonical integer), ``ring`` and ``ring_size``. Every
    click of a member counts, also those that no other member is near to. ``days`` is in order of the
    day, and ``shared_keys`` holds the non-empty keys that two members or more clicked, in byte order.
    """
    clicks = with_epoch_seconds(click_rows(lines)).where(F.col("epoch_s").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("epoch_s") / 86400).cast("int"))
    counted = clicks.groupBy(canonical_integer(F.col("id")).alias("id"), day.alias("day"), "group_key").agg(F.count(F.lit(1)).alias("n"))
    # Written once: it is grouped by day and by key.
    members = counted.join(rings, "id").select("ring", "ring_size", "id", "day", "group_key", "n").checkpoint()
    days = members.groupBy("ring", "ring_size", "day").agg(F.sum("n").alias("n_clicks")).groupBy("ring", "ring_size").agg(
        F.sum("n_clicks").alias("n_clicks"), F.array_sort(F.collect_list(F.struct("day", "n_clicks"))).alias("days")
    )
    used = members.where("group_key != ''").select("ring", "group_key", "id").distinct()
    shared = used.groupBy("ring", "group_key").count().where("count > 1").groupBy("ring").agg(
        F.array_sort(F.collect_list("group_key")).alias("shared_keys")
    )
    return days.join(shared, "ring", "left").select(
        "ring", F.col("ring_size").alias("n_ids"), "n_clicks", "days", F.coalesce("shared_keys", F.array().cast("array<string>")).alias("shared_keys")
    )


def suspect_clicks(lines: DataFrame, reviews: DataFrame, rings: DataFrame) -> DataFrame:
    """Per group key: its clicks, those by ids reviewed as bots, by ids in a ring, and by neither.

    An id can be both, and its clicks then count under both. Ids are compared as integers; any other
    text is neither.
    """
    clicks = full_rows(lines).where(flag_is_set(F.col("click")))
    counted = clicks.groupBy("group_key", canonical_integer(F.col("id")).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    bots = review_labels(reviews).where("label = 1").select("id", F.lit(True).alias("bot"), F.lit(False).alias("ring"))
    ringed = rings.select("id", F.lit(False).alias("bot"), F.lit(True).alias("ring"))
    marks = bots.unionByName(ringed).groupBy("id").agg(F.max("bot").alias("bot"), F.max("ring").alias("ring"))
    marked = counted.join(marks, "id", "left")
    clicks_of = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return marked.groupBy("group_key").agg(
        F.sum("n").alias("n_click"), clicks_of(F.col("bot")).alias("n_bot"), clicks_of(F.col("ring")).alias("n_ring"),
        clicks_of(~F.coalesce(F.col("bot") | F.col("ring"), F.lit(False))).alias("n_left"),
    )
