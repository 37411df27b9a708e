"""Sessions of activity from the feed as a stream, each written once when it is over.

Spark keeps all state: the watermark follows ``published_at``, redelivered records are dropped within
it, and open sessions are held until no record that counts can still reach them. The ids are dealt into
:data:`ID_GROUPS` groups with one state each, because a call for every single id costs far more than joining
its few records. A checkpoint only fits the number of groups that it was written with. A record
counts if it was published at most ``LATE_AFTER_S`` after its event time, so a session is over once the
watermark is that far past its end and the allowed gap. Event times may lie ahead of the publication;
they don't move the watermark.

``disorder`` is how much later a record may arrive than others published at the same time, for
instance because one feed partition lags. Later ones are dropped by the watermark.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clicktally.functions.eventtime import with_epoch_seconds
from clicktally.functions.logline import flag_is_set, with_fields
from clicktally.streaming.feed import FEED_KEY, FEED_SCHEMA, LATE_AFTER_S

COUNTS = ["n_rows", "n_flag1", "n_click", "n_flag3"]
_SPANS = ["start_s", "end_s", *COUNTS]
ID_GROUPS = 1024
CLOSING_PARTITION = -1


def closing_record(spark: SparkSession) -> DataFrame:
    """A record that ends a finite feed: published after all others, so that every session is over."""
    return spark.createDataFrame([(CLOSING_PARTITION, 0, datetime(2999, 1, 1), None, "")], FEED_SCHEMA)


def _checked(records: DataFrame, disorder: str) -> DataFrame:
    """Each record once, parsed, with the ``reason`` for which it does not count, or null.

    Records of :data:`CLOSING_PARTITION` only move the watermark on, at the end of a finite feed.
    """
    once = records.withWatermark("published_at", disorder).dropDuplicatesWithinWatermark(FEED_KEY)
    parsed = with_epoch_seconds(with_fields(once.where(F.col("partition") != CLOSING_PARTITION)))
    late = F.unix_micros("published_at") - F.col("epoch_s") * 1_000_000 > LATE_AFTER_S * 1_000_000
    reason = (
        F.when(F.col("n_fields") < 6, "short").when(F.col("id") == "", "empty_id").when(F.col("epoch_s").isNull(), "bad_time").when(late, "late")
    )
    return parsed.withColumn("reason", reason)


def join_spans(spans: pd.DataFrame, gap_s: int) -> pd.DataFrame:
    """Spans of activity joined where they have the same id and at most ``gap_s`` seconds lie between them."""
    spans = spans.sort_values(["id", "start_s"], ignore_index=True)
    reached = spans.groupby("id")["end_s"].cummax().shift(fill_value=0)
    new = (spans["id"] != spans["id"].shift()) | (spans["start_s"] - reached > gap_s)
    how = {"id": "first", "start_s": "min", "end_s": "max"} | dict.fromkeys(COUNTS, "sum")
    return spans.groupby(new.cumsum()).agg(how).reset_index(drop=True)


def activity_sessions(records: DataFrame, gap_s: int = 1800, disorder: str = "1 hour") -> DataFrame:
    """Finished sessions of a stream of feed records, for an append sink."""
    counted = _checked(records, disorder).where(F.col("reason").isNull())
    flags = [flag_is_set(F.col(f)).cast("long").alias(f"n_{f}") for f in ("flag1", "click", "flag3")]
    spans = counted.select("id", F.col("epoch_s").alias("start_s"), F.col("epoch_s").alias("end_s"), F.lit(1).cast("long").alias("n_rows"), *flags, "published_at")

    def cut(_: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame(dict(zip(["id", *_SPANS], state.get if state.exists else [[]] * (1 + len(_SPANS)), strict=True)))
        held = held.astype(dict.fromkeys(_SPANS, np.int64) | {"id": object})
        # Joined batch by batch, so that a busy id is never held as single rows.
        for part in () if state.hasTimedOut else arrived:
            held = join_spans(pd.concat([held, part[["id", *_SPANS]]]), gap_s)
        final_ms = (held["end_s"] + gap_s + LATE_AFTER_S + 1) * 1000
        over = final_ms <= state.getCurrentWatermarkMs()
        left = held[~over]
        if len(left):
            state.update(tuple(left[c].tolist() for c in ["id", *_SPANS]))
            state.setTimeoutTimestamp(int(final_ms[~over].min()))
        elif state.exists:
            state.remove()
        if over.any():
            yield held[over]

    columns = ", ".join(f"{c} long" for c in _SPANS)
    lists = ", ".join(f"{c} array<long>" for c in _SPANS)
    groups = spans.withColumn("id_group", F.pmod(F.xxhash64("id"), F.lit(ID_GROUPS))).groupBy("id_group")
    sessions = groups.applyInPandasWithState(
        cut, f"id string, {columns}", f"id array<string>, {lists}", "append", GroupStateTimeout.EventTimeTimeout
    )
    return sessions.select(
        "id", F.timestamp_seconds("start_s").alias("session_start"), F.timestamp_seconds("end_s").alias("session_end"), *COUNTS
    )


def rejected_records(records: DataFrame, disorder: str = "1 hour") -> DataFrame:
    """Records that belong to no session, once each: ``partition, offset, value, reason``."""
    return _checked(records, disorder).where(F.col("reason").isNotNull()).select(*FEED_KEY, "value", "reason")


def run(records: DataFrame, table: str, gap_s: int = 1800, disorder: str = "1 hour") -> list[StreamingQuery]:
    """Read what there is: sessions go to ``<table>/sessions``, late and bad records to ``<table>/rejected``.

    Both resume from their checkpoints beside them when they are started again.
    """
    outputs = {"sessions": activity_sessions(records, gap_s, disorder), "rejected": rejected_records(records, disorder)}
    return [
        df.writeStream.format("parquet").option("path", f"{table}/{name}").option("checkpointLocation", f"{table}/{name}_checkpoint")
        .trigger(availableNow=True).start()
        for name, df in outputs.items()
    ]
