"""Streaming jobs over the activity feed: exactly-once ingest, counts, hourly windows, pairs, alerts.

Every job is a ``foreachBatch`` sink on a stream of feed records ``(partition, offset,
published_at, key, value)``. Structured Streaming's checkpoint records which input each micro-batch
covered; after a stop, the last unfinished batch is replayed with the *same* batch id. The jobs
therefore write everything a batch produces into folders named by the batch id (``batch_id=N``),
overwriting them, so a replay replaces its own partial output and never duplicates it.

**Each record once.** The feed is at-least-once: a record can be delivered again, identical. A
batch first drops repeats inside itself, then removes keys already accepted by earlier batches with
an anti-join against the ledger of accepted ``(partition, offset)`` keys. The ledger read is pruned
to the offset range of the batch, so on a live stream it touches only recent files.

**Lateness.** A record is late when its ``published_at`` is more than ``late_after`` (6 hours)
after its event time; late records are written to a side table and not counted. Because the rule
depends only on the record, results do not depend on batching or arrival order. A window (an hour,
or a second) can no longer change once every feed partition has arrived without a gap up to a
record published past its end plus ``late_after``; such windows are emitted then, and :meth:`FeedJob.finish` emits the rest when the
input is known to be complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktally.functions.eventtime import with_epoch_seconds
from clicktally.functions.ids import is_integer_text
from clicktally.functions.logline import flag_is_set, with_fields
from clicktally.operators import pairs
from clicktally.operators.events import is_click
from clicktally.sources import fs

FEED_SCHEMA = "partition int, offset bigint, published_at timestamp, key string, value string"
FEED_KEY = ["partition", "offset"]
LATE_AFTER_S = 6 * 3600
FLAG_COLS = ["n_flag1", "n_click", "n_flag3"]


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed records landing as Parquet files anywhere under ``path``, as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class FeedJob:
    """Shared machinery: state folder layout, the accepted-key ledger and batch-keyed writes."""

    def __init__(self, spark: SparkSession, state_path: str):
        self.spark = spark
        self.state = state_path.rstrip("/")

    def table(self, name: str) -> str:
        return f"{self.state}/{name}"

    def write_batch(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.table(name)}/batch_id={batch_id}")

    def committed(self, name: str, before: int | None = None) -> list[int]:
        """Batch ids whose write of the table ``name`` finished, in order."""
        path = self.table(name)
        ids = [int(n[9:]) for n in fs.child_names(self.spark, path) if n.startswith("batch_id=")]
        return sorted(i for i in ids if (before is None or i < before) and fs.exists(self.spark, f"{path}/batch_id={i}/_SUCCESS"))

    def read(self, name: str, before: int | None = None, last: bool = False) -> DataFrame | None:
        """The finished batches of a table, or only its last one; None when there is none."""
        path, ids = self.table(name), self.committed(name, before)
        if not ids:
            return None
        return self.spark.read.option("basePath", path).parquet(*[f"{path}/batch_id={i}" for i in (ids[-1:] if last else ids)])

    def fresh_records(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Records of ``batch`` whose key no earlier batch accepted; recorded in the ledger."""
        batch = batch.dropDuplicates(FEED_KEY)
        seen = self.read("ledger", before=batch_id)
        if seen is not None:
            lo, hi = batch.agg(F.min("offset"), F.max("offset")).first()
            if lo is not None:
                seen = seen.where(F.col("offset").between(lo, hi)).select(*FEED_KEY)
                batch = batch.join(seen, FEED_KEY, "left_anti")
        ledger = batch.select(*FEED_KEY, F.unix_seconds("published_at").alias("published_s"))
        self.write_batch(ledger.sortWithinPartitions(*FEED_KEY), "ledger", batch_id)
        return batch

    def watermark(self, partitions: int | None) -> int | None:
        """Epoch seconds that every feed partition has published past without a gap, or None.

        ``partitions`` is the number of partitions of the feed. While one of them has not been seen,
        or the number is not known, nothing is final.
        """
        progress = self.read("progress", last=True)
        if progress is None or partitions is None:
            return None
        seen, lowest = progress.agg(F.count("*"), F.min("published_s")).first()
        return lowest if seen >= partitions else None

    def note_progress(self, batch_id: int) -> None:
        """Per partition, how far its offsets have arrived without a gap, and the time of the last."""
        ledger = self.read("ledger", before=batch_id + 1).drop("batch_id")
        before = self.read("progress", before=batch_id, last=True)
        if before is None:
            before = self.spark.createDataFrame([], "partition int, next_offset bigint, published_s bigint")
        before = before.select("partition", "next_offset", F.col("published_s").alias("reached_s"))
        ahead = ledger.join(before, "partition", "left").withColumn("next_offset", F.coalesce("next_offset", F.lit(0)))
        ahead = ahead.where(F.col("offset") >= F.col("next_offset"))
        place = F.row_number().over(Window.partitionBy("partition").orderBy("offset")) - 1
        unbroken = ahead.withColumn("place", place).where(F.col("offset") == F.col("next_offset") + F.col("place"))
        moved = unbroken.select("partition", (F.col("offset") + 1).alias("next_offset"), "published_s")
        kept = before.select("partition", "next_offset", F.col("reached_s").alias("published_s"))
        progress = kept.unionByName(moved).groupBy("partition").agg(
            F.max("next_offset").alias("next_offset"), F.max("published_s").alias("published_s"))
        self.write_batch(progress, "progress", batch_id)


def _typed(records: DataFrame) -> DataFrame:
    """Parsed records with ``epoch_s`` (valid time) and the late flag."""
    parsed = with_epoch_seconds(with_fields(records))
    return parsed.withColumn(
        "late",
        F.coalesce(F.unix_micros("published_at") - F.col("epoch_s") * 1_000_000 > LATE_AFTER_S * 1_000_000, F.lit(False)),
    )


def _quarantine(parsed: DataFrame, reasons: dict) -> DataFrame:
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in reasons.items()])
    return parsed.select(*FEED_KEY, "value", F.explode(F.filter(arr, lambda r: r.isNotNull())).alias("reason"))


# ---- exactly-once ingest ------------------------------------------------------------------------

class FeedIngest(FeedJob):
    """Typed event table of the feed, one row per ``(partition, offset)``; short records quarantined."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        fresh = _typed(self.fresh_records(batch, batch_id))
        events = fresh.where(F.col("n_fields") >= 6).select(
            "partition", "offset", "published_at", "ts", F.timestamp_seconds("epoch_s").alias("event_time"), "id",
            flag_is_set(F.col("flag1")).alias("viewed"), flag_is_set(F.col("click")).alias("clicked"),
            flag_is_set(F.col("flag3")).alias("converted"), "group_key",
        )
        self.write_batch(events, "events", batch_id)
        self.write_batch(_quarantine(fresh, {"short": F.col("n_fields") < 6}), "quarantine", batch_id)

    def result(self) -> DataFrame:
        df = self.read("events")
        if df is None:
            return self.spark.createDataFrame([], "partition int, offset bigint, published_at timestamp, ts string, "
                                              "event_time timestamp, id string, viewed boolean, clicked boolean, "
                                              "converted boolean, group_key string")
        return df.drop("batch_id")


# ---- running per-key counts ---------------------------------------------------------------------

class FeedFlagCounts(FeedJob):
    """Per-key flag counts, upserted after each batch into a versioned key table."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        fresh = _typed(self.fresh_records(batch, batch_id))
        self.write_batch(_quarantine(fresh, {"short": F.col("n_fields") < 6}), "quarantine", batch_id)
        counts = fresh.where(F.col("n_fields") >= 6).groupBy("group_key").agg(
            *[F.count_if(flag_is_set(F.col(f))).alias(f"n_{f}") for f in ("flag1", "click", "flag3")]
        )
        previous = self.read("counts", before=batch_id, last=True)
        if previous is not None:
            counts = previous.drop("batch_id").unionByName(counts).groupBy("group_key").agg(*[F.sum(c).alias(c) for c in FLAG_COLS])
        self.write_batch(counts, "counts", batch_id)

    def result(self) -> DataFrame:
        df = self.read("counts", last=True)
        if df is None:
            return self.spark.createDataFrame([], "group_key string, n_flag1 bigint, n_click bigint, n_flag3 bigint")
        return df.select("group_key", *[F.col(c).cast("long") for c in FLAG_COLS])


# ---- hourly windows ---------------------------------------------------------------------------------

class FeedHourlyFlagCounts(FeedJob):
    """Per (hour of event time, key) flag counts; late records to a side table; final windows emitted.

    ``partitions`` is the feed's number of partitions; without it, windows wait for :meth:`finish`.
    """

    def __init__(self, spark: SparkSession, state_path: str, partitions: int | None = None):
        super().__init__(spark, state_path)
        self.partitions = partitions

    def process(self, batch: DataFrame, batch_id: int) -> None:
        fresh = _typed(self.fresh_records(batch, batch_id))
        self.note_progress(batch_id)
        timed = F.col("epoch_s").isNotNull()
        self.write_batch(_quarantine(fresh, {"short": F.col("n_fields") < 6,
                                             "bad_time": (F.col("n_fields") >= 6) & ~timed}), "quarantine", batch_id)
        ok = fresh.where((F.col("n_fields") >= 6) & timed)
        self.write_batch(ok.where("late").select(*FEED_KEY, "value", "published_at"), "late", batch_id)
        counts = ok.where(~F.col("late")).groupBy(
            (F.col("epoch_s") - F.pmod("epoch_s", F.lit(3600))).alias("window_s"), "group_key"
        ).agg(*[F.count_if(flag_is_set(F.col(f))).alias(f"n_{f}") for f in ("flag1", "click", "flag3")])
        self.write_batch(counts, "partials", batch_id)
        if (watermark := self.watermark(self.partitions)) is not None:
            self._emit(batch_id, watermark)

    def _emit(self, batch_id: int, watermark: int | None) -> None:
        """Emit windows whose end plus the lateness bound lies before ``watermark`` (all if None)."""
        partials = self.read("partials")
        if partials is None:
            return
        totals = partials.groupBy("window_s", "group_key").agg(*[F.sum(c).alias(c) for c in FLAG_COLS])
        done = self.read("emitted", before=batch_id)
        if done is not None:
            totals = totals.join(done.select("window_s", "group_key"), ["window_s", "group_key"], "left_anti")
        if watermark is not None:
            totals = totals.where(F.col("window_s") + 3600 + LATE_AFTER_S <= watermark)
        self.write_batch(totals, "emitted", batch_id)

    def finish(self, batch_id: int) -> None:
        """Emit every remaining window: the input is complete."""
        self._emit(batch_id, None)

    def result(self) -> DataFrame:
        df = self.read("emitted")
        if df is None:
            return self.spark.createDataFrame([], "window_start timestamp, group_key string, n_flag1 bigint, n_click bigint, n_flag3 bigint")
        return df.select(F.timestamp_seconds("window_s").alias("window_start"), "group_key",
                         *[F.col(c).cast("long") for c in FLAG_COLS])


# ---- close pairs ---------------------------------------------------------------------------------------

class FeedClosePairs(FeedJob):
    """One-way close pairs, appended exactly once: each batch adds the pairs it completes."""

    within_s = 2

    def process(self, batch: DataFrame, batch_id: int) -> None:
        fresh = _typed(self.fresh_records(batch, batch_id))
        clicks = fresh.where(is_click())
        timed = F.col("epoch_s").isNotNull()
        self.write_batch(_quarantine(clicks, {"bad_time": ~timed,
                                              "bad_id": timed & ~is_integer_text(F.col("id"))}), "quarantine", batch_id)
        good = clicks.where(timed & is_integer_text(F.col("id")))
        self.write_batch(good.where("late").select(*FEED_KEY, "value", "published_at"), "late", batch_id)
        new = good.where(~F.col("late")).select(*FEED_KEY, "ts", "id", "epoch_s")
        self.write_batch(new, "clicks", batch_id)
        new = self.read("clicks").where(F.col("batch_id") == batch_id).drop("batch_id")
        old = self.read("clicks", before=batch_id)
        w = self.within_s
        if old is not None:
            lo, hi = new.agg(F.min("epoch_s"), F.max("epoch_s")).first()
            if lo is None:
                old = None
            else:
                old = old.where(F.col("epoch_s").between(lo - w, hi + w)).drop("batch_id")
        if old is None:
            out = pairs.close_pairs_between(new, new, w)
        else:
            out = pairs.close_pairs_between(new, new.unionByName(old), w).unionByName(
                pairs.close_pairs_between(old, new, w))
        self.write_batch(out, "pairs", batch_id)

    def result(self) -> DataFrame:
        df = self.read("pairs")
        if df is None:
            return self.spark.createDataFrame([], "ts_a string, id_a string, id_b string")
        return df.select("ts_a", "id_a", "id_b")


# ---- burst alerts ----------------------------------------------------------------------------------------

class FeedBurstAlerts(FeedJob):
    """An alert per second with at least ``min_ids`` distinct clicking ids, once, with final counts."""

    def __init__(self, spark: SparkSession, state_path: str, min_ids: int = 5, partitions: int | None = None):
        super().__init__(spark, state_path)
        self.partitions = partitions
        self.min_ids = min_ids

    def process(self, batch: DataFrame, batch_id: int) -> None:
        fresh = _typed(self.fresh_records(batch, batch_id))
        self.note_progress(batch_id)
        clicks = fresh.where(is_click() & F.col("epoch_s").isNotNull() & ~F.col("late"))
        per = clicks.groupBy("epoch_s", "id").agg(F.count(F.lit(1)).alias("c"))
        self.write_batch(per, "seconds", batch_id)
        if (watermark := self.watermark(self.partitions)) is not None:
            self._emit(batch_id, watermark)

    def _emit(self, batch_id: int, watermark: int | None) -> None:
        per = self.read("seconds")
        if per is None:
            return
        if watermark is not None:
            per = per.where(F.col("epoch_s") + 1 + LATE_AFTER_S <= watermark)
        done = self.read("alerts", before=batch_id)
        if done is not None:
            per = per.join(done.select(F.unix_seconds("second").alias("epoch_s")), "epoch_s", "left_anti")
        by_id = per.groupBy("epoch_s", "id").agg(F.sum("c").alias("c"))
        alerts = by_id.groupBy("epoch_s").agg(F.sum("c").alias("n_clicks"), F.count(F.lit(1)).alias("n_ids")).where(
            F.col("n_ids") >= self.min_ids)
        self.write_batch(alerts.select(F.timestamp_seconds("epoch_s").alias("second"), "n_clicks", "n_ids"), "alerts", batch_id)

    def finish(self, batch_id: int) -> None:
        self._emit(batch_id, None)

    def result(self) -> DataFrame:
        df = self.read("alerts")
        if df is None:
            return self.spark.createDataFrame([], "second timestamp, n_clicks bigint, n_ids bigint")
        return df.select("second", F.col("n_clicks").cast("long"), F.col("n_ids").cast("long"))


def run(job: FeedJob, stream: DataFrame, checkpoint: str | None = None, available_now: bool = True):
    """Start ``job`` on ``stream`` with a checkpoint under the job's state folder."""
    writer = stream.writeStream.foreachBatch(job.process).option(
        "checkpointLocation", checkpoint or job.table("_checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
