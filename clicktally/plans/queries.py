"""Named queries: each takes ``(spark, folder)`` and returns a DataFrame over the folder's tables.

``folder`` holds ``activity_lines.parquet`` (log files, one row per line), ``activity_feed.parquet``
(the same log as feed records), ``corpus_lines.parquet`` (text files, one row per line) and
``id_reviews.parquet`` (manual reviews of user ids). Every query reads whole tables.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators import events, flags, gaps, journeys, pairs, suspects, words
from clicktally.sources.reports import write_table
from clicktally.sources.tables import read_table, scratch_dir


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "activity_lines")


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")


# ---- log parsing and validation -------------------------------------------------------------

def parse_event_log(spark: SparkSession, folder: str, required_fields: int = 6) -> DataFrame:
    """Log lines with at least ``required_fields`` fields, as six positional text fields."""
    return events.parse_event_log(log_lines(spark, folder), required_fields)


def select_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Click rows with their time and id text, unchecked: the joins' input."""
    return events.select_clicks(log_lines(spark, folder))


def typed_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Click rows with a valid time, epoch seconds and an integer-id flag."""
    return events.typed_clicks(log_lines(spark, folder))


def quarantine_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every log line some job rejects, once per reason, from the quarantine table that is written."""
    path, rejected = scratch_dir(spark, "quarantine"), events.quarantine_lines(log_lines(spark, folder))
    write_table(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path)


def log_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: rows, short lines, clicks, and clicks with a bad time or id."""
    return events.log_validation_summary(log_lines(spark, folder))


def late_log_lines(spark: SparkSession, folder: str, late_hours: float = 36) -> DataFrame:
    """Per log file: timed rows, rows far older than the file, and the largest lag."""
    return events.late_log_lines(log_lines(spark, folder), late_hours)


def repeated_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Log line texts that occur in more than one row."""
    return events.repeated_log_lines(log_lines(spark, folder))


def numeric_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Click ids written in several texts for the same integer."""
    return events.numeric_id_variants(log_lines(spark, folder))


def quarantine_reason_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected log lines per day of landing and reason."""
    return events.quarantine_trend(log_lines(spark, folder))


# ---- flag counts ------------------------------------------------------------------------------

def flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per group key, rows with each of the viewed, clicked and converted flags set."""
    return flags.flag_counts(log_lines(spark, folder))


def flag_counts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and group key, the flag counts."""
    return flags.flag_counts_per_day(log_lines(spark, folder))


def flag_counts_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Per id text, rows and flag counts."""
    return flags.flag_counts_per_id(log_lines(spark, folder))


def click_through_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per group key with views: clicks per view."""
    return flags.click_through_per_key(log_lines(spark, folder))


def distinct_ids_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per group key: rows and distinct non-empty id texts."""
    return flags.distinct_ids_per_key(log_lines(spark, folder))


def top_keys_by_clicks(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k group keys with the most click rows."""
    return flags.top_keys_by_clicks(log_lines(spark, folder), k)


def id_click_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per clicking id text: first and last click time and clicks."""
    return flags.id_click_span(log_lines(spark, folder))


def hourly_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and distinct clicking ids per UTC hour."""
    return flags.hourly_click_counts(log_lines(spark, folder))


def burst_seconds(spark: SparkSession, folder: str, min_ids: int = 5) -> DataFrame:
    """Whole seconds in which at least ``min_ids`` different ids click."""
    return flags.burst_seconds(log_lines(spark, folder), min_ids)


def flag_counts_distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per group key flag counts, each distinct line text counted once."""
    return flags.flag_counts_distinct_lines(log_lines(spark, folder))


def flag_count_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and flag counts by day, host and group key, with every subtotal and the grand total."""
    return flags.flag_count_subtotals(log_lines(spark, folder))


# ---- what users did over time --------------------------------------------------------------------

def conversion_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversion with the same user's latest click."""
    return journeys.conversion_attribution(log_lines(spark, folder))


def activity_sessions(spark: SparkSession, folder: str, gap_s: int = 1800) -> DataFrame:
    """Per id text, its sessions of activity without a gap of more than ``gap_s`` seconds."""
    return journeys.activity_sessions(log_lines(spark, folder), gap_s)


def click_retention(spark: SparkSession, folder: str) -> DataFrame:
    """For ids grouped by the week of their first click, how many click again in each later week."""
    return journeys.click_retention(log_lines(spark, folder))


# ---- corpus -------------------------------------------------------------------------------------

def tokenize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every token occurrence of the corpus with its file, line offset and position."""
    return words.tokenize(corpus(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every distinct token of the corpus."""
    return words.word_count(corpus(spark, folder))


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each token within each corpus file."""
    return words.word_count_per_file(corpus(spark, folder))


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most frequent tokens."""
    return words.top_words(corpus(spark, folder), k)


def corpus_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row for the whole corpus."""
    return words.corpus_totals(corpus(spark, folder))


def word_file_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per token: files containing it and total occurrences."""
    return words.word_file_frequency(corpus(spark, folder))


def repeated_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus line texts repeated in two or more rows."""
    return words.repeated_corpus_lines(corpus(spark, folder))


def corpus_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus file: lines, blank lines, tokens, distinct words and longest line."""
    return words.corpus_file_stats(corpus(spark, folder))


def duplicate_corpus_files(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus files identical to another file, grouped."""
    return words.duplicate_corpus_files(corpus(spark, folder))


def word_collocations(spark: SparkSession, folder: str, min_n: int = 5) -> DataFrame:
    """Word pairs that are neighbours more often than their own frequencies suggest."""
    return words.word_collocations(corpus(spark, folder), min_n)


def file_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` words that characterize each corpus file."""
    return words.file_keywords(corpus(spark, folder), k)


def search_index(spark: SparkSession, folder: str) -> DataFrame:
    """For each word and corpus file, the places where the word stands, from the stored index."""
    from clicktally.plans.index import read_index, write_index

    path = scratch_dir(spark, "word-index")
    write_index(corpus(spark, folder), path)
    return read_index(spark, path)


# ---- close-click pairs --------------------------------------------------------------------------

def close_pairs(spark: SparkSession, folder: str, within_s: int = 2) -> DataFrame:
    """Clicks by different users under ``within_s`` seconds apart, smaller integer id first."""
    return pairs.close_pairs(events.join_clicks(log_lines(spark, folder), integer_ids=True), within_s)


def close_pairs_directed(spark: SparkSession, folder: str, within_s: int = 2) -> DataFrame:
    """Clicks with different id texts under ``within_s`` seconds apart, in both directions."""
    return pairs.close_pairs_directed(events.join_clicks(log_lines(spark, folder), integer_ids=False), within_s)


def co_click_pair_counts(spark: SparkSession, folder: str, within_s: int = 2) -> DataFrame:
    """Per pair of canonical integer ids, their one-way close pairs."""
    return pairs.co_click_pair_counts(events.join_clicks(log_lines(spark, folder), integer_ids=True), within_s)


def close_pair_counts_per_id(spark: SparkSession, folder: str, within_s: int = 2) -> DataFrame:
    """Per id text, the directed close pairs it starts."""
    return pairs.close_pair_counts_per_id(events.join_clicks(log_lines(spark, folder), integer_ids=False), within_s)


def close_pair_total(spark: SparkSession, folder: str, within_s: int = 2) -> DataFrame:
    """Total one-way and directed close pairs, counted without producing them."""
    return pairs.close_pair_total(events.join_clicks(log_lines(spark, folder), integer_ids=False), within_s)


def close_pair_width_profile(spark: SparkSession, folder: str, widths: tuple[int, ...] = (1, 2, 5, 10)) -> DataFrame:
    """One-way close pairs for several widths, counted without producing them."""
    return pairs.close_pair_width_profile(events.join_clicks(log_lines(spark, folder), integer_ids=True), widths)


def busiest_pair_seconds(spark: SparkSession, folder: str, k: int = 20, within_s: int = 2) -> DataFrame:
    """The k whole seconds that start the most one-way close pairs."""
    per_second = pairs.pairs_per_second(events.join_clicks(log_lines(spark, folder), integer_ids=True), within_s)
    ranked = flags.ranked_top(per_second, k, [F.col("n_pairs").desc(), F.col("epoch_s").asc()])
    return ranked.select(F.col("rank").cast("int"), F.timestamp_seconds("epoch_s").alias("second"), "n_pairs")


# ---- round trip and ingest -----------------------------------------------------------------------

def event_log_text_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines with six or more fields, written as comma-separated text and read back."""
    from clicktally.plans.jobs import event_log_text_roundtrip as roundtrip

    return roundtrip(spark, log_lines(spark, folder), scratch_dir(spark, "event-log-text"))


def log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The typed event table loaded from the log lines, one row per line position."""
    from clicktally.plans.ingest import ingest_lines, read_event_table

    table = scratch_dir(spark, "events")
    ingest_lines(spark, log_lines(spark, folder), table)
    return read_event_table(spark, table)


# ---- sketches, graph, feed, model -----------------------------------------------------------------


def click_gap_quantiles(spark: SparkSession, folder: str, from_day: date | None = None, to_day: date | None = None) -> DataFrame:
    """Quantiles of the seconds between a group key's clicks, from stored daily summaries."""
    table = scratch_dir(spark, "click-gaps")
    gaps.store_click_gaps(log_lines(spark, folder), table)
    return gaps.click_gap_quantiles(spark, table, from_day, to_day)


def approx_close_pair_count(spark: SparkSession, folder: str, within_s: int = 2) -> DataFrame:
    """The one-way close pair count, from per-second counts, without producing pairs."""
    total = close_pair_total(spark, folder, within_s)
    return total.select(F.col("n_pairs").cast("double").alias("n_pairs_est"))


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records with each ``(partition, offset)`` taken once (redeliveries dropped)."""
    return read_table(spark, folder, "activity_feed").dropDuplicates(["partition", "offset"])


def close_pairs_feed(spark: SparkSession, folder: str, within_s: int = 2) -> DataFrame:
    """One-way close pairs over the message feed, each record once.

    Clicks with a bad time or id are written to a quarantine table in the scratch folder.
    """
    from clicktally.plans.jobs import close_pairs_feed as job

    return job(feed_records(spark, folder), scratch_dir(spark, "close-pairs-feed-quarantine"), within_s)


def co_click_rings(spark: SparkSession, folder: str, min_pairs: int = 3) -> DataFrame:
    """Rings of ids that repeatedly click together: connected groups of the co-click graph."""
    from clicktally.operators import graph

    return graph.co_click_rings(co_click_pair_counts(spark, folder), min_pairs)


def co_click_rank(spark: SparkSession, folder: str, min_pairs: int = 3) -> DataFrame:
    """PageRank of ids in the co-click graph."""
    from clicktally.operators import graph

    return graph.co_click_rank(co_click_pair_counts(spark, folder), min_pairs)


def ring_activity_report(spark: SparkSession, folder: str, min_pairs: int = 3) -> DataFrame:
    """Per ring of ids that click together: its clicks per day and the group keys that members share."""
    return suspects.ring_activity(log_lines(spark, folder), co_click_rings(spark, folder, min_pairs))


def suspect_click_report(spark: SparkSession, folder: str, min_pairs: int = 3) -> DataFrame:
    """Per group key: clicks by ids reviewed as bots, by ids in rings, and by all others."""
    reviews = read_table(spark, folder, "id_reviews")
    return suspects.suspect_clicks(log_lines(spark, folder), reviews, co_click_rings(spark, folder, min_pairs))


def bot_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score of each clicking integer id being automated, learned from reviews of even ids."""
    from clicktally.operators import model

    return model.bot_scores(log_lines(spark, folder), read_table(spark, folder, "id_reviews"))


def bot_model_rollout(spark: SparkSession, folder: str, cut: datetime = datetime(2026, 7, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Score every panel account with a stored model, trained on the reviews made before ``cut``."""
    from pyspark.ml import PipelineModel

    from clicktally.operators import panel_model

    lines, path = read_table(spark, folder, "panel_lines"), scratch_dir(spark, "bot-model")
    panel_model.train(lines, read_table(spark, folder, "panel_reviews"), cut).save(path)
    return panel_model.score(lines, PipelineModel.load(path))
