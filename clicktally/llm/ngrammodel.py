"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

The filter holds quantised counts of all words and word pairs: an entry of frequency level ``q`` is
in the filter once for every level from 1 to ``q``. A reader probes level after level until one is
missing, and so learns the count to within a factor of two. Pair probabilities are smoothed with
word probabilities.

The filter grows with the training texts, so it is dealt out by hash: counts are shuffled to parts
of about :data:`PART_TOKENS` tokens, each with bits of its own, and neighbouring parts are broadcast
as blocks of about :data:`BLOCK_BYTES`. A task probes one block after another for the n-grams of
:data:`GROUP_TOKENS` tokens and holds one block at a time. Exact word counts for the base score come
from a broadcast table of the frequent words, of which there are at most :data:`RESOLUTION`, and
from a join for all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.textarrays import bound_batches, code_points, lower_ascii, mix, slices, span_hashes, word_spans
from clicktally.sources.tables import scratch_dir

RESOLUTION = 1 << 21
PART_TOKENS = 1 << 18
BLOCK_BYTES = 1 << 25
GROUP_TOKENS = 1 << 21
PROBES = 6
PRIOR = 2.0
UNSEEN = 0.5
END = np.uint64(0)
_COUNTS = "h long, n long"


def token_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts in order, an end token after each, and where each text ends."""
    _, points, bounds = code_points(texts)
    starts, ends, words = word_spans(points, bounds)
    stops = np.cumsum(words + 1)
    out = np.full(int(stops[-1]) if len(stops) else 0, END, np.uint64)
    is_word = np.ones(len(out), bool)
    is_word[stops - 1] = False
    out[is_word] = span_hashes(lower_ascii(points), starts, ends)
    return out, stops


def pair_hashes(tokens: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; a text's first token follows an end."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.append(0, stops[:-1])] = END
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens + np.uint64(1))


def _counts(batches: Iterator[pa.RecordBatch], pairs: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes and counts of the words (with ``pairs``, also of the pairs) of a task's texts, in bounded portions."""
    held: list[pd.Series] = []
    size = 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        all_held = pd.concat(held)
        total = all_held.groupby(all_held.index.to_numpy()).sum()
        return total.index.to_numpy(np.uint64), total.to_numpy(np.int64)

    for batch in batches:
        for _, part in slices(batch.column(0)):
            tokens, stops = token_hashes(part)
            codes, distinct = pd.factorize(np.concatenate([tokens, pair_hashes(tokens, stops)]) if pairs else tokens)
            held.append(pd.Series(np.bincount(codes, minlength=len(distinct)), index=distinct))
            size += len(distinct)
            if size > 1_000_000:
                yield merged()
                held, size = [], 0
    if held:
        yield merged()


def _count_words(texts: DataFrame) -> DataFrame:
    """``(h, n)``: how often each word stands in ``texts``."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, n in _counts(batches, pairs=False):
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], names=["h", "n"])

    return texts.select("text").mapInArrow(counts, _COUNTS).groupBy("h").agg(F.sum("n").alias("n"))


def _places(hashes: np.ndarray, level: int | np.ndarray, size: int | np.ndarray) -> Iterator[np.ndarray]:
    """The bits of ``(hash, level)`` entries among ``size`` 64-bit words."""
    first = mix(hashes + np.asarray(level, np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    step = mix(first) | np.uint64(1)
    bits = np.asarray(size, np.uint64) * np.uint64(64)
    for i in range(PROBES):
        yield (first + np.uint64(i) * step) % bits


def part_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The filter words of one part. A hash may stand there several times, with a share of its count each."""
    distinct, codes = np.unique(hashes, return_inverse=True)
    top = np.frexp(np.bincount(codes, weights=counts))[1].astype(np.int64)
    each = np.repeat(np.arange(len(top)), top)
    levels = np.arange(len(each)) - np.repeat(np.cumsum(top) - top, top) + 1
    size = math.ceil(len(each) * PROBES / math.log(2) / 64) + 1
    bits = np.zeros(size * 64, bool)
    for place in _places(distinct[each], levels, size):
        bits[place.astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").view(np.uint64)


@dataclass(frozen=True)
class FilterBlock:
    """Neighbouring parts of the filter: ``bits[bounds[i]:bounds[i + 1]]`` are those of part ``first + i``."""

    first: int
    bounds: np.ndarray
    bits: np.ndarray

    def count(self, hashes: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """The quantised count of each entry, given the part it belongs to; 0 for those not in the filter."""
        place = parts.astype(np.int64) - self.first
        start, size = self.bounds[place], np.diff(self.bounds)[place]
        level = np.zeros(len(hashes), np.int64)
        alive = np.arange(len(hashes))
        while len(alive):
            found = np.ones(len(alive), bool)
            for bit in _places(hashes[alive], int(level[alive[0]]) + 1, size[alive]):
                words = self.bits[start[alive] + (bit >> np.uint64(6)).astype(np.int64)]
                found &= (words >> (bit & np.uint64(63)) & np.uint64(1)) == 1
            alive = alive[found]
            level[alive] += 1
        return np.where(level > 0, np.exp2(level - 0.5), 0.0)


def _load(block: Broadcast) -> FilterBlock:
    """The block's value. ``Broadcast.value`` would keep every block in the worker's memory."""
    path = getattr(block, "_path", None)
    return block.load_from_path(path) if path else block.value


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A Bloom filter of ``(hash, level)`` entries in ``parts`` parts, broadcast in blocks."""

    parts: int
    blocks: list[Broadcast]

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """The quantised count of each entry; 0 for those not in the filter."""
        part = hashes % np.uint64(self.parts)
        out = np.zeros(len(hashes))
        for shared in self.blocks:
            block = _load(shared)
            own = np.flatnonzero((part >= block.first) & (part < block.first + len(block.bounds) - 1))
            out[own] = block.count(hashes[own], part[own])
        return out


def build_filter(texts: DataFrame, n_tokens: int) -> LogFrequencyFilter:
    """Build the filter of all words and pairs of ``texts``. Each part is made by one task."""
    spark = texts.sparkSession
    parts = 2 * n_tokens // PART_TOKENS + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, n in _counts(batches, pairs=True):
            part = (hashes % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            own, first = np.unique(part[order], return_index=True)
            ends = pa.py_buffer((np.append(first, len(part)) * 8).astype(np.int32))
            columns = [pa.Array.from_buffers(pa.binary(), len(own), [None, ends, pa.py_buffer(x[order])]) for x in (hashes, n)]
            yield pa.RecordBatch.from_arrays([pa.array(own), *columns], names=["part", "hashes", "counts"])

    def build(rows: pa.Table) -> pa.Table:
        hashes, counts = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("hashes", np.uint64), ("counts", np.int64)))
        return pa.table({"part": rows["part"][:1], "bits": pa.array([part_bits(hashes, counts).tobytes()], pa.binary())})

    saved, schema = scratch_dir(spark, "filter"), "part long, bits binary"
    dealt = texts.select("text").mapInArrow(deal, "part long, hashes binary, counts binary")
    dealt.groupBy("part").applyInArrow(build, schema).write.parquet(saved)
    table = spark.read.schema(schema).parquet(saved)
    n_blocks = min(parts, (table.agg(F.sum(F.octet_length("bits"))).first()[0] or 0) // BLOCK_BYTES + 1)
    blocks = []
    for i in range(n_blocks):
        first, last = parts * i // n_blocks, parts * (i + 1) // n_blocks
        held = {r["part"]: r["bits"] for r in table.where(F.col("part").between(first, last - 1)).collect()}
        bits = [np.frombuffer(held.get(part, bytes(8)), np.uint64) for part in range(first, last)]
        block = FilterBlock(first, np.append(0, np.cumsum([len(b) for b in bits])), np.concatenate(bits))
        blocks.append(spark.sparkContext.broadcast(block))
    return LogFrequencyFilter(parts, blocks)


@dataclass(frozen=True)
class NgramModel:
    n_tokens: int
    n_distinct: int
    words: str  # folder of the exact word counts (h, n)
    common: tuple[np.ndarray, np.ndarray]  # hashes, sorted, and counts of the frequent words
    filter: LogFrequencyFilter


def log_prob(tokens: np.ndarray, stops: np.ndarray, counts: LogFrequencyFilter, n_tokens: int) -> np.ndarray:
    """log10 of the smoothed probability of each token after the one before it."""
    codes, distinct = pd.factorize(np.concatenate([tokens, pair_hashes(tokens, stops)]))
    found = counts.count(distinct)[codes]
    own, pair = found[: len(tokens)], found[len(tokens) :]
    context = np.append(own[-1:], own[:-1])  # every text ends with an end token, so one stands before each first token
    word = np.where(own > 0, own, UNSEEN) / (n_tokens + 1)
    return np.log10((np.minimum(pair, context) + PRIOR * word) / (context + PRIOR))


def train(texts: DataFrame) -> NgramModel:
    """Learn from every row of ``texts`` (column ``text``; null is empty)."""
    spark = texts.sparkSession
    bound_batches(spark)
    words = scratch_dir(spark, "words")
    _count_words(texts).write.parquet(words)
    counted = spark.read.schema(_COUNTS).parquet(words)
    n_tokens, n_distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counted.where(F.col("n") >= F.lit(n_tokens / RESOLUTION)).toPandas()
    hashes = common["h"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    held = (hashes[order], common["n"].to_numpy(np.int64)[order])
    return NgramModel(n_tokens, n_distinct, words, held, build_filter(texts, n_tokens))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, tokens and ends of consecutive texts with about :data:`GROUP_TOKENS` tokens."""
    ids, tokens, stops, size = [], [], [], 0
    for batch in batches:
        for first, texts in slices(batch.column(1)):
            own, ends = token_hashes(texts)
            ids.append(batch.column(0).slice(first, len(texts)))
            tokens.append(own)
            stops.append(ends + size)
            size += len(own)
            if size >= GROUP_TOKENS:
                yield pa.concat_arrays(ids), np.concatenate(tokens), np.concatenate(stops)
                ids, tokens, stops, size = [], [], [], 0
    if ids:
        yield pa.concat_arrays(ids), np.concatenate(tokens), np.concatenate(stops)


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_tokens, n_known, base_score, score``.

    ``n_known`` and ``base_score`` use exact training counts of single tokens; ``score`` is the
    model's log10 probability of the text. A null or empty text is one end token.
    """
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(model.common)
    counted, n_tokens = model.filter, model.n_tokens
    total = model.n_tokens + 0.5 * (model.n_distinct + 1)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = common.value
        for ids, tokens, stops in _groups(batches):
            starts = np.append(0, stops[:-1])
            score = np.add.reduceat(log_prob(tokens, stops, counted, n_tokens), starts)
            place = np.minimum(np.searchsorted(known, tokens), max(len(known) - 1, 0))
            is_common = known[place] == tokens if len(known) else np.zeros(len(tokens), bool)
            base = np.zeros(len(tokens))
            base[is_common] = np.log10((counts[place[is_common]] + 0.5) / total)
            rare = np.append(0, np.cumsum(~is_common))
            offsets = rare[np.append(starts, stops[-1])]
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(stops - starts), pa.array(np.add.reduceat(is_common.astype(np.int64), starts)),
                pa.array(np.add.reduceat(base, starts)), pa.array(score),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens[~is_common].view(np.int64))),
            ], names=["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    staged = scratch_dir(spark, "scores")
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial, schema)
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(staged)
    rows = spark.read.schema(f"{schema}, row long").parquet(staged)
    words = spark.read.schema(_COUNTS).parquet(model.words).where(F.col("n") < F.lit(model.n_tokens / RESOLUTION))
    rare = rows.select("row", F.explode("rare").alias("h")).join(words, "h", "left").select(
        "row",
        F.col("n").isNotNull().cast("long").alias("n_known"),
        F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(total)).alias("base_score"),
    ).groupBy("row").agg(F.sum("n_known").alias("n_known"), F.sum("base_score").alias("base_score"))
    parts = rows.select("row", "doc_id", "n_tokens", "n_known", "base_score", "score").unionByName(rare, allowMissingColumns=True)
    return parts.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.sum("base_score").alias("base_score"), F.max("score").alias("score"),
    ).drop("row")
