"""SimHash fingerprints of documents, and the search for fingerprints that differ in a few bits.

A document's terms are its distinct runs of three words. Every term votes with its hash: a set bit
votes for, a clear bit against, and a term weighs as much as it has letters, so that runs of short
common words count little. A fingerprint has 128 bits, kept as two longs.

Fingerprints within ``radius`` bits are found with block tables: the bits are cut into ``radius + 2``
blocks, so such a pair agrees in at least two of them, and there is a table for every two blocks,
keyed by their bits. All of it is built-in Spark expressions, joins and aggregations.
"""

from __future__ import annotations

from itertools import combinations
from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions.logline import materialize

BITS = 128
# Longer words are cut, so that a text without spaces has many terms too.
WORD = r"\S{1,12}"


def _terms(words: Column) -> Column:
    """The distinct runs of three words; those at both ends have empty places, so that one word is enough."""
    gap = F.array(F.lit(""))
    runs = F.arrays_zip(
        F.concat(gap, gap, words).alias("a"), F.concat(gap, words, gap).alias("b"), F.concat(words, gap, gap).alias("c")
    )
    return F.when(F.size(words) > 0, F.array_distinct(F.transform(runs, lambda r: F.concat_ws(" ", r["a"], r["b"], r["c"]))))


def _votes(half: str) -> list[Column]:
    """Two counters of 32 bits in each sum: of bit i, and above it of bit i + 32."""
    return [F.expr(f"sum((shiftrightunsigned({half}, {i}) & {(1 << 32) + 1}) * weight) AS {half}{i}") for i in range(32)]


def _majority(half: str) -> Column:
    """The long whose bits are set where more than half of the weight voted for them."""
    bits = []
    for i in range(32):
        for place, votes in ((i, f"({half}{i} & {(1 << 32) - 1})"), (i + 32, f"shiftrightunsigned({half}{i}, 32)")):
            # The difference is negative, and its sign bit set, where the votes are more than half.
            bits.append(f"shiftleft(shiftrightunsigned(weight - 2 * {votes}, 63), {place})")
    return F.expr(" | ".join(bits))


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct ``key``: the key and its text's fingerprint, ``high`` and ``low``.

    Upper and lower case and the kind of white space make no difference. A null text, or one without
    a word, has fingerprint 0. Rows that share a key are one document, so repeated rows change
    nothing; rows without a key are one document too. Columns besides these two are not read.
    """
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)
    split = materialize(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), words=words)
    terms = split.select("key", F.explode_outer(_terms(F.col("words"))).alias("term"))
    hashed = terms.select(
        "key",
        F.xxhash64("term").alias("high"),
        F.xxhash64(F.lit("low"), "term").alias("low"),
        F.coalesce(F.length("term"), F.lit(0)).cast("long").alias("weight"),
    )
    votes = hashed.groupBy("key").agg(F.sum("weight").alias("weight"), *_votes("high"), *_votes("low"))
    return votes.select(F.col("key").alias(key), _majority("high").alias("high"), _majority("low").alias("low"))


def differing_bits(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def likeness(bits: Column) -> Column:
    """Estimated cosine of two documents' term weights, from 0 to 1, by the bits that differ."""
    return F.greatest(F.cos(bits * (pi / BITS)), F.lit(0.0))


def fingerprint_text(high: str | Column = "high", low: str | Column = "low") -> Column:
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def _masks(radius: int) -> list[tuple[int, int]]:
    """For every two blocks, the bits of both as masks of the high and the low long."""
    n = radius + 2
    cuts = [BITS * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [(signed((x | y) >> 64), signed((x | y) % (1 << 64))) for x, y in combinations(blocks, 2)]


def _block_tables(prints: DataFrame, radius: int) -> DataFrame:
    """Every fingerprint once per table, with the table's number and the bits that it is keyed by."""
    keys = [
        F.struct(F.lit(i).alias("table"), F.col("high").bitwiseAND(F.lit(h)).alias("h"), F.col("low").bitwiseAND(F.lit(l)).alias("l"))
        for i, (h, l) in enumerate(_masks(radius))
    ]
    return prints.select("high", "low", F.explode(F.array(*keys)).alias("block"))


def _near(radius: int) -> Column:
    bits = differing_bits(F.col("a.high"), F.col("a.low"), F.col("b.high"), F.col("b.low"))
    return (F.col("a.block") == F.col("b.block")) & (bits <= radius)


def near_fingerprints(asked: DataFrame, prints: DataFrame, radius: int = 4) -> DataFrame:
    """All pairs of a fingerprint in ``asked`` and one in ``prints`` that differ in up to ``radius`` bits.

    Both have ``high`` and ``low``; the result has ``high, low, near_high, near_low``, each pair once,
    equal fingerprints included. Nulls match nothing.
    """
    a, b = (_block_tables(x.select("high", "low").distinct(), radius).alias(n) for x, n in ((asked, "a"), (prints, "b")))
    # A pair can meet in several tables; it counts in the first of them.
    met = [
        (F.col("a.high").bitwiseXOR(F.col("b.high")).bitwiseAND(F.lit(h)) == 0)
        & (F.col("a.low").bitwiseXOR(F.col("b.low")).bitwiseAND(F.lit(l)) == 0)
        for h, l in _masks(radius)
    ]
    first = F.coalesce(*[F.when(m, F.lit(i)) for i, m in enumerate(met)])
    return a.join(b, _near(radius) & (first == F.col("a.block.table"))).select(
        "a.high", "a.low", F.col("b.high").alias("near_high"), F.col("b.low").alias("near_low")
    )


def has_near_copy(prints: DataFrame, radius: int = 4) -> DataFrame:
    """The rows of ``prints`` with ``near_copy`` added: whether another row is within ``radius`` bits.

    Distinct fingerprints are searched once, and a search ends with the first one found, so groups of
    very many copies make no pairs. A column ``near_copy`` of the input is replaced.
    """
    distinct = prints.groupBy("high", "low").agg((F.count(F.lit(1)) > 1).alias("copied"))
    tables = _block_tables(distinct, radius)
    differs = (F.col("a.high") != F.col("b.high")) | (F.col("a.low") != F.col("b.low"))
    near = tables.alias("a").join(tables.alias("b"), _near(radius) & differs, "left_semi").select("high", "low").distinct()
    found = distinct.join(near.withColumn("near", F.lit(True)), ["high", "low"], "left")
    found = found.select("high", "low", (F.col("copied") | F.coalesce("near", F.lit(False))).alias("near_copy"))
    return prints.drop("near_copy").join(found, ["high", "low"]).select(*[c for c in prints.columns if c != "near_copy"], "near_copy")
