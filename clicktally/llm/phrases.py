"""Set phrases of each language: words that stand together more often than their parts suggest.

Phrases are counted one length after another. A phrase is only counted where both parts that lack one
of its end words are frequent; a bitmap of fixed size tells which are, and at worst lets some others
through, which are counted too.

Every task counts the phrases of a slice of its texts, sorts them, and builds an acyclic automaton:
states are joined by arcs with a word and a count, and states that go on in the same way are one. The
automata are split by ranges of a phrase's first two words; for each range they are united, and the
counts of equal paths summed. Words go by 64-bit labels, and get their texts back at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.textarrays import bound_batches, mix
from clicktally.sources.tables import scratch_dir

SLICE_WORDS = 2_000_000
BITMAP_BITS = 27
_PAGE = 1 << 15
_END = b"\xff"  # Never part of UTF-8 text; it stands where a piece of text ends.
_SEPARATORS = b".,;:!?\x0a\x0b\x0c\x0d"
_TRANSLATED = bytes(0xFF if b in _SEPARATORS else b + 32 if 65 <= b <= 90 else b for b in range(256))


def sum_equal(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of ``phrases`` in order, and the sums of their counts."""
    order = np.lexsort(phrases.T[::-1])
    phrases = phrases[order]
    first = np.flatnonzero(np.append(True, (phrases[1:] != phrases[:-1]).any(axis=1))) if len(phrases) else order
    return phrases[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


@dataclass
class PhraseAutomaton:
    """Phrases of one length with their counts.

    State ``s`` has the arcs ``first[s]`` to ``first[s + 1]``. An arc leads to ``target`` by ``word``;
    the arcs of a phrase's last word have its count. State 0 is the end, and the last one the start.
    """

    word: np.ndarray
    count: np.ndarray
    target: np.ndarray
    first: np.ndarray

    @classmethod
    def build(cls, phrases: np.ndarray, counts: np.ndarray) -> PhraseAutomaton:
        """From distinct phrases in order, last words first, so that equal ends are found as they arise."""
        arcs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        sizes = [np.zeros(1, np.int64)]
        states, place, target = 1, np.arange(len(phrases)), np.zeros(len(phrases), np.int64)
        for depth in range(phrases.shape[1] - 1, -1, -1):
            word = phrases[place, depth]
            above = phrases[place, :depth]
            begins = np.flatnonzero(np.append(True, (above[1:] != above[:-1]).any(axis=1)))
            size = np.diff(np.append(begins, len(place)))
            same = _equal_states(word, counts, target, begins, size)
            kept, number = np.unique(same, return_inverse=True)
            take = _ranges(begins[kept], size[kept])
            arcs.append((word[take], counts[take], target[take]))
            sizes.append(size[kept])
            target, place = states + number, place[begins]
            counts = np.zeros(len(place), np.int64)
            states += len(kept)
        columns = [np.concatenate(x) for x in zip(*arcs, strict=True)]
        return cls(*columns, np.append(0, np.cumsum(np.concatenate(sizes))))

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """All phrases in order, and their counts."""
        state, words, count = np.array([len(self.first) - 2]), np.zeros((1, 0), np.uint64), np.zeros(1, np.int64)
        for _ in range(length):
            size = self.first[state + 1] - self.first[state]
            arc = _ranges(self.first[state], size)
            words = np.column_stack([np.repeat(words, size, axis=0), self.word[arc]])
            state, count = self.target[arc], self.count[arc]
        return words, count


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _equal_states(word: np.ndarray, count: np.ndarray, target: np.ndarray, begins: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For every state the first one that has the same arcs."""
    arc = mix(word ^ mix(count.astype(np.uint64) ^ (target.astype(np.uint64) << np.uint64(32))))
    sign = np.add.reduceat(arc, begins) + size.astype(np.uint64)
    _, first, group = np.unique(sign, return_index=True, return_inverse=True)
    same = first[group]
    alike = np.flatnonzero((same != np.arange(len(same))) & (size == size[same]))
    own, other = _ranges(begins[alike], size[alike]), _ranges(begins[same[alike]], size[alike])
    differs = (word[own] != word[other]) | (count[own] != count[other]) | (target[own] != target[other])
    state = np.arange(len(same))
    if len(alike):
        equal = alike[~np.logical_or.reduceat(differs, np.cumsum(size[alike]) - size[alike])]
        state[equal] = same[equal]
    return state


class _Numbers(dict):
    """Numbers for the words of one language; ``labels`` and ``texts`` hold those of all languages."""

    def __init__(self, lang: str, seed: int, labels: list[int], texts: list[bytes]):
        super().__init__({_END: 0})
        self.seed, self.labels, self.texts = xxhash.xxh64_intdigest(lang.encode(), seed), labels, texts

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.labels)
        self.labels.append(xxhash.xxh64_intdigest(word, self.seed))
        self.texts.append(word)
        return number


@dataclass
class _Slice:
    """The words of many texts as numbers (0 between pieces), with each number's language, label and text."""

    numbers: np.ndarray
    labels: np.ndarray
    texts: list[bytes]
    langs: dict[str, _Numbers]


def _slices(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[_Slice]:
    labels, texts, langs, held, size = [0], [_END], {}, [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), strict=True):
            words = (text.as_py() or b"").translate(_TRANSLATED).replace(_END, b" \xff ").split()
            words.append(_END)
            if lang not in langs:
                langs[lang] = _Numbers(lang, seed, labels, texts)
            held.append(np.fromiter(map(langs[lang].__getitem__, words), np.int64, len(words)))
            size += len(words)
            if size >= SLICE_WORDS:
                yield _Slice(np.concatenate(held), np.array(labels, np.uint64), texts, langs)
                labels, texts, langs, held, size = [0], [_END], {}, [], 0
    if held:
        yield _Slice(np.concatenate(held), np.array(labels, np.uint64), texts, langs)


def _keys(phrases: np.ndarray) -> np.ndarray:
    """One number per phrase, whose leading bits are its place in the bitmap."""
    key = phrases[:, 0]
    for i in range(1, phrases.shape[1]):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + phrases[:, i])
    return key


def _in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _bitmap(counted: DataFrame) -> Broadcast:
    """The places of all ``key`` values, as 2 to the power :data:`BITMAP_BITS` bits."""
    place = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    pages = counted.groupBy(F.floor(place / _PAGE).alias("page")).agg(F.bitmap_construct_agg(place % _PAGE).alias("bits"))
    whole = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for page, bits in pages.collect():
        whole[page * _PAGE // 8 : (page + 1) * _PAGE // 8] = np.frombuffer(bits, np.uint8)
    return counted.sparkSession.sparkContext.broadcast(whole)


def _count_words(texts: DataFrame, seed: int) -> DataFrame:
    """``key, lang, word, n`` of every word; ``key`` is its label."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, seed):
            n = np.bincount(part.numbers, minlength=len(part.labels))
            for lang, numbers in part.langs.items():
                own = np.fromiter(numbers.values(), np.int64, len(numbers))[1:]
                words = pa.array([part.texts[i] for i in own.tolist()], pa.binary()).cast(pa.string())
                columns = [pa.array(part.labels[own].view(np.int64)), pa.array([lang] * len(own), pa.string()), words, pa.array(n[own])]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "lang", "word", "n"])

    counted = texts.mapInArrow(count, "key long, lang string, word string, n long")
    same = F.struct("lang", "word")
    return counted.groupBy("key").agg(F.min(same).alias("first"), F.max(same).alias("last"), F.sum("n").alias("n"))


def _count_phrases(texts: DataFrame, seed: int, length: int, frequent: Broadcast, min_count: int) -> DataFrame:
    """``words, key, n`` of the phrases of ``length`` words that occur ``min_count`` times or more."""
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A power of four, so that the first and the second word have as many ranges each.
    bits = np.uint64(max(1, (2 * tasks - 1).bit_length() + 1 >> 1))
    fields = {"word": np.uint64, "count": np.int64, "target": np.int64, "first": np.int64}
    small = {"word": np.uint64, "count": np.int32, "target": np.int32, "first": np.int32}

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, seed):
            labels, n = part.labels[part.numbers], len(part.numbers) - length + 1
            if n < 1:
                continue
            whole = np.ones(n, bool)
            for i in range(length):
                whole &= part.numbers[i : i + n] > 0
            at = np.flatnonzero(whole)
            phrases = np.column_stack([labels[at + i] for i in range(length)])
            usual = _in_bitmap(frequent.value, _keys(phrases[:, 1:])) & _in_bitmap(frequent.value, _keys(phrases[:, :-1]))
            phrases, counts = sum_equal(phrases[usual], np.ones(int(usual.sum()), np.int64))
            span = (phrases[:, 0] >> (np.uint64(64) - bits) << bits) | (phrases[:, 1] >> (np.uint64(64) - bits))
            order = np.argsort(span, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(span[order])) + 1):
                if len(own):
                    automaton = PhraseAutomaton.build(phrases[own], counts[own])
                    columns = [pa.array([getattr(automaton, k).astype(t).tobytes()], pa.binary()) for k, t in small.items()]
                    yield pa.RecordBatch.from_arrays([pa.array([int(span[own[0]])]), *columns], names=["span", *small])

    def unite(group: pa.Table) -> pa.Table:
        found = []
        for row in group.to_pylist():
            arrays = {k: np.frombuffer(row[k], small[k]).astype(fields[k]) for k in fields}
            found.append(PhraseAutomaton(**arrays).phrases(length))
        phrases, counts = sum_equal(*(np.concatenate(x) for x in zip(*found, strict=True)))
        often = counts >= min_count
        phrases, counts = phrases[often], counts[often]
        words = pa.ListArray.from_arrays(
            pa.array(np.arange(len(phrases) + 1) * length, pa.int32()), pa.array(phrases.ravel().view(np.int64))
        )
        return pa.table([words, pa.array(_keys(phrases).view(np.int64)), pa.array(counts)], names=["words", "key", "n"])

    automata = texts.mapInArrow(shards, "span long, word binary, count binary, target binary, first binary")
    return automata.groupBy("span").applyInArrow(unite, "words array<long>, key long, n long")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _score(a: Column, left: Column, right: Column) -> Column:
    """Millionths of ``a * a / (left * right)``, rounded down; the products have up to 38 digits."""
    whole = lambda x: x.cast("decimal(19,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (whole(a) * whole(a)).cast("decimal(31,0)"), whole(left) * whole(right))


def set_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, min_count: int = 10,
                contained_percent: int = 50, k: int = 2000) -> DataFrame:
    """The ``k`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; phrases of 2 to ``longest`` words
    within a piece that occur ``min_count`` times take part. ``a`` counts the phrase, ``l`` and ``r`` the
    parts at the cut where they explain it best, ``n`` all words of the language. The score is
    ``a * a / (l * r)`` in millionths. A phrase is left out if a longer one that contains it occurs at
    least ``contained_percent`` as often. Null texts are empty, a null language is ``und``, repeated
    rows count as often as they occur, and other columns are not read. Ties go by ``a``, then by the phrase.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    for seed in range(10):
        words = _stored(_count_words(texts, seed), "phrase-words")
        if words.where("first != last").isEmpty():
            break
    else:
        raise RuntimeError("different words had the same label under every seed")
    counted = words.where(F.col("n") >= min_count).select(F.array("key").alias("words"), "key", "n")
    levels = [counted]
    for length in range(2, longest + 1):
        levels.append(_stored(_count_phrases(texts, seed, length, _bitmap(levels[-1]), min_count), "phrases"))
    parts = levels[0]
    for level in levels[1:]:
        parts = parts.unionByName(level)
    parts = parts.select("words", "n")
    candidates = parts.where(F.size("words") > 1)

    cuts = candidates.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.select("*", F.slice("words", F.lit(1), F.col("cut")).alias("left"), F.slice("words", F.col("cut") + 1, F.size("words")).alias("right"))
    known = lambda side, name: parts.select(F.col("words").alias(side), F.col("n").alias(name))
    cuts = cuts.join(known("left", "l"), "left").join(known("right", "r"), "right")
    lowest = F.min(F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r")).alias("lowest")
    scored = cuts.groupBy("words", "a").agg(lowest)

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: F.slice("words", start, size))))
    longer = candidates.where(F.size("words") > 2).select("n", F.explode(inner).alias("words"))
    longer = longer.groupBy("words").agg(F.max("n").alias("longer"))
    left = scored.join(longer, "words", "left").where(F.expr(f"longer IS NULL OR 100 * longer < {contained_percent} * a"))

    names = words.select(F.col("key").alias("label"), F.col("first.lang").alias("lang"), F.col("first.word").alias("word"))
    spelled = left.select("words", "a", "lowest", F.posexplode("words").alias("place", "label")).join(names, "label")
    spelled = spelled.groupBy("words", "a", "lowest").agg(
        F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled")
    ).select("lang", "a", "lowest.*", F.array_join("spelled.word", " ").alias("phrase"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    totals = words.groupBy(F.col("first.lang").alias("lang")).agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
