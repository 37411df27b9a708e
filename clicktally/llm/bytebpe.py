"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens. The first tier is a minimal perfect hash over the vocabulary: a
pre-token that is a vocabulary entry gets its id from one probe. The second tier takes the others:
their bytes form a linked list, and a heap gives the adjacent pair with the lowest rank until no
pair is in the vocabulary.

Each task works on the distinct pre-tokens of a slice of texts, and remembers a bounded number of
encoded pre-tokens. Nothing is shuffled.
"""

from __future__ import annotations

import base64
import functools
import heapq
from collections.abc import Callable
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.textarrays import bound_batches, code_points, slices, span_hashes

OTHER, LETTER, NUMBER, SPACE = range(4)
REMEMBERED = 1_000_000
LONG_PRE_TOKEN = 32


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    table = np.zeros(0x110000, np.uint8)
    for first in range(0, 0x110000, 0x10000):
        block = "".join(map(chr, range(first, first + 0x10000)))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
            for m in regex.finditer(pattern, block):
                table[first + m.start() : first + m.end()] = kind
    return table


def pre_token_starts(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pre-tokens start; each ends where the next one starts.

    The split is that of the pattern
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``:
    runs of one class, a plain space joined to the run after it, and contractions cut off.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = _classes()[points]
    start = np.ones(n + 1, bool)
    start[1:n] = kind[1:] != kind[:-1]
    text_start = np.zeros(n + 1, bool)
    text_start[bounds] = True
    start |= text_start
    # The last white space before a word stands alone or, if it is a plain space, leads the word.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~text_start[1:n])
    start[last] = True
    start[last[points[last] == 32] + 1] = False
    quote = np.flatnonzero((points == 39) & start[:n])
    if len(quote):
        ahead = np.append(points, np.zeros(3, np.uint32))
        stop = np.append(text_start, [True, True])
        one, two = ahead[quote + 1], ahead[quote + 2]
        single = np.isin(one, [ord(c) for c in "stmd"]) & ~stop[quote + 1]
        double = np.isin(one * 128 + two, [ord(a) * 128 + ord(b) for a, b in ("re", "ve", "ll")]) & (two < 128)
        double &= ~stop[quote + 1] & ~stop[quote + 2]
        start[quote[single | double] + 1] = False
        start[quote[single] + 2] = True
        start[quote[double] + 3] = True
    return np.flatnonzero(start[:n])


def _pre_token_keys(joined: str, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key for every pre-token.

    Sums of powers are fast, but there are different long texts of few letters with equal sums. Long
    pre-tokens are rare, and get the hash of their bytes.
    """
    keys = span_hashes(points, starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_PRE_TOKEN).tolist():
        keys[i] = xxhash.xxh3_64_intdigest(joined[starts[i] : ends[i]].encode("utf-8", "surrogatepass"))
    return keys


class PieceMemory:
    """The ids of pre-tokens met before: sorted keys, and where the ids of each one lie in one array."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def __len__(self) -> int:
        return max(len(self.keys), len(self.ids) // 4)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each key, and whether it is there."""
        at = np.searchsorted(self.keys, keys)
        inside = at < len(self.keys)
        inside[inside] = self.keys[at[inside]] == keys[inside]
        return at, inside

    def add(self, keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Remember new keys, with the ids of all of them one after another."""
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        first = len(self.ids) + np.cumsum(sizes) - sizes
        self.keys = np.insert(self.keys, at, keys[order])
        self.first = np.insert(self.first, at, first[order])
        self.size = np.insert(self.size, at, sizes[order])
        self.ids = np.append(self.ids, ids)


def encode_slice(
    texts: list[str], encode_new: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], known: PieceMemory
) -> list[np.ndarray]:
    """The ids of every text.

    ``encode_new`` encodes distinct pre-tokens: it gives all their ids, and how many each has.
    ``known`` remembers them.
    """
    joined, points, bounds = code_points(texts)
    starts = pre_token_starts(points, bounds)
    if not len(starts):
        return [np.zeros(0, np.uint32) for _ in texts]
    ends = np.append(starts[1:], len(points))
    codes, keys = pd.factorize(_pre_token_keys(joined, points, starts, ends), sort=True)
    if len(known) > REMEMBERED:
        known.clear()
    at, inside = known.find(keys)
    if not inside.all():
        first = np.zeros(len(keys), np.int64)
        first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
        new = first[~inside]
        pieces = [joined[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
        known.add(keys[~inside], *encode_new(pieces))
        at, _ = known.find(keys)
    each = known.size[at][codes]
    before = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(each, out=before[1:])
    ids = known.ids[np.repeat(known.first[at][codes] - before[:-1], each) + np.arange(before[-1])]
    return np.split(ids, before[np.searchsorted(starts, bounds[1:-1])])


def read_ranks(path: str) -> list[bytes]:
    """Vocabulary entries by id, from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class PerfectHash:
    """A minimal perfect hash from ``n`` byte strings to ``0 .. n - 1`` slots.

    Strings fall into buckets; each bucket has a seed that sends its strings to free slots. The
    largest buckets choose first. One slot array holds the strings' ids, and a final comparison
    tells strings that are not in the vocabulary.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.n = tokens, len(tokens)
        self.buckets = self.n // 4 + 1
        self.seeds = np.zeros(self.buckets, np.uint64)
        self.ids = np.full(self.n, -1, np.int64)
        hashes = self._hash(tokens)
        groups: dict[int, list[int]] = {}
        for i, bucket in enumerate((hashes % np.uint64(self.buckets)).tolist()):
            groups.setdefault(bucket, []).append(i)
        free = np.ones(self.n, bool)
        for bucket, members in sorted(groups.items(), key=lambda g: -len(g[1])):
            own, first, tries = hashes[members], 0, 16
            while True:
                seeds = np.arange(first, first + tries, dtype=np.uint64)
                slots = self._slot(own[None, :], seeds[:, None])
                fits = free[slots].all(axis=1)
                if len(members) > 1:
                    fits &= (np.diff(np.sort(slots, axis=1), axis=1) != 0).all(axis=1)
                if fits.any():
                    pick = int(np.argmax(fits))
                    break
                first, tries = first + tries, min(2 * tries, 8192)
            self.seeds[bucket] = seeds[pick]
            self.ids[slots[pick]] = members
            free[slots[pick]] = False

    @staticmethod
    def _hash(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))

    def _slot(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        x = hashes ^ (seeds * np.uint64(0x9E3779B97F4A7C15))
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((x >> np.uint64(20)) % np.uint64(self.n)).astype(np.int64)

    def find(self, keys: list[bytes]) -> list[int]:
        """The id of each string, or -1."""
        hashes = self._hash(keys)
        ids = self.ids[self._slot(hashes, self.seeds[(hashes % np.uint64(self.buckets)).astype(np.int64)])].tolist()
        return [i if self.tokens[i] == key else -1 for i, key in zip(ids, keys, strict=True)]


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: always the adjacent pair with the lowest rank merges, leftmost first."""
    n = len(piece)
    end = list(range(1, n + 1))  # where the part that starts here ends; 0 once it is merged away
    before = list(range(-1, n - 1))
    heap = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := piece[i : i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, to = heapq.heappop(heap)
        mid = end[i]
        if not mid or mid >= n or end[mid] != to:
            continue  # one of the two parts has changed since
        end[i], end[mid] = to, 0
        if to < n:
            before[to] = i
            if (rank := ranks.get(piece[i : end[to]])) is not None:
                heapq.heappush(heap, (rank, i, end[to]))
        if (left := before[i]) >= 0 and (rank := ranks.get(piece[left:to])) is not None:
            heapq.heappush(heap, (rank, left, to))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i : end[i]]])
        i = end[i]
    return out


class ByteBpe:
    """Encoder and decoder of one vocabulary. Every single byte must be an entry."""

    def __init__(self, perfect_hash: PerfectHash):
        self.perfect_hash = perfect_hash
        self.tokens = perfect_hash.tokens
        self.ranks = {t: i for i, t in enumerate(self.tokens)}
        self.known = PieceMemory()

    def _encode_new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        keys = [p.encode("utf-8", "replace") for p in pieces]
        whole = self.perfect_hash.find(keys)
        ids = [(i,) if i >= 0 else merge_bytes(key, self.ranks) for i, key in zip(whole, keys, strict=True)]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return encode_slice(texts, self._encode_new, self.known)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_codecs: dict[int, ByteBpe] = {}


def _codec(vocabulary: Broadcast) -> ByteBpe:
    """This worker's codec of a vocabulary; the one of an earlier vocabulary is let go."""
    if (key := id(vocabulary.value)) not in _codecs:
        _codecs.clear()
        _codecs[key] = ByteBpe(vocabulary.value)
    return _codecs[key]


def _share(spark: SparkSession, vocabulary: str) -> Broadcast:
    bound_batches(spark)
    return spark.sparkContext.broadcast(PerfectHash(read_ranks(vocabulary)))


def codec_columns(spark: SparkSession, vocabulary: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """``(encode, decode)`` column functions for the rank file ``vocabulary``.

    ``encode`` turns text into binary: the ids as little-endian unsigned 32-bit integers; null and
    empty text give no ids. ``decode`` turns such ids back into the text's UTF-8 bytes. The
    vocabulary, of fixed size, is read and hashed here and broadcast.
    """
    shared = _share(spark, vocabulary)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec, out = _codec(shared), []
        for _, part in slices(texts):
            out += [ids.astype("<u4").tobytes() for ids in codec.encode(part)]
        return pa.array(out, pa.binary())

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        codec = _codec(shared)
        return pa.array([codec.decode(np.frombuffer(x.as_py() or b"", "<u4")) for x in ids], pa.binary())

    return encode.asNondeterministic(), decode


def round_trip_column(spark: SparkSession, vocabulary: str) -> Callable[[Column], Column]:
    """A column function that encodes text and decodes the ids: a struct ``(ids, decoded)``.

    Both are as :func:`codec_columns` gives them. One Python worker per task does both steps, where
    two columns would need two workers, each with its own vocabulary.
    """
    shared = _share(spark, vocabulary)

    @F.arrow_udf("ids binary, decoded binary")
    def round_trip(texts: pa.Array) -> pa.Array:
        codec, encoded, decoded = _codec(shared), [], []
        for _, part in slices(texts):
            for ids in codec.encode(part):
                encoded.append(ids.astype("<u4").tobytes())
                decoded.append(codec.decode(ids))
        return pa.StructArray.from_arrays([pa.array(encoded, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return round_trip.asNondeterministic()
