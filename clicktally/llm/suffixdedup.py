"""Removal of byte passages that stand earlier in a corpus, by merging sorted suffixes.

A byte goes if a string of :data:`LENGTH` bytes that covers it also starts earlier: in a document
with a smaller id, or before in the same one. Strings are judged on the input.

Sorting every suffix would multiply the input by its suffixes' length, so only anchored suffixes are
sorted. The anchor of a string is the place of its lowest-hashed gram of :data:`GRAM` bytes; equal
strings have equal anchors, and each place in a text belongs to one string and one anchor.

1. Anchors whose gram stands elsewhere too are candidates.
2. Tasks sort the suffixes at their candidates, leave out those that repeat one of their own, and
   send the others as front-coded runs: each suffix gives only what follows the prefix it shares
   with the one before it. Runs are compressed.
3. Receivers merge the runs with a loser tree. A match compares the lengths of known common
   prefixes first and reads bytes only beyond them. Neighbours that share a gram are then compared
   to the left of the anchor as well, which gives the exact repeated spans.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from clicktally.llm.textarrays import bound_batches, slices, span_hashes

LENGTH = 100
GRAM = 32
RUN_SUFFIXES = 100_000
SMALL_GROUP = 8
NO_ID = -(1 << 63)
_HEAD = struct.Struct("<BBBqqi")

Place = tuple[int, int, int]  # doc_id, hash of the text, byte offset of the anchor


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """``(text, anchor, first, last, gram hash)``: places of anchors, and of the strings they anchor.

    Offsets count from the start of the texts laid end to end. Every string of :data:`LENGTH` bytes
    that starts from ``first`` to ``last`` has this anchor.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),)
    starts = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(data, starts, starts + GRAM)
    lowest = (grams & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    width, wanted = 1, LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(lowest)]
    inside = np.flatnonzero(np.arange(len(lowest)) + LENGTH <= ends[owner])
    at = (lowest[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = owner[inside]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    return owner[first], at[first], inside[first], inside[last], grams[at[first]]


def shared_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differs = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differs.bit_length() + 7) // 8


def shared_suffix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if not n:
        return 0
    differs = int.from_bytes(a[len(a) - n :]) ^ int.from_bytes(b[len(b) - n :])
    return ((differs & -differs).bit_length() - 1) // 8 if differs else n


def write_run(suffixes: list[tuple[bytes, bytes, Place]]) -> bytes:
    """Front-code sorted ``(suffix, bytes before the anchor, place)``."""
    out, before = [], b""
    for suffix, left, place in suffixes:
        shared = shared_prefix(before, suffix)
        out += (_HEAD.pack(shared, len(suffix) - shared, len(left), *place), suffix[shared:], left)
        before = suffix
    return b"".join(out)


def read_run(run: bytes) -> Iterator[tuple[int, bytes, bytes, Place]]:
    """``(length shared with the suffix before, suffix, left, place)`` of a front-coded run."""
    at, suffix = 0, b""
    while at < len(run):
        shared, rest, left, *place = _HEAD.unpack_from(run, at)
        at += _HEAD.size
        suffix = suffix[:shared] + run[at : at + rest]
        at += rest
        yield shared, suffix, run[at : at + left], tuple(place)
        at += left


def merge_runs(runs: list[bytes]) -> Iterator[tuple[int, bytes, bytes, Place]]:
    """All suffixes of sorted runs in order, each with the length it shares with the one before.

    Every waiting suffix knows its common prefix with the last one put out. The longer of two such
    prefixes wins without a look at the bytes; equal ones are compared from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    sources = [read_run(r) for r in runs]
    heads = [next(s, None) for s in sources] + [None] * (size - len(runs))
    known = [0] * size
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser) of two runs' heads."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        x, y, start = heads[a][1], heads[b][1], known[a]
        shared = start + shared_prefix(x[start:], y[start:])
        if x[shared : shared + 1] <= y[shared : shared + 1]:
            known[b] = shared
            return a, b
        known[a] = shared
        return b, a

    tree = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        tree[node], losers[node] = play(tree[2 * node], tree[2 * node + 1])
    winner = tree[1] if size > 1 else 0
    while heads[winner] is not None:
        _, suffix, left, place = heads[winner]
        yield known[winner], suffix, left, place
        heads[winner] = following = next(sources[winner], None)
        known[winner] = following[0] if following else 0
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_spans(merged: Iterator[tuple[int, bytes, bytes, Place]]) -> Iterator[tuple[int, int, int, int]]:
    """``(doc_id, text hash, start, end)`` of bytes that stand earlier, from suffixes in order."""
    group: dict[tuple[bytes, bytes], list[Place]] = {}
    for shared, suffix, left, place in merged:
        if shared < GRAM and group:
            yield from _resolve(group)
            group = {}
        group.setdefault((suffix, left), []).append(place)
    if group:
        yield from _resolve(group)


def _resolve(group: dict[tuple[bytes, bytes], list[Place]]) -> Iterator[tuple[int, int, int, int]]:
    """Repeated spans among the places of one gram. Places with equal surroundings come together."""
    first: list[tuple[Place, bytes, bytes]] = []
    for (suffix, left), places in group.items():
        earliest = min(places)
        first.append((earliest, suffix, left))
        for doc, text, at in places:
            if (doc, text, at) != earliest:
                yield doc, text, at - len(left), at + len(suffix)
    if len(first) == 1:
        return
    first.sort()
    if len(first) <= SMALL_GROUP:
        for i, ((doc, text, at), suffix, left) in enumerate(first):
            for _, other, other_left in first[:i]:
                right, back = shared_prefix(suffix, other), shared_suffix(left, other_left)
                if right + back >= LENGTH:
                    yield doc, text, at - back, at + right
        return
    for back in range(LENGTH - GRAM + 1):  # strings that start so many bytes before the anchor
        seen: set[bytes] = set()
        for (doc, text, at), suffix, left in first:
            if back <= len(left) and LENGTH - back <= len(suffix):
                string = left[len(left) - back :] + suffix[: LENGTH - back]
                if string in seen:
                    yield doc, text, at - back, at - back + LENGTH
                seen.add(string)


def _utf8(texts: list[str]) -> list[bytes]:
    return [t.encode("utf-8", "replace") for t in texts]


def _pack_run(run: bytes) -> bytes:
    return len(run).to_bytes(8, "little") + pa.compress(run, codec="zstd", asbytes=True)


def _unpack_run(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)


def _batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))


_SPAN = {"doc_id": pa.int64(), "tie": pa.int64(), "start": pa.int32(), "end": pa.int32()}
_SENT = {"part": pa.int32(), "run": pa.binary()} | _SPAN


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The grams of each document's anchors, a gram that repeats in it twice."""
    for batch in batches:
        ids = batch.column(0)
        for first, texts in slices(batch.column(1)):
            owner, *_, grams = anchors(_utf8(texts))
            order = np.lexsort((grams, owner))
            owner, grams = owner[order], grams[order]
            third = np.zeros(len(owner), bool)
            third[2:] = (owner[2:] == owner[:-2]) & (grams[2:] == grams[:-2])
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[~third].view(np.int64)), ids.take(pa.array(first + owner[~third]))], names=["gram", "doc_id"]
            )


def _send(parts: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted runs for each receiver, and the spans that repeat inside a run."""
        held: dict[int, dict[tuple[bytes, bytes], Place]] = defaultdict(dict)
        size = 0
        spans: list[tuple] = []
        for batch in batches:
            ids, ties = (batch.column(name).to_pylist() for name in ("_key", "_tie"))
            candidates = batch.column("_grams")
            for row, texts in slices(batch.column("text")):
                encoded = _utf8(texts)
                owner, at, first, last, grams = anchors(encoded)
                wanted = candidates.slice(row, len(texts))
                lists = [np.unique(np.array(x.as_py() or [], np.int64).view(np.uint64)) for x in wanted]
                begins = np.cumsum([0] + [len(t) for t in encoded])
                edges = np.searchsorted(owner, np.arange(len(texts) + 1))
                for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    doc, text, begin = ids[row + i], encoded[i], int(begins[i])
                    chosen = np.arange(a, b)[np.isin(grams[a:b], lists[i])]
                    for x, p, q, gram in zip(*((v[chosen]).tolist() for v in (at - begin, first - begin, last - begin, grams)), strict=True):
                        key, place = (text[x : q + LENGTH], text[p:x]), (doc, ties[row + i], x)
                        own = held[gram % parts]
                        if (other := own.setdefault(key, place)) != place:
                            own[key], later = min(place, other), max(place, other)
                            spans.append((later[0], later[1], later[2] - len(key[1]), later[2] + len(key[0])))
                        else:
                            size += 1
                    if size >= RUN_SUFFIXES:
                        yield _batch(_sorted_runs(held) + _united_spans(spans, parts), _SENT)
                        held, size, spans = defaultdict(dict), 0, []
        yield _batch(_sorted_runs(held) + _united_spans(spans, parts), _SENT)

    return runs


def _united_spans(spans: list[tuple[int, int, int, int]], parts: int) -> list[tuple]:
    """Rows of the spans, those of a document that overlap as one."""
    out: list[tuple] = []
    for doc, tie, start, end in sorted(spans):
        if out and out[-1][2:4] == (doc, tie) and start <= out[-1][5]:
            out[-1] = (*out[-1][:5], max(end, out[-1][5]))
        else:
            out.append((doc % parts, None, doc, tie, start, end))
    return out


def _sorted_runs(held: dict[int, dict[tuple[bytes, bytes], Place]]) -> list[tuple]:
    return [
        (part, _pack_run(write_run(sorted((*key, place) for key, place in own.items()))), None, None, None, None)
        for part, own in held.items()
    ]


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each part; pass on spans that are known already."""
    runs: dict[int, list[bytes]] = defaultdict(list)
    for batch in batches:
        own = batch.filter(batch.column("run").is_valid())
        for part, run in zip(own.column("part").to_pylist(), own.column("run").to_pylist(), strict=True):
            runs[part].append(run)
        yield batch.filter(batch.column("run").is_null()).select(list(_SPAN))
    for part in list(runs):
        rows = []
        for span in repeated_spans(merge_runs([_unpack_run(r) for r in runs.pop(part)])):
            rows.append(span)
            if len(rows) == 100_000:
                yield _batch(rows, _SPAN)
                rows = []
        yield _batch(rows, _SPAN)


@F.arrow_udf(ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())])))
def _unite(found: pa.Array) -> pa.Array:
    """Spans in order, overlapping and touching ones as one."""
    out = []
    for spans in found:
        united: list[dict] = []
        for a, b in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
            if united and a <= united[-1]["end"]:
                united[-1]["end"] = max(b, united[-1]["end"])
            else:
                united.append({"start": a, "end": b})
        out.append(united)
    return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


def _pieces(text: pa.Scalar, spans: pa.Scalar) -> list[bytes]:
    data, at, out = (text.as_py() or "").encode("utf-8", "replace"), 0, []
    for span in spans.as_py() or []:
        out.append(data[at : span["start"]])
        at = span["end"]
    return [*out, data[at:]]


@F.arrow_udf(BinaryType())
def kept_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The UTF-8 bytes of each text outside its spans."""
    return pa.array([b"".join(_pieces(*row)) for row in zip(texts, spans, strict=True)], pa.binary())


@F.arrow_udf(StringType())
def kept_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The characters of each text that lie wholly outside its spans; a null text stays null."""
    return pa.array([
        "".join(p.decode("utf-8", "ignore") for p in _pieces(text, own)) if text.is_valid else None
        for text, own in zip(texts, spans, strict=True)
    ], pa.string())


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``repeated_spans``: the byte ranges of each text that stand earlier.

    A null or empty text has none. Of rows with equal ``doc_id``, the one with the smaller text hash
    is the earlier; rows equal in both are one document and get the same spans. A null ``doc_id`` is
    smaller than any other.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    by_gram = Window.partitionBy("gram")
    grams = rows.mapInArrow(_grams, "gram long, doc_id long")
    shared = grams.withColumn("n", F.count("*").over(by_gram)).where("n > 1")
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    wanted = shared.groupBy(key.alias("_key")).agg(F.collect_set("gram").alias("_grams"))
    # Both joins below deal out the same rows by the same key, so the texts are shuffled once.
    keyed = docs.withColumns({"_key": key, "_tie": F.xxhash64("text")})
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = keyed.join(wanted, "_key").mapInArrow(_send(parts), "part int, run binary, doc_id long, tie long, start int, end int")
    spans = sent.repartition("part").mapInArrow(_merge, "doc_id long, tie long, start int, end int")
    spans = spans.groupBy(F.col("doc_id").alias("_key")).agg(F.collect_list(F.struct("tie", "start", "end")).alias("_spans"))
    own = F.filter("_spans", lambda s: s["tie"] == F.col("_tie"))
    return keyed.join(spans, "_key", "left").select(*[keyed[c] for c in docs.columns if c != "repeated_spans"], _unite(own).alias("repeated_spans"))
