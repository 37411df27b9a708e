"""Near-duplicate passages across documents, by compact windows of min-hashes.

Every passage of :data:`WORDS` words has a minimum of each hash function over its five-word
shingles. In the Cartesian tree of a text's hashes, all passages with the same lowest common node
share that minimum, so a compact window - the range of their starts - stands for all of them.
Windows of two hash functions are intersected inside the text; each intersection is one row.

Documents whose rows have equal minima are candidates. Each is first compared with the document with
the smallest id in which the pair of minima stands. Shingle sets verify each candidate, for every start
in its window: of a passage with an edit, often only a few alignments are close enough.

Later documents can be close to each other and not to that first one. So windows that are no copies of
it meet again by their key (:func:`later_links`). Of two close passages with equal minima, either one
is linked to the other, or both are linked to the same third one; copies are not linked with each other.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.textarrays import SLICE_CHARS, bound_batches, code_points, lower_ascii, mix, slices, span_hashes, word_spans

WORDS = 50
SHINGLE = 5
SIMILARITY = 0.8
HASH_PAIRS = 4
_STARTS = WORDS - SHINGLE + 1


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word shingles, and where those of each text start."""
    _, points, bounds = code_points(texts)
    starts, ends, words = word_spans(points, bounds)
    hashes = span_hashes(lower_ascii(points), starts, ends)
    stops = np.cumsum(words)
    place = np.arange(len(hashes))
    owner = np.repeat(np.arange(len(texts)), words)
    place = place[place + SHINGLE <= stops[owner]] if len(hashes) else place
    counts = np.maximum(words - SHINGLE + 1, 0)
    return span_hashes(hashes, place, place + SHINGLE), np.append(0, np.cumsum(counts))


def _lowest(values: np.ndarray) -> np.ndarray:
    """The place of the lowest value among each :data:`_STARTS` neighbours; the first of equal ones."""
    low = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    width = 1
    while width < _STARTS:
        step = min(width, _STARTS - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text, key, first start, last start, anchor)`` of the intersected windows.

    A text that repeats a passage has its keys at each place.
    Starts and anchors count shingles from the start of the text.
    """
    return hash_windows(*shingles(texts))


def hash_windows(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The :func:`windows` of texts whose shingles have these hashes."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    start = np.arange(max(len(hashes) - _STARTS + 1, 0))
    start = start[owner[start] == owner[start + _STARTS - 1]]
    found = []
    for pair in range(HASH_PAIRS if len(start) else 0):
        salts = [np.uint64((2 * pair + i + 1) * 0x9E3779B97F4A7C15 % 2**64) for i in (0, 1)]
        a, b = (_lowest(mix(hashes ^ salt))[start] for salt in salts)
        new = np.ones(len(start), bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (owner[start[1:]] != owner[start[:-1]])
        key = mix(mix(hashes[a[new]] ^ salts[0]) + hashes[b[new]])
        last = start[np.append(np.flatnonzero(new)[1:], len(start)) - 1]
        found.append((owner[start[new]], key, start[new], last, a[new]))
    if not found:
        none = np.zeros(0, np.int64)
        return none, np.zeros(0, np.uint64), none, none, none
    text, key, first, last, anchor = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((first, key, text))
    return text[order], key[order], *((place - bounds[text])[order] for place in (first, last, anchor))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per window. Its place holds the anchor and, in six bits each, how far before it the starts begin and end.

    The id comes last: so what neighbouring rows have in common is in one piece, and shuffles compress it well.
    """
    for batch in batches:
        for row, texts in slices(batch.column(1)):
            text, key, first, last, anchor = windows(texts)
            yield pa.RecordBatch.from_arrays([
                pa.array(key.view(np.int64)), pa.array(anchor << 12 | anchor - first << 6 | anchor - last),
                batch.column(0).take(pa.array(row + text)),
            ], names=["key", "place", "doc_id"])


_PASSAGE = (
    "doc_id long, start_word int, end_word int, match_doc_id long, match_start_word int, match_end_word int, similarity double"
)
_CHECKED = f"key long, {_PASSAGE}, states binary, shingles binary"


class SlidingLikeness:
    """The Jaccard similarity of the shingles of two passages, kept current while both move on by one.

    A start before the text, or an end after it, leaves a shorter passage.
    """

    def __init__(self, own: np.ndarray, other: np.ndarray):
        self.hashes = own.tolist(), other.tolist()
        self.starts = (-1, -1)
        self.counts: tuple[Counter, Counter] = Counter(), Counter()
        self.distinct, self.common = [0, 0], 0

    def _count(self, side: int, place: int, change: int) -> None:
        if not 0 <= place < len(self.hashes[side]):
            return
        value, counts = self.hashes[side][place], self.counts[side]
        counts[value] += change
        if counts[value] == (change > 0):  # the first one came, or the last one left
            self.distinct[side] += change
            self.common += change * (self.counts[1 - side][value] > 0)

    def at(self, start: int, match_start: int) -> float:
        starts = start, match_start
        if starts == (self.starts[0] + 1, self.starts[1] + 1) and self.distinct[0]:
            for side, place in enumerate(starts):
                self._count(side, place - 1, -1)
                self._count(side, place + _STARTS - 1, 1)
        else:
            self.counts = tuple(Counter(h[max(s, 0) : max(s + _STARTS, 0)]) for h, s in zip(self.hashes, starts, strict=True))
            self.distinct = [len(c) for c in self.counts]
            self.common = len(self.counts[0].keys() & self.counts[1].keys())
        self.starts = starts
        return self.common / max(sum(self.distinct) - self.common, 1)


def alignments(first: np.ndarray, last: np.ndarray, match: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every start in the windows with the start of its match, each pair once and in order."""
    size = last - first + 1
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    # A match may start up to a passage before its text; both places fit into one integer.
    pairs = np.unique((np.repeat(first, size) + step << 32) + np.repeat(match, size) + step + WORDS)
    return pairs >> 32, (pairs & 0xFFFFFFFF) - WORDS


def equal_passages(own: np.ndarray, start: np.ndarray, other: np.ndarray, match_start: np.ndarray) -> np.ndarray:
    """Whether the whole passages at each two starts have the same shingles in the same order."""
    inside = (start + _STARTS <= len(own)) & (match_start >= 0) & (match_start + _STARTS <= len(other))
    a, b = start[inside], match_start[inside]
    inside[inside] = span_hashes(own, a, a + _STARTS) == span_hashes(other, b, b + _STARTS)
    return inside


def aligned_windows(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, last start and the first one's match, from the numbers that :func:`repeated_passages` packs."""
    first = places >> 35
    return first, first + (places & 63), (places >> 7 & (1 << 28) - 1) - WORDS


def between_places(text: str, starts: list[int]) -> str:
    """The text from the first word of the first passage to the last word of the last one.

    Empty if the text has no such words, as when different texts share an id.
    """
    _, points, bounds = code_points([text])
    first, end, _ = word_spans(points, bounds)
    first, end = first[min(starts) :], end[: max(starts) + WORDS]
    return text[first[0] : end[-1]] if len(first) else ""


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text, which takes a third less room in a shuffle than its own compression of whole blocks."""
    for batch in batches:
        texts = [zlib.compress(text, 1) for text in batch.column(1).cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=batch.schema.names)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave only what the passages need of each text that travels to its match."""
    for batch in batches:
        texts = []
        for places, text in zip(batch.column(2), batch.column(3), strict=True):
            first, last, _ = aligned_windows(places.values.to_numpy())
            text = between_places(zlib.decompress(text.as_py()).decode(), [*first.tolist(), *last.tolist()])
            texts.append(zlib.compress(text.encode(), 1))
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.binary())], names=batch.schema.names)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Check the aligned passages of each pair of documents, and unite those that overlap.

    Windows that other documents share too follow as rows of their own, unless they are copies of the match.
    """
    names = [part.split()[0] for part in _CHECKED.split(", ")]
    for batch in batches:
        bounds_of = batch.column(2).offsets.to_numpy()
        places = aligned_windows(batch.column(2).values.to_numpy())
        shared = (batch.column(2).values.to_numpy() & 64) > 0
        out: list[tuple] = []
        again: list[tuple] = []
        for row in range(batch.num_rows):
            doc, match, *packed = (batch.column(c)[row].as_py() for c in (0, 1, 3, 4))
            first, last, match_start = (place[bounds_of[row] : bounds_of[row + 1]] for place in places)
            hashes, bounds = shingles([zlib.decompress(text).decode() for text in packed])
            cut = int(first.min())
            own, other = hashes[: bounds[1]], hashes[bounds[1] :]
            passages: list[list] = []
            start_at, match_at = alignments(first, last, match_start)
            found = equal_passages(own, start_at - cut, other, match_at).astype(float)
            edited = np.flatnonzero(found == 0)
            if len(edited):
                sliding = SlidingLikeness(own, other)
                # Along one alignment after another, so that most passages follow their neighbour.
                for i in edited[np.lexsort((start_at[edited], (match_at - start_at)[edited]))].tolist():
                    found[i] = sliding.at(int(start_at[i]) - cut, int(match_at[i]))
            window = shared[bounds_of[row] : bounds_of[row + 1]]
            if window.any() and (found < 1).any():
                best = np.zeros(len(own))
                inside = start_at - cut < len(own)
                np.maximum.at(best, start_at[inside] - cut, found[inside])
                again.append((doc, cut, own, np.unique(first[window] - cut << 6 | last[window] - first[window]), best))
            near = found >= SIMILARITY
            for start, match_start, likeness in zip(start_at[near].tolist(), match_at[near].tolist(), found[near].tolist(), strict=True):
                if passages and start + _STARTS <= passages[-1][1] and match_start + _STARTS <= passages[-1][3]:
                    continue
                if passages and start <= passages[-1][1] and passages[-1][2] <= match_start <= passages[-1][3]:
                    last = passages[-1]
                    last[1], last[3], last[4] = start + _STARTS, max(last[3], match_start + _STARTS), min(last[4], likeness)
                else:
                    passages.append([start, start + _STARTS, max(match_start, 0), match_start + _STARTS, likeness])
            more = SHINGLE - 1
            out += [(doc, a, b + more, match, c, min(d, len(other)) + more, s) for a, b, c, d, s in passages]
        columns = list(zip(*out, strict=True)) or [[]] * 7
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
        columns = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        none = pa.nulls(len(out), pa.binary())
        yield pa.RecordBatch.from_arrays([columns[0], *columns, none, none], names=names)
        rows = _open_windows(again)
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        key, doc, first, anchor, states, hashes = (
            pa.array(c, k) for c, k in zip(columns, (pa.int64(), *kinds[:3], pa.binary(), pa.binary()), strict=True)
        )
        none = [pa.nulls(len(rows), kind) for kind in kinds[3:]]
        yield pa.RecordBatch.from_arrays([key, doc, first, anchor, *none, states, hashes], names=names)


def _open_windows(texts: list[tuple]) -> list[tuple]:
    """``(key, doc_id, first start, anchor, states, hashes)`` of the windows that are no copies of their match.

    A start's state is 0 if its passage is not close to the match, 1 if it is, and 2 if it is a copy.
    """
    out = []
    while texts:
        size = np.cumsum([len(text[2]) for text in texts])
        n = max(int(np.searchsorted(size, SLICE_CHARS)), 1)
        part, texts = texts[:n], texts[n:]
        hashes = np.concatenate([text[2] for text in part])
        owner, key, first, last, anchor = hash_windows(hashes, np.append(0, size[:n]))
        asked = np.concatenate([i << 40 | text[3] for i, text in enumerate(part)])
        for i in np.flatnonzero(np.isin(owner << 40 | first << 6 | last - first, asked)).tolist():
            doc, cut, own, _, best = part[owner[i]]
            a, b = int(first[i]), int(last[i]) + 1
            states = (best[a:b] >= SIMILARITY).astype(np.uint8) + (best[a:b] >= 1)
            if states.min() < 2:
                hashed = own[a : b + _STARTS - 1].astype(np.uint32).tobytes()
                out.append((int(key[i].view(np.int64)), doc, a + cut, int(anchor[i]) + cut, states.tobytes(), hashed))
    return out


def _passages_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(batch.column("states").is_null())
        yield pa.RecordBatch.from_arrays(batch.columns[1:8], names=batch.schema.names[1:8])


def _likeness(sets: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity of each two sets: sorted rows, filled up with different negative numbers."""
    out = np.zeros(len(a))
    for i in range(0, len(a), 50_000):
        x, y = a[i : i + 50_000], b[i : i + 50_000]
        both = np.sort(np.concatenate([sets[x], sets[y]], axis=1), axis=1)
        common = ((both[:, 1:] == both[:, :-1]) & (both[:, 1:] >= 0)).sum(axis=1)
        out[i : i + 50_000] = common / (sizes[x] + sizes[y] - common)
    return out


def close_sets(group: np.ndarray, doc: np.ndarray, is_open: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links ``(row, row, similarity)`` between close rows of ``values``, as sets, of one group and different documents.

    Rows that are not open are taken as linked to one row elsewhere. Two close rows are linked, or both are linked
    to the same third one, or a copy of one of them is linked to the other. Close sets have one of their rarest values in common, so only rows that share one of these are compared.
    """
    _, value, count = np.unique(group[:, None] << 32 | values, return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    sets = np.sort(rank[value.reshape(values.shape)], axis=1)
    again = np.zeros(sets.shape, bool)
    again[:, 1:] = sets[:, 1:] == sets[:, :-1]
    sizes = sets.shape[1] - again.sum(axis=1)
    # Two sets of sizes m and n are close if they share t / (1 + t) * (m + n) values or more.
    smallest = np.full(group.max() + 1, sets.shape[1])
    np.minimum.at(smallest, group, sizes)
    other = np.maximum(smallest[group], np.ceil(SIMILARITY * sizes - 1e-9))
    prefix = sizes - np.ceil(SIMILARITY / (1 + SIMILARITY) * (sizes + other) - 1e-9) + 1
    row, place = np.nonzero(~again & (np.cumsum(~again, axis=1) <= prefix[:, None]))
    token = sets[row, place]
    sets[again] = -1
    order = np.lexsort((doc[row], token))
    row, token = row[order], token[order]
    waits = is_open[row]
    found: list[tuple] = []
    while len(row):
        new = np.append(True, token[1:] != token[:-1])
        starts = np.flatnonzero(new)
        part = np.cumsum(new) - 1
        # Lists without an open row, or with one document only, have nothing to link.
        ends = np.append(starts[1:], len(row)) - 1
        useful = (np.logical_or.reduceat(waits, starts) & (doc[row[starts]] != doc[row[ends]]))[part]
        if not useful.all():
            row, token, waits = row[useful], token[useful], waits[useful]
            continue
        at = np.flatnonzero(waits)
        lead = at[np.unique(part[at], return_index=True)[1]]
        leader = row[lead][part]
        likeness = _likeness(sets, sizes, leader, row)
        near = (likeness >= SIMILARITY) & (doc[leader] != doc[row])
        found.append((leader[near], row[near], likeness[near]))
        # Copies of the leader in its own document are close to the same rows: one link is enough for each.
        copies = (likeness == 1) & (doc[leader] == doc[row])
        at = np.flatnonzero(near)
        partner = np.full(len(starts), -1)
        partner[part[at][::-1]] = at[::-1]
        linked = np.flatnonzero(copies & (partner[part] >= 0) & (row != leader))
        found.append((row[linked], row[partner[part[linked]]], likeness[partner[part[linked]]]))
        if len(found) == 2:
            # Rows linked to the same one need no link with each other. The larger such part of a list can rest.
            resting = np.bincount(part, near | copies) >= np.bincount(part, ~is_open[row])
            waits = np.where(resting[part], ~near, is_open[row])
        waits = waits & (likeness < 1)
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Windows in tables that hold all rows of their keys; the batches come in order of the keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        batch = batch.filter(batch.column("states").is_valid())
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) >= 5000:
            table = pa.Table.from_batches(held)
            key = table.column("key").to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _runs(doc: np.ndarray, start: np.ndarray, match: np.ndarray, match_start: np.ndarray, likeness: np.ndarray) -> tuple:
    """Unite neighbouring starts of one alignment, and leave out what a longer passage of the same two documents covers."""
    shift = match_start - start
    order = np.lexsort((start, shift, match, doc))
    doc, start, match, shift, likeness = (x[order] for x in (doc, start, match, shift, likeness))
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (match[1:] != match[:-1]) | (shift[1:] != shift[:-1]) | (start[1:] > start[:-1] + 1)
    at = np.flatnonzero(new)
    last = start[np.append(at[1:], len(doc)) - 1]
    doc, start, match, shift, likeness = doc[at], start[at], match[at], shift[at], np.minimum.reduceat(likeness, at)
    order = np.lexsort((-last, start, match, doc))
    doc, start, last, match, shift, likeness = (x[order] for x in (doc, start, last, match, shift, likeness))
    new = np.append(True, (doc[1:] != doc[:-1]) | (match[1:] != match[:-1]))
    reach = np.maximum.accumulate((np.cumsum(new) << 32) + last)
    keep = np.append(True, reach[1:] > reach[:-1])
    return tuple(x[keep] for x in (doc, start, last + WORDS, match, start + shift, last + shift + WORDS, likeness))


def later_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Close passages of later documents, from windows in order of their keys."""
    for table in _whole_keys(batches):
        key, doc = table.column("key").to_numpy(), table.column("doc_id").to_numpy()
        begin = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        several = np.minimum.reduceat(doc, begin) < np.maximum.reduceat(doc, begin)
        several = np.repeat(several, np.diff(np.append(begin, len(key))))
        if not several.any():
            continue
        table = table.filter(pa.array(several))
        doc, first, anchor = (table.column(c).to_numpy().astype(np.int64) for c in ("doc_id", "start_word", "end_word"))
        key = np.unique(key[several], return_inverse=True)[1]
        states, hashes = table.column("states").to_pylist(), table.column("shingles").to_pylist()
        many = np.array([len(s) for s in states])
        begin = np.cumsum([0] + [len(h) // 4 for h in hashes])
        state, flat = np.frombuffer(b"".join(states), np.uint8), np.frombuffer(b"".join(hashes), np.uint32)
        row = np.repeat(np.arange(len(many)), many)
        step = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
        back = (anchor - first)[row] - step
        found = []
        for distance in range(_STARTS):
            at = np.flatnonzero((back == distance) & (state < 2))
            group = key[row[at]]
            useful = (np.bincount(group, minlength=len(many)) > 1) & (np.bincount(group, state[at] == 0, len(many)) > 0)
            at = at[useful[group]]
            if not len(at):
                continue
            r, s = row[at], step[at]
            values = flat[(begin[r] + s)[:, None] + np.arange(_STARTS)].astype(np.int64)
            a, b, likeness = close_sets(key[r], doc[r], state[at] == 0, values)
            a, b = np.where(doc[r[a]] > doc[r[b]], (a, b), (b, a))
            start = first[r] + s
            found.append((doc[r[a]], start[a], doc[r[b]], start[b], likeness))
        links = [np.concatenate(x) for x in zip(*found, strict=True)]
        if found and len(links[0]):
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
            columns = [pa.array(c, k) for c, k in zip(_runs(*links), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in _PASSAGE.split(", ")])


def _united(links: DataFrame) -> DataFrame:
    """Unite the passages of two documents that overlap in one alignment, and leave out those that others cover."""
    pair = Window.partitionBy("doc_id", "match_doc_id")
    shift = F.col("match_start_word") - F.col("start_word")
    before = F.max(F.struct("shift", "end_word")).over(
        pair.orderBy("shift", "start_word").rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = (F.col("before.shift") == F.col("shift")) & (F.col("before.end_word") >= F.col("start_word"))
    parts = links.withColumn("shift", shift).withColumn("before", before)
    parts = parts.withColumn("apart", F.when(joined, 0).otherwise(1))
    part = F.sum("apart").over(pair.orderBy("shift", "start_word").rowsBetween(Window.unboundedPreceding, 0))
    whole = parts.withColumn("part", part).groupBy("doc_id", "match_doc_id", "part").agg(
        *(F.min(c).alias(c) for c in ("start_word", "match_start_word", "similarity")),
        *(F.max(c).alias(c) for c in ("end_word", "match_end_word")),
    )
    longest_first = pair.orderBy("start_word", F.desc("end_word"), "match_start_word")
    reach = F.max("end_word").over(longest_first.rowsBetween(Window.unboundedPreceding, -1))
    whole = whole.withColumn("reach", reach).where(F.col("reach").isNull() | (F.col("end_word") > F.col("reach")))
    return whole.select(*(part.split()[0] for part in _PASSAGE.split(", ")))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least :data:`WORDS` words that stand, nearly alike, in a document with a smaller id.

    One row per passage: ``doc_id``, its words from ``start_word`` up to ``end_word``, the same for
    the match, and the lowest ``similarity`` of its parts. Copies are linked to the first document
    that has the passage, not to each other. Documents that are close to each other, but not to that
    first one, are linked too. Null and short texts and null ids have no passage.
    """
    bound_batches(docs.sparkSession)
    rows = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    found = rows.mapInArrow(_rows, "key long, place long, doc_id long")
    same_key = Window.partitionBy("key")
    first = F.min(F.struct("doc_id", "place")).over(same_key)
    linked = found.withColumn("first", first).withColumn("n", F.count("*").over(same_key)).where(F.col("doc_id") > F.col("first.doc_id"))
    anchor, match_anchor = (F.shiftright(place, 12) for place in ("place", "first.place"))
    back, ahead = F.shiftright("place", 6).bitwiseAND(F.lit(63)), F.col("place").bitwiseAND(F.lit(63))
    # One number per window takes a fifth of a struct's room: 29 and 28 bits for the starts, one that says whether
    # a third window has the key, and 6 for the window's length.
    # A match may start up to a passage before its text.
    start, match_start = F.shiftleft(anchor - back, 35), F.shiftleft(match_anchor - back + WORDS, 7)
    place = start.bitwiseOR(match_start).bitwiseOR(F.when(F.col("n") > 2, 64).otherwise(0)).bitwiseOR(back - ahead)
    pairs = linked.groupBy("doc_id", F.col("first.doc_id").alias("match_doc_id")).agg(F.collect_set(place).alias("places"))
    # Both joins take the same texts by the same key, so these are shuffled once.
    texts = rows.mapInArrow(_packed, "doc_id long, text binary")
    own, match = texts.alias("own"), texts.alias("match")
    pairs = pairs.alias("pair").join(own, F.col("pair.doc_id") == F.col("own.doc_id")).select("pair.*", "own.text")
    pairs = pairs.mapInArrow(_cut, pairs.schema)
    pairs = pairs.alias("pair").join(match, F.col("match_doc_id") == F.col("match.doc_id"))
    pairs = pairs.select("pair.doc_id", "match_doc_id", "places", "pair.text", F.col("match.text").alias("match_text"))
    checked = pairs.mapInArrow(_verify, _CHECKED).repartition("key")
    links = checked.sortWithinPartitions("key").mapInArrow(later_links, _PASSAGE)
    return checked.mapInArrow(_passages_only, _PASSAGE).unionByName(_united(links))
