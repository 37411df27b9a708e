"""Benchmark items inside documents, whole or with a few edits.

Texts are compared as lower-case words. An item with an error budget of ``e`` edits is split into
``e + 1`` pieces: an occurrence within the budget keeps at least one piece whole, wherever its edits
are. One Aho-Corasick pass finds all pieces of all items, and Myers' bit-parallel edit distance
verifies the surroundings of each hit.

Items are broadcast in blocks of bounded size, with a pass over the documents for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.llm.bytebpe import LETTER, NUMBER, _classes
from clicktally.llm.textarrays import bound_batches, code_points, slices

CHARS_PER_EDIT = 16
BLOCK_CHARS = 2_000_000
UNSPACED = "\u0e00"
_FOUND = "array<struct<item_id: long, edits: int, item_chars: int>>"


def to_words(texts: list[str]) -> tuple[str, np.ndarray]:
    """The texts' letters and digits in lower case, with one space for anything between.

    Returns one string, in which every text ends with a line feed, and the places of these.
    """
    _, points, _ = code_points([t.lower().replace("\n", " ") + "\n" for t in texts])
    kind = _classes()[points]
    word = (kind == LETTER) | (kind == NUMBER)
    end = points == 10
    gap = ~word & ~end
    keep = ~gap
    keep[1:] |= gap[1:] & (word[:-1])
    points = np.where(gap, np.uint32(32), points)[keep]
    return points.tobytes().decode("utf-32-le", "replace"), np.flatnonzero(points == 10)


def with_edges(item: str) -> str:
    """The item with the spaces that must surround it, so that "art" is not found in "party".

    Scripts from :data:`UNSPACED` on may write words without spaces; there, an item stands anywhere.
    """
    return " " * (item[:1] < UNSPACED) + item + " " * (item[-1:] < UNSPACED)


def fewest_edits(item: str, text: str) -> int:
    """The edit distance between ``item`` and the part of ``text`` that is closest to it."""
    if item in text:
        return 0
    size = len(item)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, distance = full, 0, size
    best = size
    for c in text:
        equal = places.get(c, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        rise = down | ~(horizontal | up) & full
        fall = up & horizontal
        if rise & top:
            distance += 1
        elif fall & top:
            distance -= 1
            best = min(best, distance)
        rise = rise << 1 & full
        fall = fall << 1 & full
        up = fall | ~(vertical | rise) & full
        down = rise & vertical
    return best


class ItemIndex:
    """The pieces of a block of items, in one automaton."""

    def __init__(self, items: list[tuple[int | None, str]]):
        words, ends = to_words([text for _, text in items])
        starts = np.append(0, ends[:-1] + 1)
        self.items = [(i, words[a:b].strip()) for (i, _), a, b in zip(items, starts, ends, strict=True)]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text) in enumerate(self.items):
            parts = self.budget(text) + 1
            cuts = [len(text) * i // parts for i in range(parts + 1)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if b > a:
                    pieces.setdefault(text[a:b], []).append((n, b))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, owners)
        self.automaton.make_automaton()

    @staticmethod
    def budget(text: str) -> int:
        return len(text) // CHARS_PER_EDIT

    def search(self, texts: list[str]) -> Iterator[tuple[int, int | None, int, int]]:
        """``(text number, item id, edits, item length)`` of every item within its budget."""
        if not len(self.automaton):
            return
        words, ends = to_words(texts)
        guesses: dict[tuple[int, int], set[int]] = {}
        hits = [(at, at + 1 - end, n) for at, owners in self.automaton.iter(words) for n, end in owners]
        if not hits:
            return
        # The piece tells the text; an item that lost its beginning would start before the text.
        owner = np.searchsorted(ends, np.array([at for at, _, _ in hits]))
        for (_, start, n), text in zip(hits, owner.tolist(), strict=True):
            guesses.setdefault((text, n), set()).add(start)
        for (text, n), starts in guesses.items():
            item_id, item = self.items[n]
            budget = self.budget(item)
            first, last = (int(ends[text - 1]) + 1 if text else 0), int(ends[text])
            best = budget + 1
            edged = with_edges(item)
            windows: list[list[int]] = []
            for at in sorted(starts):
                a, b = max(first, at - budget), min(last, at + len(item) + budget)
                if windows and a <= windows[-1][1]:
                    windows[-1][1] = max(b, windows[-1][1])
                else:
                    windows.append([a, b])
            for a, b in windows:
                around = words[a - 1 : b + 1] if a else " " + words[: b + 1]
                best = min(best, fewest_edits(edged, around.replace("\n", " ")))
                if not best:
                    break
            if best <= budget:
                yield text, item_id, best, len(item)


_indexes: dict[int, tuple[list, ItemIndex]] = {}


def _index(block: Broadcast) -> ItemIndex:
    """This worker's index of the current block of items, held with them so that their identity stays theirs."""
    items = block.value
    if id(items) not in _indexes:
        _indexes.clear()
        _indexes[id(items)] = items, ItemIndex(items)
    return _indexes[id(items)][1]


def leak_column(items: DataFrame, text: str | Column = "text") -> Column:
    """For a text column, the items found in each text: an array of ``(item_id, edits, item_chars)``.

    ``items`` has ``item_id`` and ``text``. An item may differ from the text by one edit in every
    :data:`CHARS_PER_EDIT` characters of its words. Null texts and items without a letter or digit
    match nothing; of equal items each is reported. Documents are not shuffled.
    """
    spark = items.sparkSession
    bound_batches(spark)
    items = items.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    blocks = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) + 1
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("item_chars", pa.int32())]))

    def search(block: Broadcast) -> Column:
        @F.arrow_udf(_FOUND)
        def found(column: pa.Array) -> pa.Array:
            index = _index(block)
            rows: list[list] = [[] for _ in range(len(column))]
            for first, texts in slices(column):
                for text, item_id, edits, size in index.search(texts):
                    rows[first + text].append({"item_id": item_id, "edits": edits, "item_chars": size})
            return pa.array(rows, kind)

        return found.asNondeterministic()(text)

    columns = []
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        columns.append(search(spark.sparkContext.broadcast([tuple(r) for r in block])))
    return F.concat(*columns)


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, edits, item_chars)`` of every item found in a document."""
    return docs.select("doc_id", F.explode(leak_column(items)).alias("leak")).select("doc_id", "leak.*")
