"""License notices in texts: exact phrases, and short notices with a few typing errors.

Texts are compared as lower-case words. A notice of ``e`` allowed errors is split into ``e + 1``
pieces; whatever errors a copy has, one piece is left whole. Exact hits of the pieces give the
candidate places, and the regex library's bounded-error matching verifies each and counts the edits.
"""

from __future__ import annotations

import functools

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases that count wherever their words stand one after another, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Short notices, the label of each.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under cc by": "cc-by",
    "licensed under the gnu general public license": "gpl",
    "permission is hereby granted free of charge": "mit",
    "released under the mit license": "mit",
    "subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

CHARS_PER_ERROR = 10

_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

SCHEMA = (
    "n_words long, phrases array<struct<label: string, word: long>>, "
    "notices array<struct<label: string, first_word: long, last_word: long, errors: int, matched: string>>"
)


@functools.cache
def _seeded(notice: str) -> tuple[int, list[tuple[int, bytes]], regex.Pattern]:
    """Allowed errors, the pieces with their places, and the pattern that verifies a candidate."""
    errors = len(notice) // CHARS_PER_ERROR
    cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
    pieces = [(a, notice[a:b].encode()) for a, b in zip(cuts, cuts[1:], strict=False)]
    return errors, pieces, regex.compile(rf"(?b)(?<= )(?:{regex.escape(notice)}){{e<={errors}}}(?= )")


def _places(words: bytes, part: bytes) -> list[int]:
    found, at = [], words.find(part)
    while at >= 0:
        found.append(at)
        at = words.find(part, at + 1)
    return found


def _word_numbers(words: bytes, places: list[int]) -> dict[int, int]:
    """The number of the word that each place lies in; one pass over the text."""
    out, before, count = {}, 0, -1
    for at in sorted(set(places)):
        count += words.count(b" ", before, at + 1)
        out[at], before = count, at + 1
    return out


def _find_notice(words: bytes, notice: str) -> list[tuple[int, int, int, str]]:
    """``(start, end, errors, matched text)`` of the copies of a notice, in bytes of ``words``."""
    errors, pieces, pattern = _seeded(notice)
    candidates = sorted({at - offset for offset, piece in pieces for at in _places(words, piece)})
    found: list[tuple[int, int, int, str]] = []
    done = -1
    for guess in candidates:
        if guess + errors < done:
            continue
        start = max(0, guess - errors - 1)
        window = words[start : max(guess, 0) + len(notice) + errors + 2].decode("latin-1")
        if m := pattern.search(window):
            span = (start + m.start(), start + m.end())
            if not found or span[0] >= found[-1][1]:
                found.append((*span, sum(m.fuzzy_counts), words[span[0] : span[1]].decode("utf-8", "replace")))
                done = span[1]
    return found


def scan(text: str | None) -> dict:
    """Word count, exact phrase places and fuzzy notices of one text."""
    split = (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()
    words = b" " + b" ".join(split) + b" "
    phrases = [(label, at) for phrase, label in PHRASES.items() for at in _places(words, f" {phrase} ".encode())]
    notices = [(label, hit) for notice, label in NOTICES.items() for hit in _find_notice(words, notice)]
    ends = [at for _, at in phrases] + [at for _, hit in notices for at in (hit[0] - 1, hit[1] - 1)]
    number = _word_numbers(words, ends) if ends else {}
    return {
        "n_words": len(split),
        "phrases": [{"label": label, "word": number[at]} for label, at in phrases],
        "notices": [
            {"label": label, "first_word": number[a - 1], "last_word": number[b - 1], "errors": errors, "matched": matched}
            for label, (a, b, errors, matched) in notices
        ],
    }


def license_notices(text: str | Column = "text") -> Column:
    """A struct of :data:`SCHEMA` for a text column; words count from 0, a null text has none."""
    kind = pa.struct([
        ("n_words", pa.int64()),
        ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
        ("notices", pa.list_(pa.struct([
            ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
            ("errors", pa.int32()), ("matched", pa.string()),
        ]))),
    ])

    @F.arrow_udf(SCHEMA)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([scan(t.as_py()) for t in texts], kind)

    return find.asNondeterministic()(text)
