"""Texts of a batch as NumPy arrays: code points, words, and 64-bit hashes of spans.

Tasks receive Arrow batches of texts. A batch is cut into slices of about :data:`SLICE_CHARS`
characters (a longer text is a slice of its own), so the working arrays stay small whatever the
batch holds. All texts of a slice lie end to end in one code point array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_CHARS = 500_000
BATCH_ROWS = 500
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def bound_batches(spark: SparkSession) -> None:
    """Let Spark send Python at most :data:`BATCH_ROWS` rows at once in this session.

    The default of 10,000 rows is meant for short columns; that many long texts fill a worker's memory.
    """
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, BATCH_ROWS)


def slices(texts: pa.Array | list, limit: int = SLICE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """``(first row, texts)`` for consecutive rows with about ``limit`` characters; null is empty."""
    first, held, size = 0, [], 0
    for row, value in enumerate(texts):
        text = (value.as_py() if isinstance(value, pa.Scalar) else value) or ""
        if held and size + len(text) > limit:
            yield first, held
            first, held, size = row, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def code_points(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The joined text, its code points, and the offsets at which the texts start and end."""
    joined = "".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    return joined, points, bounds


def lower_ascii(points: np.ndarray) -> np.ndarray:
    """A-Z as a-z; every other character as it is."""
    return np.where((points >= 65) & (points <= 90), points + np.uint32(32), points)


def word_spans(points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of characters other than ASCII white space, and words per text."""
    inside = np.zeros(len(points) + 2, bool)
    inside[1:-1] = ~((points == 32) | ((points >= 9) & (points <= 13)))
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cut = bounds[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]]
    starts[cut] = ends[cut] = True
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends), np.diff(np.searchsorted(first, bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """The finalizer of SplitMix64: spreads every input bit over the whole word."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(base: int, n: int) -> np.ndarray:
    held = _powers[base]
    if len(held) < n:
        held = np.full(max(n, 2 * SLICE_CHARS), base, np.uint64)
        held[0] = 1
        np.multiply.accumulate(held, out=held)
        if n <= 2 * SLICE_CHARS:
            _powers[base] = held
    return held[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every span, from one running polynomial sum.

    Equal spans have equal hashes wherever they stand. Two different spans collide with a chance
    of about 2 to the power -64.
    """
    total = np.zeros(len(values) + 1, np.uint64)
    x = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= _power(_BASE, len(values))
    np.cumsum(x, out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_INVERSE, len(values) + 1)[starts])
