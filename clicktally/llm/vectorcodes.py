"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are cut into equal parts, and every part position has its own codebook, fitted by rounds of
assigning all parts and moving each entry to the mean of its parts. Components are whole numbers, so
distances are exact and ties go to the lower entry, however the rows are dealt out.

Distances are seldom computed twice. With each part go its ``b`` closest entries, in order, with a
lower bound on the distance to each, and one outer bound for all others. When entries move, bounds
shrink by as much. Entries whose bound lies above the distance to the present entry can't be nearer;
the others are verified. Each block of vectors sets ``b`` anew by how many entries it had to verify.

Vectors travel in blocks: one row holds up to a batch of them, with their bounds, as a few arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktally.llm.textarrays import bound_batches
from clicktally.sources.tables import scratch_dir

MAX_COMPONENT = 1 << 20
# Bounds are kept in sixteenths, rounded so that they stay bounds.
_FINE = 256
_FAR = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]`` holds the whole-number components of one codebook entry."""

    entries: np.ndarray

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _root(squares: np.ndarray, up: bool) -> np.ndarray:
    """Sixteenths of the square root of whole numbers, rounded down or up."""
    root = np.floor(np.sqrt(squares * float(_FINE))).astype(np.int64)
    return root + 1 if up else np.maximum(root - 1, 0)


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis."""
    apart = parts - entries
    return np.einsum("...i,...i->...", apart, apart)


@dataclass
class Bounds:
    """For every vector and part: the closest entries, nearest first, and what is known of distances."""

    near: np.ndarray
    lower: np.ndarray
    outer: np.ndarray

    @classmethod
    def measure(cls, parts: np.ndarray, position: np.ndarray, entries: np.ndarray, b: int) -> tuple[Bounds, np.ndarray]:
        """Bounds for ``parts[i]``, which stands at ``position[i]``, from the distances to all entries."""
        squares = _distances(parts[:, None, :], entries[position])
        # Sorting by distance and then by number gives ties to the lower entry.
        order = np.argsort(squares, axis=1, kind="stable")
        ordered = np.take_along_axis(squares, order, 1)
        far = np.minimum(_root(ordered, up=False), _FAR)
        outer = far[:, b] if b < far.shape[1] else np.full(len(far), _FAR)
        return cls(order[:, :b], far[:, :b], outer), ordered[:, 0]


def _assign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, held: Bounds) -> tuple[Bounds, np.ndarray, int]:
    """Nearest entries after ``moved``, their squared distances, and how many entries had to be verified.

    ``parts`` is flat: all parts of all vectors, position after position within a vector.
    """
    position = np.arange(len(parts)) % len(entries)
    near, b = held.near, held.near.shape[1]
    squares = _distances(parts, entries[position, near[:, 0]])
    reach = _root(squares, up=True)
    lower = np.maximum(held.lower - moved[position[:, None], near], 0)
    outer = np.maximum(held.outer - moved.max(axis=1)[position], 0)
    outer[held.outer == _FAR] = _FAR if b == entries.shape[1] else outer[held.outer == _FAR]
    open_entries = (lower[:, 1:] <= reach[:, None]).sum(axis=1)

    some = np.flatnonzero((open_entries > 0) & (outer > reach))
    if len(some):
        exact = _distances(parts[some, None, :], entries[position[some, None], near[some]])
        order = np.lexsort((near[some], exact), axis=1)
        near[some] = np.take_along_axis(near[some], order, 1)
        exact = np.take_along_axis(exact, order, 1)
        lower[some], squares[some] = np.minimum(_root(exact, up=False), _FAR), exact[:, 0]
    every = np.flatnonzero(outer <= reach) if b < entries.shape[1] else some[:0]
    if len(every):
        found, squares[every] = Bounds.measure(parts[every], position[every], entries, b)
        near[every], lower[every], outer[every] = found.near, found.lower, found.outer
    needed = int(np.quantile(open_entries, 0.99)) + 2 if len(parts) else 1
    return Bounds(near, lower, outer), squares, needed


def _narrow(held: Bounds, b: int) -> Bounds:
    """Keep ``b`` entries a part; the nearest one let go bounds all others."""
    if b >= held.near.shape[1]:
        return held
    return Bounds(held.near[:, :b], held.lower[:, :b], np.minimum(held.outer, held.lower[:, b:].min(axis=1)))


def _blocks(vectors: DataFrame, vector: str, parts: int, scale: int) -> DataFrame:
    """Blocks of vectors as whole numbers, with the other columns of their rows as ``rows``."""
    row_type = T.StructType([f for f in vectors.schema.fields if f.name != vector])
    schema = T.StructType([T.StructField("rows", T.ArrayType(row_type)), T.StructField("parts", T.BinaryType())])
    usable = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.StructArray.from_arrays(batch.columns[:-1], fields=list(batch.schema)[:-1])
            lists = batch.column(batch.num_columns - 1)
            whole = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
            sizes = {*np.diff(lists.offsets.to_numpy()).tolist()}
            if len(sizes) > 1 or next(iter(sizes)) % parts:
                raise ValueError(f"vectors must have one length that {parts} divides, not {sorted(sizes)[:5]}")
            if len(whole) and np.abs(whole).max() > MAX_COMPONENT:
                raise ValueError(f"a scaled component is beyond {MAX_COMPONENT}")
            one = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
            yield pa.RecordBatch.from_arrays([one, pa.array([whole.astype("<i4").tobytes()], pa.binary())], names=["rows", "parts"])

    others = [F.col(f"`{f.name}`") for f in row_type.fields]
    return vectors.where(usable).select(*others, F.col(vector)).mapInArrow(cut, schema)


def _parts(block: pa.Scalar, width: int) -> np.ndarray:
    return np.frombuffer(block.as_buffer(), "<i4").reshape(-1, width).astype(np.int64)


def _assigned(blocks: DataFrame, books: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """Blocks with new bounds, and with the squared distance of every part to its entry."""
    n_entries, width = books.shape[1:]
    first = max(2, n_entries // 8)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                parts = _parts(batch.column("parts")[i], width)
                if moved is None:
                    position = np.arange(len(parts)) % len(books)
                    held, squares = Bounds.measure(parts, position, books, min(first, n_entries))
                else:
                    read = lambda name, kind: np.frombuffer(batch.column(name)[i].as_buffer(), kind).reshape(len(parts), -1).astype(np.int64)
                    held = Bounds(read("near", np.uint8), read("lower", np.uint16), read("outer", np.uint16)[:, 0])
                    held, squares, needed = _assign(parts, books, moved, held)
                    held = _narrow(held, needed)
                kept = [held.near.astype(np.uint8), held.lower.astype(np.uint16), held.outer.astype(np.uint16), squares.astype("<i8")]
                columns = [batch.column(n).slice(i, 1) for n in ("rows", "parts")] + [pa.array([x.tobytes()], pa.binary()) for x in kept]
                yield pa.RecordBatch.from_arrays(columns, names=["rows", "parts", "near", "lower", "outer", "squares"])

    schema = T.StructType([blocks.schema["rows"], blocks.schema["parts"], *[T.StructField(n, T.BinaryType()) for n in ("near", "lower", "outer", "squares")]])
    return blocks.mapInArrow(assign, schema)


def _means(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry moved to the rounded-down mean of its parts; entries without any stay."""
    n_parts, n_entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_parts * n_entries, width + 1), np.int64)
        for batch in batches:
            for block, near in zip(batch.column("parts"), batch.column("near"), strict=True):
                parts = _parts(block, width)
                nearest = np.frombuffer(near.as_buffer(), np.uint8).reshape(len(parts), -1)[:, 0]
                np.add.at(totals, np.arange(len(parts)) % n_parts * n_entries + nearest, np.column_stack([parts, np.ones(len(parts), np.int64)]))
        cells = np.flatnonzero(totals.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.ravel()[cells])], names=["cell", "total"])

    sums = np.zeros(n_parts * n_entries * (width + 1), np.int64)
    found = assigned.select("parts", "near").mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
    for cell, total in found.collect():
        sums[cell] = total
    sums = sums.reshape(n_parts, n_entries, width + 1)
    used = sums[..., -1:] > 0
    return np.where(used, sums[..., :-1] // np.maximum(sums[..., -1:], 1), books)


def encode(vectors: DataFrame, order: str, vector: str = "embedding", parts: int = 16, entries: int = 64,
           rounds: int = 2, scale: int = 256) -> tuple[DataFrame, Codebooks]:
    """Fit codebooks to all vectors and encode them: ``(codes, codebooks)``.

    ``codes`` has one row per vector: ``row``, a struct of the input's other columns, ``code``, one byte
    per part, and ``error``, the sum of the squared distances. Components are multiplied by ``scale`` and
    rounded down. Vectors that are null, or hold a null or non-finite component, are left out. Codebooks
    start with the vectors that come first by ``order`` (equal ones by their components), and have fewer
    entries if there are fewer vectors; repeated rows count as often as they occur. All vectors must have
    one length that ``parts`` divides. ``entries`` is at most 256.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be from 1 to 256")
    spark = vectors.sparkSession
    bound_batches(spark)

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_dir(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    blocks = stored(_blocks(vectors, vector, parts, scale), "vector-blocks")
    code_type = T.StructType([
        T.StructField("row", blocks.schema["rows"].dataType.elementType), T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())
    ])
    usable = vectors.where(F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    first = [r[0] for r in usable.orderBy(order, vector).select(vector).limit(entries).collect()]
    if not first or not first[0]:
        return spark.createDataFrame([], code_type), Codebooks(np.zeros((parts, 0, 0), np.int64))
    books = np.floor(np.array(first, np.float64) * scale).astype(np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)

    moved = None
    for _ in range(rounds):
        blocks = stored(_assigned(blocks, books, moved), "vector-bounds")
        before, books = books, _means(blocks, books)
        moved = _root(_distances(books, before), up=True) * (books != before).any(axis=2)
    last = _assigned(blocks, books, moved)

    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, near, squares in zip(*(batch.column(n) for n in ("rows", "near", "squares")), strict=True):
                nearest = np.frombuffer(near.as_buffer(), np.uint8).reshape(len(rows.values) * parts, -1)[:, 0].reshape(-1, parts)
                error = np.frombuffer(squares.as_buffer(), "<i8").reshape(-1, parts).sum(axis=1)
                codes = pa.array([x.tobytes() for x in nearest], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.values, codes, pa.array(error)], names=["row", "code", "error"])

    return last.mapInArrow(flatten, code_type), Codebooks(books)
