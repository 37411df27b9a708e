"""Token files: the ids of a corpus in document order, packed with Simple-8b.

A token file is a Parquet table. Each row is a chunk: whole documents, their ids packed into words,
and the offsets of the blocks inside. Shards and chunks are numbered in document order, so the
place of every document in the whole stream follows from the sizes alone. Spark writes the files,
and so a lost task leaves nothing behind and its repetition replaces it.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicktally.llm.bytebpe import PieceMemory, encode_slice
from clicktally.llm.simple8b import pack, unpack
from clicktally.llm.textarrays import slices

CHUNK_IDS = 500_000
_CHUNKS = (
    "shard int, chunk int, n_ids long, doc_ids array<long>, sizes array<long>, "
    "words binary, block_offsets binary, escaped binary"
)
_TOKENS = "shard int, chunk int, doc_id long, before long, token_ids binary"


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> tuple[Tokenizer, PieceMemory]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer, PieceMemory()


def _encode_pieces(tokenizer: Tokenizer, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of distinct pre-tokens, and how many each has.

    Words led by a space split in one text as they do alone, and one long text is encoded faster than
    many short ones. The others go one by one.
    """
    led = np.array([p[0] == " " and p[1:] != "" and not p[1].isspace() for p in pieces], bool)
    order = np.argsort(~led, kind="stable")
    ordered = [pieces[i] for i in order.tolist()]
    n = int(led.sum())
    parts = [
        tokenizer.encode("".join(ordered[:n]), add_special_tokens=False),
        tokenizer.encode(ordered[n:], is_pretokenized=True, add_special_tokens=False),
    ]
    ids = np.concatenate([np.array(part.ids, np.uint32) for part in parts])
    piece = np.concatenate([np.array(part.word_ids, np.int64) + first for part, first in zip(parts, (0, n), strict=True)])
    back = np.argsort(order[piece], kind="stable")
    return ids[back], np.bincount(order[piece], minlength=len(pieces))


def _encode(definition: str, texts: list[str]) -> list[np.ndarray]:
    tokenizer, known = _tokenizer(definition)
    return encode_slice(texts, functools.partial(_encode_pieces, tokenizer), known)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write token files to the new folder ``path``.

    ``tokenizer_file`` is a byte-level BPE definition of the tokenizers library. The library encodes
    each distinct pre-token of a slice once, which gives the ids of the whole text. ``end_id`` closes
    every document; null and empty texts have it alone. Documents are in ascending order of
    ``doc_id``, null first, equal ids by their text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    parts = json.loads(definition)
    if parts["model"]["type"] != "BPE" or (parts["pre_tokenizer"] or {}).get("type") != "ByteLevel" or parts["normalizer"]:
        raise ValueError("token files take a byte-level BPE definition without a normalizer")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, chunk, size = TaskContext.get().partitionId(), 0, 0
        ids: list[np.ndarray] = []
        names: list = []

        def row() -> pa.RecordBatch:
            values = np.concatenate(ids)
            words, offsets, escaped = pack(values)
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([chunk], pa.int32()), pa.array([len(values)], pa.int64()),
                pa.array([names], pa.list_(pa.int64())), pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
                pa.array([words.tobytes()], pa.binary()), pa.array([offsets.astype("<u4").tobytes()], pa.binary()),
                pa.array([escaped.tobytes()], pa.binary()),
            ], names=["shard", "chunk", "n_ids", "doc_ids", "sizes", "words", "block_offsets", "escaped"])

        for batch in batches:
            doc_ids = batch.column(0)
            for first, texts in slices(batch.column(1)):
                for i, own in enumerate(_encode(shared.value, texts)):
                    ids.append(np.append(own, np.uint32(end_id)))
                    names.append(doc_ids[first + i].as_py())
                    size += len(own) + 1
                    if size >= CHUNK_IDS:
                        yield row()
                        chunk, size, ids, names = chunk + 1, 0, [], []
        if ids:
            yield row()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(chunks, _CHUNKS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, token_ids)`` of every document in token files.

    ``start`` counts the ids of all documents before it; ``token_ids`` holds the document's ids as
    little-endian unsigned 32-bit integers, its end id included.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                offsets = np.frombuffer(row["block_offsets"], "<u4").astype(np.int64)
                words, escaped = (np.frombuffer(row[k], np.uint64) for k in ("words", "escaped"))
                ids = unpack(words, offsets, escaped, row["n_ids"]).astype("<u4")
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                n = len(ends)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["shard"]] * n, pa.int32()), pa.array([row["chunk"]] * n, pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ], names=["shard", "chunk", "doc_id", "before", "token_ids"])

    files = spark.read.schema(_CHUNKS).parquet(path)
    sizes = files.select("shard", "chunk", "n_ids")
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.join(shards, "shard").select(
        "shard", "chunk", (F.col("shard_start") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("chunk_start")
    )
    tokens = files.mapInArrow(documents, _TOKENS)
    return tokens.join(places, ["shard", "chunk"]).select(
        "doc_id", (F.col("chunk_start") + F.col("before")).alias("start"), "token_ids"
    )
