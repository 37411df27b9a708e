"""Near-duplicate texts by SimHash fingerprints, found with BK-trees.

Fingerprints within ``radius`` bits of each other are linked, and linked texts form a group. The
distinct fingerprints are dealt to shards so that any two within the radius share one: 64 bits are
cut into ``radius + 2`` blocks, at least two blocks of such a pair are equal, and every pair of
blocks with its values is a shard. Each shard has a BK-tree, whose children are keyed by their
Hamming distance to the parent, and a search follows only the edges within the radius.

A shard of very many fingerprints gets several trees, and its fingerprints visit each of them. A
search skips subtrees that are already in the searcher's group, so dense clusters of near copies do
not cost a comparison for every pair. Shards return one link per fingerprint and group; the groups
of all shards are joined by connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.llm.textarrays import bound_batches
from clicktally.operators.graph import connected_components
from clicktally.sources.tables import scratch_dir

TREE_SIZE = 50_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The SimHash of one text: a bit is set if it is set in over half the shingle hashes."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)), ">u8", len(starts)
    )
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 50_000 + 1):
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: str | Column = "text", shingle: int = 4) -> Column:
    """The fingerprint as a long. Words are split at ASCII white space, and A-Z lower-cased."""
    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), shingle) for t in texts], pa.int64())

    return compute(text)


def _join_groups(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of ``a[i]`` and ``b[i]``; a label is a group's first item."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            return label
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]


class Forest:
    """BK-trees of several shards. Items of one shard have equal ``shard`` numbers, sorted."""

    def __init__(self, shard: np.ndarray, values: np.ndarray, member: np.ndarray):
        self.values = values
        n = len(values)
        self.parent, self.edge = np.full(n, -1), np.full(n, -1)
        inside = np.flatnonzero(member)
        at, first = np.unique(shard[inside], return_index=True)
        root_of = np.full(int(shard[-1]) + 1, -1)
        root_of[at] = inside[first]
        self.root = root_of[shard]
        self.levels = [inside[first]]
        waiting = np.setdiff1d(inside, inside[first], assume_unique=True)
        node = self.root[waiting]
        while len(waiting):
            distance = np.bitwise_count(values[waiting] ^ values[node]).astype(np.int64)
            _, first, place = np.unique(node * 65 + distance, return_index=True, return_inverse=True)
            child = waiting[first]
            self.parent[child], self.edge[child] = node[first], distance[first]
            self.levels.append(child)
            node = child[place]
            left = node != waiting
            waiting, node = waiting[left], node[left]
        linked = np.concatenate(self.levels[1:] or [np.zeros(0, np.int64)])
        self.children = linked[np.argsort(self.parent[linked], kind="stable")]
        owners = self.parent[self.children]
        self.first = np.searchsorted(owners, np.arange(n))
        self.count = np.searchsorted(owners, np.arange(n), side="right") - self.first

    def _single_group(self, label: np.ndarray) -> np.ndarray:
        """For every node the label that its whole subtree has, or -1."""
        single = label.copy()
        for level in self.levels[:0:-1]:
            above = self.parent[level]
            differs = single[level] != label[above]
            single[above[differs]] = -1
        return single

    def groups(self, radius: int, block: int = 4096) -> np.ndarray:
        """The first item of every item's group."""
        label = np.arange(len(self.values))
        near = self.children[self.edge[self.children] <= radius]
        label = _join_groups(label, near, self.parent[near])
        for start in range(0, len(label), block):
            seeker = np.arange(start, min(start + block, len(label)))
            node = self.root[seeker]
            seeker, node = seeker[node >= 0], node[node >= 0]
            single = self._single_group(label)
            found: list[tuple[np.ndarray, np.ndarray]] = []
            while len(node):
                other = single[node] != label[seeker]
                seeker, node = seeker[other], node[other]
                distance = np.bitwise_count(self.values[seeker] ^ self.values[node]).astype(np.int64)
                hit = (distance <= radius) & (label[seeker] != label[node])
                found.append((seeker[hit], node[hit]))
                many = self.count[node]
                place = np.repeat(self.first[node] - np.cumsum(many) + many, many) + np.arange(many.sum())
                child = self.children[place]
                follow = np.abs(self.edge[child] - np.repeat(distance, many)) <= radius
                seeker, node = np.repeat(seeker, many)[follow], child[follow]
            label = _join_groups(label, *(np.concatenate(x) for x in zip(*found, strict=True))) if found else label
        return label


def _shard_keys(value: Column, radius: int) -> Column:
    """One key per pair of blocks: the pair's number and the bits of both blocks."""
    n = radius + 2
    cuts = [64 * i // n for i in range(n + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in (x | y for x, y in combinations(masks, 2))]
    return F.array(*[F.struct(F.lit(i).alias("pair"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])


def _links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """``(src, dst)``: links that connect all fingerprints within ``radius`` of each other."""
    keyed = fingerprints.select("fp", F.explode(_shard_keys(F.col("fp"), radius)).alias("key"))
    trees = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    trees = trees.select("key", F.ceil(F.col("n") / TREE_SIZE).alias("trees"))
    own = F.pmod(F.xxhash64("fp"), F.col("trees")).cast("int")
    visits = keyed.join(trees, "key").select("key", "fp", own.alias("own"))
    visits = visits.select("key", "fp", "own", F.explode(F.sequence(F.lit(0), "own")).alias("tree"))
    visits = visits.select(F.xxhash64("key", "tree").alias("shard"), "fp", (F.col("own") == F.col("tree")).alias("member"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        last = None
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if last is not None and columns[0][-1] == last:
                held.append(columns)
                continue
            cut = int(np.searchsorted(columns[0], columns[0][-1]))
            held.append([c[:cut] for c in columns])
            yield links([np.concatenate(c) for c in zip(*held, strict=True)])
            held, last = [[c[cut:] for c in columns]], columns[0][-1]
        if held:
            yield links([np.concatenate(c) for c in zip(*held, strict=True)])

    def links(columns: list[np.ndarray]) -> pa.RecordBatch:
        shard, fp, member = columns
        src = dst = np.zeros(0, np.int64)
        if len(fp):
            _, number = np.unique(shard, return_inverse=True)
            first = Forest(number, fp.view(np.uint64), member.astype(bool)).groups(radius)
            linked = np.flatnonzero(first != np.arange(len(fp)))
            src, dst = fp[linked], fp[first[linked]]
        return pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    return visits.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fp`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of at most ``radius``
    differing bits, the text itself included. Texts without a word have fingerprint 0 and are linked
    like any other. A null ``doc_id`` never names a group that has another id.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    staged = scratch_dir(spark, "simhash")
    docs.select("doc_id", fingerprint("text", shingle).alias("fp")).write.parquet(staged)
    rows = spark.read.schema("doc_id long, fp long").parquet(staged)
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(_links(distinct.select("fp"), radius).distinct().checkpoint())
    groups = groups.withColumnRenamed("node", "fp")
    grouped = distinct.join(groups, "fp")
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fp", F.col("component_id").alias("linked_id"))
    named = distinct.join(named, "fp", "left").select("fp", F.coalesce("linked_id", "first_id").alias("component_id"))
    return rows.join(named, "fp").select("doc_id", "fp", "component_id")
