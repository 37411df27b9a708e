"""Co-click graph and sketches against brute force on small made-up inputs."""

import random

from pyspark.sql import functions as F

from clicktally.operators import graph
from clicktally.operators.ordering import with_positions


def test_positions_are_global_and_gapless(spark):
    words = [f"w{i}" for i in range(500)] + ["10", "9", "B", "a", "é", ""]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(7)
    got = [r.word for r in with_positions(df, "word", partitions=5).orderBy("pos").collect()]
    assert got == sorted(words, key=lambda s: s.encode("utf-8"))
    pos = sorted(r.pos for r in with_positions(df, "word").collect())
    assert pos == list(range(1, len(words) + 1))


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=int)] = min(ra, rb, key=int)
    return {n: find(n) for n in parent}


def test_rings_match_union_find(spark):
    rng = random.Random(5)
    nodes = [str(i) for i in ["-3", "0", "2", "7", "10", "11", "40", "41", "42", "99", "100", "1000000000000000000000000000000000000009"]]
    pairs = []
    for _ in range(14):
        a, b = rng.sample(nodes, 2)
        lo, hi = sorted([a, b], key=int)
        pairs.append((lo, hi, rng.choice([1, 3, 5])))
    df = spark.createDataFrame(pairs, "id_low string, id_high string, n_pairs long")
    df = df.groupBy("id_low", "id_high").agg(F.sum("n_pairs").alias("n_pairs"))
    links = [(r.id_low, r.id_high) for r in df.where("n_pairs >= 3").collect()]
    want = _components(links)
    got = {r.id: (r.ring, r.ring_size) for r in graph.co_click_rings(df, 3).collect()}
    sizes = {}
    for n, root in want.items():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {n: (root, sizes[root]) for n, root in want.items()}


def test_pagerank_solves_the_linear_system(spark):
    import numpy as np

    links = [("1", "2"), ("2", "3"), ("3", "1"), ("3", "4"), ("5", "6")]
    df = spark.createDataFrame([(a, b, 3) for a, b in links], "id_low string, id_high string, n_pairs long")
    got = {r.id: r.rank for r in graph.co_click_rank(df, 3).collect()}
    ids = sorted(got, key=int)
    n = len(ids)
    adj = np.zeros((n, n))
    for a, b in links:
        i, j = ids.index(a), ids.index(b)
        adj[i, j] = adj[j, i] = 1
    m = adj / adj.sum(axis=0)
    want = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    assert np.allclose([got[i] for i in ids], want, atol=1e-9)
    assert abs(sum(got.values()) - 1) < 1e-9
