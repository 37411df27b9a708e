"""The co-click graph: rings (connected components) and centrality (PageRank).

Nodes are canonical integer ids; two ids are linked when they have at least ``min_pairs``
one-way close pairs. Ids are first mapped to dense ``long`` labels in numeric order
(:func:`clicktally.operators.ordering.with_positions` over the integer order key), so the
smallest label of a component is its numerically smallest id.

Components use the alternating *large-star* / *small-star* rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a grouped minimum and a
join, converges in O(log^2 n) rounds, and never gathers a node's neighbour list. PageRank is
power iteration with joins and grouped sums. Both loops checkpoint their state to the shared
checkpoint folder every round, cutting lineage so a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.ids import integer_order_key
from clicktally.operators.ordering import with_positions

CHECK_EVERY = 10


def co_click_links(pair_counts: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Undirected links ``(id_low, id_high)`` with at least ``min_pairs`` close pairs."""
    if not isinstance(min_pairs, int) or min_pairs < 1:
        raise ValueError("min_pairs must be a positive integer")
    # Materialised once: the links feed several joins and the iterative rounds below.
    return pair_counts.where(F.col("n_pairs") >= min_pairs).select("id_low", "id_high").checkpoint(eager=True)


def label_nodes(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)``: nodes ``(id, label)`` in numeric order; edges ``(src, dst)`` of labels."""
    ids = links.select(F.col("id_low").alias("id")).union(links.select(F.col("id_high").alias("id"))).distinct()
    nodes = with_positions(ids.withColumn("_k", integer_order_key(F.col("id"))), "_k", pos="label").select("id", "label")
    e = links.join(nodes.withColumnRenamed("id", "id_low").withColumnRenamed("label", "src"), "id_low")
    e = e.join(nodes.withColumnRenamed("id", "id_high").withColumnRenamed("label", "dst"), "id_high")
    return nodes, e.select("src", "dst").checkpoint(eager=True)


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select("src", "dst").union(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    d = _both_ways(e)
    m = d.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return d.where(F.col("dst") > F.col("src")).join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    d = e.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where(F.col("src") != F.col("dst"))
    m = d.groupBy("src").agg(F.min("dst").alias("m"))
    linked = d.join(m, "src")
    to_min = linked.where(F.col("dst") != F.col("m")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    self_to_min = m.select("src", F.col("m").alias("dst"))
    return to_min.union(self_to_min).distinct()


def _digest(e: DataFrame) -> tuple:
    """Number and hash sum of distinct links; equal for equal sets."""
    return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; the component is its smallest label."""
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    state = _digest(e)
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        before, state = state, _digest(e)
        if state == before:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # Converged: every edge points from a node to its component's smallest label.
    roots = e.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    members = e.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    nodes = _both_ways(edges).select(F.col("src").alias("node")).distinct()
    comp = members.union(roots).groupBy("node").agg(F.min("component").alias("component"))
    return nodes.join(comp, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def co_click_rings(pair_counts: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Per linked id: ``ring`` (smallest id reachable) and ``ring_size`` (ids reachable)."""
    nodes, edges = label_nodes(co_click_links(pair_counts, min_pairs))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    by_label = nodes.select(F.col("label").alias("component"), F.col("id").alias("ring"))
    out = nodes.join(comp, nodes.label == comp.node).join(sizes, "component").join(by_label, "component")
    return out.select("id", "ring", F.col("ring_size").cast("long"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 500) -> DataFrame:
    """``(node, rank)`` solving ``r = (1 - d) / N + d * sum_u r(u) / deg(u)`` on undirected edges.

    Every node has a link, so no rank leaks and the ranks sum to 1. Iterates until the largest
    change falls below ``tol``.
    """
    d = _both_ways(edges)
    deg = d.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    shares = d.join(deg, "src").select("src", "dst", (1 / F.col("deg")).alias("share")).checkpoint(eager=True)
    nodes = shares.select(F.col("src").alias("node")).distinct()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    for _ in range(0, max_iter, CHECK_EVERY):
        before = ranks
        # A few steps per checkpoint: lineage stays short and convergence is checked per block.
        for _ in range(CHECK_EVERY):
            received = F.sum(F.col("rank") * F.col("share"))
            ranks = shares.join(ranks, shares.src == ranks.node).groupBy(shares.dst.alias("node")).agg(
                (F.lit((1.0 - damping) / n) + F.lit(damping) * received).alias("rank")
            )
        ranks = ranks.checkpoint(eager=True)
        delta = ranks.join(before.withColumnRenamed("rank", "old"), "node").agg(
            F.max(F.abs(F.col("rank") - F.col("old")))
        ).first()[0]
        if delta < tol:
            return ranks
    raise RuntimeError("the ranks did not converge")


def co_click_rank(pair_counts: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Per linked id: its PageRank in the co-click graph."""
    nodes, edges = label_nodes(co_click_links(pair_counts, min_pairs))
    ranks = pagerank(edges)
    return nodes.join(ranks, nodes.label == ranks.node).select("id", F.col("rank").cast("double"))
