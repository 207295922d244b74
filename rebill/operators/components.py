"""Connected components of an undirected graph given as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
few joins and aggregations, the number of rounds grows with log^2 of the
graph size rather than its diameter, and no adjacency list is ever gathered
into one row.  Each round's edges are checkpointed to cut lineage, so a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as distinct (a, b) with a < b; self loops dropped."""
    return (
        edges.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _adjacency(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    adj = _adjacency(edges)
    low = adj.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return _normalise(
        adj.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    adj = _adjacency(edges).where(F.col("v") < F.col("u"))
    low = adj.groupBy("u").agg(F.min("v").alias("m"))
    linked = adj.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _normalise(linked.unionByName(centre))


def _same(x: DataFrame, y: DataFrame) -> bool:
    return x.count() == y.count() and x.join(y, ["a", "b"], "left_anti").isEmpty()


def connected_components(edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """``edges`` has columns ``a`` and ``b``.  Returns one row per node on an
    edge: ``node``, ``component`` (the smallest node id reachable) and
    ``size`` (nodes in the component)."""
    current = _normalise(edges)
    if checkpoint:
        current = current.checkpoint(eager=True)
    while True:
        nxt = _small_star(_large_star(current))
        if checkpoint:
            nxt = nxt.checkpoint(eager=True)
        if _same(nxt, current):
            current = nxt
            break
        current = nxt
    adj = _adjacency(current)
    labels = adj.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("u").alias("node"), "component", "size")


def link_edges(links: DataFrame, validation: DataFrame) -> DataFrame:
    """Stored links as undirected invoice edges: the owner invoice of the
    validation row and the linked invoice.  Dangling links are ignored."""
    owners = validation.select(F.col("id").alias("factura_validacion_id"), F.col("factura_id").alias("a")).distinct()
    return links.join(owners, "factura_validacion_id", "inner").select("a", F.col("factura_id").alias("b"))
