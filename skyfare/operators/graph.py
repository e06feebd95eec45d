"""Iterative graph algorithms as repeated DataFrame joins.

Each round is a join and an aggregation over the edge table; lineage is cut
every round with a checkpoint or written table in the session's shared
checkpoint folder, so a lost executor recomputes one round, not the whole history. The
driver only reads one number per round to decide whether to stop.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.workspace import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): each node of the undirected ``edges`` (src, dst) with the smallest node of its component.

    Two steps alternate until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. Chains
    fold up, so rounds grow with the logarithm of their length. What a node
    knows is stored before it is joined back, which lets adaptive execution
    split a node with very many edges. Self-loops and repeated edges are fine.
    """
    nodes = stored(edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct(), "component-nodes")
    larger, smaller = F.greatest("src", "dst"), F.least("src", "dst")
    links = stored(edges.filter(F.col("src") != F.col("dst")).select(larger.alias("src"), smaller.alias("dst")).distinct(), "component-links")
    seen, mark = None, _content(links)
    while mark != seen:
        links = stored(_to_smallest(_to_smallest(links, larger_ones=True), larger_ones=False), "component-links")
        seen, mark = mark, _content(links)
    found = links.withColumnRenamed("src", "node").withColumnRenamed("dst", "component")
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _content(links: DataFrame) -> tuple:
    """A number of rows and a hash sum that tell two sets of links apart."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def _to_smallest(links: DataFrame, larger_ones: bool) -> DataFrame:
    """Links from each node's larger, or else smaller, neighbours and itself to the smallest of them all; src is the larger end."""
    if larger_ones:
        around = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        low = stored(around.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("low", "src")), "component-low")
        moved = links.select(F.col("dst").alias("src"), F.col("src").alias("dst")).join(low, "src")
        return moved.select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
    low = stored(links.groupBy("src").agg(F.min("dst").alias("low")), "component-low")
    moved = links.join(low, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(low.withColumnRenamed("low", "dst")).filter(F.col("src") != F.col("dst")).distinct()


def shortest_hops(edges: DataFrame) -> DataFrame:
    """(origin, destination, hops): fewest directed edges from origin to each reachable other node.

    A breadth-first search from every origin at once: each round extends the
    newest frontier by one edge and keeps only pairs not reached before.
    """
    out = edges.select(F.col("src").alias("node"), F.col("dst").alias("next")).distinct().checkpoint()
    frontier = out.select(F.col("node").alias("origin"), F.col("next").alias("destination")).filter(
        F.col("origin") != F.col("destination")
    )
    reached = frontier.withColumn("hops", F.lit(1)).checkpoint()
    frontier = reached.select("origin", "destination")
    for hops in count(2):
        step = (
            frontier.join(out.withColumnRenamed("node", "destination"), "destination")
            .select("origin", F.col("next").alias("destination"))
            .filter(F.col("origin") != F.col("destination"))
            .distinct()
        )
        fresh = step.join(reached.select("origin", "destination"), ["origin", "destination"], "left_anti").checkpoint()
        if fresh.isEmpty():
            break
        reached = reached.unionByName(fresh.withColumn("hops", F.lit(hops))).checkpoint()
        frontier = fresh
    return reached.select("origin", "destination", F.col("hops").cast("int").alias("hops"))


def weighted_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    rounds_per_check: int = 10,
) -> DataFrame:
    """(node, score): the damped random-walk rank over weighted directed edges (src, dst, weight).

    Nodes without out-edges spread their rank evenly over all nodes, and
    scores sum to 1. With an even teleport that rank is the solution of
    x = (1 - damping) / N + damping * inflow(x), where rank reaching a node
    without out-edges simply leaves, scaled to sum to 1: both solve the same
    linear system up to a constant factor. So a round is one join and one
    aggregation, with no global sum; lineage is cut and the total change
    read every ``rounds_per_check`` rounds, stopping once it falls below
    ``tolerance``, and the scores are scaled once at the end.
    """
    nodes = (
        edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    ).checkpoint()
    n = nodes.count()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    transitions = (
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p")).checkpoint()
    )
    no_inflow = nodes.select("node", F.lit(0.0).alias("share"))
    teleport = (1.0 - damping) / max(1, n)
    ranks = nodes.withColumn("score", F.lit(1.0 / max(1, n))).checkpoint()
    delta = None
    while delta is None or delta >= tolerance:
        checked = ranks
        for _ in range(rounds_per_check):
            shares = transitions.join(ranks.withColumnRenamed("node", "src"), "src").select(
                F.col("dst").alias("node"), (F.col("score") * F.col("p")).alias("share")
            )
            ranks = (
                shares.unionByName(no_inflow)
                .groupBy("node")
                .agg((F.lit(teleport) + damping * F.sum("share")).alias("score"))
            )
        ranks = ranks.checkpoint()
        delta = (  # 0 when there is no node
            ranks.join(checked.withColumnRenamed("score", "old"), "node")
            .agg(F.sum(F.abs(F.col("score") - F.col("old"))))
            .first()[0]
        ) or 0.0
    total = ranks.agg(F.sum("score")).first()[0]
    return ranks.select("node", (F.col("score") / F.lit(total)).alias("score"))
