"""The flown airport network, from the segment table: components, shortest hops and airport rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare.operators.graph import connected_components, shortest_hops, weighted_pagerank


def flown_edges(segments: DataFrame) -> DataFrame:
    """Directed airport pairs with their segment counts (src, dst, weight).

    A segment counts when both codes are present, non-empty and different.
    The pairs are aggregated first, so the graph has one row per airport pair
    however many segments fly it.
    """
    dep, arr = F.col("segmentDepartureAirportCode"), F.col("segmentArrivalAirportCode")
    usable = segments.filter(dep.isNotNull() & arr.isNotNull() & (dep != "") & (arr != "") & (dep != arr))
    return usable.groupBy(dep.alias("src"), arr.alias("dst")).agg(F.count(F.lit(1)).alias("weight"))


def airport_components(segments: DataFrame) -> DataFrame:
    """Each airport with an edge, its component (smallest code in it) and the component's size."""
    labels = connected_components(flown_edges(segments))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("airport"), "component", "component_size")


def min_hops_between_airports(segments: DataFrame) -> DataFrame:
    """Fewest segments from each airport to each other airport it can reach."""
    return shortest_hops(flown_edges(segments)).select(
        "origin", "destination", F.col("hops").alias("min_hops")
    )


def airport_connectivity_rank(segments: DataFrame, damping: float = 0.85) -> DataFrame:
    """Damped random-walk score of each airport over segment-weighted routes, and its position.

    The position is a window over one row per airport, a set bounded by the
    airports served rather than by the data volume.
    """
    ranks = weighted_pagerank(flown_edges(segments), damping=damping)
    w = Window.orderBy(F.col("score").desc(), F.col("node").asc())
    return ranks.select(
        F.col("node").alias("airport"), "score", F.row_number().over(w).cast("int").alias("score_rank")
    )
