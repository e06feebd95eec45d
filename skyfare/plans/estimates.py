"""Sketch-based estimates that need a small fixed memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.operators.sketches import approx_distinct, approx_most_frequent, approx_quantiles
from skyfare.schema import ROUTE


def approx_distinct_legs_per_route(raw: DataFrame) -> DataFrame:
    """Estimated distinct legs (HyperLogLog++) and exact rows per route; NULL airports are values too."""
    return raw.groupBy(*ROUTE).agg(
        approx_distinct("legId", 0.01).cast("long").alias("approx_distinct_legs"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_fare_quantiles_per_route(fact: DataFrame) -> DataFrame:
    """Exact fare count and sketched median and 90th percentile fare per route."""
    priced = fact.filter(F.col("totalFare").isNotNull())
    agg = priced.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("fares_seen"), approx_quantiles("totalFare", [0.5, 0.9]).alias("__q")
    )
    return agg.select(*ROUTE, "fares_seen", F.col("__q")[0].alias("p50_fare"), F.col("__q")[1].alias("p90_fare"))


def approx_top_routes(raw: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Routes holding a large share of the raw rows, with estimated row counts.

    Estimates are within 0.1% of all rows, so reporting those of at least
    0.75% returns every route with 1% or more and none under 0.5%.
    """
    total = raw.count()
    routes = raw.filter(F.col("startingAirport").isNotNull() & F.col("destinationAirport").isNotNull())
    found = approx_most_frequent(routes, ROUTE, k=int(2 / report_share))
    return found.filter(F.col("estimate") >= F.lit(report_share * total)).select(*ROUTE, F.col("estimate").alias("approx_rows"))
