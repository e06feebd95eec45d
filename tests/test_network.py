"""The airport network jobs against brute-force graph walks, and the sketch estimates against exact counts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from skyfare.operators.graph import connected_components, shortest_hops
from skyfare.operators.sketches import approx_most_frequent
from skyfare.plans import estimates, network
from skyfare.schema import ROUTE
from skyfare.sources.tables import read_raw_itineraries

SEGMENT_DDL = "segmentDepartureAirportCode string, segmentArrivalAirportCode string"


def test_most_frequent_keys_and_a_key_with_quotes(spark):
    keys = ['"hot", ' + chr(92)] * 500 + ["warm"] * 200 + [f"cold{i}" for i in range(300)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.estimate for r in approx_most_frequent(df, ["k"], k=2).collect()}
    assert got == {'"hot", ' + chr(92): 500, "warm": 200}


def test_components_and_hops_of_a_long_chain(spark):
    chain = [(f"a{i:02d}", f"a{i + 1:02d}") for i in range(14)]
    edges = spark.createDataFrame(chain, "src string, dst string")
    assert {r.component for r in connected_components(edges).collect()} == {"a00"}
    assert max(r.hops for r in shortest_hops(edges).collect()) == 14


def test_top_routes_meet_the_share_promises(spark, sf001):
    raw = read_raw_itineraries(spark, sf001)
    n = raw.count()
    exact = {
        (r[0], r[1]): r[2]
        for r in raw.filter(F.col("startingAirport").isNotNull() & F.col("destinationAirport").isNotNull())
        .groupBy(*ROUTE)
        .count()
        .collect()
    }
    got = {(r[0], r[1]): r[2] for r in estimates.approx_top_routes(raw).collect()}
    for route, count in exact.items():
        if count >= 0.01 * n:
            assert route in got
        if count < 0.005 * n:
            assert route not in got
    for route, est in got.items():
        assert abs(est - exact[route]) <= 0.005 * n
