"""Graph rounds, journeys over timed flights and laws of the offer reports, on rows made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skyfare.operators import graph
from skyfare.plans import flights


def test_a_long_chain_of_ids_ends_in_few_rounds(spark, monkeypatch):
    names = [f"{i:04d}" for i in range(1000)]
    random.Random(2).shuffle(names)
    rounds, content = [], graph._content
    monkeypatch.setattr(graph, "_content", lambda links: rounds.append(1) or content(links))
    edges = spark.createDataFrame([*zip(names, names[1:]), ("x", "y"), ("y", "x"), ("z", "z")], "src string, dst string")
    found = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert found == {n: "0000" for n in names} | {"x": "x", "y": "x", "z": "z"}
    assert len(rounds) < 14


def test_a_node_with_very_many_links(spark):
    edges = spark.range(20_000).select(F.lit(7).cast("bigint").alias("src"), F.col("id").alias("dst"))
    assert graph.connected_components(edges).filter("component = 0").count() == 20_000
    assert graph.connected_components(edges.limit(0)).count() == 0


def _segments(spark, rows: list[tuple]):
    """Flights from, to, departure and arrival (hours after midnight of 1 May), as segment rows."""
    made = []
    for src, dst, departs, arrives in rows:
        day = None if departs is None else f"2026-05-{1 + int(departs // 24):02d}T00:00:00.000+00:00"
        made.append((src, dst, None if departs is None else str(int(departs * 3600)), str(int(arrives * 3600)), day))
    names = ["DepartureAirportCode", "ArrivalAirportCode", "DepartureTimeEpochSeconds", "ArrivalTimeEpochSeconds", "DepartureTimeRaw"]
    return spark.createDataFrame(made, ", ".join(f"segment{n} string" for n in names))


def _plain_arrivals(rows: list[tuple]) -> dict:
    """Earliest arrivals by extending every journey by every flight."""
    usable = [r for r in rows if None not in r and "" not in r and r[3] > r[2]]
    best: dict = {}
    for origin in {r[0] for r in usable}:
        for day in {int(r[2] // 24) for r in usable if r[0] == origin}:
            journeys = [(r[1], r[3]) for r in usable if r[0] == origin and int(r[2] // 24) == day and r[1] != origin]
            seen = set()
            while journeys:
                at, time = journeys.pop()
                if (at, time) in seen:
                    continue
                seen.add((at, time))
                key = (origin, day + 1, at)
                best[key] = min(best.get(key, 10**9), int(time * 3600))
                journeys += [(r[1], r[3]) for r in usable if r[0] == at and r[2] >= time + 0.75 and r[1] != origin]
    return best


def test_earliest_arrivals_equal_a_plain_search(spark):
    rng = random.Random(5)
    rows = [("A", "B", 8, 9), ("B", "C", 9.5, 10), ("B", "C", 9.75, 11), ("C", "A", 12, 13), ("C", "D", 30, 31), ("", "B", 1, 2), (None, "B", 1, 2), ("A", "D", 5, 4)]
    for _ in range(40):
        departs = rng.randrange(0, 280) / 4
        rows.append((rng.choice("ABCDEF"), rng.choice("ABCDEF"), departs, departs + rng.randrange(1, 24) / 4))
    found = flights.earliest_arrivals(_segments(spark, rows + rows[:5])).collect()
    assert {(r.origin, r.departure_date.day, r.destination): r.arrival_epoch for r in found} == _plain_arrivals(rows)
    direct = {(r[0], r[1]) for r in rows}
    for r in found:
        path = [r.origin, *r.via, r.destination]
        assert set(zip(path, path[1:])) <= direct and r.origin not in path[1:]


def test_no_flights_lead_nowhere(spark):
    assert flights.earliest_arrivals(_segments(spark, [("A", "B", 1, 2)]).limit(0)).count() == 0
