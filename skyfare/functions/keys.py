"""Readable composite keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyfare.functions.dates import date_key


def surrogate_key(*parts: Column | str) -> Column:
    """Join the parts with '_'. Any NULL part makes the key NULL (unlike concat_ws)."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit("_"))
        pieces.append(c.cast("string"))
    return F.concat(*pieces)


def itinerary_sk(
    leg: Column | str = "legId",
    search_date: Column | str = "searchDate",
    flight_date: Column | str = "flightDate",
    origin: Column | str = "startingAirport",
    destination: Column | str = "destinationAirport",
) -> Column:
    """Observation key text, e.g. 'k1_20260416_20260501_AAA_BBB'; texts keep their case."""
    return surrogate_key(leg, date_key(search_date), date_key(flight_date), origin, destination)


def child_key(parent: Column | str, index: Column | str) -> Column:
    """Extend a parent key with a position: parent, '_', index."""
    return surrogate_key(parent, index)
