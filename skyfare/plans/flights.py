"""The physical flights behind the itineraries, the leg ids that stand for them, and where they lead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfare.functions import parse_date
from skyfare.operators.graph import connected_components
from skyfare.workspace import stored

#: Packed lists that tell which flights a leg consists of.
FLIGHT_LISTS = [
    "segmentsDepartureTimeEpochSeconds",
    "segmentsDepartureAirportCode",
    "segmentsArrivalAirportCode",
    "segmentsAirlineCode",
]
#: Columns of the segment table that name a flight, and what they are called in the flight table.
FLIGHT_KEY = {
    "airline_code": "segmentAirlineCode",
    "departure_airport": "segmentDepartureAirportCode",
    "arrival_airport": "segmentArrivalAirportCode",
    "departure_epoch": "segmentDepartureTimeEpochSeconds",
}


def _filled(columns: list[str]) -> Column:
    """Whether none of the text columns is NULL or empty."""
    return F.forall(F.array(*columns), lambda text: text.isNotNull() & (text != ""))


def leg_identity_map(cleaned: DataFrame) -> DataFrame:
    """Each leg id with the smallest id that stands for the same flights, and how many ids do.

    Two ids are linked when both were seen with the same flights, and links
    carry over. Each id is linked to the smallest one of its flights only, so
    links grow with the ids, not with their pairs.
    """
    legs = cleaned.select("legId").distinct()
    seen = stored(cleaned.filter(_filled(FLIGHT_LISTS)).select("legId", *FLIGHT_LISTS).distinct(), "seen")
    first = seen.groupBy(*FLIGHT_LISTS).agg(F.min("legId").alias("dst"), F.count(F.lit(1)).alias("ids")).filter("ids > 1").drop("ids")
    links = seen.withColumnRenamed("legId", "src").join(first, FLIGHT_LISTS).select("src", "dst")
    groups = connected_components(links).withColumnRenamed("node", "legId")
    found = legs.join(groups, "legId", "left").select("legId", F.coalesce("component", "legId").alias("canonical_leg_id"))
    found = stored(found, "found")
    sizes = found.groupBy("canonical_leg_id").agg(F.count(F.lit(1)).alias("group_size"))
    return found.join(sizes, "canonical_leg_id").select("legId", "canonical_leg_id", "group_size")


def flight_schedule(segments: DataFrame) -> DataFrame:
    """One row per physical flight: when it was seen, in how many legs, and its latest known times and aircraft.

    Each of the latest values is taken by itself, from the last search day that
    has one; of several on that day, the smallest. All of it is one partial
    aggregation, so a flight that many itineraries share is never sorted.
    """
    day = -F.unix_date("searchDate")
    latest = lambda column: F.min(F.when(F.col(column) != "", F.struct(day.alias("day"), F.col(column).alias("text"))))["text"]
    return segments.filter(_filled(list(FLIGHT_KEY.values()))).groupBy(*[F.col(c).alias(name) for name, c in FLIGHT_KEY.items()]).agg(
        F.min("searchDate").alias("first_search_date"),
        F.max("searchDate").alias("last_search_date"),
        F.countDistinct("legId").alias("legs"),
        latest("segmentDepartureTimeRaw").alias("departure_time"),
        latest("segmentArrivalTimeRaw").alias("arrival_time"),
        latest("segmentEquipmentDescription").alias("equipment"),
    )


def earliest_arrivals(segments: DataFrame, min_connection: int = 45) -> DataFrame:
    """How early each airport can be reached from each other one on each departure date, and by which airports.

    A journey may change between any observed flights, each leaving at least
    ``min_connection`` minutes after the last one landed, and never returns to
    its origin. Whoever lands earlier can take every later flight, so a
    journey is known by its earliest arrival alone. Each round extends the
    arrivals that the last one improved by the flight that lands first at each
    next airport; it takes as many rounds as the longest journey has flights.
    """
    epoch = lambda column: F.when(F.col(column).rlike("^[0-9]{1,10}$"), F.col(column).try_cast("bigint"))
    flights = segments.filter(_filled(["segmentDepartureAirportCode", "segmentArrivalAirportCode"])).select(
        F.col("segmentDepartureAirportCode").alias("src"),
        F.col("segmentArrivalAirportCode").alias("dst"),
        epoch("segmentDepartureTimeEpochSeconds").alias("departs"),
        epoch("segmentArrivalTimeEpochSeconds").alias("arrives"),
        parse_date(F.substring("segmentDepartureTimeRaw", 1, 10)).alias("departure_date"),
    )
    flights = stored(flights.filter("arrives > departs").distinct(), "flights")

    key = ["origin", "departure_date", "destination"]
    direct = flights.filter("departure_date is not null and src <> dst").groupBy(
        F.col("src").alias("origin"), "departure_date", F.col("dst").alias("destination")
    ).agg(F.min("arrives").alias("arrival_epoch"))
    reached = stored(direct.withColumn("via", F.array().cast("array<string>")), "reached")

    # Time runs backwards here, so that the flights still to come are the rows before.
    departures = flights.groupBy("src", "dst", (-F.col("departs")).alias("time")).agg(F.min("arrives").alias("lands"))
    departures = stored(departures.withColumn("asked", F.lit(False)), "departures")
    routes = stored(departures.select("src", "dst").distinct(), "routes")
    to_come = Window.partitionBy("src", "dst").orderBy("time").rangeBetween(Window.unboundedPreceding, -60 * min_connection)

    improved = reached
    while not improved.isEmpty():
        changes = improved.select(F.col("destination").alias("src"), (-F.col("arrival_epoch")).alias("time")).distinct()
        asked = changes.join(routes, "src").withColumn("lands", F.lit(None).cast("bigint")).withColumn("asked", F.lit(True))
        onward = departures.unionByName(asked).withColumn("next", F.min("lands").over(to_come)).filter("asked and next is not null")
        at_change = improved.select("origin", "departure_date", "via", F.col("destination").alias("src"), (-F.col("arrival_epoch")).alias("time"))
        further = (
            at_change.join(onward.select("src", "time", "dst", "next"), ["src", "time"])
            .filter(F.col("dst") != F.col("origin"))
            .groupBy("origin", "departure_date", F.col("dst").alias("destination"))
            .agg(F.min(F.struct(F.col("next").alias("arrival_epoch"), F.array_append("via", F.col("src")).alias("via"))).alias("new"))
        )
        known = reached.select(*key, F.col("arrival_epoch").alias("known"))
        improved = stored(further.join(known, key, "left").filter("known is null or new.arrival_epoch < known").select(*key, "new.*"), "improved")
        reached = stored(reached.join(improved.select(*key), key, "left_anti").unionByName(improved), "reached")
    return reached
