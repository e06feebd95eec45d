"""Reports over flight segments: carriers, aircraft, connections, paths and cabins.

Segment positions come from the departure-epoch list; every other list is
read at the same position, with missing tokens skipped. Positions are made
with generators and higher-order functions inside the scan's stage; the
only shuffles are the final aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare.functions import split_packed
from skyfare.functions.times import epoch_seconds_of_offset_time, integer_or_null
from skyfare.operators.unnest import unnest_parallel
from skyfare.schema import DRIVING_COLUMN, ROUTE


def segment_positions(cleaned: DataFrame, keep: list[str], lists: dict[str, str]) -> DataFrame:
    """One row per driving-list position with the tokens of ``lists`` there (NULL when missing)."""
    return unnest_parallel(cleaned, keep=keep, driver=DRIVING_COLUMN, lists=lists, strict=False, index="pos")


def equipment_usage(cleaned: DataFrame) -> DataFrame:
    """Segments per aircraft description, with the carriers flying it and its average segment time."""
    seg = segment_positions(
        cleaned,
        [],
        {
            "equipment": "segmentsEquipmentDescription",
            "carrier": "segmentsAirlineCode",
            "duration": "segmentsDurationInSeconds",
        },
    ).filter(F.col("equipment").isNotNull())
    return seg.groupBy("equipment").agg(
        F.count(F.lit(1)).alias("segments"),
        F.count_distinct(F.when(F.col("carrier") != "", F.col("carrier"))).alias("distinct_carriers"),
        F.avg(integer_or_null("duration")).alias("avg_duration_seconds"),
    )


def cabin_mix_by_route(cleaned: DataFrame) -> DataFrame:
    """Cabin classes flown on each route, counted per segment, with their share of the route."""
    seg = segment_positions(cleaned, ROUTE, {"cabin": "segmentsCabinCode"}).filter(F.col("cabin").isNotNull())
    counts = seg.groupBy(*ROUTE, F.lower(F.trim("cabin")).alias("cabin")).agg(F.count(F.lit(1)).alias("segments"))
    total = F.sum("segments").over(Window.partitionBy(*ROUTE))
    return counts.withColumn("share", F.col("segments") / total)


def airline_segment_share(segments: DataFrame) -> DataFrame:
    """Carrier shares of the segments flown on each airport pair."""
    pair = ["segmentDepartureAirportCode", "segmentArrivalAirportCode"]
    counts = segments.groupBy(*pair, "segmentAirlineCode").agg(
        F.count(F.lit(1)).alias("segments"), F.count_distinct("legId").alias("distinct_legs")
    )
    total = F.sum("segments").over(Window.partitionBy(*pair))
    return counts.withColumn("share", F.col("segments") / total)


def route_competition(segments: DataFrame) -> DataFrame:
    """Carriers and legs competing on each itinerary route and flight date.

    A carrier competes on a route and day when it flies any segment of a leg
    offered there. Distinct counts are planned by Spark as a partial
    aggregation on (route, day, value) first, so a hot route's rows spread
    over tasks by carrier and leg before the final merge.
    """
    carrier = F.when(F.col("segmentAirlineCode") != "", F.col("segmentAirlineCode"))
    return segments.groupBy(*ROUTE, "flightDate").agg(
        F.count_distinct(carrier).alias("carriers"),
        F.count_distinct("legId").alias("legs"),
        F.count(F.lit(1)).alias("segments"),
    )


def airline_fare_ranking(cleaned: DataFrame) -> DataFrame:
    """Carriers of each route (first segment's carrier) ranked by average fare, 1 the cheapest."""
    carrier = F.get(split_packed("segmentsAirlineCode"), F.lit(0))
    rows = cleaned.select(*ROUTE, carrier.alias("carrier"), "totalFare").filter(
        F.col("carrier").isNotNull() & (F.col("carrier") != "") & F.col("totalFare").isNotNull()
    )
    agg = rows.groupBy(*ROUTE, "carrier").agg(
        F.count(F.lit(1)).alias("observations"), F.avg("totalFare").alias("avg_fare")
    )
    w = Window.partitionBy(*ROUTE).orderBy("avg_fare")
    return agg.withColumn("fare_rank", F.dense_rank().over(w).cast("int"))


def _connections(cleaned: DataFrame, keep: list[str]) -> DataFrame:
    """One row per connection (positions 0 to n-2): arrival airport and layover minutes there."""
    dep = split_packed(DRIVING_COLUMN)
    arr_epoch = split_packed("segmentsArrivalTimeEpochSeconds")
    arr_airport = split_packed("segmentsArrivalAirportCode")
    n = F.array_size(dep)
    staged = cleaned.select(*keep, dep.alias("__dep"), arr_epoch.alias("__arre"), arr_airport.alias("__arra"), n.alias("__n"))
    staged = staged.filter(F.col("__n") >= 2)
    positions = F.sequence(F.lit(0), F.col("__n") - 2)
    exploded = staged.select(*keep, "__dep", "__arre", "__arra", F.explode(positions).alias("pos"))
    next_dep = integer_or_null(F.get(F.col("__dep"), F.col("pos") + 1))
    this_arr = integer_or_null(F.get(F.col("__arre"), F.col("pos")))
    return exploded.select(
        *keep,
        "pos",
        F.get(F.col("__arra"), F.col("pos")).alias("airport"),
        ((next_dep - this_arr) / F.lit(60.0)).alias("minutes"),
    )


def layover_airports(cleaned: DataFrame) -> DataFrame:
    """How often each airport is a connection point, over legs and routes."""
    conn = _connections(cleaned, ["legId", *ROUTE]).filter(F.col("airport").isNotNull())
    return conn.groupBy("airport").agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_distinct("legId").alias("distinct_legs"),
        F.count_distinct(*ROUTE).alias("distinct_routes"),
    )


def layover_durations(cleaned: DataFrame, short_minutes: float = 45.0) -> DataFrame:
    """Connection times at each airport, from arrival epoch to the next departure epoch."""
    conn = _connections(cleaned, []).filter(F.col("minutes").isNotNull())
    return conn.groupBy("airport").agg(
        F.count(F.lit(1)).alias("layovers"),
        F.min("minutes").alias("min_minutes"),
        F.avg("minutes").alias("avg_minutes"),
        F.max("minutes").alias("max_minutes"),
        F.count_if(F.col("minutes") < short_minutes).alias("short_layovers"),
    )


def short_connection_itineraries(cleaned: DataFrame, short_minutes: float = 45.0) -> DataFrame:
    """Cleaned rows with a connection under ``short_minutes``, the shortest one and where it is.

    Computed per row with array functions: no explode and no shuffle.
    """
    dep = split_packed(DRIVING_COLUMN)
    arr_epoch = split_packed("segmentsArrivalTimeEpochSeconds")
    arr_airport = split_packed("segmentsArrivalAirportCode")
    n = F.array_size(dep)
    layovers = F.transform(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
        lambda i: F.struct(
            ((integer_or_null(F.get(dep, i + 1)) - integer_or_null(F.get(arr_epoch, i))) / F.lit(60.0)).alias("m"),
            i.alias("pos"),
            F.get(arr_airport, i).alias("airport"),
        ),
    )
    known = F.filter(F.when(n >= 2, layovers), lambda x: x["m"].isNotNull())
    shortest = F.array_min(known)
    rows = cleaned.select(
        "legId", "searchDate", "flightDate", *ROUTE, "totalFare", shortest.alias("__s")
    ).filter(F.col("__s.m") < short_minutes)
    return rows.select(
        "legId",
        "searchDate",
        "flightDate",
        *ROUTE,
        "totalFare",
        F.col("__s.m").alias("min_layover_minutes"),
        F.col("__s.airport").alias("connection_airport"),
    )


def route_paths(cleaned: DataFrame) -> DataFrame:
    """Most used airport sequences between each origin and destination."""
    deps = split_packed("segmentsDepartureAirportCode")
    arrs = split_packed("segmentsArrivalAirportCode")
    path_tokens = F.concat(deps, F.array(F.element_at(arrs, -1)))
    rows = cleaned.filter(
        F.col("segmentsDepartureAirportCode").isNotNull() & F.col("segmentsArrivalAirportCode").isNotNull()
    ).select(*ROUTE, "legId", "totalFare", path_tokens.alias("__p"))
    return rows.groupBy(*ROUTE, F.array_join("__p", ">").alias("path")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("legId").alias("distinct_legs"),
        (F.max(F.array_size("__p")) - 2).cast("int").alias("stops"),
        F.min("totalFare").alias("min_fare"),
    )


def _time_checks(segments: DataFrame, kind: str, text: str, epoch: str, airport: str) -> DataFrame:
    seconds, fraction = epoch_seconds_of_offset_time(text)
    epoch_value = integer_or_null(epoch)
    both = F.col(text).isNotNull() & F.col(epoch).isNotNull()
    unparsable = both & (seconds.isNull() | epoch_value.isNull())
    mismatched = both & ~unparsable & ((seconds != epoch_value) | ~fraction.rlike("^0*$"))
    return segments.select(
        F.lit(kind).alias("kind"),
        F.col(airport).alias("airport"),
        both.alias("__checked"),
        unparsable.alias("__unparsable"),
        mismatched.alias("__mismatched"),
    )


def segment_time_consistency_audit(segments: DataFrame) -> DataFrame:
    """Per kind and airport: local times with offset that do not name the instant of the epoch seconds."""
    parts = _time_checks(
        segments, "departure", "segmentDepartureTimeRaw", "segmentDepartureTimeEpochSeconds", "segmentDepartureAirportCode"
    ).unionByName(
        _time_checks(
            segments, "arrival", "segmentArrivalTimeRaw", "segmentArrivalTimeEpochSeconds", "segmentArrivalAirportCode"
        )
    )
    return parts.groupBy("kind", "airport").agg(
        F.count_if("__checked").alias("checked"),
        F.count_if("__unparsable").alias("unparsable"),
        F.count_if("__mismatched").alias("mismatched"),
    )


