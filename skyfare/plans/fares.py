"""Fare-history reports over the fact table.

A series is all fact rows of one itinerary key, ordered by search day and
then fare ascending with NULL first. Every report first reduces rows to one
per key and day (or key, day and fare) with partial aggregation, so the
share of rows one hot itinerary holds never reaches a single task whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfare.operators.series import daily_fares, fare_groups
from skyfare.schema import ITINERARY_KEY, ROUTE
from skyfare.workspace import stored

KEY = ITINERARY_KEY


def _latest_day_figures(fact: DataFrame) -> DataFrame:
    """Per key: latest search day with its rows and fares, plus all observations."""
    daily = daily_fares(fact, KEY)
    latest = F.max(F.struct("searchDate", "day_rows", "day_min_fare", "day_max_fare")).alias("__l")
    per_key = daily.groupBy(*KEY).agg(latest, F.sum("day_rows").alias("observations"))
    return per_key.select(
        *KEY,
        F.col("__l.searchDate").alias("latest_search_date"),
        F.col("__l.day_rows").alias("latest_rows"),
        F.col("__l.day_min_fare").alias("latest_min_fare"),
        F.col("__l.day_max_fare").alias("latest_max_fare"),
        F.col("observations").cast("long").alias("observations"),
    )


def current_itineraries(fact: DataFrame) -> DataFrame:
    """Latest state of every itinerary: its newest search day and the fares seen that day."""
    return _latest_day_figures(fact)


def itinerary_snapshot_as_of(fact: DataFrame, as_of: dt.date | str = "2026-04-15") -> DataFrame:
    """What was known about each itinerary on ``as_of``: its latest observation day up to then."""
    day = F.lit(as_of).cast("date")
    out = _latest_day_figures(fact.filter(F.col("searchDate") <= day))
    return out.select(
        *KEY,
        F.col("latest_search_date").alias("snapshot_search_date"),
        F.col("latest_rows").alias("rows_on_date"),
        F.col("latest_min_fare").alias("min_fare"),
        F.col("latest_max_fare").alias("max_fare"),
        F.col("observations").alias("observations_so_far"),
    )


def _labelled_groups(fact: DataFrame) -> DataFrame:
    """Fare groups with the label of their first row and of the rows after it."""
    g = fare_groups(fact, KEY)
    fare, prev = F.col("totalFare"), F.col("previous_value")
    first_label = (
        F.when(prev.isNull(), "N/A").when(fare > prev, "HIGHER").when(fare < prev, "LOWER").otherwise("SAME")
    )
    rest_label = F.when(fare.isNull(), "N/A").otherwise("SAME")
    return g.select("*", first_label.alias("first_label"), rest_label.alias("rest_label"))


def price_change_label_counts(fact: DataFrame) -> DataFrame:
    """Per route, how many fact rows move HIGHER, LOWER, SAME or have nothing to compare ('N/A')."""
    g = _labelled_groups(fact)
    parts = g.select(
        *ROUTE,
        F.explode(
            F.array(
                F.struct(F.col("first_label").alias("label"), F.lit(1).cast("long").alias("n")),
                F.struct(F.col("rest_label").alias("label"), (F.col("group_rows") - 1).alias("n")),
            )
        ).alias("p"),
    ).filter(F.col("p.n") > 0)
    return parts.groupBy(*ROUTE, F.col("p.label").alias("label")).agg(
        F.sum("p.n").cast("long").alias("row_count")
    )


def fare_change_events(fact: DataFrame) -> DataFrame:
    """Every observation whose fare differs from the previous one of its series."""
    g = fare_groups(fact, KEY)
    moved = g.filter(
        F.col("totalFare").isNotNull()
        & F.col("previous_value").isNotNull()
        & (F.col("totalFare") != F.col("previous_value"))
    )
    return moved.select(
        *KEY,
        "searchDate",
        F.col("previous_value").alias("previous_fare"),
        "totalFare",
        (F.col("totalFare") - F.col("previous_value")).alias("change_amount"),
        F.when(F.col("totalFare") > F.col("previous_value"), "HIGHER").otherwise("LOWER").alias("direction"),
        F.datediff("searchDate", "previous_day").alias("days_since_previous"),
    )


def first_and_latest_fare(fact: DataFrame) -> DataFrame:
    """Per itinerary: first and latest daily fare (lowest fare of the day), extremes and change."""
    daily = daily_fares(fact, KEY)
    per_key = daily.groupBy(*KEY).agg(
        F.min("searchDate").alias("first_search_date"),
        F.max("searchDate").alias("last_search_date"),
        F.count(F.lit(1)).alias("search_days"),
        F.min(F.struct("searchDate", "day_min_fare")).alias("__first"),
        F.max(F.struct("searchDate", "day_min_fare")).alias("__last"),
        F.min("day_min_fare").alias("min_fare"),
        F.max("day_max_fare").alias("max_fare"),
    )
    return per_key.select(
        *KEY,
        "first_search_date",
        "last_search_date",
        "search_days",
        F.col("__first.day_min_fare").alias("first_fare"),
        F.col("__last.day_min_fare").alias("latest_fare"),
        (F.col("__last.day_min_fare") - F.col("__first.day_min_fare")).alias("fare_change"),
        "min_fare",
        "max_fare",
    )


def fare_drop_by_booking_window(fact: DataFrame) -> DataFrame:
    """Share of itineraries whose latest daily fare is below their first, per route and booking window.

    The booking window is the days from an itinerary's first search day to its
    flight date. Only itineraries priced on their first and latest day, over at
    least two search days, are counted. The per-itinerary step is the
    first-and-latest reduction; the route step is a small partial aggregation.
    """
    per_key = first_and_latest_fare(fact).filter(
        (F.col("search_days") >= 2) & F.col("first_fare").isNotNull() & F.col("latest_fare").isNotNull()
    )
    dropped = F.col("latest_fare") < F.col("first_fare")
    return per_key.groupBy(
        *ROUTE, F.datediff("flightDate", "first_search_date").alias("days_ahead_at_first_search")
    ).agg(
        F.count(F.lit(1)).alias("itineraries"),
        F.count_if(dropped).alias("dropped"),
        F.count_if(F.col("latest_fare") > F.col("first_fare")).alias("rose"),
        (F.count_if(dropped) / F.count(F.lit(1))).alias("drop_share"),
        F.avg(F.when(dropped, F.col("first_fare") - F.col("latest_fare"))).alias("avg_drop"),
    )


def fare_validity_ranges(fact: DataFrame) -> DataFrame:
    """Slowly-changing ranges: one row per run of consecutive priced days with equal daily fare."""
    daily = daily_fares(fact, KEY).filter(F.col("day_min_fare").isNotNull())
    w = Window.partitionBy(*KEY).orderBy("searchDate")
    changed = F.coalesce(F.lag("day_min_fare", 1).over(w) != F.col("day_min_fare"), F.lit(True))
    runs = daily.withColumn("__run", F.sum(changed.cast("int")).over(w))
    ranges = runs.groupBy(*KEY, "__run").agg(
        F.min("searchDate").alias("valid_from"),
        F.first("day_min_fare").alias("fare"),
        F.count(F.lit(1)).alias("observation_days"),
    )
    wr = Window.partitionBy(*KEY).orderBy("valid_from")
    nxt = F.lead("valid_from", 1).over(wr)
    return ranges.select(
        *KEY,
        "valid_from",
        nxt.alias("valid_to"),
        "fare",
        "observation_days",
        nxt.isNull().alias("is_current"),
    )


def search_coverage_gaps(fact: DataFrame) -> DataFrame:
    """How regularly each itinerary was observed: days seen, days missed, longest gap."""
    days = fact.select(*KEY, "searchDate").distinct()
    w = Window.partitionBy(*KEY).orderBy("searchDate")
    gaps = days.withColumn("__gap", F.datediff("searchDate", F.lag("searchDate", 1).over(w)))
    per_key = gaps.groupBy(*KEY).agg(
        F.min("searchDate").alias("first_search_date"),
        F.max("searchDate").alias("last_search_date"),
        F.count(F.lit(1)).alias("search_days"),
        F.max("__gap").alias("max_gap_days"),
    )
    span = F.datediff("last_search_date", "first_search_date") + 1
    return per_key.select(
        *KEY,
        "first_search_date",
        "last_search_date",
        "search_days",
        (span - F.col("search_days")).cast("long").alias("missing_days"),
        F.col("max_gap_days").cast("int"),
    )


def latest_fares(fact: DataFrame) -> DataFrame:
    """Per key: the daily fare on its latest day that has one; keys without a fare are left out."""
    daily = daily_fares(fact, KEY).filter(F.col("day_min_fare").isNotNull())
    per_key = daily.groupBy(*KEY).agg(F.max(F.struct("searchDate", "day_min_fare")).alias("__l"))
    return per_key.select(
        *KEY,
        F.col("__l.day_min_fare").alias("latest_fare"),
        F.col("__l.searchDate").alias("latest_search_date"),
    )


def cheapest_itinerary_per_route_day(fact: DataFrame) -> DataFrame:
    """Per route and flight date, the leg with the lowest latest fare (ties: smallest legId)."""
    lf = latest_fares(fact)
    best = F.min(F.struct("latest_fare", "legId", "latest_search_date")).alias("__b")
    per_day = lf.groupBy("flightDate", *ROUTE).agg(best, F.count(F.lit(1)).alias("candidates"))
    return per_day.select(
        "flightDate",
        *ROUTE,
        F.col("__b.legId").alias("legId"),
        F.col("__b.latest_fare").alias("latest_fare"),
        F.col("__b.latest_search_date").alias("latest_search_date"),
        "candidates",
    )


def top_cheapest_per_route(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` itineraries with the lowest latest fare on each route.

    The rank filter lets Spark keep only the top ``k`` per route inside each
    task before the shuffle, so a busy route sends ``k`` rows per task.
    """
    lf = latest_fares(fact)
    w = Window.partitionBy(*ROUTE).orderBy("latest_fare", "flightDate", "legId")
    ranked = lf.withColumn("fare_rank", F.row_number().over(w)).filter(F.col("fare_rank") <= k)
    return ranked.select(*ROUTE, F.col("fare_rank").cast("int"), "legId", "flightDate", "latest_fare")


def _days_ahead() -> Column:
    return F.datediff("flightDate", "searchDate")


def booking_curve(fact: DataFrame) -> DataFrame:
    """Fare by days before departure, non-stop and connecting apart."""
    priced = fact.filter(F.col("totalFare").isNotNull())
    per_mile = F.when(F.col("totalTravelDistance") > 0, F.col("totalFare") / F.col("totalTravelDistance"))
    return priced.groupBy(_days_ahead().alias("days_ahead"), "isNonStop").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("totalFare").alias("avg_fare"),
        F.min("totalFare").alias("min_fare"),
        F.max("totalFare").alias("max_fare"),
        F.avg(per_mile).alias("avg_fare_per_mile"),
    )


def seats_remaining_curve(fact: DataFrame) -> DataFrame:
    """Remaining seats by days before departure."""
    known = fact.filter(F.col("seatsRemaining").isNotNull())
    agg = known.groupBy(_days_ahead().alias("days_ahead")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("seatsRemaining").alias("avg_seats"),
        F.count_if(F.col("seatsRemaining") < 10).alias("low_seat_rows"),
        F.count_if(F.col("seatsRemaining") == 0).alias("sold_out_rows"),
    )
    return agg.select(
        "days_ahead",
        "observations",
        "avg_seats",
        "low_seat_rows",
        (F.col("low_seat_rows") / F.col("observations")).alias("low_seat_share"),
        "sold_out_rows",
    )


def weekday_fare_pattern(fact: DataFrame) -> DataFrame:
    """Fares by weekday of the flight and of the search, 1 = Monday to 7 = Sunday."""
    priced = fact.filter(F.col("totalFare").isNotNull())
    return priced.groupBy(
        (F.weekday("flightDate") + 1).alias("flight_weekday"),
        (F.weekday("searchDate") + 1).alias("search_weekday"),
    ).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("totalFare").alias("avg_fare"),
        F.min("totalFare").alias("min_fare"),
        F.max("totalFare").alias("max_fare"),
    )


def route_daily_fare_stats(fact: DataFrame) -> DataFrame:
    """Fare figures per route and flight date over all observations."""
    return fact.groupBy("flightDate", *ROUTE).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("legId").alias("distinct_legs"),
        F.count("totalFare").alias("fares_seen"),
        F.min("totalFare").alias("min_fare"),
        F.avg("totalFare").alias("avg_fare"),
        F.max("totalFare").alias("max_fare"),
        F.avg("seatsRemaining").alias("avg_seats_remaining"),
    )


def fare_outliers(fact: DataFrame, min_rows: int = 5, limit: float = 3.0) -> DataFrame:
    """Fact rows whose fare lies more than ``limit`` standard deviations from their group's mean.

    Groups are route and flight date; group figures come from a partial
    aggregation and are joined back on the group key.
    """
    group = ["flightDate", *ROUTE]
    priced = fact.filter(F.col("totalFare").isNotNull())
    stats = priced.groupBy(*group).agg(
        F.count(F.lit(1)).alias("__n"),
        F.avg("totalFare").alias("group_mean"),
        F.stddev_pop("totalFare").alias("group_stddev"),
    ).filter((F.col("__n") >= min_rows) & (F.col("group_stddev") > 0))
    joined = priced.join(stats, on=group, how="inner")
    z = (F.col("totalFare") - F.col("group_mean")) / F.col("group_stddev")
    return joined.filter(F.abs(F.col("totalFare") - F.col("group_mean")) > limit * F.col("group_stddev")).select(
        "itinerary_sk",
        "legId",
        "searchDate",
        "flightDate",
        *ROUTE,
        "totalFare",
        "group_mean",
        "group_stddev",
        z.alias("z_score"),
    )


def price_volatility(fact: DataFrame) -> DataFrame:
    """How much each itinerary's fare moves: changes between consecutive fares, spread, range."""
    priced = fact.filter(F.col("totalFare").isNotNull())
    g = fare_groups(priced, KEY)
    moves = g.groupBy(*KEY).agg(
        F.count_if(F.col("has_previous") & (F.col("previous_value") != F.col("totalFare"))).alias("fare_changes")
    )
    stats = priced.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("fares_seen"),
        F.avg("totalFare").alias("mean_fare"),
        F.stddev_pop("totalFare").alias("stddev_fare"),
        (F.max("totalFare") - F.min("totalFare")).alias("fare_range"),
    )
    out = stats.join(moves, on=KEY, how="inner")
    return out.select(
        *KEY,
        "fares_seen",
        "fare_changes",
        "mean_fare",
        "stddev_fare",
        F.when(F.col("mean_fare") != 0, F.col("stddev_fare") / F.col("mean_fare")).alias("cv"),
        "fare_range",
    )


def fare_component_audit(fact: DataFrame) -> DataFrame:
    """Per route: missing fare parts, totals below base fares, and taxes and fees."""
    both = F.col("baseFare").isNotNull() & F.col("totalFare").isNotNull()
    fees = F.when(both, F.col("totalFare") - F.col("baseFare"))
    return fact.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~both).alias("missing_component"),
        F.count_if(both & (F.col("totalFare") < F.col("baseFare"))).alias("total_below_base"),
        F.avg(fees).alias("avg_fees"),
        F.max(fees).alias("max_fees"),
    )


def overnight_share(fact: DataFrame) -> DataFrame:
    """Per route, the share of observations arriving on a later calendar day."""
    agg = fact.groupBy(*ROUTE).agg(
        F.count("elapsedDays").alias("rows_known"),
        F.count_if(F.col("elapsedDays") > 0).alias("overnight_rows"),
        F.max("elapsedDays").alias("max_elapsed_days"),
    ).filter(F.col("rows_known") > 0)
    return agg.select(
        *ROUTE,
        "rows_known",
        "overnight_rows",
        (F.col("overnight_rows") / F.col("rows_known")).alias("overnight_share"),
        "max_elapsed_days",
    )


def fare_flag_premiums(fact: DataFrame) -> DataFrame:
    """Per route and flag, average fare with the flag true against false, and the difference."""
    flags = ["isNonStop", "isBasicEconomy", "isRefundable"]
    priced = fact.filter(F.col("totalFare").isNotNull())
    aggs = []
    for f in flags:
        aggs += [
            F.count_if(F.col(f)).alias(f"{f}__t"),
            F.count_if(~F.col(f)).alias(f"{f}__f"),
            F.avg(F.when(F.col(f), F.col("totalFare"))).alias(f"{f}__at"),
            F.avg(F.when(~F.col(f), F.col("totalFare"))).alias(f"{f}__af"),
        ]
    per_route = priced.groupBy(*ROUTE).agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("flag_name"),
                    F.col(f"{f}__t").alias("rows_true"),
                    F.col(f"{f}__f").alias("rows_false"),
                    F.col(f"{f}__at").alias("avg_fare_true"),
                    F.col(f"{f}__af").alias("avg_fare_false"),
                )
                for f in flags
            ]
        )
    ).alias("r")
    out = per_route.select(*ROUTE, rows).select(*ROUTE, "r.*")
    return out.withColumn("premium", F.col("avg_fare_true") - F.col("avg_fare_false"))


def fare_per_mile(fact: DataFrame) -> DataFrame:
    """Routes by what a mile costs, with a dense rank of the average (1 is the dearest).

    The rank runs over one row per route, whose number is bounded by the
    airport set rather than by the data volume.
    """
    usable = fact.filter(F.col("totalFare").isNotNull() & (F.col("totalTravelDistance") > 0))
    fpm = F.col("totalFare") / F.col("totalTravelDistance")
    per_route = usable.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(fpm).alias("avg_fare_per_mile"),
        F.min(fpm).alias("min_fare_per_mile"),
        F.max(fpm).alias("max_fare_per_mile"),
    )
    w = Window.orderBy(F.col("avg_fare_per_mile").desc())
    return per_route.withColumn("route_rank", F.dense_rank().over(w).cast("int"))


def surrogate_key_collision_audit(fact: DataFrame) -> DataFrame:
    """Surrogate keys held by more than one fact row."""
    per_key = fact.groupBy("itinerary_sk").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("totalFare").alias("distinct_total_fares"),
        F.min("totalFare").alias("min_total_fare"),
        F.max("totalFare").alias("max_total_fare"),
    )
    return per_key.filter(F.col("fact_rows") > 1)


def fact_segment_orphans(fact: DataFrame, segments: DataFrame) -> DataFrame:
    """Referential checks between fact and segment tables through the surrogate keys."""
    fact_keys = fact.groupBy("itinerary_sk").agg(F.count(F.lit(1)).alias("n"))
    seg_keys = segments.groupBy("itinerary_sk").agg(F.count(F.lit(1)).alias("n"))
    seg_sk = segments.groupBy("segment_sk").agg(F.count(F.lit(1)).alias("n"))

    def total(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows")).select(
            F.lit(name).alias("check_name"), "rows"
        )

    checks = [
        total(fact_keys.join(seg_keys.select("itinerary_sk"), "itinerary_sk", "left_anti"), "fact_without_segments"),
        total(seg_keys.join(fact_keys.select("itinerary_sk"), "itinerary_sk", "left_anti"), "segments_without_fact"),
        total(fact_keys.filter(F.col("n") > 1), "shared_fact_keys"),
        total(seg_sk.filter(F.col("n") > 1), "duplicate_segment_keys"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def fare_index(fact: DataFrame) -> DataFrame:
    """The general fare level by search week, as a chained index that starts at 100.

    A week is compared with the one before over the routes and weeks ahead of
    departure that both have, each counting once: the index moves by the
    geometric mean of how their average fares changed, and stays where none match.
    """
    usable = fact.filter((F.col("totalFare") > 0) & ~F.isnan("totalFare") & (F.col("totalFare") != float("inf")))
    cells = stored(usable.groupBy(
        F.to_date(F.date_trunc("week", "searchDate")).alias("search_week"), *ROUTE, F.floor(_days_ahead() / 7).alias("weeks_ahead")
    ).agg(F.avg("totalFare").alias("fare")), "fare-cells")
    in_order = Window.orderBy("search_week")  # one row per week of the calendar
    weeks = cells.select("search_week").distinct().withColumn("week_before", F.lag("search_week").over(in_order))
    before = cells.select(F.col("search_week").alias("week_before"), *ROUTE, "weeks_ahead", F.col("fare").alias("fare_before"))
    matched = cells.join(weeks, "search_week").join(before, ["week_before", *ROUTE, "weeks_ahead"])
    changes = matched.groupBy("search_week").agg(
        F.count(F.lit(1)).alias("matched_cells"), F.avg(F.log(F.col("fare") / F.col("fare_before"))).alias("log_change")
    )
    so_far = F.sum(F.coalesce("log_change", F.lit(0.0))).over(in_order)
    return weeks.join(changes, "search_week", "left").select(
        "search_week",
        F.coalesce("matched_cells", F.lit(0)).alias("matched_cells"),
        F.exp("log_change").alias("weekly_change"),
        (100 * F.exp(so_far)).alias("fare_index"),
    )
