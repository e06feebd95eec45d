"""Judging, mending and following up deliveries: drift against the history, recovery of incomplete rows, change feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare.functions import parse_date
from skyfare.plans.updates import dedupe_fare_updates
from skyfare.schema import ITINERARY_KEY, RAW_COLUMNS
from skyfare.workspace import stored

# Columns whose distributions are compared.
NUMBER_COLUMNS = ["elapsedDays", "baseFare", "totalFare", "seatsRemaining", "totalTravelDistance"]

# A leg is a fixed set of flights, so all its observations agree on these.
LEG_COLUMNS = [
    "flightDate",
    "startingAirport",
    "destinationAirport",
    "segmentsDepartureTimeRaw",
    "segmentsArrivalTimeRaw",
    "segmentsArrivalAirportCode",
    "segmentsDepartureAirportCode",
]


def fill_from_same_leg(raw: DataFrame) -> DataFrame:
    """Raw rows with missing flight details taken from other rows of the same leg.

    A NULL, or a flight date that names no day, is filled only where all other
    rows of the leg have one and the same value. Nothing else changes, and
    rows without a leg id stay as they are.

    Only incomplete rows meet the table of fills. It holds legs with something
    to fill, and is stored first, so that Spark knows its size and can split a
    leg with very many incomplete rows over several tasks.
    """
    value = {c: F.date_format(parse_date(c), "yyyy-MM-dd") if c == "flightDate" else F.col(c) for c in LEG_COLUMNS}
    agreed = [
        F.when((F.min(v) == F.max(v)) & (F.count(v) < F.count(F.lit(1))), F.min(v)).alias(f"__{c}") for c, v in value.items()
    ]
    legs = raw.filter(F.col("legId").isNotNull()).groupBy(F.col("legId").alias("__leg")).agg(*agreed)
    fills = stored(legs.filter(F.coalesce(*[F.col(f"__{c}") for c in LEG_COLUMNS]).isNotNull()), "leg-fills")
    incomplete = F.col("legId").isNotNull() & reduce(lambda a, b: a | b, [v.isNull() for v in value.values()])
    filled = raw.filter(incomplete).join(fills, F.col("legId") == F.col("__leg"), "left")
    mended = [F.coalesce(value[c], F.col(f"__{c}"), F.col(c)).alias(c) if c in value else F.col(c) for c in RAW_COLUMNS]
    return raw.filter(~incomplete).select(*RAW_COLUMNS).unionByName(filled.select(*mended))


def itinerary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Itineraries added, changed or removed between two states of the current-itineraries report.

    ``change`` says which; the figures are those of the later state, NULL for
    removed itineraries. Unchanged ones are left out.
    """
    figures = [c for c in after.columns if c not in ITINERARY_KEY]
    old = before.select(*ITINERARY_KEY, F.struct(*figures).alias("old"))
    new = after.select(*ITINERARY_KEY, F.struct(*figures).alias("new"))
    both = old.join(new, ITINERARY_KEY, "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(*ITINERARY_KEY, change.alias("change"), *[F.col(f"new.{c}").alias(c) for c in figures])


def _cells(rows: DataFrame, history: int, delivery: int) -> DataFrame:
    """One row per column and distinct value, as text, with the rows holding it on either side."""
    # Adding zero gives minus zero the text of zero, which it equals.
    text = lambda c: (F.col(c) + F.lit(0.0) if c in ("baseFare", "totalFare") else F.col(c)).cast("string").alias(c)
    cells = rows.select(*[text(c) for c in RAW_COLUMNS]).unpivot([], RAW_COLUMNS, "column_name", "value")
    return cells.withColumns({"history": F.lit(history), "delivery": F.lit(delivery)})


def _greatest_gaps(values: DataFrame) -> DataFrame:
    """Per number column, the greatest gap between the two sides' shares of values at or below a number.

    Running totals are taken within blocks of neighbouring values and then
    raised by the totals of the blocks below, so no task sorts a whole column.
    """
    numbers = values.filter(F.col("column_name").isin(NUMBER_COLUMNS) & F.col("value").isNotNull())
    ordered = numbers.withColumn("number", F.col("value").cast("double")).repartitionByRange("column_name", "number")
    blocks = stored(ordered.withColumn("block", F.spark_partition_id()), "number-blocks")
    sides = ["history", "delivery"]
    below = Window.partitionBy("column_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("column_name")
    totals = blocks.groupBy("column_name", "block").agg(*[F.sum(s).alias(s) for s in sides])
    totals = totals.select(
        "column_name",
        "block",
        *[F.coalesce(F.sum(s).over(below), F.lit(0)).alias(f"{s}_below") for s in sides],
        *[F.sum(s).over(whole).alias(f"{s}_all") for s in sides],
    )
    upto = Window.partitionBy("column_name", "block").orderBy("number")
    running = blocks.select("column_name", "block", *[F.sum(s).over(upto).alias(s) for s in sides])
    share = lambda s: F.try_divide(F.col(s) + F.col(f"{s}_below"), F.col(f"{s}_all"))
    gaps = running.join(totals, ["column_name", "block"])
    return gaps.groupBy("column_name").agg(F.max(F.abs(share("history") - share("delivery"))).alias("drift"))


def delivery_drift(history: DataFrame, updates: DataFrame) -> DataFrame:
    """How far a new delivery departs from the stored history, column by column.

    Gives the shares of missing values on both sides, the share of delivered
    values that the history never had, and for numbers the greatest gap
    between the two cumulative distributions. Both sides are first reduced to
    counts per distinct value, combined map-side, so a frequent value costs
    one row per task.
    """
    blank = history.sparkSession.range(1).select(*[F.lit(None).cast(history.schema[c].dataType).alias(c) for c in RAW_COLUMNS])
    # The blank row counts for neither side; it keeps every column in the result when a side is empty.
    cells = _cells(history, 1, 0).unionByName(_cells(dedupe_fare_updates(updates), 0, 1)).unionByName(_cells(blank, 0, 0))
    counts = cells.groupBy("column_name", "value").agg(F.sum("history").alias("history"), F.sum("delivery").alias("delivery"))
    values = stored(counts, "column-values")
    missing, unseen = F.col("value").isNull(), F.col("value").isNotNull() & (F.col("history") == 0)
    total = lambda side, which=F.lit(True): F.sum(F.when(which, F.col(side)).otherwise(0))
    shares = values.groupBy("column_name").agg(
        F.try_divide(total("history", missing), total("history")).alias("history_null_share"),
        F.try_divide(total("delivery", missing), total("delivery")).alias("delivery_null_share"),
        F.try_divide(total("delivery", unseen), total("delivery", ~missing)).alias("unseen_share"),
    )
    return shares.join(_greatest_gaps(values), "column_name", "left")
