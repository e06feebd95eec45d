"""Operators over fare series: all observations of one itinerary key, ordered by search day.

One itinerary can hold a large share of all rows, so nothing here sorts a
whole series in one task. Rows are first reduced by partial aggregation to
one row per key and search day (or per key, day and fare). Only those
reduced rows are windowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare.sources.catalog import DATE_PART, dealt_by_date

def flag_one_latest(
    df: DataFrame, keys: list[str], order: str, flag: str = "is_current", by_date: str | None = None
) -> DataFrame:
    """Add ``flag``: true on exactly one row per key, a row with the greatest ``order``.

    Among rows tied on ``order`` the one with the greatest other values wins.
    It is found by a partial max per key and then merged with its own copy
    among the rows. That merge deals rows out by all their values, so even a
    key that holds a third of the table is spread over all tasks. Equal rows
    travel as one row with their number and all come back, one of them flagged.
    With ``by_date``, a date column, the same shuffle leaves the rows of each date together.
    """
    columns = df.columns
    latest = df.groupBy(*keys).agg(F.max(F.struct(order, *[c for c in columns if c != order])).alias("latest"))
    marked = latest.select(*[F.col(f"latest.{c}").alias(c) for c in columns], F.lit(True).alias(flag), F.lit(0).alias("__copies"))
    rows = df.withColumns({flag: F.lit(False), "__copies": F.lit(1)}).unionByName(marked)
    groups = columns
    if by_date:
        rows, groups = dealt_by_date(rows, by_date, df, columns), [*columns, DATE_PART]
    merged = rows.groupBy(*groups).agg(F.max(flag).alias(flag), F.sum("__copies").alias("__copies"))
    each = merged.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies"))))
    return each.select(*columns, (F.col(flag) & (F.col("__copy") == 1)).alias(flag))


def daily_fares(df: DataFrame, keys: list[str], day: str = "searchDate", fare: str = "totalFare") -> DataFrame:
    """One row per key and day: rows, fares seen, lowest and highest fare, and whether a fare is NULL."""
    return df.groupBy(*keys, day).agg(
        F.count(F.lit(1)).alias("day_rows"),
        F.count(fare).alias("day_fares"),
        F.min(fare).alias("day_min_fare"),
        F.max(fare).alias("day_max_fare"),
        F.max(F.col(fare).isNull()).alias("day_has_null_fare"),
    )


def fare_groups(df: DataFrame, keys: list[str], day: str = "searchDate", fare: str = "totalFare") -> DataFrame:
    """One row per key, day and fare value (NULL its own value), with the fare before it.

    Ordering a series by day and then fare ascending with NULL first, every
    row of a group after its first has an equal previous fare; only a
    group's first row compares with a different value. ``previous_value`` is
    the fare of the row just before that first row, NULL when there is none,
    and ``has_previous`` says whether there is one; ``previous_day`` is that
    row's day. ``group_rows`` counts the group's rows.

    Two small windows replace one over the whole series: fares within a key
    and day, and days within a key, each over already reduced rows.
    """
    groups = df.groupBy(*keys, day, fare).agg(F.count(F.lit(1)).alias("group_rows"))
    in_day = Window.partitionBy(*keys, day).orderBy(F.col(fare).asc_nulls_first())
    groups = groups.withColumn("__prev_in_day", F.lag(fare, 1).over(in_day)).withColumn(
        "__first_in_day", F.row_number().over(in_day) == 1
    )
    days = groups.groupBy(*keys, day).agg(F.max(fare).alias("__day_last"))
    by_day = Window.partitionBy(*keys).orderBy(F.col(day).asc())
    days = days.select(
        *keys,
        day,
        F.lag("__day_last", 1).over(by_day).alias("__prev_day_last"),
        F.lag(F.lit(True), 1, False).over(by_day).alias("__has_prev_day"),
        F.lag(day, 1).over(by_day).alias("__prev_day"),
    )
    out = groups.join(days, on=[*keys, day], how="inner")
    return out.select(
        *keys,
        day,
        fare,
        "group_rows",
        F.when(F.col("__first_in_day"), F.col("__prev_day_last")).otherwise(F.col("__prev_in_day")).alias(
            "previous_value"
        ),
        F.when(F.col("__first_in_day"), F.col("__has_prev_day")).otherwise(F.lit(True)).alias("has_previous"),
        F.when(F.col("__first_in_day"), F.col("__prev_day")).otherwise(F.col(day)).alias("previous_day"),
    )
