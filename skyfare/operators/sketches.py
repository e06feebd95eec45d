"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str, relative_error: float = 0.01) -> Column:
    """HyperLogLog++ estimate of the distinct non-NULL values; a fixed few kilobytes per group."""
    return F.approx_count_distinct(col, rsd=relative_error)


def approx_quantiles(col: str, quantiles: list[float], accuracy: int = 10000) -> Column:
    """Greenwald-Khanna quantile sketch: each answer is a value of the column whose rank is within
    ``n / accuracy`` of the target rank."""
    return F.percentile_approx(col, quantiles, accuracy)


def approx_most_frequent(df: DataFrame, keys: list[str], k: int, tracked: int = 10_000) -> DataFrame:
    """(keys, estimate): the ``k`` most frequent keys (text columns) and about how many rows each has.

    At most ``tracked`` keys are counted at a time, whatever the number of
    distinct ones; an estimate is off by a few rows in ``tracked`` at most.
    """
    item = F.to_json(F.struct(*keys))
    found = df.agg(F.call_function("approx_top_k", item, F.lit(k), F.lit(tracked)).alias("found"))
    schema = ", ".join(f"`{key}` string" for key in keys)
    rows = found.select(F.inline("found")).select(F.from_json("item", schema).alias("key"), F.col("count").alias("estimate"))
    return rows.select("key.*", F.col("estimate").cast("long").alias("estimate"))
