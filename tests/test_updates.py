"""Incremental merges against a full rebuild on the union of raw and update rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from skyfare.schema import RAW_COLUMNS, UPDATE_SCHEMA
from skyfare.sources.catalog import DATE_PART, dealt_by_date
from skyfare.workspace import new_folder
from tests.rows import row


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.count() == expected.count()
    assert actual.exceptAll(expected).limit(1).count() == 0
    assert expected.exceptAll(actual).limit(1).count() == 0


def _messages(spark, rows: list[dict]) -> DataFrame:
    """Made-up update messages, one per row."""
    return spark.createDataFrame([(i, None, *[r[c] for c in RAW_COLUMNS]) for i, r in enumerate(rows)], UPDATE_SCHEMA)


STORED = [
    row(2, searchDate="2022-04-16", totalFare=210.0),
    row(2, searchDate="2022-04-17", totalFare=220.0),
    row(1, searchDate="2022-04-17", legId="gone", flightDate="2022-05-03"),
    row(1, searchDate="2022-04-16", legId="other", flightDate="2022-05-04"),
]
DELIVERED = [
    row(2, searchDate="2022-04-17", totalFare=190.0),
    row(1, searchDate="2022-04-17", legId="new", flightDate="2022-05-09"),
    row(1, searchDate="unknown"),
]


def test_a_large_date_is_dealt_out_with_equal_rows_together(spark):
    rows = spark.range(4000).select(F.lit("2022-05-01").cast("date").alias("day"), (F.col("id") % 1000).alias("value"))
    dealt = dealt_by_date(rows, "day", rows, ["day", "value"], max_rows=500)
    assert dealt.count() == 4000
    assert dealt.select(DATE_PART).distinct().count() == 8
    assert dealt.select("value", DATE_PART).distinct().count() == 1000
