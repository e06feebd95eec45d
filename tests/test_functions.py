"""Column expressions on small hand-made inputs, including awkward values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyfare.functions import (
    date_key,
    element,
    itinerary_sk,
    parse_date,
    split_packed,
    surrogate_key,
)


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_date_accepts_padding_variants_and_spaces(spark):
    df = one_column(spark, ["2026-4-6", " 2026-04-16 ", "2026-04-06", "0001-01-01"])
    got = [r.d for r in df.select(parse_date("v").alias("d")).collect()]
    assert got == [dt.date(2026, 4, 6), dt.date(2026, 4, 16), dt.date(2026, 4, 6), dt.date(1, 1, 1)]


@pytest.mark.parametrize(
    "text",
    ["2026-02-30", "2026", "", "04/16/2026", "0000-01-01", "2026-04-16x", "2026-04-16 10:00:00", "2026-13-01", None, "26-04-06", "2026-04-16\n"],
)
def test_parse_date_rejects_invalid_text(spark, text):
    assert one_column(spark, [text]).select(parse_date("v").alias("d")).first().d is None


def test_parse_date_is_idempotent_on_dates(spark):
    df = spark.createDataFrame([(dt.date(2026, 4, 6),)], "v date")
    assert df.select(parse_date("v").alias("d")).first().d == dt.date(2026, 4, 6)


def test_date_key(spark):
    df = spark.createDataFrame([(dt.date(2026, 4, 6),), (None,)], "v date")
    assert [r.k for r in df.select(date_key("v").alias("k")).collect()] == ["20260406", None]


def test_split_packed_keeps_empty_tokens(spark):
    df = one_column(spark, ["a||", "||", "", "a|||b", None])
    got = [r.a for r in df.select(split_packed("v").alias("a")).collect()]
    assert got == [["a", ""], ["", ""], [""], ["a", "|b"], None]


def test_element_strict_fails_on_short_list(spark):
    df = spark.createDataFrame([(["coach"],)], "a array<string>")
    with pytest.raises(Exception):
        df.select(element(F.col("a"), F.lit(1), strict=True).alias("x")).collect()


def test_element_lenient_gives_null(spark):
    df = spark.createDataFrame([(["coach"],), (None,)], "a array<string>")
    got = [r.x for r in df.select(element(F.col("a"), F.lit(1), strict=False).alias("x")).collect()]
    assert got == [None, None]
    got = [r.x for r in df.select(element(F.col("a"), F.lit(0), strict=True).alias("x")).collect()]
    assert got == ["coach", None]


def test_surrogate_key_null_part_gives_null(spark):
    df = spark.createDataFrame([("a", None), ("a", "b")], "x string, y string")
    assert [r.k for r in df.select(surrogate_key("x", "y").alias("k")).collect()] == [None, "a_b"]


def test_itinerary_sk_format(spark):
    df = spark.createDataFrame(
        [("k1", dt.date(2026, 4, 16), dt.date(2026, 5, 1), "AAA", "BBB")],
        "legId string, searchDate date, flightDate date, startingAirport string, destinationAirport string",
    )
    assert df.select(itinerary_sk().alias("k")).first().k == "k1_20260416_20260501_AAA_BBB"


