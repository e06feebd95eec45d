"""CSV ingest against a line-by-line Python parser, and restartable ingests against one uninterrupted run."""

from __future__ import annotations

import csv
import math
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import DataFrame

from skyfare import jobs
from skyfare.schema import RAW_COLUMNS, RAW_FIELDS
from skyfare.workspace import new_folder

INTEGER = re.compile(r"[+-]?\d+")
TYPES = dict(RAW_FIELDS)


def _value(text: str, kind):
    """The typed value of one CSV field, or raise ValueError."""
    if text == "":
        return None
    name = kind.simpleString()
    if name == "string":
        return text
    if name == "bigint":
        if not INTEGER.fullmatch(text) or not -(2**63) <= int(text) < 2**63:
            raise ValueError(text)
        return int(text)
    if name == "double":
        return float(text)
    if name == "boolean":
        if text.lower() not in ("true", "false"):
            raise ValueError(text)
        return text.lower() == "true"
    raise AssertionError(name)


def parse_line(line: str):
    fields = next(csv.reader([line]))
    if len(fields) != len(RAW_COLUMNS):
        raise ValueError("field count")
    return tuple(_value(f, TYPES[c]) for f, c in zip(fields, RAW_COLUMNS))


def _key(row) -> tuple:
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.fixture(scope="module")
def expected(sf0001):
    lines = pd.read_parquet(f"{sf0001}/itinerary_csv_lines.parquet").sort_values(["source_file", "line_no"])
    good, bad = Counter(), set()
    for file, group in lines.groupby("source_file"):
        for line_no, line in zip(group["line_no"].iloc[1:], group["line"].iloc[1:]):
            try:
                good[_key(parse_line(line))] += 1
            except ValueError:
                bad.add((file, int(line_no)))
    return good, bad


def rows_of(df: DataFrame) -> Counter:
    return Counter(_key(tuple(r)) for r in df.select(*RAW_COLUMNS).collect())


def test_reconciliation_balances(spark, sf0001, expected):
    good, bad = expected
    got = jobs.ingest_reconciliation(spark, sf0001).collect()
    assert all(r.balanced for r in got)
    assert sum(r.landed_rows for r in got) == sum(good.values())
    assert sum(r.quarantined_lines for r in got) == len(bad)
    assert all(r.physical_lines == r.data_lines + 1 for r in got)


def _streamed_quarantine(spark, monkeypatch, job, folder) -> set:
    """File and line number of what a streamed ingest has put aside."""
    made = {}
    monkeypatch.setattr(jobs, "new_folder", lambda s, purpose: made.setdefault(purpose, new_folder(s, purpose)))
    job(spark, folder)
    return {(r.source_file, r.line_no) for r in spark.read.parquet(made["landing-quarantine"]).collect()}


def test_restartable_stream_equals_one_run(spark, sf0001, expected, monkeypatch):
    good, bad = expected
    assert rows_of(jobs.streaming_csv_ingest_restartable(spark, sf0001)) == good
    assert _streamed_quarantine(spark, monkeypatch, jobs.streaming_csv_ingest_restartable, sf0001) == bad


def test_resumed_ingest_equals_one_run(spark, sf0001, expected, monkeypatch):
    good, bad = expected
    assert rows_of(jobs.resume_ingest_after_stop(spark, sf0001)) == good
    assert _streamed_quarantine(spark, monkeypatch, jobs.resume_ingest_after_stop, sf0001) == bad


def _parses(line: str) -> bool:
    try:
        parse_line(line)
        return True
    except ValueError:
        return False


def test_booking_reports_do_not_join_for_the_unused_flag(spark, sf0001):
    plan = jobs.booking_curve(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
