"""Streaming jobs, run in two deliveries with a restart, against a pandas brute force over the whole feed."""

from __future__ import annotations

import datetime as dt
import math
import re
from pathlib import Path

import pandas as pd
import pytest

from skyfare import jobs

KEY = ["legId", "flightDate", "startingAirport", "destinationAirport"]
DATE_TEXT = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})")


def parse_day(text):
    if text is None:
        return None
    m = DATE_TEXT.fullmatch(text.strip(" "))
    if not m:
        return None
    try:
        day = dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None
    return day if day.year >= 1 else None


@pytest.fixture(scope="module")
def feed(sf0001) -> pd.DataFrame:
    df = pd.read_parquet(f"{sf0001}/fare_updates.parquet")
    return df.drop_duplicates("update_id").reset_index(drop=True)


@pytest.fixture(scope="module")
def valid(feed) -> pd.DataFrame:
    df = feed.copy()
    df["searchDate"] = df["searchDate"].map(parse_day)
    df["flightDate"] = df["flightDate"].map(parse_day)
    ok = (
        df["legId"].notna()
        & df["startingAirport"].notna()
        & df["destinationAirport"].notna()
        & df["totalFare"].notna()
        & df["searchDate"].notna()
        & df["flightDate"].notna()
    )
    return df[ok].sort_values(["arrival_ts", "update_id"]).reset_index(drop=True)


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def test_latest_fare_matches_brute_force(spark, sf0001, valid):
    expected = {}
    for key, group in valid.groupby(KEY, sort=False):
        newest = group["searchDate"].max()
        last = group[group["searchDate"] == newest].iloc[-1]
        expected[key] = (newest, last.totalFare, last.seatsRemaining, last.update_id, len(group))
    got = jobs.streaming_latest_fare(spark, sf0001).collect()
    assert len(got) == len(expected)
    for r in got:
        want = expected[(r.legId, r.flightDate, r.startingAirport, r.destinationAirport)]
        have = (r.latest_search_date, r.latest_total_fare, r.latest_seats_remaining, r.latest_update_id, r.observation_count)
        assert all(_close(a, b) for a, b in zip(have, want)), (have, want)


def test_drop_alerts_match_brute_force(spark, sf0001, valid):
    expected = {}
    for _, group in valid.groupby(KEY, sort=False):
        previous = group["totalFare"].shift(1)
        for uid, fare, prev in zip(group["update_id"], group["totalFare"], previous):
            if not pd.isna(prev) and fare < prev:
                expected[int(uid)] = (fare, prev, prev - fare)
    got = jobs.streaming_fare_drop_alerts(spark, sf0001).collect()
    assert len(got) == len(expected)
    assert len({r.update_id for r in got}) == len(got)
    for r in got:
        want = expected[r.update_id]
        assert all(_close(a, b) for a, b in zip((r.totalFare, r.previous_total_fare, r.drop_amount), want))


def test_hourly_counts_match_brute_force(spark, sf0001, feed):
    df = feed.assign(window_start=feed["arrival_ts"].dt.floor("h"))
    expected = {}
    for key, g in df.groupby(["window_start", "startingAirport", "destinationAirport"], dropna=False):
        fares = g["totalFare"].dropna()
        expected[(key[0].to_pydatetime(), *[None if pd.isna(k) else k for k in key[1:]])] = (
            len(g),
            g["legId"].dropna().nunique(),
            fares.min() if len(fares) else None,
            fares.max() if len(fares) else None,
        )
    got = jobs.streaming_hourly_update_counts(spark, sf0001).collect()
    assert len(got) == len(expected)
    for r in got:
        want = expected[(r.window_start, r.startingAirport, r.destinationAirport)]
        have = (r.messages, r.distinct_legs, r.min_total_fare, r.max_total_fare)
        assert all(_close(a, b) for a, b in zip(have, want)), (have, want)


def test_late_cutoff_matches_brute_force(spark, sf0001, valid):
    day_end = pd.to_datetime(valid["searchDate"]) + pd.Timedelta(days=1)
    late = valid["arrival_ts"] > day_end + pd.Timedelta(hours=48)
    df = valid.assign(late=late)
    expected = {}
    for key, g in df.groupby(["searchDate", "startingAirport", "destinationAirport"]):
        kept = g.loc[~g["late"], "totalFare"]
        expected[key] = (
            len(kept),
            kept.min() if len(kept) else None,
            kept.mean() if len(kept) else None,
            kept.max() if len(kept) else None,
            int(g["late"].sum()),
        )
    got = jobs.streaming_daily_fares_late_cutoff(spark, sf0001).collect()
    assert len(got) == len(expected)
    for r in got:
        want = expected[(r.searchDate, r.startingAirport, r.destinationAirport)]
        have = (r.messages, r.min_total_fare, r.avg_total_fare, r.max_total_fare, r.late_dropped)
        assert all(_close(a, b) for a, b in zip(have, want)), (have, want)


def test_watermark_windows_never_count_more_than_the_feed(spark, sf0001, valid):
    got = jobs.streaming_watermark_late_drop(spark, sf0001).collect()
    totals = valid.groupby(["searchDate", "startingAirport", "destinationAirport"]).size()
    assert got
    seen = set()
    for r in got:
        key = (r.window_start.date(), r.startingAirport, r.destinationAirport)
        assert key not in seen
        seen.add(key)
        assert r.window_end - r.window_start == dt.timedelta(days=1)
        assert 1 <= r.messages <= totals[key]


def test_a_small_feed_keeps_its_state_in_one_partition_per_core(spark, sf0001, valid, monkeypatch):
    setting, folders, make = "spark.sql.shuffle.partitions", {}, jobs.new_folder
    monkeypatch.setattr(jobs, "new_folder", lambda s, purpose: folders.setdefault(purpose, make(s, purpose)))
    before, cores = spark.conf.get(setting), spark.sparkContext.defaultParallelism
    spark.conf.set(setting, str(3 * cores))
    try:
        got = jobs.streaming_latest_fare(spark, sf0001).count()
        assert spark.conf.get(setting) == str(3 * cores)
    finally:
        spark.conf.set(setting, before)
    assert got == len(valid.drop_duplicates(KEY))
    state = Path(folders["stream-checkpoint"].removeprefix("file:")) / "state" / "0"
    assert len([p for p in state.iterdir() if p.name.isdigit()]) == cores
