"""Streaming jobs over the fare update feed.

Every job removes redelivered messages with a streaming de-duplication on
update_id (its state keeps the ids seen), keeps per-key state in Spark's
state store, and writes each micro-batch exactly once. Results do not
depend on where batch boundaries fall, and a stopped job resumes from its
checkpoint without counting anything twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skyfare.streaming.feed import valid_message, with_parsed_dates
from skyfare.streaming.sinks import CommittedBatches

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STREAM_KEY = ["legId", "flightDate", "startingAirport", "destinationAirport"]


def run_available(
    stream: DataFrame,
    checkpoint: str,
    batch_writer: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "update",
    file_sink: tuple[str, list[str]] | None = None,
    partitions: int | None = None,
) -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop.

    ``partitions`` is the number of partitions for the stream's state, by
    default the session's. A stream that restarts keeps the number it began with.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if file_sink:
        path, folders = file_sink
        writer = writer.format("parquet").option("path", path)
        if folders:
            writer = writer.partitionBy(*folders)
    else:
        writer = writer.foreachBatch(batch_writer)
    conf = stream.sparkSession.conf
    before = conf.get(SHUFFLE_PARTITIONS)
    conf.set(SHUFFLE_PARTITIONS, partitions or before)
    try:  # a stream takes its settings from the session as it starts
        query = writer.trigger(availableNow=True).start()
    finally:
        conf.set(SHUFFLE_PARTITIONS, before)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def distinct_messages(stream: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    """Each update_id once, however often it is redelivered.

    By default every id ever seen stays in the state store, which is exact
    for any redelivery delay. Where the feed guarantees copies arrive within
    a known delay, ``redelivery_window`` (for example ``"1 day"``) keeps ids
    only that long past the arrival-time watermark, bounding the state.
    """
    if redelivery_window is None:
        return stream.dropDuplicates(["update_id"])
    return stream.withWatermark("arrival_ts", redelivery_window).dropDuplicatesWithinWatermark(["update_id"])


def latest_fare_stream(stream: DataFrame) -> DataFrame:
    """Per itinerary key: newest search day's fare, taking the last message in arrival order on that day."""
    valid = with_parsed_dates(distinct_messages(stream).filter(valid_message()))
    newest = F.max(F.struct("searchDate", "arrival_ts", "update_id", "totalFare", "seatsRemaining")).alias("__l")
    agg = valid.groupBy(*STREAM_KEY).agg(newest, F.count(F.lit(1)).alias("observation_count"))
    return agg.select(
        *STREAM_KEY,
        F.col("__l.searchDate").alias("latest_search_date"),
        F.col("__l.totalFare").alias("latest_total_fare"),
        F.col("__l.seatsRemaining").alias("latest_seats_remaining"),
        F.col("__l.update_id").alias("latest_update_id"),
        "observation_count",
    )


def hourly_update_counts_stream(stream: DataFrame) -> DataFrame:
    """Messages per arrival hour and route. Distinct legs come from a set kept per hour and route."""
    msgs = distinct_messages(stream)
    agg = msgs.groupBy(
        F.date_trunc("hour", "arrival_ts").alias("window_start"), "startingAirport", "destinationAirport"
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.collect_set("legId").alias("__legs"),
        F.min("totalFare").alias("min_total_fare"),
        F.max("totalFare").alias("max_total_fare"),
    )
    return agg.select(
        "window_start",
        "startingAirport",
        "destinationAirport",
        "messages",
        F.size("__legs").cast("long").alias("distinct_legs"),
        "min_total_fare",
        "max_total_fare",
    )


def daily_fares_late_cutoff_stream(stream: DataFrame, allowed_hours: int = 48) -> DataFrame:
    """Fares per search day and route, leaving out messages delivered too long after their search day ended."""
    valid = with_parsed_dates(distinct_messages(stream).filter(valid_message()))
    day_end = F.to_timestamp(F.date_add("searchDate", 1))
    late = F.col("arrival_ts") > day_end + F.expr(f"INTERVAL {allowed_hours} HOURS")
    kept_fare = F.when(~late, F.col("totalFare"))
    agg = valid.groupBy("searchDate", "startingAirport", "destinationAirport").agg(
        F.count(kept_fare).alias("messages"),
        F.min(kept_fare).alias("min_total_fare"),
        F.sum(kept_fare).alias("__sum"),
        F.max(kept_fare).alias("max_total_fare"),
        F.count_if(late).alias("late_dropped"),
    )
    return agg.select(
        "searchDate",
        "startingAirport",
        "destinationAirport",
        "messages",
        "min_total_fare",
        (F.col("__sum") / F.col("messages")).alias("avg_total_fare"),
        "max_total_fare",
        "late_dropped",
    )


ALERT_SCHEMA = (
    "update_id long, legId string, flightDate date, startingAirport string, destinationAirport string, "
    "totalFare double, previous_total_fare double, drop_amount double"
)
_STATE_SCHEMA = "arrival_ts timestamp, update_id long, totalFare double"


def _alerts_for_key(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Alerts of one itinerary key in one micro-batch; the state holds its last message so far."""
    frame = pd.concat(list(batches), ignore_index=True).sort_values(["arrival_ts", "update_id"], kind="stable")
    previous = frame["totalFare"].shift(1)
    if state.exists:
        previous.iloc[0] = state.get[2]
    drops = frame[previous.notna() & (frame["totalFare"] < previous)]
    prev = previous[drops.index]
    last = frame.iloc[-1]
    state.update((last["arrival_ts"], int(last["update_id"]), float(last["totalFare"])))
    legId, flightDate, startingAirport, destinationAirport = key
    yield pd.DataFrame(
        {
            "update_id": drops["update_id"].astype("int64"),
            "legId": legId,
            "flightDate": flightDate,
            "startingAirport": startingAirport,
            "destinationAirport": destinationAirport,
            "totalFare": drops["totalFare"].astype("float64"),
            "previous_total_fare": prev.astype("float64"),
            "drop_amount": (prev - drops["totalFare"]).astype("float64"),
        }
    )


def fare_drop_alerts_stream(stream: DataFrame) -> DataFrame:
    """An alert for each valid message cheaper than the previous valid message of its itinerary.

    Per-key state keeps only the last message, so memory per key is constant;
    within a micro-batch a key's messages are ordered by arrival time and id.
    """
    valid = with_parsed_dates(distinct_messages(stream).filter(valid_message())).select(
        "update_id", "arrival_ts", *STREAM_KEY, "totalFare"
    )
    return valid.groupBy(*STREAM_KEY).applyInPandasWithState(
        _alerts_for_key, ALERT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def watermarked_daily_counts_stream(stream: DataFrame, delay: str = "2 days") -> DataFrame:
    """Daily fare counts per route by search day; messages later than the watermark are dropped.

    The watermark trails the newest search day seen by ``delay``; a window is
    emitted once the watermark passes its end and never changes afterwards.
    """
    valid = with_parsed_dates(distinct_messages(stream).filter(valid_message()))
    timed = valid.withColumn("event_time", F.to_timestamp("searchDate")).withWatermark("event_time", delay)
    agg = timed.groupBy(F.window("event_time", "1 day"), "startingAirport", "destinationAirport").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("totalFare").alias("avg_total_fare")
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "startingAirport",
        "destinationAirport",
        "messages",
        "avg_total_fare",
    )


def committed_writer(sink: CommittedBatches) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch, batch_id)

    return write


def read_final(spark: SparkSession, sink: CommittedBatches, keys: list[str] | None) -> DataFrame:
    """Final rows of a committed sink: latest per key for updated aggregates, all rows otherwise."""
    if keys:
        return sink.read_latest(spark, keys)
    return sink.read(spark).drop("batch")
