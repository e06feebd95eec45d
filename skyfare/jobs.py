"""Runnable jobs: each reads the given tables from a folder and returns its result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables
as ``<name>.parquet``. Jobs that store tables or publish views do so in a
fresh database under the session's shared checkpoint folder, and return
what they stored, read back by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare.plans import fares, flights, ingest, model, offers, quality, segment_reports
from skyfare.schema import RAW_COLUMNS
from skyfare.sources.catalog import (
    compact_partitions,
    ensure_database,
    partition_files,
    register_external,
    replace_table,
)
from skyfare.sources.csv import read_csv_inferred, write_csv_files
from skyfare.sources.tables import read_csv_lines, read_raw_itineraries
from skyfare.workspace import database_location, new_database_name, new_folder, stored


def fresh_database(spark: SparkSession, prefix: str = "skyfare") -> str:
    """Create and return a new database located in the shared folder."""
    name = new_database_name(prefix)
    ensure_database(spark, name, database_location(spark, name))
    return name


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_itineraries(spark, data_dir)


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.clean_itineraries(_raw(spark, data_dir))


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.observations(_cleaned(spark, data_dir))


def _segments(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    return model.segment_dimension(_cleaned(spark, data_dir), strict=strict)


def _built_model(spark: SparkSession, data_dir: str, by_date: bool = False) -> str:
    db = fresh_database(spark)
    model.build_model(spark, _raw(spark, data_dir), db, by_date=by_date)
    return db


# The itinerary model ------------------------------------------------------


def clean_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned itinerary table and return it."""
    db = fresh_database(spark)
    return replace_table(_cleaned(spark, data_dir), f"{db}.{model.CLEANED_TABLE}")


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation keys shared by several distinct raw rows."""
    return model.duplicate_key_audit(_raw(spark, data_dir))


def itinerary_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned and fact tables; return the fact table."""
    db = fresh_database(spark)
    names = model.model_names(db)
    replace_table(_cleaned(spark, data_dir), names["cleaned"])
    return replace_table(model.itinerary_fact(spark.table(names["cleaned"])), names["fact"])


def segment_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned and segment tables; return the segment table."""
    db = fresh_database(spark)
    names = model.model_names(db)
    replace_table(_cleaned(spark, data_dir), names["cleaned"])
    return replace_table(model.segment_dimension(spark.table(names["cleaned"])), names["segments"])


def segment_dimension_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments with NULL for any list too short, never failing."""
    return _segments(spark, data_dir, strict=False)


def price_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model and read its price view."""
    return spark.table(model.model_names(_built_model(spark, data_dir))["price"])


def flight_type_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model and read its flight-type view."""
    return spark.table(model.model_names(_built_model(spark, data_dir))["flight_type"])


def build_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the model and return the inventory of its objects."""
    return model.build_model(spark, _raw(spark, data_dir), fresh_database(spark))


# Ingest and catalog -------------------------------------------------------


def ingest_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV extract as the raw table, registered by name; return it."""
    db = fresh_database(spark)
    result = ingest.ingest_itineraries(
        spark, read_csv_lines(spark, data_dir), new_folder(spark, "ingest"), table=f"{db}.itineraries_raw"
    )
    return result.raw


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file: lines read, rows landed, lines quarantined."""
    lines = read_csv_lines(spark, data_dir)
    result = ingest.ingest_itineraries(spark, lines, new_folder(spark, "ingest"))
    parsed = spark.read.parquet(result.parsed_folder)
    return ingest.ingest_reconciliation(parsed, lines, result.quarantine)


def csv_strict_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing load of the extract; raises when any line is malformed."""
    work = new_folder(spark, "strict")
    write_csv_files(read_csv_lines(spark, data_dir), f"{work}/files")
    db = fresh_database(spark)
    return ingest.strict_scan(spark, f"{work}/files", f"{work}/raw", table=f"{db}.itineraries_raw")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract read with column types inferred from the text."""
    work = new_folder(spark, "inferred")
    write_csv_files(read_csv_lines(spark, data_dir), f"{work}/files")
    return read_csv_inferred(spark, f"{work}/files")


def register_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows as Parquet files and register them in place, twice; return the table."""
    folder = new_folder(spark, "raw")
    _raw(spark, data_dir).write.parquet(folder)
    db = new_database_name()
    ensure_database(spark, db, database_location(spark, db))
    ensure_database(spark, db, database_location(spark, db))
    register_external(spark, f"{db}.itineraries_raw", folder)
    return register_external(spark, f"{db}.itineraries_raw", folder).select(*RAW_COLUMNS)


def replace_table_safely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned table, then replace it with a fresh build; return the table read back."""
    db = fresh_database(spark)
    name = f"{db}.{model.CLEANED_TABLE}"
    replace_table(_cleaned(spark, data_dir), name)
    return replace_table(_cleaned(spark, data_dir), name)


# Quality audits -----------------------------------------------------------


def date_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_text_profile(_raw(spark, data_dir))


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw rows cleaning drops, with their reason, as a quarantine table."""
    db = fresh_database(spark)
    return replace_table(quality.rejected_rows(_raw(spark, data_dir)), f"{db}.rejected_itineraries")


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_report(_raw(spark, data_dir))


def daily_search_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.daily_search_volume(_raw(spark, data_dir))


def packed_list_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.packed_list_consistency_audit(_cleaned(spark, data_dir))


def travel_duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.travel_duration_minutes(_cleaned(spark, data_dir))


def duration_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duration_consistency_audit(_cleaned(spark, data_dir))


def surrogate_key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.surrogate_key_collision_audit(_fact(spark, data_dir))


def fact_segment_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = _cleaned(spark, data_dir)
    return fares.fact_segment_orphans(model.itinerary_fact(cleaned), model.segment_dimension(cleaned))


def segment_time_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_reports.segment_time_consistency_audit(_segments(spark, data_dir))


# Fare history -------------------------------------------------------------


def current_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.current_itineraries(_fact(spark, data_dir))


def itinerary_snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.itinerary_snapshot_as_of(_fact(spark, data_dir), "2026-04-15")


def price_change_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.price_change_label_counts(_fact(spark, data_dir))


def first_and_latest_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.first_and_latest_fare(_fact(spark, data_dir))


def fare_drop_by_booking_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.fare_drop_by_booking_window(_fact(spark, data_dir))


def fare_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.fare_change_events(_fact(spark, data_dir))


def fare_validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fare validity ranges as a history table and return it."""
    db = fresh_database(spark)
    return replace_table(fares.fare_validity_ranges(_fact(spark, data_dir)), f"{db}.fare_validity_history")


def route_daily_fare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.route_daily_fare_stats(_fact(spark, data_dir))


def cheapest_itinerary_per_route_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.cheapest_itinerary_per_route_day(_fact(spark, data_dir))


def top_cheapest_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.top_cheapest_per_route(_fact(spark, data_dir))


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.booking_curve(_fact(spark, data_dir))


def seats_remaining_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.seats_remaining_curve(_fact(spark, data_dir))


def weekday_fare_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.weekday_fare_pattern(_fact(spark, data_dir))


def search_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.search_coverage_gaps(_fact(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.fare_outliers(_fact(spark, data_dir))


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.price_volatility(_fact(spark, data_dir))


def fare_component_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.fare_component_audit(_fact(spark, data_dir))


def overnight_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.overnight_share(_fact(spark, data_dir))


def fare_flag_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.fare_flag_premiums(_fact(spark, data_dir))


def fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.fare_per_mile(_fact(spark, data_dir))


def low_seat_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current itineraries below their first fare with fewer than ten seats left."""
    db = _built_model(spark, data_dir)
    names = model.model_names(db)
    return model.low_seat_deals(spark, names["fact"], names["segments"])


# Segments -----------------------------------------------------------------


def equipment_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_reports.equipment_usage(_cleaned(spark, data_dir))


def cabin_mix_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_reports.cabin_mix_by_route(_cleaned(spark, data_dir))


def airline_segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_reports.airline_segment_share(_segments(spark, data_dir))


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_reports.route_competition(_segments(spark, data_dir))


def airline_fare_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_reports.airline_fare_ranking(_cleaned(spark, data_dir))


def layover_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_reports.layover_airports(_cleaned(spark, data_dir))


def layover_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_reports.layover_durations(_cleaned(spark, data_dir))


def short_connection_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_reports.short_connection_itineraries(_cleaned(spark, data_dir))


def route_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_reports.route_paths(_cleaned(spark, data_dir))


# Offers and flights ----------------------------------------------------------


def self_transfer_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.self_transfer_fares(_cleaned(spark, data_dir))


def cheapest_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.cheapest_round_trips(_fact(spark, data_dir))


def undominated_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.undominated_offers(_cleaned(spark, data_dir))


def fare_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.fare_index(_fact(spark, data_dir))


def leg_identity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.leg_identity_map(_cleaned(spark, data_dir))


def flight_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the flight table in place of an older one; return it."""
    return replace_table(flights.flight_schedule(_segments(spark, data_dir)), f"{fresh_database(spark)}.flight_schedule")


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.earliest_arrivals(_segments(spark, data_dir))


# Incremental updates -------------------------------------------------------


def _model_with_updates(spark: SparkSession, data_dir: str, segments: bool = True) -> str:
    """Build the model from raw rows, then apply the update feed twice as one batch."""
    from skyfare.plans.updates import apply_update_batch
    from skyfare.sources.tables import read_fare_updates

    db = _built_model(spark, data_dir, by_date=True) if segments else _fact_only_model(spark, data_dir)
    updates = read_fare_updates(spark, data_dir)
    for _ in range(2):
        apply_update_batch(spark, db, updates, "fare_updates", new_folder(spark, "batch"), segments=segments)
    return db


def _fact_only_model(spark: SparkSession, data_dir: str) -> str:
    """The cleaned and fact tables, partitioned by flight date."""
    db = fresh_database(spark)
    names = model.model_names(db)
    cleaned = model.clean_itineraries(_raw(spark, data_dir), by_date=True)
    cleaned = replace_table(cleaned, names["cleaned"], ["flightDate"], gather=False)
    replace_table(model.itinerary_fact(cleaned, by_date=True), names["fact"], ["flightDate"], gather=False)
    return db


def dedupe_fare_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update feed with redelivered messages removed."""
    from skyfare.plans.updates import dedupe_fare_updates as dedupe
    from skyfare.sources.tables import read_fare_updates

    return dedupe(read_fare_updates(spark, data_dir))


def upsert_fare_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact table after merging the update feed (applied twice, changing nothing the second time)."""
    from skyfare.plans.updates import stored_fact

    return stored_fact(spark, _model_with_updates(spark, data_dir, segments=False))


def upsert_segment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored segment table after merging the update feed."""
    from skyfare.schema import SEGMENT_COLUMNS

    db = _model_with_updates(spark, data_dir)
    return spark.table(model.model_names(db)["segments"]).select(*SEGMENT_COLUMNS)


def reload_search_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact table after the update feed has replaced the search days it covers."""
    from skyfare.plans.updates import reload_search_days as reload
    from skyfare.plans.updates import stored_fact
    from skyfare.sources.tables import read_fare_updates

    db = _built_model(spark, data_dir, by_date=True)
    reload(spark, db, read_fare_updates(spark, data_dir), new_folder(spark, "reload"))
    return stored_fact(spark, db)


def itinerary_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current itineraries that a reload of the delivered search days added, changed or removed."""
    from skyfare.plans.deliveries import itinerary_changes
    from skyfare.plans.updates import reload_search_days as reload
    from skyfare.plans.updates import stored_fact
    from skyfare.sources.tables import read_fare_updates

    db = _built_model(spark, data_dir, by_date=True)
    before = stored(fares.current_itineraries(stored_fact(spark, db)), "before-reload")
    reload(spark, db, read_fare_updates(spark, data_dir), new_folder(spark, "reload"))
    after = fares.current_itineraries(stored_fact(spark, db))
    return replace_table(itinerary_changes(before, after), f"{db}.itinerary_changes")


def recover_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned table with missing flight details filled in, and a quarantine of the rows still incomplete."""
    from skyfare.plans.deliveries import fill_from_same_leg

    db = fresh_database(spark)
    filled = fill_from_same_leg(_raw(spark, data_dir))
    replace_table(quality.rejected_rows(filled), f"{db}.rejected_itineraries")
    return replace_table(model.clean_itineraries(filled), f"{db}.{model.CLEANED_TABLE}")


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update feed compared with the raw extract, column by column."""
    from skyfare.plans.deliveries import delivery_drift as compare
    from skyfare.sources.tables import read_fare_updates

    return compare(_raw(spark, data_dir), read_fare_updates(spark, data_dir))


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and files per flight date after joining the small files that streamed merges left in the fact table."""
    fact = model.model_names(_streamed_fact(spark, data_dir))["fact"]
    compact_partitions(spark, fact, "flightDate", new_folder(spark, "compacted"))
    return partition_files(spark.table(fact), "flightDate")


def incremental_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model inventory after merging the update feed; the views read the merged tables."""
    return model.model_inventory(spark, _model_with_updates(spark, data_dir))


def partitioned_fact_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table stored with one folder per flight date, read back."""
    from skyfare.plans.updates import partitioned_fact_write as write_partitioned

    db = fresh_database(spark)
    return write_partitioned(model.itinerary_fact(_cleaned(spark, data_dir)), f"{db}.itineraries_fact_by_date")


# Estimates and the airport network -------------------------------------------


def approx_distinct_legs_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    from skyfare.plans.estimates import approx_distinct_legs_per_route as run

    return run(_raw(spark, data_dir))


def approx_fare_quantiles_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    from skyfare.plans.estimates import approx_fare_quantiles_per_route as run

    return run(_fact(spark, data_dir))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    from skyfare.plans.estimates import approx_top_routes as run

    return run(_raw(spark, data_dir))


def airport_components(spark: SparkSession, data_dir: str) -> DataFrame:
    from skyfare.plans.network import airport_components as run

    return run(_segments(spark, data_dir))


def min_hops_between_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    from skyfare.plans.network import min_hops_between_airports as run

    return run(_segments(spark, data_dir))


def airport_connectivity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    from skyfare.plans.network import airport_connectivity_rank as run

    return run(_segments(spark, data_dir))


# Streaming -------------------------------------------------------------------


def _feed_in_two_phases(spark: SparkSession, data_dir: str, run_phase) -> None:
    """Stage the update feed as deliveries in order of arrival, running the stream after each half of them.

    The stream stops after the first half and restarts from its checkpoint
    for the second. It takes one delivery per micro-batch. ``run_phase`` gets
    the feed and the number of partitions for the stream's state.
    """
    from skyfare.sources.tables import read_fare_updates
    from skyfare.streaming.fares import SHUFFLE_PARTITIONS
    from skyfare.streaming.feed import (
        arrival_days,
        files_per_delivery,
        read_feed_stream,
        split_days,
        stage_delivery,
        state_partitions,
    )

    updates = read_fare_updates(spark, data_dir)
    messages = arrival_days(updates)
    days = list(messages)
    feed = new_folder(spark, "feed")
    half = len(days) // 2
    phases = [split_days(days[:half]), split_days(days[half:])]
    files = files_per_delivery([sum(messages[day] for day in delivery) for phase in phases for delivery in phase])
    cores, most = spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))
    partitions = state_partitions(sum(messages.values()), cores, most)
    for phase in phases:
        for delivery in phase:
            stage_delivery(updates, feed, delivery, files)
        run_phase(read_feed_stream(spark, feed, files), partitions)


def _stream_to_sink(spark: SparkSession, data_dir: str, build, keys: list[str] | None, output_mode: str) -> DataFrame:
    from skyfare.streaming.fares import committed_writer, read_final, run_available
    from skyfare.streaming.sinks import CommittedBatches

    sink = CommittedBatches(new_folder(spark, "stream-out"))
    checkpoint = new_folder(spark, "stream-checkpoint")

    def run_phase(feed: DataFrame, partitions: int) -> None:
        run_available(build(feed), checkpoint, committed_writer(sink), output_mode, partitions=partitions)

    _feed_in_two_phases(spark, data_dir, run_phase)
    return read_final(spark, sink, keys)


def streaming_latest_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest fare of every itinerary, kept as streaming state across a stop and restart."""
    from skyfare.streaming.fares import STREAM_KEY, latest_fare_stream

    return _stream_to_sink(spark, data_dir, latest_fare_stream, STREAM_KEY, "update")


def streaming_hourly_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per arrival hour and route from the update stream."""
    from skyfare.streaming.fares import hourly_update_counts_stream

    return _stream_to_sink(
        spark, data_dir, hourly_update_counts_stream, ["window_start", "startingAirport", "destinationAirport"], "update"
    )


def streaming_daily_fares_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fares per route, leaving out messages more than two days late."""
    from skyfare.streaming.fares import daily_fares_late_cutoff_stream

    return _stream_to_sink(
        spark, data_dir, daily_fares_late_cutoff_stream, ["searchDate", "startingAirport", "destinationAirport"], "update"
    )


def streaming_fare_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for streamed fares below the previous fare of the same itinerary."""
    from skyfare.streaming.fares import fare_drop_alerts_stream

    return _stream_to_sink(spark, data_dir, fare_drop_alerts_stream, None, "append")


def streaming_watermark_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily windowed fare counts, dropping messages behind the event-time watermark."""
    from skyfare.streaming.fares import run_available, watermarked_daily_counts_stream

    out = new_folder(spark, "stream-out")
    checkpoint = new_folder(spark, "stream-checkpoint")

    def run_phase(feed: DataFrame, partitions: int) -> None:
        stream = watermarked_daily_counts_stream(feed)
        run_available(stream, checkpoint, output_mode="append", file_sink=(out, []), partitions=partitions)

    _feed_in_two_phases(spark, data_dir, run_phase)
    return spark.read.parquet(out)


def _streamed_fact(spark: SparkSession, data_dir: str) -> str:
    """Merge the update stream into a stored fact table batch by batch, with a restart; return its database."""
    from skyfare.plans.updates import apply_update_batch
    from skyfare.streaming.fares import run_available

    db = _fact_only_model(spark, data_dir)
    checkpoint = new_folder(spark, "stream-checkpoint")

    def merge(batch: DataFrame, batch_id: int) -> None:
        apply_update_batch(spark, db, batch, f"stream-{batch_id}", new_folder(spark, "batch"), segments=False)

    def run_phase(feed: DataFrame, partitions: int) -> None:
        run_available(feed, checkpoint, merge, "append", partitions=partitions)

    _feed_in_two_phases(spark, data_dir, run_phase)
    return db


def streaming_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact table after merging the update stream batch by batch across a restart."""
    from skyfare.plans.updates import stored_fact

    return stored_fact(spark, _streamed_fact(spark, data_dir))


def _landed_raw(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Store the quarantine next to the landed rows; return those."""
    from skyfare.plans.ingest import landed_rows
    from skyfare.streaming.ingest import landed_quarantine

    landed_quarantine(spark, landing, output).write.parquet(new_folder(spark, "landing-quarantine"))
    return landed_rows(spark.read.parquet(output)).select(*RAW_COLUMNS)


def streaming_csv_ingest_restartable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract files landed as they appear, in two deliveries with a restart between."""
    from pyspark.sql import functions as F

    from skyfare.streaming.ingest import csv_landing_stream, land_all_available

    lines = read_csv_lines(spark, data_dir)
    landing, output, checkpoint = (new_folder(spark, p) for p in ("landing", "landed", "landing-checkpoint"))
    for delivery in (0, 1):
        write_csv_files(lines.filter(F.pmod(F.xxhash64("source_file"), F.lit(2)) == delivery), landing)
        land_all_available(csv_landing_stream(spark, landing), output, checkpoint)
    return _landed_raw(spark, landing, output)


def resume_ingest_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """An ingest stopped after its first committed batch and restarted with the same arguments."""
    from skyfare.streaming.ingest import csv_landing_stream, land_all_available, land_until_first_batch

    landing, output, checkpoint = (new_folder(spark, p) for p in ("landing", "landed", "landing-checkpoint"))
    write_csv_files(read_csv_lines(spark, data_dir), landing)
    land_until_first_batch(csv_landing_stream(spark, landing, files_per_batch=1), output, checkpoint)
    land_all_available(csv_landing_stream(spark, landing, files_per_batch=1), output, checkpoint)
    return _landed_raw(spark, landing, output)


# Models ------------------------------------------------------------------------


def fare_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare predictions for the last two weeks of observations from a model trained on the rest."""
    from skyfare.plans.learning import fare_prediction_model as train_and_score

    return train_and_score(_cleaned(spark, data_dir), new_folder(spark, "fare-model"))


def price_drop_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that the next observed fare of an itinerary is lower, for the last two weeks."""
    from skyfare.plans.learning import price_drop_classifier as train_and_score

    return train_and_score(_cleaned(spark, data_dir), new_folder(spark, "drop-model"))


def route_fare_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes grouped into clusters of similar fare level, distance and stops."""
    from skyfare.plans.learning import route_fare_clusters as cluster

    return cluster(_cleaned(spark, data_dir), new_folder(spark, "route-clusters"))
