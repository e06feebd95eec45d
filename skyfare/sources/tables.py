"""The given Parquet tables, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare.schema import RAW_COLUMNS, UPDATE_SCHEMA


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_raw_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw itinerary observations with the 27 columns in file order."""
    return read_table(spark, data_dir, "itineraries_raw").select(*RAW_COLUMNS)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract as text lines: line_id, source_file, line_no, line."""
    return read_table(spark, data_dir, "itinerary_csv_lines").select(
        "line_id", "source_file", "line_no", "line"
    )


def read_fare_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare update feed: update_id, arrival_ts and the 27 raw columns."""
    return read_table(spark, data_dir, "fare_updates").select(*UPDATE_SCHEMA.fieldNames())
