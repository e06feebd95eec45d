"""Streaming ingest of extract files dropped into a landing folder.

The file source records in its checkpoint which files it has taken, and the
Parquet file sink commits each micro-batch through its own log, so after a
stop and restart every file is landed exactly once and readers never see an
uncommitted batch.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfare.schema import RAW_SCHEMA
from skyfare.plans.ingest import quarantined_lines
from skyfare.sources.csv import CSV_OPTIONS, FILE_COLUMN, MALFORMED_COLUMN, file_label, numbered_lines


def csv_landing_stream(spark: SparkSession, landing: str, files_per_batch: int = 2) -> DataFrame:
    """Rows of extract files as they appear, each marked landed or quarantined, with its file name."""
    schema = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField(MALFORMED_COLUMN, T.StringType(), True)])
    stream = (
        spark.readStream.schema(schema)
        .options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", MALFORMED_COLUMN)
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(f"{landing}/*")
    )
    name = file_label(F.col("_metadata.file_path"))
    status = F.when(F.col(MALFORMED_COLUMN).isNull(), F.lit("landed")).otherwise(F.lit("quarantined"))
    return stream.select("*", name.alias(FILE_COLUMN), status.alias("status"))


def start_landing(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Start writing the landing stream into a Parquet folder split by status."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .partitionBy("status")
        .outputMode("append")
    )
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime="0 seconds").start()


def land_until_first_batch(stream: DataFrame, output: str, checkpoint: str, timeout_s: float = 120.0) -> None:
    """Run the ingest and stop it as soon as one micro-batch has committed (or it has finished)."""
    query = start_landing(stream, output, checkpoint, available_now=True)
    deadline = time.time() + timeout_s
    while query.isActive and time.time() < deadline:
        if any(p.get("numInputRows", 0) > 0 for p in query.recentProgress):
            break
        time.sleep(0.2)
    query.stop()


def land_all_available(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Run the ingest over every file present now, then stop."""
    query = start_landing(stream, output, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def landed_quarantine(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Malformed and blank lines of the files taken so far, with source_file and line_no.

    The stream keeps the text of malformed lines but passes over blank ones
    and knows no line numbers; both come from the files themselves.
    """
    parsed = spark.read.parquet(output)
    taken = parsed.select(FILE_COLUMN).distinct()
    return quarantined_lines(parsed, numbered_lines(spark, landing).join(taken, FILE_COLUMN, "left_semi"))
