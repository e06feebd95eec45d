"""Catalog objects: databases, external tables, safely replaced tables and views."""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Changes sent to the catalog at the same time.
CATALOG_CHANGES = 8

# Which of the tasks that share a date a row belongs to.
DATE_PART = "__date_part"


def quote(name: str) -> str:
    """Back-quote each part of a possibly qualified name."""
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database when it is absent; an existing one is left as it is."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{where}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def register_external(spark: SparkSession, table: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Register files in place as a table, when no table of that name exists.

    No data is copied. The schema comes from the files. Registering again
    leaves the existing table untouched and raises no error.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(table)} USING {fmt} LOCATION '{location}'")
    return spark.table(table)


def gathered(df: DataFrame, *columns: str) -> DataFrame:
    """Rows with equal ``columns`` brought into a few tasks, more where they are many, so that a folder gets few files."""
    return df.hint("rebalance", *columns)


def dealt_by_date(df: DataFrame, column: str, sizes: DataFrame, values: list[str], max_rows: int = 500_000) -> DataFrame:
    """Rows of one date brought into one task, or into one for each ``max_rows`` rows that the date has in ``sizes``.

    Rows equal in ``values`` meet in the same task. So rows grouped by ``values`` and :data:`DATE_PART`,
    a column added here, are not shuffled again, and lie as a table with a folder per date needs them.
    """
    parts = sizes.groupBy(column).agg(F.ceil(F.count(F.lit(1)) / max_rows).alias("__parts"))
    # One row per calendar day.
    dealt = df.join(F.broadcast(parts), column, "left").withColumn(DATE_PART, F.pmod(F.xxhash64(*values), F.col("__parts")))
    return dealt.select(*df.columns, DATE_PART).repartition(column, DATE_PART)


def replace_table(df: DataFrame, table: str, partition_by: list[str] | None = None, gather: bool = True) -> DataFrame:
    """Store ``df`` as ``table``, replacing an older table of that name.

    The new result is computed and written in full to a staging table first.
    Only after that succeeds is the old table swapped out by two renames, so
    a failed rebuild leaves the previous table complete and readable. The
    swap itself is two catalog operations, not one atomic step. Without
    ``gather`` rows are written where they are, for rows that were read from
    folders of the same partitions.
    """
    spark = df.sparkSession
    db, _, short = table.rpartition(".")
    tag = uuid.uuid4().hex[:10]
    staging = f"{db + '.' if db else ''}{short}__staging_{tag}"
    retired = f"{db + '.' if db else ''}{short}__retired_{tag}"
    if partition_by:
        writer = (gathered(df, *partition_by) if gather else df).write.partitionBy(*partition_by)
    else:
        writer = df.write
    writer = writer.format("parquet").mode("errorifexists")
    try:
        writer.saveAsTable(staging)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {quote(staging)}")
        raise
    had_old = table_exists(spark, table)
    if had_old:
        spark.sql(f"ALTER TABLE {quote(table)} RENAME TO {quote(retired)}")
        if _is_partitioned(spark, retired):
            # Re-point the retired table's partitions at its moved folder, so
            # dropping it later cannot touch the folder the new table takes.
            spark.sql(f"ALTER TABLE {quote(retired)} RECOVER PARTITIONS")
    try:
        spark.sql(f"ALTER TABLE {quote(staging)} RENAME TO {quote(table)}")
    except Exception:
        if had_old:
            spark.sql(f"ALTER TABLE {quote(retired)} RENAME TO {quote(table)}")
        raise
    if partition_by:
        # A rename moves the folder but leaves partition entries at the old place.
        spark.sql(f"ALTER TABLE {quote(table)} RECOVER PARTITIONS")
    if had_old:
        spark.sql(f"DROP TABLE IF EXISTS {quote(retired)}")
    return spark.table(table)


def replace_partitions(
    df: DataFrame, table: str, column: str, days: list[dt.date], folder: str, keep: bool = False
) -> None:
    """Let the partitions of ``table`` for ``days`` hold exactly the rows that ``df`` has for them; others stay as they are.

    ``column`` is the date column that the table is partitioned by. The new
    rows are first written in full to ``folder``, which must not exist yet and
    is part of the table from then on. Then each partition is pointed at its
    new files by one catalog change, so readers find its old or its new rows,
    and a run that stops part way can be repeated. Old files are left in
    place for readers that still use them. Each task writes a file for every
    date it has rows of: pass rows through :func:`gathered` first, unless they
    were read from folders of the same dates.

    With ``keep`` the partitions keep their rows and files and get those of
    ``df`` besides. The new files then appear one by one, so a run that stops
    part way may leave some of the new rows.
    """
    spark = df.sparkSession
    if not days:
        return
    rows = df.select(*spark.table(table).columns).filter(F.col(column).isin(days))
    if keep:
        # Partitions come first: files in a folder that the catalog does not know would be missed, and added again.
        places = " ".join(f"PARTITION (`{column}` = DATE '{day}')" for day in days)
        spark.sql(f"ALTER TABLE {quote(table)} ADD IF NOT EXISTS {places}")
        rows.write.insertInto(table)
        return
    rows.write.partitionBy(column).parquet(folder)
    _point_partitions(spark, table, column, days, folder)


def _point_partitions(spark: SparkSession, table: str, column: str, days: list[dt.date], folder: str) -> None:
    """Let the partitions for ``days`` read their rows from ``folder``, each swapped in by one catalog change."""
    known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {quote(table)}").collect()}
    # A day without rows has no folder, which reads as an empty partition.
    places = {day: (f"PARTITION (`{column}` = DATE '{day}')", f"LOCATION '{folder}/{column}={day}'") for day in days}
    added = [" ".join(places[day]) for day in days if f"{column}={day}" not in known]
    moved = [" SET ".join(places[day]) for day in days if f"{column}={day}" in known]
    if added:
        spark.sql(f"ALTER TABLE {quote(table)} ADD {' '.join(added)}")
    # Each change waits for the catalog most of its time, so several are under way at once.
    with ThreadPoolExecutor(CATALOG_CHANGES) as pool:
        list(pool.map(lambda change: spark.sql(f"ALTER TABLE {quote(table)} {change}"), moved))


def partition_files(table: DataFrame, column: str) -> DataFrame:
    """Rows and data files of each partition of a stored table: ``column``, row_count and file_count."""
    files = table.groupBy(column, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy(column).agg(F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("file_count"))


def compact_partitions(spark: SparkSession, table: str, column: str, folder: str, max_rows: int = 1_000_000) -> list[dt.date]:
    """Join the small files in each partition of ``table``, which is partitioned by the date ``column``.

    A partition of at most ``max_rows`` rows ends with one file, a larger one
    with at most twice the files that ``max_rows`` rows a file need. Partitions
    that meet this are left as they are, so a second run changes nothing. The
    new files are written in full to ``folder``, as in :func:`replace_partitions`,
    before any partition is pointed at them: a run that fails leaves every row
    readable once. Returns the dates whose files were joined.
    """
    needed = F.ceil(F.col("row_count") / max_rows)
    crowded = partition_files(spark.table(table), column).filter(
        F.col("file_count") > F.when(needed == 1, 1).otherwise(2 * needed)
    )
    plan = crowded.select(column, needed.alias("__files"))
    days = sorted(r[0] for r in plan.select(column).collect())
    if not days:
        return []
    rows = spark.table(table).filter(F.col(column).isin(days))
    # Large partitions are dealt out by their rows' values, so that no task holds one whole.
    part = F.pmod(F.xxhash64(*rows.columns), F.col("__files"))
    dealt = rows.join(F.broadcast(plan), column).withColumn("__part", part).repartition(column, "__part")
    writer = dealt.select(*rows.columns).write.option("maxRecordsPerFile", max_rows)
    writer.partitionBy(column).parquet(folder)
    _point_partitions(spark, table, column, days, folder)
    return days


def _is_partitioned(spark: SparkSession, table: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(table))


def replace_view(spark: SparkSession, view: str, sql_text: str) -> DataFrame:
    """Publish a permanent view; it reads the current tables on every query."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote(view)} AS {sql_text}")
    return spark.table(view)
