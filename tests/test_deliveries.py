"""Mending, judging and following up deliveries, and joining the small files that they leave."""

from __future__ import annotations

from skyfare.plans import deliveries
from skyfare.sources.catalog import compact_partitions, partition_files
from skyfare.workspace import new_database_name
from tests.compare import spark_rows
from tests.rows import raw_frame, row


def test_an_empty_delivery_has_no_shares(spark):
    history = raw_frame(spark, [row(1), row(1, legId=None)])
    nothing = history.selectExpr("1L AS update_id", "*").limit(0)
    got = {r.column_name: r for r in deliveries.delivery_drift(history, nothing).collect()}
    assert len(got) == 27 and got["legId"].history_null_share == 0.5
    assert all((r.delivery_null_share, r.unseen_share, r.drift) == (None, None, None) for r in got.values())


def test_small_files_are_joined_and_no_row_changes(spark, tmp_path):
    db = new_database_name()
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path}/db'")
    table = f"{db}.dated"
    rows = spark.range(0, 1000, 1, 6).selectExpr("id % 400 AS v", "if(id % 10 = 0, DATE '2022-05-02', DATE '2022-05-01') AS day")
    rows.write.partitionBy("day").saveAsTable(table)
    before = spark_rows(spark.table(table))
    assert len(compact_partitions(spark, table, "day", f"{tmp_path}/joined", max_rows=300)) == 1
    assert spark_rows(spark.table(table)) == before
    assert compact_partitions(spark, table, "day", f"{tmp_path}/again", max_rows=1000) != []
    assert {r.file_count for r in partition_files(spark.table(table), "day").collect()} == {1}
    files = sorted(spark.table(table).inputFiles())
    assert compact_partitions(spark, table, "day", f"{tmp_path}/third", max_rows=1000) == []
    assert sorted(spark.table(table).inputFiles()) == files and spark_rows(spark.table(table)) == before
