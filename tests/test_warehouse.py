"""Tests that JDBC writes neither lose nor duplicate rows."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_same_rows
from tests.samples import sample
from wristflow.sources import storage
from wristflow.sources.warehouse import Database, WarehouseTable, embedded_database


def test_transaction_size_is_bounded_and_outlier_key_does_not_skew_reads(
    spark, warehouse, monkeypatch
):
    def get_partition_sizes(df) -> list[int]:
        return [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]

    def spy_jdbc(writer, *args):
        transaction_sizes.extend(get_partition_sizes(writer._df))
        original_jdbc(writer, *args)

    transaction_sizes = []
    original_jdbc = DataFrameWriter.jdbc
    monkeypatch.setattr(DataFrameWriter, "jdbc", spy_jdbc)
    table = WarehouseTable(
        replace(warehouse, rows_per_transaction=400), "outlier", ("id",)
    )
    df = spark.range(5000).union(spark.range(2**62, 2**62 + 1))
    table.replace_all(df)
    assert sum(transaction_sizes) == 5001 and max(transaction_sizes) < 500
    assert_same_rows(table.read(spark), df)
    assert max(get_partition_sizes(table.read(spark))) <= 2500


def test_task_retry_after_commit_does_not_duplicate_rows(spark, warehouse, monkeypatch):
    df = spark.range(30)
    original_jdbc = DataFrameWriter.jdbc

    def write_with_simulated_retry(writer, *args):
        monkeypatch.undo()
        original_jdbc(df.filter("id < 10").write, *args)
        original_jdbc(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_simulated_retry)
    table = WarehouseTable(warehouse, "retried", ("id",))
    table.insert_missing(df)
    assert_same_rows(table.read(spark), df)


def test_composite_key_table_is_read_in_parallel(spark, warehouse):
    df = spark.range(60).selectExpr("id % 2 AS part", "id DIV 2 AS place")
    table = WarehouseTable(warehouse, "two_keys", ("part", "place"))
    table.insert_missing(df.filter("part = 0 AND place < 20"))
    table.insert_missing(df)
    assert table.read(spark).rdd.getNumPartitions() == warehouse.connections
    assert_same_rows(table.read(spark), df)


def test_upsert_replaces_rows_only_with_newer_versions(spark, warehouse):
    table = WarehouseTable(warehouse, "upserted", ("id",))
    ddl = "id int, day int, n int, v string"
    batches = [
        [(1, 5, 1, "first"), (2, 5, 1, "first"), (3, 5, 1, "first")],
        [
            (1, 4, 9, "older"),
            (2, 5, 2, None),
            (3, 6, 0, "later"),
            (3, 5, 7, "x"),
            (4, 1, 1, "new"),
        ],
    ]
    for batch in [*batches, batches[0]]:
        table.upsert_latest(spark.createDataFrame(batch, ddl), ["day", "n"])
    stored_df = table.read(spark).select("id", "v")
    assert_same_rows(stored_df, [(1, "first"), (2, None), (3, "later"), (4, "new")])


def test_failed_replace_keeps_existing_rows_and_drops_staging_table(spark, warehouse):
    table = WarehouseTable(warehouse, "replaced", ("id",))
    table.replace_all(spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace_all(
            spark.range(9).filter("IF(id = 7, raise_error('made-up failure'), true)")
        )
    assert_same_rows(table.read(spark), spark.range(3))
    table_names_query = (
        "(SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLENAME LIKE 'REPLACED%') t"
    )
    assert spark.read.jdbc(warehouse.url, table_names_query).count() == 1


def test_embedded_database_is_rejected_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "runs_in_one_process", lambda _: False)
    with pytest.raises(RuntimeError, match="spark.wristflow.jdbc.url"):
        embedded_database(spark, str(tmp_path))


def test_repr_hides_database_credentials():
    # The URL and password are dummy values.
    database = Database(
        "jdbc:postgresql://host/db?password=secret", {"password": "secret"}
    )
    assert "secret" not in repr(WarehouseTable(database, "samples", ("sample_id",)))
