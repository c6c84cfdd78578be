"""Tests for store tables and the checkpoint location of intermediate results."""

import os
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bankstrata.filesystem import ConcurrentRunError
from bankstrata.operators.keys import key_range
from bankstrata.scratch import CHECKPOINT_SETTING, materialise
from bankstrata.session import small_frame
from bankstrata.sources.keyed import AffectedKeys
from bankstrata.sources.store import PART, Store
from bankstrata.tables import TEXT, LONG, SchemaMismatch, schema_of
from tests.support import assert_rows_equal, list_data_files


@pytest.fixture
def table(store):
    return store.table("silver", "example")


@pytest.fixture
def by_name(spark, store):
    return lambda: spark.table(f"{store.prefix}silver.example").drop(PART)


@pytest.fixture
def rows(spark):
    return lambda *values: small_frame(spark, values, "k long, v string")


def test_missing_table_reads_as_empty_and_is_not_created_by_empty_append(table, rows):
    assert table.append(rows()) == 0
    assert not table.exists() and not list_data_files(table.path)
    assert table.read(rows().schema).dtypes == rows().dtypes
    assert table.read().isEmpty()


def test_appends_match_columns_by_name_and_persist_after_reopening(
    spark, store, table, rows, by_name
):
    assert table.append(rows((1, "a"), (2, "b"))) == 2
    assert by_name().count() == 2
    assert table.append(rows((3, "c")).select("v", "k"), "2025/07") == 1
    assert table.append_once(rows((3, "c")), "2025/07") == 0
    reopened_table = Store(spark, store.root, store.prefix).table("silver", "example")
    for actual_df in (
        reopened_table.read(),
        by_name(),
        spark.read.parquet(table.path).drop(PART),
    ):
        assert_rows_equal(actual_df, [(1, "a"), (2, "b"), (3, "c")])
    assert_rows_equal(reopened_table.read(parts=["2025/07"]), [(3, "c")])


def test_append_rejects_schema_mismatch(table, rows):
    table.append(rows((1, "a")))
    with pytest.raises(
        SchemaMismatch, match="new column w; missing column v; column k is int"
    ):
        table.append(
            rows((2, "b")).select(F.col("k").cast("int"), F.col("v").alias("w"))
        )


def test_replace_supports_self_overwrite_and_empty_input(table, rows, by_name):
    table.append(rows((1, "a"), (2, "b")), F.col("v"))
    assert table.replace(table.read().filter("k = 2").select("v")) == 1
    assert_rows_equal(by_name(), [("b",)])
    assert table.replace(rows()) == 0
    for actual_df in (table.read(), by_name()):
        assert (actual_df.columns, actual_df.count()) == (["k", "v"], 0)


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_failed_write_exposes_no_partial_data(spark, table, rows, by_name, mode):
    table.append(rows((1, "a")))
    fail_on_last_row_expr = "if(id < 99, 'x', raise_error('lost')) AS v"
    failing_df = spark.range(0, 100, 1, 4).selectExpr("id AS k", fail_on_last_row_expr)
    with pytest.raises(PySparkException, match="lost"):
        getattr(table, mode)(failing_df)
    assert_rows_equal(by_name(), [(1, "a")])
    table.append(rows((2, "b")))
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])


def test_append_does_not_commit_orphaned_task_output(table, rows):
    rows((1, "left behind")).write.parquet(
        f"{table.path}/_temporary/0/task_1/{PART}=all"
    )
    table.append(rows((1, "a")))
    assert_rows_equal(table.read(), [(1, "a")])


def test_retried_task_writes_and_counts_rows_once(spark, table):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    flaky_df = spark.range(0, 100, 1, 2).mapInArrow(
        fail_at_end_of_first_attempt, "id long"
    )
    assert table.append(flaky_df) == 100
    assert_rows_equal(table.read(), zip(range(100)))


def test_replace_in_rewrites_only_affected_key_ranges(table, rows, by_name):
    unaffected_key, deleted_key = 100_000, 200_000
    table.replace(
        rows((1, "kept"), (2, "old"), (unaffected_key, "far"), (deleted_key, "old")),
        key_range("k"),
    )
    files_before = list_data_files(table.path)
    changes_df = rows((2, "new"), (3, "new"), (deleted_key, None))
    AffectedKeys(changes_df, "k").replace_in(table, changes_df.dropna())
    assert_rows_equal(
        by_name(), [(1, "kept"), (2, "new"), (3, "new"), (unaffected_key, "far")]
    )
    unchanged_files = map(str, files_before & list_data_files(table.path))
    assert_rows_equal(
        table.spark.read.parquet(*unchanged_files), [(unaffected_key, "far")]
    )


def test_widen_adds_null_columns_and_rejects_dropped_columns(
    spark, store, table, rows, by_name
):
    table.append(rows((1, "a")), key_range("k"))
    table.widen(schema_of(k=LONG, v=TEXT, extra=TEXT))
    for actual_df in (
        by_name(),
        Store(spark, store.root).table("silver", "example").read(),
    ):
        assert_rows_equal(actual_df, [(1, "a", None)])
    with pytest.raises(SchemaMismatch, match="missing column v"):
        table.widen(schema_of(k=LONG, extra=TEXT))


def test_rejects_catalog_name_registered_by_another_store(
    spark, store, table, rows, tmp_path
):
    table.append(rows((1, "a")))
    with pytest.raises(ValueError, match="another store"):
        Store(spark, tmp_path / "other", store.prefix).table(
            "silver", "example"
        ).replace(rows())


def test_lease_blocks_concurrent_runs_unless_expired(store, tmp_path):
    with store.exclusively("work"), pytest.raises(
        ConcurrentRunError
    ), store.exclusively("work"):
        pass
    expired_lease = Path(tmp_path, "store", "leases", "work", "abandoned")
    expired_lease.touch()
    os.utime(expired_lease, (0, 0))
    with store.exclusively("work"):
        assert expired_lease.exists()


def test_materialise_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    files = materialise(session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)
