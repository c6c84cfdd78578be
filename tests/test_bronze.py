"""Tests for the Bronze layer's versioned history."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bankstrata.plans import bronze
from bankstrata.plans.publication import publish_history
from bankstrata.session import small_frame
from bankstrata.sources.serving import target_from_config
from bankstrata.sources.store import BRONZE
from bankstrata.tables import ACCOUNTS, TEXT, LONG, SchemaMismatch, TableSpec, schema_of
from tests.support import assert_rows_equal, list_data_files, day, create_extract_df

NOTES_SPEC = TableSpec(
    "notes", "Note No.", schema_of(**{"Note No.": LONG, "text": TEXT})
)


@pytest.fixture
def balances(spark):
    return lambda *rows: create_extract_df(spark, ACCOUNTS, "balance", *rows)


def read_account_history(store):
    columns = "account_id", "balance", "_ingested_at", "_is_current"
    return bronze.history(store, ACCOUNTS).select(*columns)


def list_bronze_files(store) -> set:
    return list_data_files(store.folder(BRONZE))


def test_snapshots_append_only_changed_rows(spark, store):
    def ingest(day_offset, *rows):
        return bronze.ingest(
            store,
            NOTES_SPEC,
            small_frame(spark, rows, NOTES_SPEC.schema),
            day(day_offset),
        )[1:3]

    assert ingest(0, (1, "a"), (2, "b")) == (2, 2)
    assert ingest(1, (1, "a"), (2, "b")) == (2, 0)
    assert ingest(2, (1, "edited"), (2, "b")) == (2, 1)
    actual_df = bronze.history(store, NOTES_SPEC).select(
        "text", "_source_query", "_is_current"
    )
    assert_rows_equal(
        actual_df,
        [("a", "notes", False), ("edited", "notes", True), ("b", "notes", True)],
    )


def test_conflicting_snapshot_rows_are_deduplicated_deterministically(spark, store):
    snapshot_df = small_frame(spark, [(1, "a"), (1, "b"), (1, None)], NOTES_SPEC.schema)
    assert [
        bronze.ingest(store, NOTES_SPEC, snapshot_df, day(n)).inserted_rows
        for n in (0, 1)
    ] == [1, 0]


@pytest.mark.parametrize("cut", [0, 2, 4])
def test_history_is_independent_of_batch_boundaries(store, balances, cut):
    rows = [
        (0, "gone", 5.0),
        (0, "A", 1.0),
        (1, "A", 1.0),
        (2, "A", None),
        (3, "A", float("nan")),
    ]
    rows += [(4, "A", 1.0), (4, "A", 1.0)]
    bronze.ingest(store, ACCOUNTS, balances(*rows[:cut]))
    bronze.ingest(store, ACCOUNTS, balances(*rows[cut:]))
    expected = [
        ("A", 1.0, day(0), False),
        ("A", None, day(2), False),
        ("A", 1.0, day(4), True),
    ]
    assert_rows_equal(
        read_account_history(store), [*expected, ("gone", 5.0, day(0), True)]
    )


def test_empty_replayed_and_unchanged_extracts_add_no_versions(store, balances):
    assert bronze.ingest(store, ACCOUNTS, balances()) == (ACCOUNTS.name, 0, 0, 0)
    assert not list_bronze_files(store) and read_account_history(store).isEmpty()
    extract_df = balances((0, "A", 1.0), (1, "A", 2.0))
    bronze.ingest(store, ACCOUNTS, extract_df)
    files_before = list_bronze_files(store)
    assert bronze.ingest(store, ACCOUNTS, extract_df).inserted_rows == 0
    assert list_bronze_files(store) == files_before
    reordered_df = balances((2, "A", 2.0)).select(*reversed(extract_df.columns))
    assert bronze.ingest(store, ACCOUNTS, reordered_df).inserted_rows == 0
    assert read_account_history(store).count() == 2


def test_late_arriving_extracts_backfill_history(store, balances):
    on_time_rows = [
        (0, "between", 1.0),
        (2, "between", 3.0),
        (0, "back", 1.0),
        (2, "back", 1.0),
    ]
    on_time_rows += [(0, "earlier", 1.0), (2, "earlier", 2.0), (0, "far 900000", 1.0)]
    late_rows = [
        (1, "between", 2.0),
        (1, "back", 2.0),
        (1, "earlier", 2.0),
        (1, "far 900000", 2.0),
    ]
    bronze.ingest(store, ACCOUNTS, balances(*on_time_rows))
    assert bronze.ingest(store, ACCOUNTS, balances(*late_rows))[1:] == (4, 5, 1)
    balances_by_key = {
        "between": [1, 2, 3],
        "back": [1, 2, 1],
        "earlier": [1, 2],
        "far 900000": [1, 2],
    }
    expected = [
        (key, balance, day(day_offset), day_offset == len(balance_history) - 1)
        for key, balance_history in balances_by_key.items()
        for day_offset, balance in enumerate(balance_history)
    ]
    assert_rows_equal(read_account_history(store), expected)
    files_before = list_bronze_files(store)
    assert bronze.ingest(store, ACCOUNTS, balances(*late_rows, *on_time_rows))[2:] == (
        0,
        0,
    )
    assert list_bronze_files(store) == files_before


def test_conflicting_deliveries_are_rejected_before_writing(store, balances):
    bronze.ingest(store, ACCOUNTS, balances((0, "A", 1.0)))
    bronze.ingest(store, ACCOUNTS, balances((0, "A", 1.0)), taken_at=day(2))
    files_before = list_bronze_files(store)
    with pytest.raises(bronze.ConflictingDelivery, match="1 rows differ"):
        bronze.ingest(store, ACCOUNTS, balances((0, "A", 2.0), (0, "B", 1.0)))
    with pytest.raises(bronze.ConflictingDelivery, match="later snapshot"):
        bronze.ingest(store, ACCOUNTS, balances((0, "A", 2.0)), taken_at=day(1))
    assert list_bronze_files(store) == files_before


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_published_history_stays_in_sync_with_bronze(
    spark, store, balances, tmp_path, kind
):
    config = {
        "kind": kind,
        "folder": tmp_path / "served",
        "namespace": f"{store.prefix}served",
    }
    target = target_from_config(spark, config, "accounts")
    reports = []
    for rows in ([(0, "A", 1.0), (2, "B", 1.0)], [(1, "A", 2.0), (1, "B", 1.0)], []):
        bronze.ingest(store, ACCOUNTS, balances(*rows))
        reports.append(publish_history(store, ACCOUNTS, target))
    assert reports == [(2, 0, 0), (2, 1, 1), (0, 0, 0)]
    lineage_columns = ["_row_hash", "_ingested_at", "_source_query", "_is_current"]
    assert target.read().columns == ACCOUNTS.columns + lineage_columns
    assert_rows_equal(
        target.read(), spark.table(store.identifier(BRONZE, ACCOUNTS.name)).collect()
    )


def test_missing_keys_and_timestamps_are_rejected_before_writing(store, balances):
    with pytest.raises(ValueError, match="1 rows have a null account_id"):
        bronze.ingest(store, ACCOUNTS, balances((0, "A", 1.0), (0, None, 1.0)))
    with pytest.raises(KeyError, match="account_id"):
        bronze.ingest(store, ACCOUNTS, balances((0, "A", 1.0)).drop("account_id"))
    with pytest.raises(PySparkException, match="a row has no extracted_at"):
        bronze.ingest(store, ACCOUNTS, balances((None, "A", 1.0)))
    assert not list_bronze_files(store)


def test_new_column_requires_migration_and_adds_no_spurious_versions(
    spark, store, balances
):
    evolved_spec = replace(
        ACCOUNTS, schema=StructType([*ACCOUNTS.schema, StructField("tier", TEXT)])
    )
    bronze.ingest(store, ACCOUNTS, balances((0, "A", 1.0), (0, "B", 1.0)))
    files_before = list_bronze_files(store)
    evolved_df = create_extract_df(
        spark, evolved_spec, "balance tier", (1, "A", 1.0, None), (1, "B", 1.0, "gold")
    )
    with pytest.raises(SchemaMismatch, match="new column tier"):
        bronze.ingest(store, evolved_spec, evolved_df)
    assert list_bronze_files(store) == files_before
    bronze.migrate(store, evolved_spec)
    assert bronze.ingest(store, evolved_spec, evolved_df).inserted_rows == 1
    actual_df = bronze.history(store, evolved_spec).select(
        "account_id", "tier", "_is_current"
    )
    assert_rows_equal(
        actual_df, [("A", None, True), ("B", None, False), ("B", "gold", True)]
    )
    assert files_before < list_bronze_files(store)
    assert "tier" in spark.table(store.identifier(BRONZE, ACCOUNTS.name)).columns


def test_retention_keeps_versions_needed_from_cutoff_onward(store, balances):
    extract_df = balances((0, "A", 1.0), (1, "A", 2.0), (5, "A", 3.0), (0, "old", 1.0))
    bronze.ingest(store, ACCOUNTS, extract_df)
    assert bronze.apply_retention(store, ACCOUNTS, day(5))[1:] == (1, 3)
    assert bronze.apply_retention(store, ACCOUNTS, day(5))[1:] == (0, 3)
    assert bronze.ingest(store, ACCOUNTS, extract_df).inserted_rows == 0
    expected = [
        ("A", 2.0, day(1), False),
        ("A", 3.0, day(5), True),
        ("old", 1.0, day(0), True),
    ]
    assert_rows_equal(read_account_history(store), expected)


def test_imported_history_causes_no_spurious_versions(store, balances):
    extract_df = balances((0, "A", 1.0), (1, "A", 25e6)).withColumn(
        "_row_hash", F.lit("theirs")
    )
    external_history_df = extract_df.withColumnRenamed("extracted_at", "_ingested_at")
    assert (
        bronze.import_history(store, ACCOUNTS, external_history_df).inserted_rows == 2
    )
    assert bronze.ingest(store, ACCOUNTS, balances((2, "A", 25e6))).inserted_rows == 0
