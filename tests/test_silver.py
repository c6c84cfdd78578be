"""Tests for cleaned current-state silver tables, rebuilt from bronze or merged from extracts."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from bankstrata.plans import bronze, integrity, silver
from bankstrata.session import small_frame
from bankstrata.sources.store import SILVER
from bankstrata.tables import (
    ACCOUNTS,
    SOURCE_DELETIONS_SCHEMA,
    TEXT,
    TRANSACTIONS,
    TableSpec,
    schema_of,
)
from tests.support import assert_rows_equal, list_data_files, day, create_extract_df


def test_rebuild_cleans_entire_current_row_and_adds_audit_columns(spark, store):
    columns = "customer_name balance open_date"
    cleared_values = ("A", None, None, "n/a")
    rows = [
        (0, "A", "a name", 100.0, "2020-01-02"),
        (1, *cleared_values),
        (2, *cleared_values),
    ]
    bronze.ingest(store, ACCOUNTS, create_extract_df(spark, ACCOUNTS, columns, *rows))
    assert silver.rebuild(store, ACCOUNTS, now=day(3)) == 1
    row = silver.read(store, ACCOUNTS).first()
    assert (row.customer_name, row.balance, row.open_date) == ("unknown", 0, None)
    assert row.row_hash == bronze.current(store, ACCOUNTS).first()["_row_hash"]
    assert row[-5:] == (day(1), ACCOUNTS.name, True, "1.0.0", day(3))


def test_converts_source_column_names_to_snake_case(spark, store):
    schema = schema_of(**{"Loan ID": TEXT, "dueDate": TEXT, "Amount.Owed": TEXT})
    spec = TableSpec(
        "loans", "Loan ID", schema, numbers=("Amount.Owed",), dates=("dueDate",)
    )
    for day_offset, amount_owed in enumerate(["1", "2.5"]):
        snapshot_df = small_frame(spark, [("L", "2024-05-01", amount_owed)], schema)
        bronze.ingest(store, spec, snapshot_df, day(day_offset))
        silver.rebuild(store, spec)
    actual_df = silver.read(store, spec).select("loan_id", "due_date", "amount_owed")
    assert_rows_equal(actual_df, [("L", date(2024, 5, 1), 2.5)])


def test_rebuild_without_history_preserves_existing_table(spark, store):
    store.table(SILVER, ACCOUNTS.name).replace(spark.range(2))
    assert silver.rebuild(store, ACCOUNTS) == 0
    assert silver.read(store, ACCOUNTS).count() == 2


def test_incremental_update_matches_full_rebuild(spark, store):
    initial_df, incremental_df = (
        create_extract_df(spark, ACCOUNTS, "balance", *rows)
        for rows in (
            [(0, "A", 1.0), (0, "B", 1.0)],
            [(1, "A", 2.0), (2, "A", 3.0), (2, "C", 1.0)],
        )
    )
    bronze.ingest(store, ACCOUNTS, initial_df)
    silver.rebuild(store, ACCOUNTS)
    bronze.ingest(store, ACCOUNTS, incremental_df)
    silver.pending_versions(store, ACCOUNTS, incremental_df).apply()
    expected_df = silver.to_silver_rows(bronze.current(store, ACCOUNTS), ACCOUNTS).drop(
        "_processed_at"
    )
    assert_rows_equal(
        silver.read(store, ACCOUNTS).drop("_processed_at"), expected_df.collect()
    )


def test_verify_detects_tampered_duplicate_and_stale_rows(spark, store):
    rows = [(0, "A", 1.0), (1, "A", 2.0), (0, "B", 1.0), (0, "C", 1.0)]
    bronze.ingest(store, ACCOUNTS, create_extract_df(spark, ACCOUNTS, "balance", *rows))
    silver.rebuild(store, ACCOUNTS)
    bronze_table = bronze.deliveries(store, ACCOUNTS)
    silver_table = store.table(SILVER, ACCOUNTS.name)
    tampered_columns = {"balance": F.lit(9.0), "_position": F.lit(1).cast("long")}
    bronze_table.append(
        bronze_table.read().filter("account_id = 'B'").withColumns(tampered_columns)
    )
    silver_table.replace(silver_table.read().filter("account_id != 'C'"))
    assert_rows_equal(
        integrity.verify(store, ACCOUNTS).drop("table_name"),
        [
            ("hash_matches_values", 5, 1),
            ("version_changes_something", 5, 1),
            ("silver_matches_history", 3, 2),
        ],
    )


def test_changed_cleaning_rules_apply_to_all_rows(spark, store):
    bronze.ingest(
        store,
        ACCOUNTS,
        create_extract_df(spark, ACCOUNTS, "open_date", (0, "A", "31/05/2024")),
    )
    silver.rebuild(store, ACCOUNTS)
    silver.rebuild(store, replace(ACCOUNTS, date_formats=("dd/MM/yyyy",)))
    assert silver.read(store, ACCOUNTS).first().open_date == date(2024, 5, 31)


@pytest.fixture
def merge(spark, store):
    def merge_batch(rows, deletions):
        deletion_rows = [
            (key, TRANSACTIONS.name, day(day_offset)) for day_offset, key in deletions
        ]
        deletions_df = small_frame(spark, deletion_rows, SOURCE_DELETIONS_SCHEMA)
        batch_df = create_extract_df(spark, TRANSACTIONS, "amount", *rows)
        report = silver.merge(store, TRANSACTIONS, batch_df, deletions_df)
        return report.inserted, report.updated, report.deleted

    return merge_batch


INITIAL_BATCH = [(0, "edited", 1.0), (0, "dropped", 1.0), (0, "back", 1.0)], [
    (0, "back"),
    (0, "EDITED"),
]
SECOND = [(1, "edited", 2.0), (1, "back", 1.0), (1, "brief", 1.0)], [
    (2, "dropped"),
    (1, "brief"),
]


def test_merge_reports_change_counts_and_is_idempotent(store, merge):
    assert merge(*INITIAL_BATCH) == (2, 0, 0)
    assert merge(*SECOND) == (1, 1, 1)
    files_before = list_data_files(store.folder(SILVER))
    assert merge(*SECOND) == merge(*INITIAL_BATCH) == (0, 0, 0)
    assert list_data_files(store.folder(SILVER)) == files_before


@pytest.mark.parametrize("batches", [(INITIAL_BATCH, SECOND), (SECOND, INITIAL_BATCH)])
def test_batches_can_be_merged_in_any_order(store, merge, batches):
    for batch in batches:
        merge(*batch)
    actual_df = silver.read(store, TRANSACTIONS).select(
        "transaction_id", "amount", "ingested_at"
    )
    assert_rows_equal(actual_df, [("edited", 2.0, day(1)), ("back", 1.0, day(1))])


def test_merge_preserves_files_in_unaffected_key_ranges(store, merge):
    merge([(0, "T1", 1.0), (0, "T100001", 1.0), (0, "T200001", 1.0)], [])
    files_before = list_data_files(store.folder(SILVER))
    assert merge([(1, "T100001", 2.0)], [(1, "T200001")]) == (0, 1, 1)
    unchanged_files = map(str, files_before & list_data_files(store.folder(SILVER)))
    assert_rows_equal(
        store.spark.read.parquet(*unchanged_files).select("transaction_id"), [("T1",)]
    )


def test_merge_and_rebuild_produce_same_hashes_and_deletions(spark, store, merge):
    rows = [(0, "kept", 1.0), (0, "dropped", 1.0), (0, "back", 1.0), (2, "back", 1.0)]
    merge(rows, [(1, "dropped"), (1, "back")])
    merged_hashes = dict(
        silver.read(store, TRANSACTIONS).select("transaction_id", "row_hash").collect()
    )
    bronze.ingest(
        store, TRANSACTIONS, create_extract_df(spark, TRANSACTIONS, "amount", *rows)
    )
    silver.rebuild(store, TRANSACTIONS)
    assert set(merged_hashes) == {"kept", "back"}
    rebuilt_df = silver.read(store, TRANSACTIONS).select("transaction_id", "row_hash")
    assert_rows_equal(rebuilt_df, merged_hashes.items())
