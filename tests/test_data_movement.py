"""Tests for each layer's shuffle volume and storage layout. All data is synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.operators import joins, key_blocks, sieve, versions
from bankstrata.operators.keys import key_range, compute_key_stats
from bankstrata.plans import bronze, gold, incremental, integrity, silver
from bankstrata.plans.refresh import RefreshStopped, refresh
from bankstrata.session import small_frame
from bankstrata.sources.connectors import FolderSource
from bankstrata.sources.store import BRONZE, GOLD, SILVER, Store, Table
from bankstrata.streaming.layers import ingest_landed
from bankstrata.streaming.runner import Inbox
from bankstrata.tables import ACCOUNTS, BANK_TABLES
from tests.support import (
    assert_rows_equal,
    list_data_files,
    day,
    create_extract_df,
    get_physical_plan,
)

NUM_KEYS = 2_000
EDGE_CASE_KEYS = (
    None,
    "",
    "7",
    "07",
    "007",
    "A",
    "A0",
    "A00",
    "A49",
    "A50",
    "A99",
    "A-1",
    "A 1",
    "é٤٢",
)


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch, spark_settings):
    """Force small tables through the code paths used for large tables."""
    spark_settings(
        {
            "spark.sql.shuffle.partitions": "17",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(versions, "_SMALL_HISTORY", 0, raising=False)


@pytest.fixture
def accounts(spark):
    """Return a factory for daily extracts of every n-th account, drawn from 20 key ranges."""

    def create_extract(day_offset: int, balance: float, every: int = 1) -> DataFrame:
        ids_df = spark.range(0, NUM_KEYS, every).select(
            F.format_string("A%07d", F.col("id") * 1_000)
        )
        columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in ACCOUNTS.schema[1:]
        }
        columns |= {
            "customer_id": F.col("account_id"),
            "balance": F.lit(balance),
            "extracted_at": F.lit(str(day(day_offset))).cast("timestamp_ntz"),
        }
        return ids_df.toDF("account_id").withColumns(columns)

    return create_extract


@pytest.fixture
def shuffled_by(monkeypatch):
    """Return a function that runs `operation` and counts rows shuffled by its writes to a layer."""
    original_write = Table._write

    def measure_shuffle(layer: str, operation) -> int:
        shuffle_counts = []

        def write_spy(table, df, *args):
            if f"/{layer}/" in table.path:
                with monkeypatch.context() as patch:
                    original_observe = type(df).observe

                    def observe_spy(output_df, *observe_args):
                        shuffle_counts.append(count_shuffled_rows(output_df))
                        return original_observe(output_df, *observe_args)

                    patch.setattr(type(df), "observe", observe_spy)
                    return original_write(table, df, *args)
            return original_write(table, df, *args)

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_write", write_spy)
            operation()
        assert shuffle_counts
        return sum(shuffle_counts)

    return measure_shuffle


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle records written by its plan."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        count = sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )
        if node.nodeName() == "Exchange":
            count += node.metrics().apply("shuffleRecordsWritten").value()
        return count

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def count_by_balance(df: DataFrame) -> dict[float, int]:
    return dict(df.groupBy("balance").count().collect())


def test_ingest_shuffles_once_and_writes_one_file_per_key_range(
    store, accounts, shuffled_by
):
    assert (
        shuffled_by(BRONZE, lambda: bronze.ingest(store, ACCOUNTS, accounts(0, 1.0)))
        == NUM_KEYS
    )
    assert len(list_data_files(store.folder(BRONZE))) == 20


def test_landed_and_stored_files_use_zstd_compression(spark, store, accounts):
    Inbox(spark, store.folder("inbox")).deliver(ACCOUNTS, accounts(0, 1.0))
    store.table(SILVER, "example").replace(accounts(0, 1.0))
    chunks = (
        pq.read_metadata(path).row_group(0).column(0)
        for path in list_data_files(store.root)
    )
    assert {chunk.compression for chunk in chunks} == {"ZSTD"}


def test_sparse_updates_avoid_shuffling_unchanged_rows(store, accounts, shuffled_by):
    bronze.ingest(store, ACCOUNTS, accounts(0, 1.0))
    silver.rebuild(store, ACCOUNTS)
    updates_df = accounts(1, 2.0, every=50)
    assert (
        shuffled_by(BRONZE, lambda: bronze.ingest(store, ACCOUNTS, updates_df))
        < NUM_KEYS / 4
    )
    assert (
        shuffled_by(SILVER, silver.pending_versions(store, ACCOUNTS, updates_df).apply)
        < NUM_KEYS / 4
    )
    assert count_by_balance(silver.read(store, ACCOUNTS)) == {
        1.0: NUM_KEYS - 40,
        2.0: 40,
    }


def test_rebuild_shuffles_only_multi_version_keys(store, accounts, shuffled_by):
    bronze.ingest(store, ACCOUNTS, accounts(0, 1.0).union(accounts(1, 2.0, every=50)))
    assert shuffled_by(SILVER, lambda: silver.rebuild(store, ACCOUNTS)) < NUM_KEYS / 4
    current_df = bronze.history(store, ACCOUNTS).filter("_is_current")
    actual_df = silver.read(store, ACCOUNTS).select("account_id", "balance", "row_hash")
    assert_rows_equal(
        actual_df, current_df.select("account_id", "balance", "_row_hash").collect()
    )


def test_large_batch_relative_to_history_triggers_full_rebuild(
    spark, store, accounts, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(
        silver, "pending_versions", lambda *_: pytest.fail("followed key by key")
    )
    empty_batches = {
        spec.name: create_extract_df(spark, spec, "") for spec in BANK_TABLES
    }
    for batch_df in (accounts(0, 1.0, every=500), accounts(1, 2.0, every=1_000)):
        bronze.ingest(store, ACCOUNTS, batch_df)
        incremental.propagate_bronze_changes(
            store, empty_batches | {ACCOUNTS.name: batch_df}, date(2024, 2, 1)
        )
    features_df = store.table(GOLD, gold.RISK_TABLE).read()
    assert_rows_equal(
        features_df.select("total_balance"), [(1.0,), (1.0,), (2.0,), (2.0,)]
    )


def test_refresh_compares_only_changed_days(
    spark, store, accounts, tmp_path, monkeypatch
):
    source = FolderSource(spark, tmp_path, [ACCOUNTS])
    path = f"{tmp_path}/{ACCOUNTS.name}.parquet"
    compared_counts = []
    original_classify = versions.classify

    def classify_spy(incoming_df, *args, **kwargs):
        compared_counts.append(incoming_df.count())
        return original_classify(incoming_df, *args, **kwargs)

    monkeypatch.setattr(versions, "classify", classify_spy)
    initial_df = accounts(0, 1.0).union(accounts(1, 2.0, every=1_000))
    for batch_df in (initial_df, accounts(1, 2.0, every=500), initial_df.limit(0)):
        batch_df.write.parquet(path, "append")
        with pytest.raises(RefreshStopped):
            reopened_store = Store(spark, store.root, store.prefix)
            refresh(
                source, reopened_store, stop_before=lambda layer, _: layer == SILVER
            )
    assert compared_counts == [NUM_KEYS + 2, 6]
    assert count_by_balance(bronze.history(store, ACCOUNTS)) == {1.0: NUM_KEYS, 2.0: 4}


def test_reingest_detects_modified_rows_and_missing_history(store, accounts):
    extract_df = accounts(0, 1.0, every=500)
    table = bronze.deliveries(store, ACCOUNTS)
    assert bronze.ingest_all(store, ACCOUNTS, extract_df)[1:3] == (4, 4)
    assert bronze.ingest_all(store, ACCOUNTS, extract_df)[1:3] == (4, 0)
    swapped_columns = {
        "customer_id": F.col("customer_name"),
        "customer_name": F.col("customer_id"),
    }
    with pytest.raises(bronze.ConflictingDelivery):
        bronze.ingest_all(store, ACCOUNTS, extract_df.withColumns(swapped_columns))
    table.replace(
        table.read().filter("account_id = 'A0000000'"), key_range(ACCOUNTS.key)
    )
    assert bronze.ingest_all(store, ACCOUNTS, extract_df)[1:3] == (4, 3)


def test_view_flags_current_versions_without_shuffling_hashes(spark, store, accounts):
    bronze.ingest(store, ACCOUNTS, accounts(0, 1.0, 500).union(accounts(1, 2.0, 1_000)))
    flags_df = spark.table(store.identifier(BRONZE, ACCOUNTS.name)).select(
        "_is_current"
    )
    assert_rows_equal(flags_df, 2 * [(False,)] + 4 * [(True,)])
    assert "_row_hash" not in get_physical_plan(flags_df).partition("Exchange")[0]


def test_verify_compares_rows_only_in_mismatched_key_ranges(store, accounts):
    bronze.ingest(store, ACCOUNTS, accounts(0, 1.0).union(accounts(1, 2.0, every=50)))
    silver.rebuild(store, ACCOUNTS)
    table = store.table(SILVER, ACCOUNTS.name)
    corrupted_balance_sql = "if(account_id = 'A0001000', 9, balance)"
    table.replace(table.read().withColumn("balance", F.expr(corrupted_balance_sql)))
    results_df = integrity.verify(store, ACCOUNTS).select("row_count", "failing_rows")
    assert count_shuffled_rows(results_df) < NUM_KEYS / 4
    assert_rows_equal(
        results_df, [(NUM_KEYS + 40, 0), (NUM_KEYS + 40, 0), (NUM_KEYS, 1)]
    )


def test_backfill_shuffles_only_affected_keys(store, accounts, shuffled_by):
    bronze.ingest(store, ACCOUNTS, accounts(0, 1.0).union(accounts(2, 1.0)))
    late_df = accounts(1, 2.0, every=50)
    assert (
        shuffled_by(BRONZE, lambda: bronze.ingest(store, ACCOUNTS, late_df)) < NUM_KEYS
    )
    assert count_by_balance(bronze.history(store, ACCOUNTS)) == {
        1.0: NUM_KEYS + 40,
        2.0: 40,
    }


def test_retention_shuffles_only_multi_version_keys(store, accounts, shuffled_by):
    bronze.ingest(store, ACCOUNTS, accounts(0, 1.0).union(accounts(1, 2.0, every=50)))
    assert (
        shuffled_by(BRONZE, lambda: bronze.apply_retention(store, ACCOUNTS, day(2)))
        < NUM_KEYS / 4
    )
    assert count_by_balance(bronze.history(store, ACCOUNTS)) == {
        1.0: NUM_KEYS - 40,
        2.0: 40,
    }


def test_initial_merge_shuffles_rows_about_once(store, accounts, shuffled_by):
    extract_df = accounts(0, 1.0).union(accounts(2, 2.0, every=100))
    deletions_df = accounts(1, 0.0, every=50).selectExpr(
        "account_id AS record_key",
        f"'{ACCOUNTS.name}' AS source_name",
        "extracted_at AS deleted_at",
    )
    assert (
        shuffled_by(
            SILVER, lambda: silver.merge(store, ACCOUNTS, extract_df, deletions_df)
        )
        < 1.25 * NUM_KEYS
    )
    assert count_by_balance(silver.read(store, ACCOUNTS)) == {
        1.0: NUM_KEYS - 40,
        2.0: 20,
    }


def test_fingerprint_shuffles_key_blocks(spark, accounts, tmp_path):
    sequential_id = F.format_string(
        "A%07d", F.expr("int(substr(account_id, 2)) div 1000")
    )
    extract_df = (
        accounts(0, 1.0)
        .union(accounts(1, 2.0, every=50))
        .withColumn("account_id", sequential_id)
    )
    extract_df.write.parquet(f"{tmp_path}/{ACCOUNTS.name}.parquet")
    source = FolderSource(spark, tmp_path, [ACCOUNTS])
    key_count_df = source.key_count(ACCOUNTS)
    top_rows_df = source.highest_rows(ACCOUNTS, 2)
    assert count_shuffled_rows(key_count_df) < NUM_KEYS / 10
    assert count_shuffled_rows(top_rows_df) < NUM_KEYS / 10
    assert_rows_equal(key_count_df, [(NUM_KEYS,)])
    assert_rows_equal(top_rows_df.select("account_id"), [("A0001998",), ("A0001999",)])


def test_edge_case_keys_round_trip_through_key_blocks(spark):
    keys = [(key,) for key in EDGE_CASE_KEYS]
    df = small_frame(spark, 2 * keys, "id string")
    assert_rows_equal(key_blocks.distinct_keys(df, "id"), keys)


def test_rebuild_avoids_shuffling_most_changed_keys(store, accounts, shuffled_by):
    bronze.ingest(store, ACCOUNTS, accounts(0, 1.0).union(accounts(1, 2.0, every=2)))
    assert shuffled_by(SILVER, lambda: silver.rebuild(store, ACCOUNTS)) < NUM_KEYS / 10
    assert count_by_balance(silver.read(store, ACCOUNTS)) == {
        1.0: NUM_KEYS / 2,
        2.0: NUM_KEYS / 2,
    }


def test_saturated_bloom_filters_preserve_current_versions(
    store, accounts, monkeypatch
):
    monkeypatch.setattr(sieve, "_MAX_BLOCKS", 4)
    extract_df = (
        accounts(0, 1.0)
        .union(accounts(1, 2.0, every=2))
        .union(accounts(2, 3.0, every=4))
    )
    bronze.ingest(store, ACCOUNTS, extract_df)
    expected = [
        (f"A{n * 1_000:07d}", (3.0, 1.0, 2.0, 1.0)[n % 4]) for n in range(NUM_KEYS)
    ]
    assert_rows_equal(
        bronze.current(store, ACCOUNTS).select("account_id", "balance"), expected
    )


def test_multi_version_keys_are_detected_using_key_blocks(spark, monkeypatch):
    shuffle_counts = []
    original_materialise = versions.materialise_counted

    def materialise_spy(df):
        shuffle_counts.append(count_shuffled_rows(df))
        return original_materialise(df)

    monkeypatch.setattr(versions, "materialise_counted", materialise_spy)
    history_df = spark.range(NUM_KEYS).union(spark.range(0, NUM_KEYS, 50))
    multi_version_df, single_version_df = versions.split_by_version_count(
        history_df, "id", compute_key_stats(history_df, "id")
    )
    assert 0 < sum(shuffle_counts) < NUM_KEYS / 4
    assert multi_version_df.filter("id % 50 = 0").count() == 80
    assert (
        single_version_df.count()
        == NUM_KEYS + 40 - multi_version_df.count()
        > 0.9 * NUM_KEYS
    )


def test_duplicate_keys_are_detected_regardless_of_format_or_count(spark):
    for duplicate_keys in (EDGE_CASE_KEYS[::2], EDGE_CASE_KEYS[1::2]):
        df = small_frame(spark, zip(EDGE_CASE_KEYS + duplicate_keys), "id string")
        assert_rows_equal(
            key_blocks.candidate_duplicate_keys(df, "id"), zip(duplicate_keys)
        )
    key_counts = {"B00": 63, "B10": 64, "B20": 65, "B39": 1_024}
    df = small_frame(
        spark, [(key,) for key, n in key_counts.items() for _ in range(n)], "id string"
    )
    assert {
        key for (key,) in key_blocks.candidate_duplicate_keys(df, "id").collect()
    } >= set(key_counts)


def test_streamed_history_flags_current_versions_without_full_shuffle(
    spark, store, accounts
):
    inbox = Inbox(spark, store.folder("inbox"))
    for batch_df in (accounts(0, 1.0), accounts(1, 2.0, every=2)):
        inbox.deliver(ACCOUNTS, batch_df)
        ingest_landed(inbox, store, ACCOUNTS)
    history_df = bronze.history(store, ACCOUNTS)
    assert count_shuffled_rows(history_df) < NUM_KEYS / 10
    assert_rows_equal(
        history_df, spark.table(store.identifier(BRONZE, ACCOUNTS.name)).collect()
    )
    assert count_by_balance(history_df.filter("_is_current")) == {
        1.0: NUM_KEYS / 2,
        2.0: NUM_KEYS / 2,
    }
