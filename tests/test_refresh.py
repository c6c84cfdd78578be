"""End-to-end tests for the refresh gate, recovery, incremental features, backfills and layer SQL."""

from datetime import date, datetime
from uuid import uuid4

import pytest
from pyspark.sql.types import StructField, StructType

from bankstrata.definitions import load_definition
from bankstrata.filesystem import ConcurrentRunError
from bankstrata.operators.timeline import extracted_by
from bankstrata.plans import backfill, bronze, gate, gold, incremental, jobs, silver
from bankstrata.plans.layers import LayerCatalog
from bankstrata.plans.refresh import RefreshStopped, refresh
from bankstrata.quality.fingerprints import table_fingerprint
from bankstrata.session import run_in_parallel
from bankstrata.sources.connectors import FolderSource
from bankstrata.sources.store import BRONZE, GOLD, SILVER, Store
from bankstrata.tables import (
    ACCOUNTS,
    BANK_TABLES,
    FLAGS,
    TEXT,
    TRANSACTIONS,
    SchemaMismatch,
    TableSpec,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    day,
    create_extract_df,
)

SCORING_DATE = date(2025, 7, 1)


@pytest.fixture
def source(spark, data_dir):
    return FolderSource(spark, data_dir)


def assert_final_features(store, data_dir) -> None:
    features_df = store.table(GOLD, gold.RISK_TABLE).read()
    assert_matches_sql(features_df, load_definition("gold_risk_features"), data_dir)


def test_snapshot_refresh_resumes_after_interruption(spark, source, store, tmp_path):
    def export_snapshot(spec):
        source.latest(spec).write.orc(str(tmp_path / f"{spec.name}.orc"))

    run_in_parallel(spark, export_snapshot, BANK_TABLES)
    snapshot_source = FolderSource(spark, tmp_path, snapshots=True, file_format="orc")
    with pytest.raises(RefreshStopped, match="silver.account_transactions"):
        refresh(
            snapshot_source,
            store,
            stop_before=lambda *target: target == (SILVER, TRANSACTIONS.name),
        )
    assert len(store.table_names(SILVER)) == 3 and not store.table_names(GOLD)
    reports = refresh(
        snapshot_source, Store(spark, store.root, store.prefix), SCORING_DATE
    )
    assert [report.rows_written for report in reports if report.layer == BRONZE] == [
        0,
        0,
        0,
        0,
    ]
    assert_final_features(store, source.folder)


def test_poll_propagates_late_arriving_row_to_catalog(spark, store, tmp_path):
    source = FolderSource(spark, tmp_path, [ACCOUNTS])
    path = f"{tmp_path}/{ACCOUNTS.name}.parquet"
    for day_offset, key, expected in ((5, "A1", 1), (4, "A2", 2)):
        create_extract_df(
            spark, ACCOUNTS, "customer_id", (day_offset, key, "C")
        ).write.parquet(path, "append")
        assert gate.poll(source, store).decision == "run"
        assert (
            spark.table(f"{store.prefix}silver.customer_accounts").count() == expected
        )
        assert (
            spark.table(f"{store.prefix}gold.risk_features").first().num_accounts
            == expected
        )


def test_concurrent_refresh_writes_nothing(spark, source, store):
    def attempt_concurrent_refresh(*_) -> bool:
        with pytest.raises(ConcurrentRunError):
            refresh(source, Store(spark, store.root, store.prefix))
        return True

    with pytest.raises(RefreshStopped):
        refresh(source, store, stop_before=attempt_concurrent_refresh)
    assert not list_data_files(store.root)


def test_gold_rejects_renamed_column_and_sql_handles_large_amount(spark, tmp_path):
    accounts_df = create_extract_df(
        spark, ACCOUNTS, "currency branch_code", (0, "A", "GBP", "B")
    )
    columns = "account_id transaction_date amount status"
    transactions_df = create_extract_df(
        spark, TRANSACTIONS, columns, (0, "T", "A", "2025-02-02", -1e21, "posted")
    )
    accounts_df.write.parquet(f"{tmp_path}/sound/{ACCOUNTS.name}.parquet")
    transactions_df.write.parquet(f"{tmp_path}/sound/{TRANSACTIONS.name}.parquet")
    assert_rows_equal(jobs.layer_query(spark, f"{tmp_path}/sound"), [("B", 1, 1, 1e21)])
    renamed_df = accounts_df.withColumnRenamed("balance", "saldo")
    renamed_df.write.parquet(f"{tmp_path}/drifted/{ACCOUNTS.name}.parquet")
    with pytest.raises(SchemaMismatch, match="missing column balance"):
        jobs.gold_risk_features(spark, f"{tmp_path}/drifted")


def test_fingerprint_covers_only_row_count_and_highest_keys(spark, tmp_path):
    def compute_fingerprint(*rows, snapshots=False):
        folder = tmp_path / uuid4().hex
        df = create_extract_df(spark, FLAGS, "notes", *rows)
        df.drop(*["extracted_at"] * snapshots).write.parquet(
            f"{folder}/{FLAGS.name}.parquet"
        )
        source = FolderSource(spark, folder, snapshots=snapshots)
        return table_fingerprint(source, FLAGS, recent=2).first()

    base_rows = [(0, "F1", "a"), (0, "F10", "a"), (0, "F2", "a")]
    baseline = compute_fingerprint(*base_rows)
    assert baseline[:4] == (FLAGS.name, 3, "F2", "F10")
    assert (
        compute_fingerprint(*reversed(base_rows), (1, "F2", "a"), (1, "F1", "unseen"))
        == baseline
    )
    assert (
        compute_fingerprint(*base_rows, (1, "F10", "A")).recent_checksum
        != baseline.recent_checksum
    )
    assert compute_fingerprint(*base_rows, snapshots=True) == baseline
    assert compute_fingerprint()[1:4] == (0, None, None)


def test_gate_retries_failed_refresh_then_skips_unchanged_source(
    spark, store, tmp_path, monkeypatch
):
    source = FolderSource(spark, tmp_path, [FLAGS])
    assert gate.poll(source, store).reason == "The source lacks risk_flags"
    create_extract_df(spark, FLAGS, "", (0, "F1")).write.parquet(
        str(tmp_path / "risk_flags.parquet")
    )
    monkeypatch.setattr(gate, "refresh", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        gate.poll(source, store)
    refresh_times = []
    monkeypatch.setattr(gate, "refresh", lambda *_, now: refresh_times.append(now))
    assert gate.poll(source, store, day(1)).changed_tables == (FLAGS.name,)
    files_before = list_data_files(store.root)
    assert (
        gate.poll(source, Store(spark, store.root, store.prefix), day(2)).decision
        == "skip"
    )
    assert refresh_times == [day(1)] and list_data_files(store.root) == files_before


def test_incremental_update_recovers_from_failure_and_is_idempotent(
    spark, source, store, monkeypatch
):
    cutoff = datetime(2025, 3, 1)
    initial_source = source.until(cutoff)
    run_in_parallel(
        spark,
        lambda spec: silver.merge(store, spec, initial_source.read(spec.name)),
        BANK_TABLES,
    )
    gold.rebuild(store, gold.RISK_TABLE, SCORING_DATE)
    batch = {
        spec.name: source.read(spec.name).filter(~extracted_by(cutoff))
        for spec in BANK_TABLES
    }
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(silver.ChangeSet, "apply", lambda *_: 1 / 0)
        incremental.update_risk_features(store, batch, SCORING_DATE, "spring")
    files_before = list_data_files(store.folder(GOLD))
    for batch_id in ("spring", "spring-again"):
        assert incremental.update_risk_features(
            store, batch, SCORING_DATE, batch_id
        ).isEmpty()
    assert list_data_files(store.folder(GOLD)) == files_before
    assert_final_features(store, source.folder)
    new_flag_df = create_extract_df(
        spark, FLAGS, "customer_id", (999, "new flag", "unknown")
    )
    with pytest.raises(ValueError, match="already applied"):
        conflicting_batch = batch | {FLAGS.name: new_flag_df}
        incremental.update_risk_features(
            store, conflicting_batch, SCORING_DATE, "spring"
        )
    with pytest.raises(ValueError, match="2025-07-02"):
        incremental.update_risk_features(store, batch, date(2025, 7, 2), "summer")


def test_backfill_rerun_overwrites_only_requested_date(source, store):
    scoring_dates = [date(2024, 4, 1), date(2025, 1, 1)]
    rows_written = backfill.backfill(source, store, scoring_dates)
    assert backfill.backfill(
        source.until(datetime(2000, 1, 1)), store, scoring_dates[:1]
    ) == {scoring_dates[0]: 0}
    counts_df = backfill.read_feature_history(store).groupBy("scoring_date").count()
    assert_rows_equal(counts_df, [("2025-01-01", rows_written[scoring_dates[1]])])


def test_layer_sql_reflects_latest_data_and_schema(spark, store):
    catalog = LayerCatalog(store)
    statement = f"SELECT * FROM {store.prefix}bronze.risk_flags WHERE notes != :note"
    bronze.ingest(store, FLAGS, create_extract_df(spark, FLAGS, "notes", (0, "F", "a")))
    assert catalog.sql(statement, {"note": "a"}).isEmpty()
    evolved_spec = TableSpec(
        FLAGS.name, FLAGS.key, StructType([*FLAGS.schema, StructField("desk", TEXT)])
    )
    bronze.migrate(store, evolved_spec)
    bronze.ingest(
        store,
        evolved_spec,
        create_extract_df(spark, evolved_spec, "notes desk", (1, "F", "b", "north")),
    )
    actual_df = catalog.sql(statement, {"note": "' AND false --"}).select(
        "desk", "_is_current"
    )
    assert_rows_equal(actual_df, [(None, False), ("north", True)])


def test_scan_filters_before_projection_and_reads_missing_tables_as_empty(spark, store):
    catalog = LayerCatalog(store)
    store.table(GOLD, "example").replace(
        spark.range(4).selectExpr("id", "id * 10 AS tens")
    )
    assert_rows_equal(
        catalog.scan(GOLD, "example", ["tens"], where="id > 1"), [(20,), (30,)]
    )
    for layer, name in (
        (BRONZE, ACCOUNTS.name),
        (SILVER, ACCOUNTS.name),
        (GOLD, "absent"),
    ):
        empty_df = catalog.scan(layer, name, ["account_id"], where="balance > 0")
        assert empty_df.columns == ["account_id"] and empty_df.isEmpty()
