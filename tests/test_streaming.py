"""Tests for streaming jobs with out-of-order data, restarts and replayed batches."""

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from bankstrata.plans import bronze, silver
from bankstrata.session import small_frame
from bankstrata.sources.store import BRONZE, GOLD, SILVER, STATE, Table
from bankstrata.streaming.alerts import Dormancy, LimitBreaches
from bankstrata.streaming.change_log import (
    CHANGE_LOG_SCHEMA,
    apply_log,
    read_audit_trail,
    consume_log,
)
from bankstrata.streaming.fraud_watch import SpendAfterFlagAlerts
from bankstrata.streaming.layers import ingest_landed, refresh_from_inbox
from bankstrata.streaming.live_tables import DailyVolume, Watchlist
from bankstrata.streaming.runner import Inbox
from bankstrata.tables import ACCOUNTS, FLAGS, TRANSACTIONS
from tests.support import assert_rows_equal, list_data_files, day, create_extract_df

TICK = timedelta(microseconds=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def land(spark, inbox):
    return lambda spec, columns, *rows: inbox.deliver(
        spec, create_extract_df(spark, spec, columns, *rows)
    )


@pytest.fixture
def crash_after_write(monkeypatch, inbox):
    """Return a runner that fails a job after its first write, before progress is checkpointed."""
    original_write = Table._write

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("power cut")

    def run_with_failure(run_job):
        with monkeypatch.context() as patch:
            patch.setattr(Table, "_write", write_then_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                run_job(inbox)

    return run_with_failure


def test_ingest_recovers_from_crash_and_idle_restart_writes_nothing(
    store, inbox, land, crash_after_write
):
    ingest_landed(inbox, store, FLAGS)
    land(FLAGS, "notes", (0, "F", "a"), (1, "F", "b"), (2, "F", "a"))
    crash_after_write(lambda inbox: ingest_landed(inbox, store, FLAGS))
    files_before = list_data_files(store.folder(BRONZE))
    for _ in range(2):
        ingest_landed(inbox, store, FLAGS)
    assert list_data_files(store.folder(BRONZE)) == files_before
    history_df = bronze.history(store, FLAGS).select("notes", "_is_current")
    assert_rows_equal(history_df, [("a", False), ("b", False), ("a", True)])


def test_gold_refresh_handles_lagging_streams_and_skips_writes_when_idle(
    store, inbox, land
):
    def refresh_and_read_spend():
        refresh_from_inbox(inbox, store, date(2024, 2, 1))
        return (
            store.table(GOLD, "risk_features")
            .read()
            .select("customer_id", "total_spend_90d")
        )

    land(
        TRANSACTIONS,
        "account_id transaction_date amount",
        (0, "T", "A", "2024-01-01", -5.0),
    )
    assert_rows_equal(refresh_and_read_spend(), [])
    transaction_files = list_data_files(store.folder(SILVER, TRANSACTIONS.name))
    for day_offset, customer_id in enumerate(["first holder", "second holder"]):
        land(ACCOUNTS, "customer_id", (day_offset, "A", customer_id))
        assert_rows_equal(refresh_and_read_spend(), [(customer_id, 5.0)])
    assert list_data_files(store.folder(SILVER, TRANSACTIONS.name)) == transaction_files
    gold_files = list_data_files(store.folder(GOLD))
    assert_rows_equal(refresh_and_read_spend(), [("second holder", 5.0)])
    assert list_data_files(store.folder(GOLD)) == gold_files


def test_daily_volume_applies_corrections_and_ignores_stale_rows(
    store, inbox, land, crash_after_write
):
    columns = "transaction_date amount"
    job = DailyVolume(store)
    land(
        TRANSACTIONS,
        columns,
        (5, "moved", "2024-01-01", -1e21),
        (5, "stays", "2024-01-01", 0.01),
    )
    land(TRANSACTIONS, columns, (5, "undated", "2024-01-03", 1.0))
    job.catch_up(inbox)
    land(
        TRANSACTIONS,
        columns,
        (6, "moved", "2024-01-02", -2.0),
        (4, "stays", "2024-01-09", 9.0),
    )
    land(TRANSACTIONS, columns, (6, "undated", "n/a", 1.0))
    for _ in range(2):
        crash_after_write(job.catch_up)
    job.catch_up(inbox)
    expected = [
        (date(2024, 1, 1), "unknown", 1, 0.01, 0),
        (date(2024, 1, 2), "unknown", 1, 2, 2),
    ]
    assert_rows_equal(job.read(), expected)


def test_watchlist_adds_and_removes_customers(store, inbox, land, crash_after_write):
    columns = "customer_id severity resolved"
    job = Watchlist(store)
    land(FLAGS, columns, (1, "F1", "C1", "high", 0), (1, "F2", "C1", "low", 0))
    land(FLAGS, columns, (1, "F3", "C2", "low", 0))
    job.catch_up(inbox)
    assert_rows_equal(job.read(), [("C1", 2, 3, None), ("C2", 1, 1, None)])
    land(FLAGS, columns, (2, "F1", "C3", "high", 0), (0, "F2", "C1", "low", 1))
    land(FLAGS, columns, (2, "F3", "C2", "low", 1))
    crash_after_write(job.catch_up)
    job.catch_up(inbox)
    assert_rows_equal(job.read(), [("C1", 1, 1, None), ("C3", 1, 3, None)])


def test_emits_one_alert_per_limit_breach(store, inbox, land, crash_after_write):
    columns = "credit_limit balance"
    job = LimitBreaches(store)
    land(
        ACCOUNTS,
        columns,
        (0, "A", 10, 11),
        (0, "no limit", 0, 5),
        (0, "at limit", 5, 5),
    )
    job.catch_up(inbox)
    land(
        ACCOUNTS,
        columns,
        (0, "A", 10, 11),
        (1, "A", 10, 12),
        (2, "A", 10, 9),
        (3, "A", 10, 13),
    )
    for _ in range(2):
        crash_after_write(job.catch_up)
    job.catch_up(inbox)
    assert_rows_equal(
        job.read().select("breached_at", "balance"), [(day(0), 11), (day(3), 13)]
    )


def test_dormancy_alert_is_emitted_immediately_and_updated_on_reactivation(
    store, inbox, land, crash_after_write
):
    job = Dormancy(store)
    land(TRANSACTIONS, "account_id", (0, "T1", "A"), (day(0) + TICK, "T2", "B"))
    land(TRANSACTIONS, "account_id", (day(90) + TICK, "T3", None))
    job.catch_up(inbox)
    assert_rows_equal(job.read(), [("A", day(0), None)])
    land(
        TRANSACTIONS,
        "account_id",
        (day(90) + TICK, "T4", "B"),
        (95, "T5", "A"),
        (96, "T5", "A"),
    )
    crash_after_write(job.catch_up)
    job.catch_up(inbox)
    assert_rows_equal(job.read(), [("A", day(0), day(95))])


def test_replayed_file_emits_no_dormancy_alert(store, inbox, land):
    job = Dormancy(store)
    for day_offsets in ((0, 40, 80, 120), (0,)):
        land(
            TRANSACTIONS,
            "account_id",
            *((day_offset, "T", "A") for day_offset in day_offsets),
        )
        job.catch_up(inbox)
    assert job.read().isEmpty() and job.last_activity.read().count() == 1


def test_backlog_is_split_into_micro_batches_without_losing_versions(
    spark, store, inbox, land, tmp_path
):
    for day_offset, notes in ((2, "a"), (0, "a"), (1, "b")):
        land(FLAGS, "notes", (day_offset, "F", notes))
    ingest_landed(Inbox(spark, inbox.folder, batch_bytes=1), store, FLAGS)
    assert len(list(tmp_path.glob("store/streams/*/commits/[0-9]"))) >= 3
    history_df = bronze.history(store, FLAGS).select(
        "_ingested_at", "notes", "_is_current"
    )
    assert_rows_equal(
        history_df, [(day(0), "a", False), (day(1), "b", False), (day(2), "a", True)]
    )


@pytest.mark.parametrize(
    "live_table, spec, columns, values",
    [
        (
            DailyVolume,
            TRANSACTIONS,
            "merchant_category transaction_date",
            ["2024-01-01"],
        ),
        (Watchlist, FLAGS, "customer_id", []),
        (LimitBreaches, ACCOUNTS, "customer_id credit_limit balance", [1, 2]),
    ],
)
def test_micro_batch_reads_state_only_for_affected_key_ranges(
    store, inbox, land, live_table, spec, columns, values
):
    job = live_table(store)
    for key in ("K1", "K500000"):
        land(spec, columns, (0, key, key, *values))
        job.catch_up(inbox)
        # Corrupt the first key range's state files so the next batch fails if it reads them.
        for path in list_data_files(store.folder(STATE)):
            if "subtotals" not in str(path):
                path.write_bytes(b"not a table")
    assert job.read().count() == 2


@pytest.mark.parametrize("ahead", [TRANSACTIONS, FLAGS], ids=lambda spec: spec.name)
def test_joins_debits_to_fraud_flags_regardless_of_arrival_order(
    spark, store, inbox, land, crash_after_write, ahead
):
    # Daylight saving time starts between days 65 and 72 in the session time zone.
    event_times = {
        "early": day(65) - TICK,
        "first": day(65),
        "last": day(73),
        "late": day(73) + TICK,
    }
    transactions = [
        (event_time, key, "A", -1.0) for key, event_time in event_times.items()
    ]
    transactions += [
        (73, "last", "A", -1.0),
        (73, "credit", "A", 1.0),
        (300, "other", "B", -1.0),
    ]
    transactions.sort(
        key=lambda row: day(row[0]) if isinstance(row[0], int) else row[0]
    )
    fraud_flags = [
        (day_offset, "F", "C", "fraud_watch") for day_offset in (65, 66, 300)
    ]
    batches = [
        (TRANSACTIONS, "account_id amount", *transactions[:3]),
        (TRANSACTIONS, "account_id amount", *transactions[3:]),
        (FLAGS, "customer_id flag_type", *fraud_flags),
    ]
    account_holders_df = small_frame(
        spark, [("A", "C"), ("B", None)], "account_id string, customer_id string"
    )
    job = SpendAfterFlagAlerts(store, account_holders_df)
    for batch_index, batch in enumerate(
        sorted(batches, key=lambda b: b[0] is not ahead)
    ):
        land(*batch)
        if batch_index == 2:
            crash_after_write(job.catch_up)
        job.catch_up(inbox)
    assert_rows_equal(job.read().select("transaction_id"), [("first",), ("last",)])
    land(TRANSACTIONS, "account_id amount", (301, "later", "B", -1.0))
    job.catch_up(inbox)
    assert_rows_equal(job.warnings.read(), [("C", day(300))])


def create_change_log_df(spark, start_position: int, *entries):
    """Build a flags change log from (day, unit_id, operation), plus key and notes for changes."""
    rows = []
    for position, (day_offset, unit_id, operation, *change) in enumerate(
        entries, start_position
    ):
        key, row_image = (change[0], {"notes": change[1]}) if change else (None, None)
        metadata = (
            position,
            unit_id,
            operation,
            day(day_offset),
            key and FLAGS.name,
            key,
        )
        rows.append((*metadata, None, None, row_image, None))
    return small_frame(spark, reversed(rows), CHANGE_LOG_SCHEMA)


def test_cdc_applies_only_committed_transactions_in_commit_order(
    spark, store, tmp_path, crash_after_write
):
    first_batch = [
        (1, 1, "insert", "F", "z"),
        (1, 1, "update", "F", "slow"),
        (1, 2, "insert", "F", "b"),
    ]
    first_batch += [
        (1, 2, "insert", "G", "a"),
        (1, 2, "commit"),
        (1, 3, "update", "F", "undone"),
    ]
    # The source clock moves backwards before transaction 1 commits.
    second_batch = [(0, 1, "commit"), (2, 3, "rollback"), (2, 4, "delete", "G", None)]
    second_batch += [
        (2, 4, "delete", "never seen", None),
        (2, 5, "delete", "F", None),
        (2, 4, "commit"),
    ]
    for batch_index, (position, entries) in enumerate(
        [(0, first_batch), (10, second_batch), (0, first_batch)]
    ):
        create_change_log_df(spark, position, *entries).write.parquet(
            f"{tmp_path}/log/{batch_index}"
        )
        if batch_index == 1:
            crash_after_write(lambda _: consume_log(f"{tmp_path}/log", store))
        consume_log(f"{tmp_path}/log", store)
    audit_df = read_audit_trail(store, FLAGS).select(
        "record_key", "operation", "is_current"
    )
    inserts = [("F", "insert", False), ("G", "insert", False)]
    assert_rows_equal(
        audit_df, [*inserts, ("F", "update", True), ("G", "delete", False)]
    )
    silver.rebuild(store, FLAGS)
    assert_rows_equal(
        silver.read(store, FLAGS).select("flag_id", "notes"), [("F", "slow")]
    )
    assert_rows_equal(
        store.table(STATE, "open_units").read().select("unit_id"), [(5,), (None,)]
    )


def test_cdc_rejects_unknown_log_operation(spark, store):
    with pytest.raises(ValueError, match="Unknown log operation truncate"):
        apply_log(create_change_log_df(spark, 0, (0, 1, "truncate", "F", None)), store)
    assert not store.table_names(BRONZE)
