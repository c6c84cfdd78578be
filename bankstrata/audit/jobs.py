"""Audit report jobs over a folder of extracts."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from bankstrata.audit import accounts, deliveries, transactions
from bankstrata.reporting import (
    FIRST_REPORT_DAY,
    FULL_ACCOUNT_EXTRACTS,
    LAST_REPORT_DAY,
)
from bankstrata.session import run_in_parallel
from bankstrata.sources.connectors import FolderSource
from bankstrata.tables import ACCOUNTS, TRANSACTIONS, TableSpec


def account_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 periods for account holder, status and limit, ignoring balance changes."""
    extracts = FolderSource(spark, data_dir).read(ACCOUNTS.name)
    tracked_columns = ["customer_id", "status", "credit_limit"]
    return accounts.build_validity_periods(extracts, ACCOUNTS.key, tracked_columns)


def accounts_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 12, 31, 6)
) -> DataFrame:
    """Return a point-in-time snapshot of the clean account table at `as_of`."""
    return FolderSource(spark, data_dir).until(as_of).current(ACCOUNTS)


def account_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timestamped, column-level change log for each account."""
    return accounts.detect_field_changes(
        FolderSource(spark, data_dir).read(ACCOUNTS.name), ACCOUNTS
    )


def vanished_accounts(
    spark: SparkSession,
    data_dir: str,
    full_extracts: Sequence[datetime] = FULL_ACCOUNT_EXTRACTS,
) -> DataFrame:
    """Find accounts that are missing from the source but still current in the history."""
    extracts = FolderSource(spark, data_dir).read(ACCOUNTS.name)
    return accounts.vanished_accounts(extracts, full_extracts)


def active_accounts_by_month(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_REPORT_DAY,
    last_day: date = LAST_REPORT_DAY,
) -> DataFrame:
    """Compute point-in-time active account counts and exposure at each month end."""
    extracts = FolderSource(spark, data_dir).read(ACCOUNTS.name)
    return accounts.compute_month_end_exposure(extracts, first_day, last_day)


def transactions_with_account_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its account's holder, status and limit as of its date."""
    source = FolderSource(spark, data_dir)
    return accounts.with_account_version(
        source.read(TRANSACTIONS.name), source.read(ACCOUNTS.name)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile transaction arrival lag to help choose a safe lookback for incremental loads."""
    return transactions.compute_arrival_lags(
        FolderSource(spark, data_dir).read(TRANSACTIONS.name)
    )


def monthly_restatements(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_REPORT_DAY,
    last_day: date = LAST_REPORT_DAY,
) -> DataFrame:
    """Measure how late and corrected transactions changed each month since it was first reported."""
    extracts = FolderSource(spark, data_dir).read(TRANSACTIONS.name)
    return transactions.compute_restatements(extracts, first_day, last_day)


def transaction_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly transactions settle or are reversed."""
    return transactions.count_status_transitions(
        FolderSource(spark, data_dir).read(TRANSACTIONS.name)
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of 25 transactions per month and type."""
    return transactions.stratified_sample(
        FolderSource(spark, data_dir).current(TRANSACTIONS)
    )


def ingest_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, new, changed, unchanged and duplicate rows per table and extract."""
    source = FolderSource(spark, data_dir)

    def compute_table_metrics(spec: TableSpec) -> DataFrame:
        return deliveries.compute_extract_metrics(source.read(spec.name), spec)

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(spark, compute_table_metrics, source.tables),
    )


def canonical_row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account row hashes, with and without balance, that other systems can match exactly."""
    extracts = FolderSource(spark, data_dir).read(ACCOUNTS.name)
    return deliveries.compute_portable_hashes(
        extracts, ACCOUNTS, {"hash_without_balance": ["balance"]}
    )
