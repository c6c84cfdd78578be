"""Built-in data quality jobs that run on a folder of extracts."""

from collections.abc import Mapping
from datetime import date, datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.functions.dates import just_before
from bankstrata.plans import bronze
from bankstrata.plans.backfill import build_point_in_time_features
from bankstrata.quality import control_totals, fingerprints, reconciliation
from bankstrata.quality.drift import population_stability
from bankstrata.quality.profile import profile
from bankstrata.quality.rules import BANK_RULES, TableRules, find_violations
from bankstrata.quality.volumes import find_low_volume_days
from bankstrata.reporting import SCORING_DATE, YEAR_START
from bankstrata.scratch import materialise
from bankstrata.session import run_in_parallel
from bankstrata.sources.connectors import (
    FolderSource,
    read_current_tables,
    source_from_config,
)
from bankstrata.sources.store import QUALITY, Store
from bankstrata.tables import EXTRACTED_AT, SUMMARIES, TRANSACTIONS, Book

MONITORED_AMOUNTS = ("total_balance", "total_spend_90d")
MONITORED_COUNTS = (
    "days_since_last_transaction",
    "transaction_count_90d",
    "num_risk_flags",
)


def source_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's key count and a checksum of its top 100 rows by key, to detect changes."""
    return fingerprints.source_fingerprints(FolderSource(spark, data_dir))


def source_control_totals(
    spark: SparkSession,
    data_dir: str,
    loaded_before: datetime = datetime(2025, 7, 1),
    as_of: datetime = datetime(2025, 7, 1, 6),
    source_config: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Reconcile source row counts and totals against the Bronze history, per table and period.

    Bronze is loaded with rows extracted before `loaded_before`, and the source is queried `as_of` a
    later time. The source is `data_dir` unless `source_config` defines another, such as a database.
    """
    source = source_from_config(
        spark, source_config or {"kind": "folder", "folder": data_dir}
    )
    store = Store.scratch(spark)
    ingest_source = source.until(just_before(loaded_before))
    run_in_parallel(
        spark,
        lambda spec: bronze.ingest(store, spec, ingest_source.read_stable(spec.name)),
        source.tables,
    )
    return control_totals.reconcile(source, store, as_of)


def key_range_checksums(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Checksum each full table by key range to locate changes made at or after `since`."""
    source = FolderSource(spark, data_dir)
    checksum_dfs = (
        fingerprints.range_checksums(source.read(spec.name), spec, just_before(since))
        for spec in source.tables
    )
    return reduce(DataFrame.unionByName, checksum_dfs)


def thin_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a table's volume fell below 25% of its baseline, ignoring random noise."""
    source = FolderSource(spark, data_dir)
    extract_dfs = (
        source.read(spec.name).select(
            F.lit(spec.name).alias("table_name"), EXTRACTED_AT
        )
        for spec in source.tables
    )
    return find_low_volume_days(reduce(DataFrame.unionByName, extract_dfs))


def source_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each table's schema, then write and return the rule violations in current rows."""
    source = FolderSource(spark, data_dir)

    def validate_table(rules: TableRules) -> DataFrame:
        return find_violations(source.latest(rules.spec), rules)

    table = Store.scratch(spark).table(QUALITY, "rule_violations")
    table.replace(
        reduce(
            DataFrame.unionByName, run_in_parallel(spark, validate_table, BANK_RULES)
        )
    )
    return table.read()


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column: null count, distinct count, string lengths and numeric range."""
    source = FolderSource(spark, data_dir)
    profile_dfs = run_in_parallel(
        spark, lambda spec: profile(source.latest(spec), spec.name), source.tables
    )
    return reduce(DataFrame.unionByName, profile_dfs)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs with no account. Their rows feed monthly aggregates but not customer features."""
    return reconciliation.find_orphan_references(
        Book.load(FolderSource(spark, data_dir).current)
    )


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly summaries that do not reconcile with their transactions."""
    return reconciliation.find_summary_mismatches(
        *read_current_tables(spark, data_dir, SUMMARIES, TRANSACTIONS)
    )


def summary_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account-months with a missing or duplicate summary."""
    return reconciliation.find_coverage_gaps(
        *read_current_tables(spark, data_dir, SUMMARIES)
    )


def double_booked_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions with different IDs, which deduplication by key cannot catch."""
    return reconciliation.find_duplicate_transactions(
        *read_current_tables(spark, data_dir, TRANSACTIONS)
    )


def risk_feature_drift(
    spark: SparkSession,
    data_dir: str,
    baseline_date: date = YEAR_START.date(),
    current_date: date = SCORING_DATE,
) -> DataFrame:
    """Measure the distribution drift of the main risk features between two scoring dates."""
    scoring_dates = [baseline_date, current_date]
    rounded_amounts = (F.round(name, 2).alias(name) for name in MONITORED_AMOUNTS)
    features_df = build_point_in_time_features(
        FolderSource(spark, data_dir), scoring_dates
    )
    monitored_df = materialise(
        features_df.select("scoring_date", *rounded_amounts, *MONITORED_COUNTS)
    )
    population_dfs = (
        monitored_df.filter(F.col("scoring_date") == day.isoformat())
        for day in scoring_dates
    )
    return population_stability(
        *population_dfs, [*MONITORED_AMOUNTS, *MONITORED_COUNTS]
    )
