"""Run individual Bronze and Silver steps over a folder of extracts, without a store.

Use these to debug an unexpected value by inspecting the output of a single step on real data.
"""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions import hashing
from bankstrata.operators import cleaning, versions
from bankstrata.operators.timeline import latest_rows
from bankstrata.plans import silver
from bankstrata.quality.fingerprints import RECENT_KEYS
from bankstrata.reporting import SCORING_DATE, YEAR_START
from bankstrata.sources.connectors import FolderSource
from bankstrata.tables import (
    ACCOUNTS,
    EXTRACTED_AT,
    FLAGS,
    SUMMARIES,
    TRANSACTIONS,
    TableSpec,
)


def named_source(
    spark: SparkSession, data_dir: str, name: str = ACCOUNTS.name
) -> DataFrame:
    """Read all extracted rows of the table registered as `name`, after validating its schema."""
    return FolderSource(spark, data_dir).read_stable(name)


def dedupe_latest(
    spark: SparkSession, data_dir: str, spec: TableSpec = TRANSACTIONS
) -> DataFrame:
    """Deduplicate the raw rows, keeping the most recently extracted row for each key."""
    return latest_rows(FolderSource(spark, data_dir).read(spec.name), spec.key)


def top_keys(
    spark: SparkSession, data_dir: str, spec: TableSpec = TRANSACTIONS
) -> DataFrame:
    """Return the rows with the highest keys, which are the ones that a fingerprint covers."""
    return FolderSource(spark, data_dir).highest_rows(spec, RECENT_KEYS)


def row_hash(
    spark: SparkSession, data_dir: str, spec: TableSpec = TRANSACTIONS
) -> DataFrame:
    """Compute the hash used to detect changes between each extracted row and the previous one."""
    hash_col = hashing.row_hash(spec.schema).alias(versions.ROW_HASH)
    return (
        FolderSource(spark, data_dir)
        .read(spec.name)
        .select(spec.key, EXTRACTED_AT, hash_col)
    )


def ingest_stamps(
    spark: SparkSession, data_dir: str, spec: TableSpec = FLAGS
) -> DataFrame:
    """Return each extracted row with the lineage columns that ingestion would add."""
    df = FolderSource(spark, data_dir).read(spec.name)
    return versions.with_lineage(df, spec.name).drop(versions.POSITION)


def changed_rows(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec = ACCOUNTS,
    since: datetime = YEAR_START,
) -> DataFrame:
    """Return the current rows that are new or differ from the snapshot as of `since`."""
    source = FolderSource(spark, data_dir)
    baseline_df = versions.with_row_hash(source.until(since).latest(spec))
    changed_df = versions.changed_rows(source.latest(spec), baseline_df, spec.key)
    return cleaning.nans_to_nulls(changed_df.drop(versions.ROW_HASH))


def retire_versions(
    spark: SparkSession, data_dir: str, spec: TableSpec = ACCOUNTS
) -> DataFrame:
    """Return each version's key, ingestion time and whether it is current or superseded."""
    flagged_df = versions.mark_current(_history(spark, data_dir, spec), spec.key)
    return flagged_df.select(spec.key, versions.INGESTED_AT, versions.IS_CURRENT)


def current_rows(
    spark: SparkSession, data_dir: str, spec: TableSpec = ACCOUNTS
) -> DataFrame:
    """Return the current version of each key, before cleaning."""
    current_df = versions.current_rows(_history(spark, data_dir, spec), spec.key)
    return current_df.drop(versions.ROW_HASH)


def current_hashes(
    spark: SparkSession, data_dir: str, spec: TableSpec = ACCOUNTS
) -> DataFrame:
    """Return each key's current hash, which its next extract will be compared with."""
    return versions.current_hashes(_history(spark, data_dir, spec), spec.key)


def snake_case_columns(
    spark: SparkSession, data_dir: str, spec: TableSpec = FLAGS
) -> DataFrame:
    """Return current versions with Silver names; lineage columns lose the leading underscore."""
    return cleaning.snake_case_columns(current_rows(spark, data_dir, spec))


def coerce_numeric(
    spark: SparkSession, data_dir: str, spec: TableSpec = SUMMARIES
) -> DataFrame:
    """Cast each key's numeric columns, filling missing values with 0."""
    df = FolderSource(spark, data_dir).latest(spec).select(spec.key, *spec.numbers)
    return cleaning.coerce_numbers(df, spec.numbers)


def coerce_dates(
    spark: SparkSession, data_dir: str, spec: TableSpec = FLAGS
) -> DataFrame:
    """Parse each key's date columns, returning null for invalid dates."""
    df = FolderSource(spark, data_dir).latest(spec).select(spec.key, *spec.dates)
    return cleaning.coerce_dates(df, spec.dates, spec.date_formats)


def coerce_boolean(
    spark: SparkSession, data_dir: str, spec: TableSpec = FLAGS
) -> DataFrame:
    """Cast each key's boolean columns, filling missing values with false."""
    df = FolderSource(spark, data_dir).latest(spec).select(spec.key, *spec.booleans)
    return cleaning.coerce_booleans(df, spec.booleans)


def fill_unknown(
    spark: SparkSession, data_dir: str, spec: TableSpec = ACCOUNTS
) -> DataFrame:
    """Return each key's string columns, filling nulls with `unknown`."""
    df = FolderSource(spark, data_dir).latest(spec)
    return cleaning.fill_unknown(df.drop(*spec.numbers, *spec.dates, *spec.booleans))


def processing_stamps(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec = SUMMARIES,
    now: datetime = datetime.combine(SCORING_DATE, time(6)),
) -> DataFrame:
    """Return the cleaned rows with the pipeline version and processing timestamp."""
    return silver.with_processing_metadata(
        FolderSource(spark, data_dir).current(spec), now
    )


def _history(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    extracts_df = versions.with_lineage(
        FolderSource(spark, data_dir).read(spec.name), spec.name
    )
    return versions.filter_by_kind(
        versions.classify(extracts_df, None, spec.key), versions.VERSION
    )
