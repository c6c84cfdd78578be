"""Account history reconstructed from extracts."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from bankstrata.functions.dates import month_ends, month_label, time_literal
from bankstrata.functions.money import to_cents, total
from bankstrata.operators.cleaning import clean, nans_to_nulls
from bankstrata.operators.joins import as_of_join
from bankstrata.operators.keys import hot_keys
from bankstrata.operators.ordered import latest_per_key
from bankstrata.operators.timeline import Timeline, extract_day, known_on, latest_rows
from bankstrata.session import small_frame
from bankstrata.tables import ACCOUNTS, EXTRACTED_AT, TRANSACTIONS, TableSpec


def build_validity_periods(
    extracts: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build contiguous SCD Type 2 periods per key from the raw values of `tracked_columns`."""
    timeline = Timeline(extracts, key)
    deduplicated = nans_to_nulls(
        timeline.without_copies(extracts.select(key, EXTRACTED_AT, *tracked_columns))
    )
    period_starts = timeline.numbered(
        timeline.turning_points(deduplicated, tracked_columns), "period_no"
    )
    valid_from = F.col(EXTRACTED_AT)
    return timeline.with_next(period_starts, "valid_to", valid_from).select(
        key, "period_no", valid_from.alias("valid_from"), "valid_to", *tracked_columns
    )


def detect_field_changes(extracts: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per key, time and column whose raw value changed from the previous extract."""
    fields = [field for field in spec.schema if field.name != spec.key]
    field_names = [field.name for field in fields]
    timeline = Timeline(extracts, spec.key)
    deduplicated = nans_to_nulls(timeline.without_copies(extracts))
    return (
        timeline.with_previous(deduplicated, "_old", F.struct(*field_names))
        .filter(F.col("_old") != F.struct(*field_names))
        .select(
            spec.key,
            F.col(EXTRACTED_AT).alias("changed_at"),
            F.inline(F.array(*map(_field_diff, fields))),
        )
        .filter(F.col("column_name").isNotNull())
    )


def vanished_accounts(
    extracts: DataFrame, full_extracts: Sequence[datetime]
) -> DataFrame:
    """Find accounts that are missing from a full extract and from all later extracts."""
    timestamps = map(time_literal, sorted(full_extracts))
    missed_timestamps = [F.when(F.col(EXTRACTED_AT) < ts, ts) for ts in timestamps]
    return (
        clean(latest_rows(extracts, ACCOUNTS.key), ACCOUNTS)
        .select(
            "account_id",
            F.col(EXTRACTED_AT).alias("last_seen_at"),
            F.coalesce(*missed_timestamps).alias("first_missed_at"),
            "customer_id",
            "status",
            "balance",
        )
        .filter(F.col("first_missed_at").isNotNull())
    )


def compute_month_end_exposure(
    extracts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count known and active accounts, and sum active balances and limits, as of each month end."""
    snapshot_dates = month_ends(first_day, last_day)
    is_active = F.col("status") == "active"
    versions = clean(
        known_on(extracts, ACCOUNTS.key, snapshot_dates, into="days"), ACCOUNTS
    ).select(
        "days",
        F.when(is_active, F.col("customer_id")).alias("holder"),
        F.when(is_active, to_cents("balance")).alias("balance"),
        F.when(is_active, to_cents("credit_limit")).alias("credit_limit"),
    )
    month_end_totals = (
        versions.withColumn("day", F.explode("days"))
        .groupBy("day")
        .agg(
            F.count("*").alias("known_accounts"),
            F.count("holder").alias("active_accounts"),
            F.count_distinct("holder").alias("active_customers"),
            total("balance").alias("total_balance"),
            total("credit_limit").alias("total_credit_limit"),
        )
    )
    date_spine = small_frame(extracts.sparkSession, zip(snapshot_dates), "day date")
    return (
        date_spine.join(month_end_totals, "day", "left")
        .fillna(0)
        .select(month_label("day").alias("month_year"), *month_end_totals.columns[1:])
    )


def with_account_version(
    transaction_extracts: DataFrame, account_extracts: DataFrame
) -> DataFrame:
    """Join each current transaction to its account's holder, status and limit as of its date."""
    latest_per_day = latest_per_key(
        account_extracts.withColumn("day", extract_day()),
        ["account_id", "day"],
        [EXTRACTED_AT],
    )
    versions = clean(latest_per_day, ACCOUNTS).select(
        "account_id",
        "day",
        "customer_id",
        F.col("status").alias("account_status"),
        "credit_limit",
    )
    transactions = clean(
        latest_rows(transaction_extracts, TRANSACTIONS.key), TRANSACTIONS
    ).select("transaction_id", "account_id", "transaction_date", "amount")
    skewed_keys = hot_keys(clean(transaction_extracts, TRANSACTIONS), ["account_id"])
    return as_of_join(
        transactions, versions, "account_id", "transaction_date", "day", skewed_keys
    )


def _field_diff(field: StructField) -> Column:
    """Return a struct of the field's old and new values (text or numeric), or null if unchanged."""
    old = F.col("_old")[field.name]
    new = F.col(field.name)
    is_numeric = F.lit(isinstance(field.dataType, NumericType))
    change = F.struct(
        F.lit(field.name).alias("column_name"),
        F.when(~is_numeric, old).cast("string").alias("old_text"),
        F.when(~is_numeric, new).cast("string").alias("new_text"),
        F.when(is_numeric, old).cast("double").alias("old_number"),
        F.when(is_numeric, new).cast("double").alias("new_number"),
    )
    return F.when(~old.eqNullSafe(new), change)
