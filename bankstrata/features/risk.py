"""Risk features per customer.

Transactions and summaries are pre-aggregated to one row per account, and flags to one row per
customer. With map-side partial aggregation and unique keys on both sides of every join, neither
high-volume accounts nor customers with many accounts cause data skew.

`by` lists additional grouping and join keys present in all inputs, such as a scoring date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.dates import days_since, is_recent
from bankstrata.functions.money import to_cents, safe_ratio, spend, total
from bankstrata.functions.scales import severity_score
from bankstrata.tables import Book

RISK_FEATURES = (
    "total_balance",
    "num_accounts",
    "credit_utilisation_ratio",
    "days_since_last_transaction",
    "transaction_count_90d",
    "total_spend_90d",
    "num_risk_flags",
    "has_unresolved_flag",
    "max_flag_severity",
    "avg_monthly_debits",
)

_FLAG_FEATURE_DEFAULTS = {
    "num_risk_flags": 0,
    "has_unresolved_flag": False,
    "max_flag_severity": 0,
}


def risk_features(
    book: Book, scoring_date: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per account holder with the ten risk features and the scoring date.

    All statuses and currencies are included. Rows with no matching account or customer are dropped.
    """
    customer_features = _aggregate_by_customer(
        book.accounts,
        [
            _aggregate_account_activity(book.transactions, scoring_date, by),
            _aggregate_account_debits(book.summaries, by),
        ],
        [*_holding_measures(), *_activity_measures(scoring_date), _debit_measure()],
        by,
    )
    return with_flag_features(customer_features, book.flags, by).select(
        "customer_id", *RISK_FEATURES, scoring_date.cast("string").alias("scoring_date")
    )


def compute_holding_features(accounts: DataFrame) -> DataFrame:
    """Compute each customer's total balance, account count and credit utilisation."""
    return _aggregate_by_customer(accounts, [], _holding_measures())


def compute_activity_features(
    accounts: DataFrame, transactions: DataFrame, scoring_date: Column
) -> DataFrame:
    """Compute each customer's holding features plus transaction recency, frequency and spend."""
    measures = [*_holding_measures(), *_activity_measures(scoring_date)]
    return _aggregate_by_customer(
        accounts, [_aggregate_account_activity(transactions, scoring_date)], measures
    )


def compute_debit_features(accounts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Compute each customer's mean debits per summary row (one per account and month)."""
    return _aggregate_by_customer(
        accounts, [_aggregate_account_debits(summaries)], [_debit_measure()]
    )


def compute_flag_features(flags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each flagged customer's flag count, unresolved indicator and maximum severity."""
    return flags.groupBy(*by, "customer_id").agg(
        F.count("*").alias("num_risk_flags"),
        F.bool_or(~F.col("resolved")).alias("has_unresolved_flag"),
        F.max(severity_score()).cast("long").alias("max_flag_severity"),
    )


def with_flag_features(
    customers: DataFrame, flags: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join flag features to `customers`, defaulting to 0 or false for unflagged customers."""
    return customers.join(
        compute_flag_features(flags, by), [*by, "customer_id"], "left"
    ).fillna(_FLAG_FEATURE_DEFAULTS)


def _aggregate_by_customer(
    accounts: DataFrame,
    account_aggregates: Sequence[DataFrame],
    measures: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    for aggregate_df in account_aggregates:
        accounts = accounts.join(aggregate_df, [*by, "account_id"], "left")
    return accounts.groupBy(*by, "customer_id").agg(*measures)


def _aggregate_account_activity(
    transactions: DataFrame, scoring_date: Column, by: Sequence[str] = ()
) -> DataFrame:
    in_trailing_window = is_recent(F.col("transaction_date"), scoring_date)
    return transactions.groupBy(*by, "account_id").agg(
        F.max("transaction_date").alias("last_transaction"),
        F.count_if(in_trailing_window).alias("recent_count"),
        F.sum(F.when(in_trailing_window, spend())).alias("recent_spend"),
    )


def _aggregate_account_debits(
    summaries: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    return summaries.groupBy(*by, "account_id").agg(
        F.sum(to_cents("total_debits")).alias("debits"),
        F.count("*").alias("summary_count"),
    )


def _holding_measures() -> list[Column]:
    total_balance = total(to_cents("balance"))
    return [
        total_balance.alias("total_balance"),
        F.count("*").alias("num_accounts"),
        safe_ratio(total_balance, total(to_cents("credit_limit"))).alias(
            "credit_utilisation_ratio"
        ),
    ]


def _activity_measures(scoring_date: Column) -> list[Column]:
    return [
        days_since(F.max("last_transaction"), scoring_date).alias(
            "days_since_last_transaction"
        ),
        F.coalesce(F.sum("recent_count"), F.lit(0)).alias("transaction_count_90d"),
        total("recent_spend").alias("total_spend_90d"),
    ]


def _debit_measure() -> Column:
    return safe_ratio(total("debits"), F.sum("summary_count")).alias(
        "avg_monthly_debits"
    )
