"""Standalone jobs for individual Gold features, metrics and their intermediate results.

Each job runs on a directory of extracts without a store and reads only the tables and columns it
needs. This makes it cheap to compute a single feature or to show how it was derived.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.features import monthly, risk
from bankstrata.functions import dates, money, scales
from bankstrata.operators.joins import join_lookup
from bankstrata.reporting import SCORING_DATE
from bankstrata.sources.connectors import FolderSource, read_current_tables
from bankstrata.tables import ACCOUNTS, FLAGS, SUMMARIES, TRANSACTIONS, Book


def transactions_to_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer ID to each transaction, or null if no account matches."""
    transactions, accounts = read_current_tables(
        spark, data_dir, TRANSACTIONS, ACCOUNTS
    )
    return join_lookup(
        transactions, accounts.select("account_id", "customer_id"), ["account_id"]
    )


def summaries_to_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer ID and credit limit to each summary, or null and 0 if no account matches."""
    summaries, accounts = read_current_tables(spark, data_dir, SUMMARIES, ACCOUNTS)
    account_lookup = accounts.select("account_id", "customer_id", "credit_limit")
    return join_lookup(summaries, account_lookup, ["account_id"]).fillna(
        {"credit_limit": 0}
    )


def trailing_filter(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Return the transactions included in the 90-day features."""
    transactions = FolderSource(spark, data_dir).current(TRANSACTIONS)
    return transactions.filter(dates.is_recent(F.col("transaction_date"), F.lit(as_of)))


def days_since(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Compute each transaction's age in days. Recency is the minimum age per customer."""
    age_days = dates.days_since(F.col("transaction_date"), F.lit(as_of)).alias(
        "age_days"
    )
    return (
        FolderSource(spark, data_dir)
        .current(TRANSACTIONS)
        .select("transaction_id", age_days)
    )


def month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction to its reporting month in the dashboard table."""
    month = dates.month_label("transaction_date").alias("month_year")
    return (
        FolderSource(spark, data_dir)
        .current(TRANSACTIONS)
        .select("transaction_id", month)
    )


def account_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's utilisation (balance / credit limit), or 0 if it has no limit."""
    utilisation = money.safe_ratio("balance", "credit_limit").alias("utilisation")
    return (
        FolderSource(spark, data_dir)
        .current(ACCOUNTS)
        .select("account_id", utilisation)
    )


def severity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flag's severity and its numeric score."""
    flags = FolderSource(spark, data_dir).current(FLAGS)
    return flags.select("flag_id", "severity", scales.severity_score().alias("score"))


def account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's total balance, account count and credit utilisation."""
    return risk.compute_holding_features(
        *read_current_tables(spark, data_dir, ACCOUNTS)
    )


def recency(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Compute the days since each customer's latest transaction."""
    return _load_activity_features(spark, data_dir, as_of).select(
        "customer_id", "days_since_last_transaction"
    )


def frequency_90d(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Compute each customer's 90-day transaction count, including both credits and debits."""
    return _load_activity_features(spark, data_dir, as_of).select(
        "customer_id", "transaction_count_90d"
    )


def spend_90d(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Compute each customer's total 90-day spend."""
    return _load_activity_features(spark, data_dir, as_of).select(
        "customer_id", "total_spend_90d"
    )


def flag_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flags per flagged customer, including resolved flags."""
    return _load_flag_features(spark, data_dir).select("customer_id", "num_risk_flags")


def any_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each flagged customer has an unresolved flag."""
    return _load_flag_features(spark, data_dir).select(
        "customer_id", "has_unresolved_flag"
    )


def max_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flagged customer's maximum severity score, including resolved flags."""
    return _load_flag_features(spark, data_dir).select(
        "customer_id", "max_flag_severity"
    )


def avg_monthly_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's mean debits per account and month."""
    return risk.compute_debit_features(
        *read_current_tables(spark, data_dir, ACCOUNTS, SUMMARIES)
    )


def flags_of_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flag features for every account holder, using defaults for unflagged customers."""
    accounts, flags = read_current_tables(spark, data_dir, ACCOUNTS, FLAGS)
    return risk.with_flag_features(accounts.select("customer_id").distinct(), flags)


def assemble_features(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Compute all risk features directly from the extracts in a single query plan."""
    return risk.risk_features(
        Book.load(FolderSource(spark, data_dir).current), F.lit(as_of)
    )


def active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the currently active accounts."""
    return monthly.active_accounts(*read_current_tables(spark, data_dir, ACCOUNTS))


def accounts_opened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts opened in each month, regardless of current status."""
    return monthly.count_accounts_opened(
        *read_current_tables(spark, data_dir, ACCOUNTS)
    )


def transaction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly sum and mean of absolute transaction amounts."""
    metrics = monthly.compute_transaction_metrics(
        *read_current_tables(spark, data_dir, TRANSACTIONS)
    )
    return metrics.drop("top_merchant_category")


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent merchant category for each month."""
    metrics = monthly.compute_transaction_metrics(
        *read_current_tables(spark, data_dir, TRANSACTIONS)
    )
    return metrics.select("month_year", "top_merchant_category")


def credits_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly credits and debits from the bank's summaries."""
    return monthly.compute_summary_flows(
        *read_current_tables(spark, data_dir, SUMMARIES)
    )


def monthly_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly credit utilisation (total balance / total credit limit)."""
    metrics = monthly.compute_summary_metrics(
        *read_current_tables(spark, data_dir, SUMMARIES, ACCOUNTS)
    )
    return metrics.select("month_year", "avg_credit_utilisation")


def flagged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct customers flagged in each month."""
    return monthly.count_flagged_customers(*read_current_tables(spark, data_dir, FLAGS))


def assemble_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all monthly metrics directly from the extracts in a single query plan."""
    return monthly.analytics_monthly(Book.load(FolderSource(spark, data_dir).current))


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted months present in any of the four tables, including malformed values."""
    return assemble_months(spark, data_dir).select("month_year")


def _load_activity_features(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    tables = read_current_tables(spark, data_dir, ACCOUNTS, TRANSACTIONS)
    return risk.compute_activity_features(*tables, F.lit(as_of))


def _load_flag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.compute_flag_features(*read_current_tables(spark, data_dir, FLAGS))
