"""Analytics report jobs over a folder of extracts. Each reads only the columns that it needs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankstrata.analytics import (
    flags,
    portfolio,
    sketches,
    spending,
    statements,
    utilisation,
)
from bankstrata.reporting import FIRST_REPORT_DAY, LAST_REPORT_DAY, SCORING_DATE
from bankstrata.sources.connectors import FolderSource, read_current_tables
from bankstrata.sources.store import GOLD, Store
from bankstrata.tables import ACCOUNTS, FLAGS, SUMMARIES, TRANSACTIONS


def rolling_spend_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 90-day transaction count and spend per customer and transaction date."""
    return spending.compute_rolling_spend(
        *read_current_tables(spark, data_dir, TRANSACTIONS, ACCOUNTS)
    )


def spend_around_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flagged customer's spend in the 30 days before and after each flag."""
    tables = read_current_tables(spark, data_dir, FLAGS, TRANSACTIONS, ACCOUNTS)
    return spending.spend_around_flags(*tables)


def top_spenders_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten customers by spend, with their share of monthly spend."""
    return spending.rank_top_spenders(
        *read_current_tables(spark, data_dir, TRANSACTIONS, ACCOUNTS)
    )


def customer_category_spend(
    spark: SparkSession, data_dir: str, scoring_date: date = SCORING_DATE
) -> DataFrame:
    """Pivot each customer's 90-day spend into one feature column per merchant category."""
    tables = read_current_tables(spark, data_dir, TRANSACTIONS, ACCOUNTS)
    return spending.pivot_spend_by_category(*tables, scoring_date)


def rfm_scores(
    spark: SparkSession, data_dir: str, scoring_date: date = SCORING_DATE
) -> DataFrame:
    """Compute each customer's recency, frequency and monetary (RFM) quintile scores from 1 to 5."""
    tables = read_current_tables(spark, data_dir, TRANSACTIONS, ACCOUNTS)
    return spending.compute_rfm_scores(*tables, scoring_date)


def account_running_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build statement lines: each posted transaction with its account's running net total."""
    return statements.compute_running_totals(
        *read_current_tables(spark, data_dir, TRANSACTIONS)
    )


def unusual_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find debits of more than ten times their account's recent average, for fraud review."""
    return statements.unusual_spend(*read_current_tables(spark, data_dir, TRANSACTIONS))


def portfolio_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accounts, balances and utilisation by branch, type and currency, with subtotals."""
    return portfolio.build_portfolio_cube(
        *read_current_tables(spark, data_dir, ACCOUNTS)
    )


def monthly_flows_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly volume by currency and status, which the dashboard table sums over."""
    return portfolio.aggregate_flows_by_currency(
        *read_current_tables(spark, data_dir, TRANSACTIONS, ACCOUNTS)
    )


def category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant category's monthly volume, share, rank and growth."""
    return portfolio.compute_category_trends(
        *read_current_tables(spark, data_dir, TRANSACTIONS)
    )


def opening_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transacting accounts by opening-month cohort and account age."""
    return portfolio.compute_cohort_activity(
        *read_current_tables(spark, data_dir, TRANSACTIONS, ACCOUNTS)
    )


def utilisation_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month account transitions between credit utilisation bands."""
    monthly_utilisation = utilisation.compute_monthly_utilisation(
        *read_current_tables(spark, data_dir, SUMMARIES, ACCOUNTS)
    )
    return utilisation.count_band_transitions(monthly_utilisation)


def high_utilisation_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with high credit utilisation for three or more consecutive months."""
    monthly_utilisation = utilisation.compute_monthly_utilisation(
        *read_current_tables(spark, data_dir, SUMMARIES, ACCOUNTS)
    )
    return utilisation.find_high_utilisation_streaks(monthly_utilisation)


def branch_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's twenty highest-priority customers with unresolved risk flags."""
    return flags.build_branch_review_queues(
        *read_current_tables(spark, data_dir, FLAGS, ACCOUNTS)
    )


def flag_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_REPORT_DAY,
    last_day: date = LAST_REPORT_DAY,
) -> DataFrame:
    """Count raised, resolved and open flags per day and severity."""
    return flags.compute_daily_backlog(
        *read_current_tables(spark, data_dir, FLAGS), first_day, last_day
    )


def flag_resolution_curve(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Estimate the share of flags still open, by severity and days since they were raised."""
    return flags.estimate_resolution_curve(
        *read_current_tables(spark, data_dir, FLAGS), as_of
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers per month and trailing quarter from stored sketches."""
    sketch_table = Store.scratch(spark).table(GOLD, "monthly_customer_sketches")
    tables = read_current_tables(spark, data_dir, TRANSACTIONS, ACCOUNTS)
    sketch_table.replace(sketches.monthly_customer_sketches(*tables))
    return sketches.active_customers(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of absolute transaction amounts per month and merchant category."""
    return sketches.compute_amount_quantiles(
        *read_current_tables(spark, data_dir, TRANSACTIONS)
    )


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts in the raw transaction feed, including duplicates and versions."""
    extracts = FolderSource(spark, data_dir).read(TRANSACTIONS.name)
    return sketches.find_heavy_hitters(extracts, "account_id")
