"""Monthly portfolio metrics.

Each table is aggregated to one row per month separately, so only the small aggregates are combined.
All statuses and currencies are included, as are rows with no matching account.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.dates import month_label, month_of
from bankstrata.functions.money import to_cents, safe_ratio, size, total
from bankstrata.tables import UNKNOWN, Book

MONTHLY_METRICS = (
    "total_active_accounts",
    "new_accounts_opened",
    "total_transaction_volume",
    "avg_transaction_value",
    "top_merchant_category",
    "total_credits",
    "total_debits",
    "avg_credit_utilisation",
    "flagged_customers_count",
)


def analytics_monthly(book: Book) -> DataFrame:
    """Compute metrics for each month present in any table, sorted by month. Gaps are not filled.

    `total_active_accounts` is the current count and is the same on every row.
    """
    monthly_metrics = join_monthly_metrics(
        count_accounts_opened(book.accounts),
        compute_transaction_metrics(book.transactions),
        compute_summary_metrics(book.summaries, book.accounts),
        count_flagged_customers(book.flags),
    )
    return (
        monthly_metrics.withColumn(
            "total_active_accounts", active_accounts(book.accounts).scalar()
        )
        .fillna(0)
        .fillna(UNKNOWN)
        .select("month_year", *MONTHLY_METRICS)
        .orderBy("month_year")
    )


def join_monthly_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Combine monthly DataFrames into one row per month, with nulls for missing metrics."""
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    agg_exprs = [
        F.max(name).alias(name) for name in unioned_df.columns if name != "month_year"
    ]
    return unioned_df.groupBy("month_year").agg(*agg_exprs)


def active_accounts(accounts: DataFrame) -> DataFrame:
    """Return a single-row count of active accounts, or of all if there is no `status` column."""
    is_active = (
        F.col("status") == "active" if "status" in accounts.columns else F.lit(True)
    )
    return accounts.agg(F.count_if(is_active).alias("total_active_accounts"))


def count_accounts_opened(accounts: DataFrame) -> DataFrame:
    """Count the accounts opened in each month."""
    by_month = accounts.groupBy(month_of("open_date").alias("month"))
    return _with_month_label(by_month.agg(F.count("*").alias("new_accounts_opened")))


def compute_transaction_metrics(transactions: DataFrame) -> DataFrame:
    """Compute the monthly sum and mean of absolute amounts and the most frequent category.

    Ties are broken by category name in ascending order.
    """
    category_totals = transactions.groupBy(
        month_of("transaction_date").alias("month"), "merchant_category"
    ).agg(F.count("*").alias("count"), F.sum(size()).alias("volume"))
    category_sort_key = F.struct(-F.col("count"), "merchant_category")
    return _with_month_label(
        category_totals.groupBy("month").agg(
            total("volume").alias("total_transaction_volume"),
            (total("volume") / F.sum("count")).alias("avg_transaction_value"),
            F.min_by("merchant_category", category_sort_key).alias(
                "top_merchant_category"
            ),
        )
    )


def compute_summary_flows(summaries: DataFrame) -> DataFrame:
    """Sum monthly credits and debits as in `compute_summary_metrics`, without joining accounts."""
    agg_exprs = (
        total(to_cents(name)).alias(name) for name in ("total_credits", "total_debits")
    )
    return summaries.groupBy("month_year").agg(*agg_exprs)


def compute_summary_metrics(summaries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute monthly credits, debits and utilisation (total balance / total credit limit)."""
    account_totals = summaries.groupBy("account_id", "month_year").agg(
        F.count("*").alias("count"),
        *(
            F.sum(to_cents(name)).alias(name)
            for name in ("total_credits", "total_debits", "avg_balance")
        ),
    )
    total_credit_limit = total(to_cents("credit_limit") * F.col("count"))
    return (
        account_totals.join(
            accounts.select("account_id", "credit_limit"), "account_id", "left"
        )
        .groupBy("month_year")
        .agg(
            total("total_credits").alias("total_credits"),
            total("total_debits").alias("total_debits"),
            safe_ratio(total("avg_balance"), total_credit_limit).alias(
                "avg_credit_utilisation"
            ),
        )
    )


def count_flagged_customers(flags: DataFrame) -> DataFrame:
    """Count the distinct customers flagged in each month."""
    by_month = flags.groupBy(month_of("flag_date").alias("month"))
    return _with_month_label(
        by_month.agg(F.count_distinct("customer_id").alias("flagged_customers_count"))
    )


def _with_month_label(monthly_df: DataFrame) -> DataFrame:
    return monthly_df.select(
        month_label("month").alias("month_year"), *monthly_df.columns[1:]
    )
