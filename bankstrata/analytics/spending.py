"""Customer spending reports.

Transactions are pre-aggregated by account and period before the join to accounts, and windows run
over daily aggregates rather than transactions. This limits skew: even the busiest account or
customer has at most one aggregate row per calendar day in any join or window.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bankstrata.features.risk import compute_activity_features
from bankstrata.functions.dates import TRAILING_DAYS, is_recent, month_label, month_of
from bankstrata.functions.money import (
    safe_ratio,
    spend,
    to_amount,
    to_rounded_amount,
    total,
)
from bankstrata.functions.scales import bin_index
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.ordered import quantile_edges, top_per_group
from bankstrata.scratch import materialise
from bankstrata.tables import MERCHANT_CATEGORIES, UNKNOWN


def compute_rolling_spend(
    transactions: DataFrame, accounts: DataFrame, days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute count and spend per customer and transaction date, including the prior `days` days."""
    daily = _aggregate_by_customer(transactions, accounts, F.col("transaction_date"))
    trailing_window = _customer_date_window().rangeBetween(-days, 0)
    return daily.select(
        "customer_id",
        F.col("period").alias("activity_date"),
        F.sum("count").over(trailing_window).alias(f"transaction_count_{days}d"),
        to_rounded_amount(F.sum("spend").over(trailing_window)).alias(
            f"total_spend_{days}d"
        ),
        F.datediff("period", F.lag("period").over(_customer_date_window())).alias(
            "days_since_previous"
        ),
    )


def spend_around_flags(
    flags: DataFrame, transactions: DataFrame, accounts: DataFrame, days: int = 30
) -> DataFrame:
    """Compute the customer's debit count and spend in the `days` days before and after each flag.

    The "after" window starts on the flag date.
    """
    valid_flags = flags.filter(
        F.col("flag_date").isNotNull() & (F.col("customer_id") != UNKNOWN)
    )
    flag_dates = valid_flags.select(
        "customer_id", F.col("flag_date").alias("period")
    ).distinct()
    daily = _aggregate_by_customer(
        transactions.filter("amount < 0"), accounts, F.col("transaction_date")
    )
    measures = {}
    for suffix, (start, end) in {"before": (-days, -1), "after": (0, days - 1)}.items():
        window = _customer_date_window().rangeBetween(start, end)
        measures[f"count_{suffix}"] = F.zeroifnull(F.sum("count").over(window))
        measures[f"spend_{suffix}"] = to_rounded_amount(F.sum("spend").over(window))
    flag_spend = (
        daily.unionByName(flag_dates, allowMissingColumns=True)
        .withColumns(measures)
        .filter(F.col("count").isNull())
        .withColumnRenamed("period", "flag_date")
    )
    return join_lookup(
        valid_flags, materialise(flag_spend), ["customer_id", "flag_date"], "inner"
    ).select("flag_id", "customer_id", "flag_date", *measures)


def rank_top_spenders(
    transactions: DataFrame, accounts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's top known customers by spend, with their share of known-customer spend."""
    monthly = (
        _aggregate_by_customer(
            transactions.filter("amount < 0"), accounts, month_of("transaction_date")
        )
        .filter(F.col("customer_id") != UNKNOWN)
        .select("period", "customer_id", F.round("spend").alias("spend"))
    )
    order_by = [F.desc("spend"), "customer_id"]
    top_spenders = top_per_group(monthly, ["period"], order_by, top_n, "spend_rank")
    totals = monthly.groupBy("period").agg(total("spend").alias("month_spend"))
    spend_amount = to_amount("spend")
    return top_spenders.join(totals, "period").select(
        month_label("period").alias("month_year"),
        "spend_rank",
        "customer_id",
        spend_amount.alias("total_spend"),
        safe_ratio(spend_amount, "month_spend").alias("spend_share"),
    )


def pivot_spend_by_category(
    transactions: DataFrame,
    accounts: DataFrame,
    scoring_date: date,
    categories: Sequence[str] = MERCHANT_CATEGORIES,
) -> DataFrame:
    """Pivot each customer's recent spend into one column per category, plus `spend_other`."""
    category = F.col("merchant_category")
    category_filters = {f"spend_{name}": category == name for name in categories}
    category_filters["spend_other"] = ~category.isin(*categories)
    by_account = (
        transactions.filter(is_recent(F.col("transaction_date"), F.lit(scoring_date)))
        .groupBy("account_id")
        .agg(
            *(
                F.sum(F.when(condition, spend())).alias(name)
                for name, condition in category_filters.items()
            )
        )
    )
    return (
        accounts.join(by_account, "account_id", "left")
        .groupBy("customer_id")
        .agg(*(total(name).alias(name) for name in category_filters))
    )


def compute_rfm_scores(
    transactions: DataFrame, accounts: DataFrame, scoring_date: date
) -> DataFrame:
    """Compute each customer's recency, frequency and monetary (RFM) scores from 1 to 5.

    A score is 1 plus the number of full quintiles of customers with a strictly worse value.
    Only the four quintile boundaries are computed, which avoids ranking every customer.
    """
    rfm_metrics = materialise(
        compute_activity_features(accounts, transactions, F.lit(scoring_date)).select(
            "customer_id",
            (-F.col("days_since_last_transaction")).alias("recency_score"),
            F.col("transaction_count_90d").alias("frequency_score"),
            F.round("total_spend_90d", 2).alias("monetary_score"),
        )
    )
    quintile_bounds = quantile_edges(rfm_metrics, rfm_metrics.columns[1:], parts=5)
    return rfm_metrics.withColumns(
        {
            name: 1 + bin_index(F.col(name), edges)
            for name, edges in quintile_bounds.items()
        }
    )


def _aggregate_by_customer(
    transactions: DataFrame, accounts: DataFrame, period: Column
) -> DataFrame:
    """Aggregate `count` and `spend` (in cents) by current account holder and non-null `period`."""
    return (
        transactions.groupBy("account_id", period.alias("period"))
        .agg(F.count("*").alias("count"), F.sum(spend()).alias("spend"))
        .filter(F.col("period").isNotNull())
        .join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy("customer_id", "period")
        .agg(F.sum("count").alias("count"), F.sum("spend").alias("spend"))
    )


def _customer_date_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy(F.unix_date("period"))
