"""Portfolio-level aggregates for dashboards. Currencies are never converted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.functions.dates import month_label, month_of, months_apart
from bankstrata.functions.money import (
    to_cents,
    income_cents,
    safe_ratio,
    size,
    spend,
    to_amount,
    total,
)
from bankstrata.tables import UNKNOWN

_DIMENSIONS = ("branch_code", "account_type", "currency")


def build_portfolio_cube(accounts: DataFrame) -> DataFrame:
    """Build a cube of counts, balances and utilisation over branch, account type and currency.

    `rolled_up` is the grouping ID, with a bit per rolled-up dimension: 4, 2 and 1 respectively.
    """
    by_customer = accounts.groupBy(*_DIMENSIONS, "customer_id").agg(
        F.count("*").alias("accounts"),
        F.count_if(F.col("status") == "active").alias("active"),
        F.sum(to_cents("balance")).alias("balance"),
        F.sum(to_cents("credit_limit")).alias("credit_limit"),
    )
    measures = {
        "account_count": F.sum("accounts"),
        "active_accounts": F.sum("active"),
        "customer_count": F.count_distinct("customer_id"),
        "total_balance": total("balance"),
        "total_credit_limit": total("credit_limit"),
        "utilisation": safe_ratio(total("balance"), total("credit_limit")),
    }
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    return (
        by_customer.cube(*_DIMENSIONS)
        .agg(grouping_id, *(measure.alias(name) for name, measure in measures.items()))
        .fillna("ALL")
        .select("rolled_up", *_DIMENSIONS, *measures)
    )


def aggregate_flows_by_currency(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate monthly inflow and outflow by account currency and transaction status."""
    by_account = transactions.groupBy(
        "account_id", month_of("transaction_date").alias("month"), "status"
    ).agg(
        F.count("*").alias("count"),
        F.sum(income_cents()).alias("in"),
        F.sum(spend()).alias("out"),
    )
    flows = (
        by_account.join(accounts.select("account_id", "currency"), "account_id", "left")
        .fillna(UNKNOWN, ["currency"])
        .groupBy("month", "currency", "status")
        .agg(
            F.sum("count").alias("transaction_count"),
            F.count("*").alias("account_count"),
            total("in").alias("inflow"),
            total("out").alias("outflow"),
        )
    )
    return flows.select(month_label("month").alias("month_year"), *flows.columns[1:])


def compute_category_trends(transactions: DataFrame) -> DataFrame:
    """Compute each category's monthly volume, share, rank, and MoM and YoY volume ratios."""
    monthly = (
        transactions.groupBy(
            month_of("transaction_date").alias("month"), "merchant_category"
        )
        .agg(F.count("*").alias("transaction_count"), F.sum(size()).alias("size"))
        .filter(F.col("month").isNotNull())
        .withColumns(
            {"volume": to_amount("size"), "n": F.year("month") * 12 + F.month("month")}
        )
    )
    month_window = Window.partitionBy("month")
    rank_window = month_window.orderBy(F.desc("transaction_count"), "merchant_category")

    def compute_volume_ratio(lag_months: int) -> Column:
        lag_window = (
            Window.partitionBy("merchant_category")
            .orderBy("n")
            .rangeBetween(-lag_months, -lag_months)
        )
        return F.try_divide("volume", F.max("volume").over(lag_window))

    return monthly.select(
        month_label("month").alias("month_year"),
        "merchant_category",
        "transaction_count",
        "volume",
        safe_ratio("volume", to_amount(F.sum("size").over(month_window))).alias(
            "volume_share"
        ),
        F.row_number().over(rank_window).alias("count_rank"),
        compute_volume_ratio(1).alias("month_ratio"),
        compute_volume_ratio(12).alias("year_ratio"),
    )


def compute_cohort_activity(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute transacting account counts and volume per opening-month cohort and age in months."""
    cohorts = accounts.select(
        "account_id", month_of("open_date").alias("cohort")
    ).dropna()
    cohort_sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    return (
        transactions.groupBy("account_id", month_of("transaction_date").alias("month"))
        .agg(F.sum(size()).alias("size"))
        .join(cohorts, "account_id")
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_accounts"), total("size").alias("volume"))
        .filter("month >= cohort")
        .join(cohort_sizes, "cohort")
        .select(
            month_label("cohort").alias("cohort_month"),
            months_apart("month", "cohort").alias("age_months"),
            "cohort_size",
            "active_accounts",
            (F.col("active_accounts") / F.col("cohort_size")).alias("active_share"),
            "volume",
        )
    )
