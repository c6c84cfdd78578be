"""Transaction-level reports over each account's history: running totals and spend outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.functions.dates import TRAILING_DAYS
from bankstrata.functions.money import to_cents, to_amount, to_rounded_amount
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.keys import hot_keys
from bankstrata.operators.ordered import running_totals
from bankstrata.scratch import materialise
from bankstrata.tables import UNKNOWN


def compute_running_totals(transactions: DataFrame) -> DataFrame:
    """Return posted transactions with a statement line number and running total per account."""
    posted = _filter_with_account_and_date(
        transactions.filter(F.col("status") == "posted")
    )
    increments = {"line_no": F.lit(1), "running_total": to_cents("amount")}
    with_totals = running_totals(
        posted, ["account_id"], ["transaction_date", "transaction_id"], increments
    )
    return with_totals.withColumn("running_total", to_rounded_amount("running_total"))


def unusual_spend(
    transactions: DataFrame,
    factor: float = 10,
    min_count: int = 5,
    days: int = TRAILING_DAYS,
) -> DataFrame:
    """Find debits above `factor` times the account's mean debit over the prior `days` days.

    A baseline requires at least `min_count` debits. Baselines are computed per account and day,
    and only days whose largest debit is an outlier are joined back to their transactions.
    """
    debits = (
        _filter_with_account_and_date(transactions)
        .filter("amount < 0")
        .withColumn("spend", -F.col("amount"))
    )
    key_columns = ["account_id", "transaction_date"]
    account_window = Window.partitionBy("account_id").orderBy(
        F.unix_date("transaction_date")
    )
    baseline_window = account_window.rangeBetween(-days, -1)

    def is_outlier(amount_column: str) -> Column:
        return F.round(F.try_divide(amount_column, "baseline_mean"), 9) > factor

    outlier_days = materialise(
        debits.groupBy(*key_columns)
        .agg(
            F.count("*").alias("count"),
            F.sum(to_cents("spend")).alias("sum"),
            F.max("spend").alias("largest"),
        )
        .withColumn("baseline_count", F.sum("count").over(baseline_window))
        .withColumn(
            "baseline_mean",
            to_amount(F.sum("sum").over(baseline_window)) / F.col("baseline_count"),
        )
        .filter((F.col("baseline_count") >= min_count) & is_outlier("largest"))
    )
    return (
        join_lookup(
            debits,
            outlier_days,
            key_columns,
            "inner",
            hot_keys(outlier_days, key_columns, "count"),
        )
        .filter(is_outlier("spend"))
        .select(
            "transaction_id", *key_columns, "spend", "baseline_count", "baseline_mean"
        )
    )


def _filter_with_account_and_date(transactions: DataFrame) -> DataFrame:
    """Return transactions with a known account ID and a non-null date."""
    has_account_and_date = F.col("transaction_date").isNotNull() & (
        F.col("account_id") != UNKNOWN
    )
    return transactions.filter(has_account_and_date).select(
        "transaction_id", "account_id", "transaction_date", "amount"
    )
