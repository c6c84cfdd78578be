"""Where the clean tables disagree with each other or with themselves."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.functions.dates import month_label, month_of, months_apart
from bankstrata.functions.money import (
    to_cents,
    income_cents,
    size,
    spend,
    to_rounded_amount,
    total,
)
from bankstrata.functions.parsing import parse_month
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.keys import hot_keys
from bankstrata.scratch import materialise
from bankstrata.tables import FLAGS, SUMMARIES, TRANSACTIONS, UNKNOWN, Book, TableSpec


def find_orphan_references(book: Book) -> DataFrame:
    """Each id that rows refer to but no account has, with how many rows and how much money."""

    def unmatched(
        rows: DataFrame, spec: TableSpec, link: str, value: Column
    ) -> DataFrame:
        per_id = rows.groupBy(link).agg(
            F.count("*").alias("orphan_count"),
            F.min(spec.key).alias("first_key"),
            F.when(F.count(value) > 0, total(value)).alias("affected_value"),
        )
        known = book.accounts.select(link, F.lit(True).alias("is_known")).distinct()
        # An anti join would be moved below the grouping, where a busy id is still many rows.
        return (
            per_id.join(known, link, "left")
            .filter(F.col("is_known").isNull())
            .select(F.lit(spec.name).alias("table_name"), *per_id.columns)
            .withColumnRenamed(link, "missing_id")
        )

    each = [
        unmatched(book.transactions, TRANSACTIONS, "account_id", size()),
        unmatched(book.summaries, SUMMARIES, "account_id", to_cents("total_debits")),
        unmatched(book.flags, FLAGS, "customer_id", F.lit(None)),
    ]
    return reduce(DataFrame.unionByName, each)


def find_summary_mismatches(summaries: DataFrame, transactions: DataFrame) -> DataFrame:
    """Summaries whose credits, debits or count differ from the transactions of their month."""
    booked = transactions.groupBy(
        "account_id", month_of("transaction_date").alias("month")
    ).agg(
        F.sum(income_cents()).alias("credits"),
        F.sum(spend()).alias("debits"),
        F.count("*").alias("count"),
    )
    stated = summaries.filter(F.col("account_id") != UNKNOWN).withColumn(
        "month", parse_month(F.col("month_year"))
    )
    return (
        join_lookup(stated, booked, ["account_id", "month"])
        .select(
            "summary_id",
            "account_id",
            "month_year",
            to_rounded_amount(
                to_cents("total_credits") - F.zeroifnull("credits")
            ).alias("credit_gap"),
            to_rounded_amount(to_cents("total_debits") - F.zeroifnull("debits")).alias(
                "debit_gap"
            ),
            (F.col("transaction_count") - F.zeroifnull("count")).alias("count_gap"),
        )
        .filter("credit_gap != 0 OR debit_gap != 0 OR count_gap != 0")
    )


def find_coverage_gaps(summaries: DataFrame) -> DataFrame:
    """Months between an account's first and last summary that have none, or more than one."""
    following = F.lead("month").over(Window.partitionBy("account_id").orderBy("month"))
    # Each month that has summaries stands for itself and for the empty months that follow it.
    offsets = F.sequence(
        F.lit(0), F.coalesce(months_apart(following, "month"), F.lit(1)) - 1
    )
    found = F.when(F.col("offset") == 0, F.col("count")).otherwise(0)
    return (
        summaries.filter(F.col("account_id") != UNKNOWN)
        .groupBy("account_id", parse_month(F.col("month_year")).alias("month"))
        .count()
        .filter(F.col("month").isNotNull())
        .withColumn("offsets", offsets)
        .withColumn("offset", F.explode("offsets"))
        .filter(found != 1)
        .select(
            "account_id",
            month_label(F.add_months("month", "offset")).alias("month_year"),
            found.alias("summary_count"),
            F.when(found == 0, "missing").otherwise("doubled").alias("problem"),
        )
    )


def find_duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Transactions that repeat another's account, date, amount and code under a higher id."""
    booking = ["account_id", "transaction_date", "amount", "reference_code"]
    identifiable = transactions.filter(
        F.col("transaction_date").isNotNull()
        & ~F.col("account_id").isin("", UNKNOWN)
        & ~F.col("reference_code").isin("", UNKNOWN)
    )
    repeated = materialise(
        identifiable.groupBy(*booking)
        .agg(
            F.min("transaction_id").alias("original_id"),
            F.count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return (
        join_lookup(
            identifiable,
            repeated,
            booking,
            "inner",
            hot_keys(repeated, booking, "group_size"),
        )
        .filter("transaction_id != original_id")
        .select("transaction_id", "original_id", *booking, "group_size")
        .drop("reference_code")
    )
