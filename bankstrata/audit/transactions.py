"""Audits of transaction arrival lag, status changes and restatements, based on the extracts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.functions.dates import month_ends, month_label, month_of
from bankstrata.functions.money import size, total
from bankstrata.operators.cleaning import clean, fill_unknown
from bankstrata.operators.ordered import top_per_group
from bankstrata.operators.timeline import Timeline, extract_day
from bankstrata.session import small_frame
from bankstrata.tables import EXTRACTED_AT, TRANSACTIONS

_KEY = TRANSACTIONS.key


def compute_arrival_lags(extracts: DataFrame) -> DataFrame:
    """Compute monthly statistics on the lag in days from transaction date to first extraction.

    Percentiles are exact and are derived from the cumulative row count per lag value.
    """
    first_arrivals = clean(
        top_per_group(extracts, [_KEY], [EXTRACTED_AT], 1, "delivery"), TRANSACTIONS
    )
    lag, count = F.col("lag"), F.col("count")
    month_window = Window.partitionBy("month")

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("through") * 100 >= F.col("all") * percent, lag))

    return (
        first_arrivals.groupBy(
            month_of("transaction_date").alias("month"),
            F.datediff(extract_day(), "transaction_date").alias("lag"),
        )
        .count()
        .filter(F.col("month").isNotNull())
        .withColumn("through", F.sum(count).over(month_window.orderBy(lag)))
        .withColumn("all", F.sum(count).over(month_window))
        .groupBy(month_label("month").alias("month_year"))
        .agg(
            F.sum(count).alias("transaction_count"),
            F.sum(F.when(lag < 0, count).otherwise(0)).alias("early_count"),
            F.sum(F.when(lag > 1, count).otherwise(0)).alias("late_count"),
            percentile(50).alias("median_lag_days"),
            percentile(99).alias("p99_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def compute_restatements(
    extracts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compare each month's totals as of the first day of the next month with its current totals."""
    timeline = Timeline(extracts, _KEY)
    versions = clean(timeline.without_copies(extracts), TRANSACTIONS)
    report_date = F.date_add("month_end", 1)
    superseded_on = F.col("superseded_on")
    is_current = superseded_on.isNull()
    was_reported = (extract_day() <= report_date) & (
        is_current | (superseded_on > report_date)
    )
    reported_amount = F.col("then")
    current_amount = F.col("now")
    monthly_totals = (
        timeline.with_next(versions, "superseded_on", extract_day())
        .withColumn("month_end", F.last_day("transaction_date"))
        .groupBy(_KEY, "month_end")
        .agg(
            F.max(F.when(was_reported, F.col("amount"))).alias("then"),
            F.max(F.when(is_current, F.col("amount"))).alias("now"),
        )
        .groupBy("month_end")
        .agg(
            F.count(reported_amount).alias("first_count"),
            F.count(current_amount).alias("current_count"),
            total(size("then")).alias("first_volume"),
            total(size("now")).alias("current_volume"),
            F.count_if(reported_amount.isNull() & current_amount.isNotNull()).alias(
                "added_count"
            ),
            F.count_if(reported_amount.isNotNull() & current_amount.isNull()).alias(
                "removed_count"
            ),
            F.count_if(reported_amount != current_amount).alias("amended_count"),
        )
    )
    month_end_dates = month_ends(start_date, end_date)
    return (
        small_frame(extracts.sparkSession, zip(month_end_dates), "month_end date")
        .join(monthly_totals, "month_end", "left")
        .fillna(0)
        .select(
            month_label("month_end").alias("month_year"), *monthly_totals.columns[1:]
        )
    )


def count_status_transitions(extracts: DataFrame) -> DataFrame:
    """Count transitions per month and status pair, with mean and max days in the prior status."""
    statuses = fill_unknown(extracts.select(_KEY, EXTRACTED_AT, "status"), skip=[_KEY])
    timeline = Timeline(extracts, _KEY)
    status_changes = timeline.turning_points(
        timeline.without_copies(statuses), ["status"]
    )
    transitions = (
        timeline.with_previous(
            status_changes,
            "before",
            F.struct("status", extract_day().alias("began_on")),
        )
        .select(
            month_of(extract_day()).alias("month"),
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
            F.datediff(extract_day(), "before.began_on").alias("wait"),
        )
        .filter(F.col("from_status").isNotNull())
        .groupBy("month", "from_status", "to_status")
        .agg(
            F.count("*").alias("transition_count"),
            (F.sum("wait") / F.count("*")).alias("mean_wait_days"),
            F.max("wait").alias("max_wait_days"),
        )
    )
    return transitions.select(
        month_label("month").alias("month_year"), *transitions.columns[1:]
    )


def stratified_sample(transactions: DataFrame, rows_per_stratum: int = 25) -> DataFrame:
    """Sample transactions deterministically per month and type, by lowest MD5 hash of the ID."""
    stratum_cols = ["month_year", "transaction_type"]
    population = transactions.withColumn("month_year", month_label("transaction_date"))
    sample = top_per_group(
        population, stratum_cols, [F.md5(_KEY), _KEY], rows_per_stratum, "draw_no"
    )
    stratum_sizes = population.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    return sample.join(stratum_sizes, stratum_cols).select(
        _KEY, *stratum_cols, "draw_no", "stratum_size", "amount"
    )
