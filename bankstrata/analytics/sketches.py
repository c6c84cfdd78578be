"""Approximate aggregations that use bounded-size sketches to avoid large shuffles."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.columns import quoted
from bankstrata.functions.dates import month_label, month_of

# A HyperLogLog sketch has 2**14 registers: at most 16 KB, with a standard error under 1%.
SKETCH_PRECISION = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

_NUM_SALT_BUCKETS = 64


def monthly_customer_sketches(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute the exact transaction count and a HyperLogLog sketch of customer IDs per month."""
    return (
        transactions.groupBy("account_id", month_of("transaction_date").alias("month"))
        .count()
        .filter(F.col("month").isNotNull())
        .join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy("month")
        .agg(
            F.sum("count").alias("transaction_count"),
            # Hash the ID first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_PRECISION).alias(
                "customers"
            ),
        )
    )


def active_customers(sketches: DataFrame, trailing_months: int = 3) -> DataFrame:
    """Estimate distinct customers per month and trailing window using only the sketches."""
    lags = F.explode(F.sequence(F.lit(0), F.lit(trailing_months - 1)))
    is_report_month = F.col("lag") == 0
    return (
        sketches.withColumn("lag", lags)
        .groupBy(month_label(F.add_months("month", "lag")).alias("month_year"))
        .agg(
            F.max(F.when(is_report_month, F.col("transaction_count"))).alias(
                "transaction_count"
            ),
            F.max(F.when(is_report_month, F.hll_sketch_estimate("customers"))).alias(
                "monthly_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "trailing_customers"
            ),
        )
        .filter(F.col("transaction_count").isNotNull())
    )


def compute_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of absolute transaction amounts per month and merchant category."""
    abs_amount = F.abs("amount")
    quantiles = {"p50_size": 0.5, "p90_size": 0.9, "p99_size": 0.99}
    estimates = F.percentile_approx(
        abs_amount, list(quantiles.values()), QUANTILE_ACCURACY
    )
    monthly = (
        transactions.groupBy(
            month_of("transaction_date").alias("month"), "merchant_category"
        )
        .agg(
            F.count("*").alias("transaction_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max(abs_amount).alias("max_size"),
        )
        .filter(F.col("month").isNotNull())
    )
    return monthly.select(
        month_label("month").alias("month_year"), *monthly.columns[1:]
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float = 0.002) -> DataFrame:
    """Find keys that account for more than `min_share` of the rows with a non-null key.

    The first pass keeps a fixed number of counters per task (Misra-Gries), with an error well
    below `min_share`, and merges them in two stages. The second pass computes exact counts for
    those candidate keys only.
    """
    keys = df.select(key).dropna()
    # There is at most one candidate per counter, which bounds the broadcast size.
    num_counters = 8 * math.ceil(1 / min_share)
    salted_groups = keys.withColumn(
        "_lane", F.spark_partition_id() % _NUM_SALT_BUCKETS
    ).groupBy("_lane")
    candidates = (
        salted_groups.agg(
            F.expr(
                f"approx_top_k({quoted(key)}, {num_counters}, {num_counters})"
            ).alias("found")
        )
        .select(F.inline("found"))
        .groupBy(F.col("item").alias(key))
        .agg(F.sum("count").alias("_count"))
        .orderBy(F.desc("_count"), key)
        .limit(num_counters)
    )
    return (
        keys.join(F.broadcast(candidates), key, "left_semi")
        .groupBy(key)
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", keys.agg(F.count("*")).scalar())
        .filter(F.col("estimated_rows") > min_share * F.col("total_rows"))
    )
