"""Unsupervised anomaly scoring of each transaction against its account's history.

A transaction's kind is its (type, category) pair. Its log absolute amount is modelled as the mean
for that kind among accounts of the same type, plus a per-account offset. The score sums two
surprisal terms, both in nats: one for the account making this kind of transaction, and one for the
amount being this large. Small amounts are not penalised, and an amount of 0 is treated as missing.

Account statistics are leave-one-out, so an outlier cannot mask itself, and are shrunk towards the
peer group's when the account has little history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.money import safe_ratio
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.keys import hot_keys
from bankstrata.scratch import materialise
from bankstrata.tables import UNKNOWN

_PROFILE_KEYS = ["account_id", "transaction_type", "merchant_category"]
_PEER_GROUP_KEYS = ["account_type", "transaction_type", "merchant_category"]

# Weight of the peer group prior, as an equivalent number of the account's own transactions.
_PEER_WEIGHT = 5.0
# Variance floor, so a fixed recurring amount does not give other amounts an infinite score.
_MIN_VARIANCE = 0.01


def fit_profiles(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return peer statistics per account and kind, with the account's counts and deviations."""
    kind_stats = materialise(
        transactions.groupBy(_PROFILE_KEYS)
        .agg(
            F.count("*").alias("kind_count"),
            F.count(_log_abs_amount()).alias("sizes"),
            F.sum(_log_abs_amount()).alias("total"),
            F.sum(_log_abs_amount() ** 2).alias("squares"),
        )
        .join(accounts.select("account_id", "account_type"), "account_id", "left")
        .fillna({"account_type": UNKNOWN, "total": 0, "squares": 0})
    )
    peer_stats = materialise(_compute_peer_statistics(kind_stats))
    joined = join_lookup(
        kind_stats,
        peer_stats,
        _PEER_GROUP_KEYS,
        hot=hot_keys(peer_stats, _PEER_GROUP_KEYS, "peer_count"),
    )
    amount_count = F.col("sizes")
    total = F.col("total")
    peer_mean = F.col("peer_mean")
    account_stats = joined.groupBy("account_id").agg(
        F.sum("kind_count").alias("account_count"),
        F.sum(amount_count).alias("size_count"),
        F.sum(total - amount_count * peer_mean).alias("deviation"),
        F.sum(
            F.col("squares") - 2 * peer_mean * total + amount_count * peer_mean**2
        ).alias("squared_deviation"),
    )
    stat_columns = ["kind_count", "peer_mean", "peer_variance", "peer_share"]
    return joined.select(*_PROFILE_KEYS, *stat_columns).join(
        account_stats, "account_id"
    )


def score(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score the transactions that `profiles` were fitted on, including each score's components.

    `usual_size` is the expected absolute amount, `size_deviation` the z-score of the log amount,
    and `kind_share` the probability that a transaction of the account is of this kind.
    """
    deviation = _log_abs_amount() - F.col("peer_mean")
    row_deviation = F.zeroifnull(deviation)
    weight = F.col("size_count") - deviation.isNotNull().cast("int") + _PEER_WEIGHT
    offset = (F.col("deviation") - row_deviation) / weight
    sum_squares = (
        F.col("squared_deviation")
        - row_deviation**2
        + _PEER_WEIGHT * F.col("peer_variance")
    )
    variance = F.greatest(sum_squares / weight - offset**2, F.lit(_MIN_VARIANCE))
    smoothed_count = F.col("kind_count") - 1 + _PEER_WEIGHT * F.col("peer_share")
    surprisal = F.greatest("size_deviation", F.lit(0.0)) ** 2 / 2 - F.log("kind_share")
    return (
        join_lookup(
            transactions,
            profiles,
            _PROFILE_KEYS,
            hot=hot_keys(profiles, _PROFILE_KEYS, "kind_count"),
        )
        .select(
            "transaction_id",
            "account_id",
            "transaction_date",
            "amount",
            F.expm1(F.col("peer_mean") + offset).alias("usual_size"),
            F.zeroifnull((deviation - offset) / F.sqrt(variance)).alias(
                "size_deviation"
            ),
            (smoothed_count / (F.col("account_count") - 1 + _PEER_WEIGHT)).alias(
                "kind_share"
            ),
        )
        .withColumn("anomaly_score", surprisal)
    )


def _compute_peer_statistics(kind_stats: DataFrame) -> DataFrame:
    mean = safe_ratio(F.sum("total"), F.sum("sizes"))
    type_counts = kind_stats.groupBy("account_type").agg(
        F.sum("kind_count").alias("type_count")
    )
    return (
        kind_stats.groupBy(_PEER_GROUP_KEYS)
        .agg(
            F.sum("kind_count").alias("peer_count"),
            mean.alias("peer_mean"),
            (safe_ratio(F.sum("squares"), F.sum("sizes")) - mean**2).alias(
                "peer_variance"
            ),
        )
        .join(type_counts, "account_type")
        .withColumn("peer_share", F.col("peer_count") / F.col("type_count"))
    )


def _log_abs_amount() -> Column:
    return F.when(F.col("amount") != 0, F.log1p(F.abs("amount")))
