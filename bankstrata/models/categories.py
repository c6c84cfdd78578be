"""Predict a transaction's merchant category with count-based naive Bayes.

There are three features: the transaction's type and amount bucket, its account, and its reference
code, which is informative because a refund shares the code of the original purchase. Training is
one aggregation per feature, and the model is stored as tables, so it scales with the data.
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.operators.joins import join_lookup
from bankstrata.session import run_in_parallel
from bankstrata.sources.store import Store
from bankstrata.tables import MERCHANT_CATEGORIES

MODEL_LAYER = "category_model"


class CategoryFeature(NamedTuple):
    """A group of columns used as one categorical feature.

    `smoothing` is the weight of the category prior, as an equivalent number of labelled rows.
    """

    name: str
    columns: tuple[str, ...]
    smoothing: float


CATEGORY_FEATURES = (
    CategoryFeature("by_size", ("transaction_type", "size_band"), 20.0),
    CategoryFeature("by_account", ("account_id",), 3.0),
    CategoryFeature("by_code", ("reference_code",), 0.05),
)


def is_labelled() -> Column:
    """Return whether a transaction's category exactly matches a known merchant category."""
    return F.col("merchant_category").isin(*MERCHANT_CATEGORIES)


def train(labelled: DataFrame, store: Store) -> None:
    """Save the category counts for each value of each feature."""
    category = F.col("merchant_category")
    counts = [F.count_if(category == name).alias(name) for name in MERCHANT_CATEGORIES]
    bucketed = _with_amount_bucket(labelled)

    def save_counts(feature: CategoryFeature) -> None:
        table = store.table(MODEL_LAYER, feature.name)
        table.replace(bucketed.groupBy(*feature.columns).agg(*counts))

    run_in_parallel(store.spark, save_counts, CATEGORY_FEATURES)


def predict(transactions: DataFrame, store: Store) -> DataFrame:
    """Return the saved model's `predicted_category` for each of the materialised transactions.

    Each feature is joined separately, then the log-likelihood terms are summed per transaction.
    """
    bucketed = _with_amount_bucket(transactions)
    priors = _category_priors(store)

    def score_feature(feature: CategoryFeature) -> DataFrame:
        counts = store.table(MODEL_LAYER, feature.name).read()
        log_lifts = (
            F.log1p(F.zeroifnull(name) / (feature.smoothing * prior)).alias(name)
            for name, prior in priors.items()
        )
        return join_lookup(bucketed, counts, feature.columns).select(
            "transaction_id", *log_lifts
        )

    candidates = (
        F.struct(
            (F.sum(name) + math.log(prior)).alias("likelihood"),
            F.lit(name).alias("name"),
        )
        for name, prior in priors.items()
    )
    return (
        reduce(DataFrame.union, map(score_feature, CATEGORY_FEATURES))
        .groupBy("transaction_id")
        .agg(F.greatest(*candidates)["name"].alias("predicted_category"))
    )


def _with_amount_bucket(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("size_band", F.floor(4 * F.log1p(F.abs("amount"))))


def _category_priors(store: Store) -> dict[str, float]:
    """Return the category priors, with add-one smoothing to avoid zero probabilities."""
    sums = (
        store.table(MODEL_LAYER, CATEGORY_FEATURES[0].name)
        .read()
        .agg(*map(F.sum, MERCHANT_CATEGORIES))
    )
    counts = [1 + (count or 0) for count in sums.first()]
    return {
        category: n / sum(counts) for category, n in zip(MERCHANT_CATEGORIES, counts)
    }
