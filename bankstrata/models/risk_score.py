"""Predict from the risk features the probability that a customer is flagged within 90 days."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.scales import clamp
from bankstrata.scratch import materialise
from bankstrata.session import small_frame

HORIZON_DAYS = 90
LABEL = "flagged_later"

# Counts and amounts are long-tailed, so they are log-transformed.
_FEATURE_EXPRESSIONS = (
    "sign(total_balance) * log1p(abs(total_balance))",
    "log1p(num_accounts)",
    "least(greatest(credit_utilisation_ratio, 0), 1.5)",
    "log1p(least(greatest(days_since_last_transaction, 0), 365))",
    "log1p(transaction_count_90d)",
    "log1p(total_spend_90d)",
    "log1p(num_risk_flags)",
    "double(has_unresolved_flag)",
    "double(max_flag_severity)",
    "log1p(abs(avg_monthly_debits))",
)
# Weight of one pseudo-observation per class, which keeps the fit defined if a class never occurs.
_REG_PARAM = 1e-4


class ScoreMetrics(NamedTuple):
    """Evaluation metrics for risk scores. ROC AUC is None unless both classes are present."""

    customers: int
    flagged_share: float | None
    mean_score: float | None
    area_under_roc: float | None


def with_label(features: DataFrame, flags: DataFrame, scoring_date: date) -> DataFrame:
    """Add `flagged_later`: whether the customer has a flag in the 90 days after `scoring_date`."""
    start, end = (F.lit(scoring_date + timedelta(days)) for days in (1, HORIZON_DAYS))
    flagged = (
        flags.filter(F.col("flag_date").between(start, end))
        .select("customer_id")
        .distinct()
    )
    labels = flagged.withColumn(LABEL, F.lit(True))
    return features.join(labels, "customer_id", "left").fillna({LABEL: False})


def train(labelled: DataFrame, model_folder: str) -> None:
    """Fit and save a logistic regression, lightly regularised so that scores stay calibrated."""
    prior = small_frame(
        labelled.sparkSession,
        [
            ([0.0] * len(_FEATURE_EXPRESSIONS), label, _REG_PARAM)
            for label in (0.0, 1.0)
        ],
        "inputs array<double>, label double, weight double",
    )
    examples = prior.union(
        labelled.select(_feature_vector(), F.col(LABEL).cast("double"), F.lit(1.0))
    )
    vectors = materialise(examples).withColumn(
        "features", array_to_vector(F.col("inputs"))
    )
    LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4).fit(vectors).save(
        model_folder
    )


def score(features: DataFrame, model_folder: str) -> DataFrame:
    """Add `risk_score`, the saved model's predicted probability, to a table of risk features."""
    model = LogisticRegressionModel.load(model_folder)
    scored = model.transform(
        features.withColumn("features", array_to_vector(_feature_vector()))
    )
    flag_probability = vector_to_array(F.col("probability"))[1]
    return scored.select(*features.columns, flag_probability.alias("risk_score"))


def evaluate(scored: DataFrame) -> ScoreMetrics:
    """Evaluate the risk scores against their labels."""
    customer_count, positive_rate, mean_score = scored.agg(
        F.count("*"), F.avg(F.col(LABEL).cast("double")), F.avg("risk_score")
    ).first()
    auc = None
    if customer_count and 0 < positive_rate < 1:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk_score")
        auc = evaluator.evaluate(
            scored.withColumn("label", F.col(LABEL).cast("double"))
        )
    return ScoreMetrics(customer_count, positive_rate, mean_score, auc)


def _feature_vector() -> Column:
    """Build the feature array, clamped to wide bounds so a corrupt amount cannot dominate the fit."""
    return F.array(
        *(clamp(F.expr(expression), -50.0, 50.0) for expression in _FEATURE_EXPRESSIONS)
    )
