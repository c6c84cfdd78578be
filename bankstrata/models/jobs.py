"""Training and scoring jobs that run on a folder of extracts.

Models and scores are saved in `store`, or in a new store in the shared checkpoint folder.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.features.risk import compute_activity_features
from bankstrata.functions.dates import end_of_day
from bankstrata.models import anomalies, categories, forecast, risk_score, segments
from bankstrata.plans.backfill import build_point_in_time_features
from bankstrata.reporting import SCORING_DATE
from bankstrata.scratch import materialise
from bankstrata.session import small_frame
from bankstrata.sources.connectors import FolderSource, read_current_tables
from bankstrata.sources.store import GOLD, QUALITY, Store
from bankstrata.tables import ACCOUNTS, FLAGS, SUMMARIES, TRANSACTIONS

log = logging.getLogger(__name__)

MODELS = "models"


def risk_score_model(
    spark: SparkSession,
    data_dir: str,
    training_date: date = date(2025, 1, 1),
    scoring_date: date = date(2025, 4, 1),
    store: Store | None = None,
) -> DataFrame:
    """Return each customer's probability of a flag within 90 days of `scoring_date`, and the label.

    The model is trained on customers as of `training_date`. Neither training nor the scored
    features use rows extracted after `scoring_date`, so the metrics reflect a production run.
    """
    source = FolderSource(spark, data_dir)
    store = store or Store.scratch(spark)
    features = materialise(
        build_point_in_time_features(source, [training_date, scoring_date])
    )

    def build_dataset(as_of_date: date, flags: DataFrame) -> DataFrame:
        customers = features.filter(F.col("scoring_date") == as_of_date.isoformat())
        return risk_score.with_label(customers, flags, as_of_date)

    training_flags = source.until(end_of_day(scoring_date)).current(FLAGS)
    model_folder = store.new_folder(MODELS, "risk_score")
    risk_score.train(build_dataset(training_date, training_flags), model_folder)

    scored = risk_score.score(
        build_dataset(scoring_date, source.current(FLAGS)), model_folder
    )
    scores = store.table(GOLD, "risk_scores")
    scores.replace(scored.select("customer_id", "risk_score", risk_score.LABEL))
    _log_model_metrics(
        store, "risk_score", risk_score.evaluate(scores.read())._asdict()
    )
    return scores.read()


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    scoring_date: date = SCORING_DATE,
    store: Store | None = None,
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency, spend and utilisation."""
    store = store or Store.scratch(spark)
    tables = read_current_tables(spark, data_dir, ACCOUNTS, TRANSACTIONS)
    features = materialise(
        segments.build_behaviour_features(
            compute_activity_features(*tables, F.lit(scoring_date))
        )
    )
    model = segments.fit(features)
    model.save(store.table(MODELS, "segments"))
    return model.assign(features)


def merchant_category_model(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Predict the merchant category of transactions that lack a valid one.

    Labelled transactions whose id ends in 0 are held out and predicted too, to measure accuracy.
    """
    store = store or Store.scratch(spark)
    transactions = FolderSource(spark, data_dir).current(TRANSACTIONS)
    dataset = materialise(transactions.drop("transaction_date", "status"))
    is_training_row = categories.is_labelled() & ~F.col("transaction_id").endswith("0")
    categories.train(dataset.filter(is_training_row), store)

    actual = F.when(categories.is_labelled(), F.col("merchant_category")).alias(
        "actual_category"
    )
    scoring_set = materialise(dataset.filter(~is_training_row))
    predicted = categories.predict(scoring_set.drop("merchant_category"), store)
    predictions = store.table(GOLD, "predicted_categories")
    predictions.replace(
        scoring_set.select("transaction_id", actual).join(predicted, "transaction_id")
    )
    is_correct = (F.col("actual_category") == F.col("predicted_category")).cast(
        "double"
    )
    holdout_count, accuracy = (
        predictions.read().agg(F.count(is_correct), F.avg(is_correct)).first()
    )
    _log_model_metrics(
        store, "merchant_category", {"held_out": holdout_count, "accuracy": accuracy}
    )
    return predictions.read()


def transaction_anomaly_model(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Score each transaction against its account's profile; higher scores are more anomalous."""
    profiles = (store or Store.scratch(spark)).table(MODELS, "account_profiles")
    transactions, accounts = read_current_tables(
        spark, data_dir, TRANSACTIONS, ACCOUNTS
    )
    profiles.replace(anomalies.fit_profiles(transactions, accounts))
    return anomalies.score(transactions, profiles.read())


def account_debit_forecast(
    spark: SparkSession, data_dir: str, month: date = SCORING_DATE
) -> DataFrame:
    """Return the trend of each account's monthly debits and its forecast for `month`."""
    return forecast.forecast_debits(
        *read_current_tables(spark, data_dir, SUMMARIES), month
    )


def _log_model_metrics(
    store: Store, model_name: str, metrics: dict[str, float | None]
) -> None:
    log.info("Quality of the %s model: %s", model_name, metrics)
    rows = [(model_name, name, value) for name, value in metrics.items()]
    metrics_df = small_frame(
        store.spark, rows, "model string, measure string, value double"
    )
    store.table(QUALITY, "model_quality").append(metrics_df)
