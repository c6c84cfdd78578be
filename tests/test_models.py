"""Test models for holdout performance, data leakage, persistence and degenerate input."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bankstrata.definitions import expand_definitions
from bankstrata.features.steps import assemble_features
from bankstrata.functions.dates import end_of_day
from bankstrata.models import anomalies, categories, jobs, risk_score, segments
from bankstrata.operators.cleaning import clean
from bankstrata.scratch import materialise
from bankstrata.session import run_in_parallel, small_frame
from bankstrata.sources.store import QUALITY
from bankstrata.tables import ACCOUNTS, BANK_TABLES, MERCHANT_CATEGORIES, TRANSACTIONS
from tests.support import assert_matches_sql, assert_rows_equal, create_extract_df

FEATURES_SCHEMA = ", ".join(f"{name} double" for name in segments.SEGMENT_FEATURES)


def read_model_metrics(store) -> dict[str, float]:
    return dict(
        store.table(QUALITY, "model_quality")
        .read()
        .select("measure", "value")
        .collect()
    )


def test_risk_scores_meet_out_of_time_auc_and_calibration_thresholds(
    spark, store, data_root
):
    rows = jobs.risk_score_model(spark, data_root / "sf0.1", store=store).collect()
    scores, labels = (np.array([row[n] for row in rows]) for n in (1, 2))
    auc = np.sign(scores[labels][:, None] - scores[~labels]).mean() / 2 + 0.5
    assert auc >= 0.65
    assert abs(scores.mean() - labels.mean()) <= 0.03
    assert 0 <= scores.min() and scores.max() <= 1
    assert read_model_metrics(store)["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_risk_scores_do_not_leak_future_data(spark, data_dir, tmp_path):
    cutoff_filter = pc.field("extracted_at") <= end_of_day(date(2025, 4, 1))
    for spec in BANK_TABLES:
        filename = f"{spec.name}.parquet"
        pq.write_table(
            pq.read_table(f"{data_dir}/{filename}").filter(cutoff_filter),
            tmp_path / filename,
        )
    full_df, truncated_df = run_in_parallel(
        spark, lambda path: jobs.risk_score_model(spark, path), [data_dir, tmp_path]
    )
    scores = [
        dict(df.drop("flagged_later").collect()) for df in (full_df, truncated_df)
    ]
    assert scores[0] == pytest.approx(scores[1])
    labels_sql = """
        SELECT customer_id, customer_id IN (
            SELECT customer_id FROM $flags WHERE flag_date BETWEEN '2025-04-02' AND '2025-06-30'
        ) AS flagged_later
        FROM $risk_features_backfill WHERE scoring_date = '2025-04-01'
    """
    assert_matches_sql(
        full_df.drop("risk_score"), expand_definitions(labels_sql), data_dir
    )


@pytest.mark.parametrize(("training_rows", "expected"), [(0, 0.5), (20, 0)])
def test_risk_model_trains_without_positive_labels(
    spark, data_dir, tmp_path, training_rows, expected
):
    features_df = materialise(assemble_features(spark, data_dir))
    model_path = str(tmp_path / "model")
    unflagged_df = features_df.limit(training_rows).withColumn(
        "flagged_later", F.lit(False)
    )
    risk_score.train(unflagged_df, model_path)
    scores = [
        row.risk_score for row in risk_score.score(features_df, model_path).collect()
    ]
    assert scores == pytest.approx(features_df.count() * [expected], abs=1e-3)


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, store, data_root
):
    data_dir = data_root / "sf0.01"
    result_df = jobs.customer_segments(spark, data_dir, store=store)
    features_sql = """
        SELECT customer_id, ln(1 + least(greatest(days_since_last_transaction, 0), 365)) AS recency,
               ln(1 + transaction_count_90d) AS frequency, ln(1 + total_spend_90d) AS monetary,
               least(greatest(credit_utilisation_ratio, 0), 1) AS utilisation
        FROM $gold_risk_features
    """
    assert_matches_sql(
        result_df.drop("segment_id"), expand_definitions(features_sql), data_dir
    )
    rows = result_df.collect()
    points, labels = np.array([row[1:5] for row in rows]), np.array(
        [row[5] for row in rows]
    )
    points = (points - points.mean(0)) / points.std(0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == segment].mean(0) for segment in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()
    saved_model = segments.Segmentation.load(store.table(jobs.MODELS, "segments"))
    assert_rows_equal(saved_model.assign(result_df.drop("segment_id")), rows)


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_up_to_k_distinct_points_get_separate_segments(spark, distinct):
    rows = [
        (1e-9 * n**8, 1, 0, 0) for n in range(distinct) for _ in range(1 if n else 500)
    ]
    points_df = small_frame(spark, rows, FEATURES_SCHEMA)
    assignments = segments.fit(points_df).assign(points_df).distinct().collect()
    assert sorted(row.segment_id for row in assignments) == list(range(distinct))


def test_infinite_spend_gets_separate_segment(spark):
    spends = [0.0, 1.0, 2.0, math.log1p(1e21), math.inf, math.inf]
    points_df = small_frame(
        spark, [(1, 1, spend, 0) for spend in spends], FEATURES_SCHEMA
    )
    assignments = segments.fit(points_df).assign(points_df).distinct().collect()
    assert sorted(row.segment_id for row in assignments) == list(range(5))
    assert {row.monetary for row in assignments} == set(spends)


def test_category_model_beats_baseline_without_label_leakage(
    spark, store, data_root, tmp_path
):
    rows = jobs.merchant_category_model(spark, data_root / "sf0.01", store).collect()
    holdout_rows = [row for row in rows if row.actual_category]
    accuracy = np.mean(
        [row.actual_category == row.predicted_category for row in holdout_rows]
    )
    majority_baseline = max(
        Counter(row.actual_category for row in holdout_rows).values()
    ) / len(holdout_rows)
    assert accuracy > majority_baseline + 0.25
    assert read_model_metrics(store) == pytest.approx(
        {"held_out": len(holdout_rows), "accuracy": accuracy}
    )

    filename = f"{TRANSACTIONS.name}.parquet"
    table = pq.read_table(data_root / "sf0.01" / filename)
    is_holdout = pc.ends_with(table["transaction_id"], "0")
    masked_labels = pc.if_else(is_holdout, "fuel", table["merchant_category"])
    columns = dict(zip(table.column_names, table.columns)) | {
        "merchant_category": masked_labels
    }
    pq.write_table(pa.table(columns), tmp_path / filename)
    masked_predictions_df = jobs.merchant_category_model(spark, tmp_path).drop(
        "actual_category"
    )
    assert_rows_equal(
        masked_predictions_df,
        [(row.transaction_id, row.predicted_category) for row in rows],
    )


def test_predicts_all_unlabelled_and_holdout_transactions(spark, data_dir):
    result_df = jobs.merchant_category_model(spark, data_dir)
    expected_sql = f"""
        SELECT transaction_id,
               CASE WHEN merchant_category IN {MERCHANT_CATEGORIES} THEN merchant_category END
                   AS actual_category
        FROM $transactions WHERE actual_category IS NULL OR transaction_id LIKE '%0'
    """
    assert_matches_sql(
        result_df.drop("predicted_category"), expand_definitions(expected_sql), data_dir
    )
    assert {row.predicted_category for row in result_df.collect()} <= set(
        MERCHANT_CATEGORIES
    )


def test_predicts_category_with_empty_training_set(spark, store):
    df = clean(create_extract_df(spark, TRANSACTIONS, "", (0, "T")), TRANSACTIONS)
    categories.train(df.limit(0), store)
    assert (
        categories.predict(df, store).first().predicted_category in MERCHANT_CATEGORIES
    )


def test_anomaly_scores_are_relative_to_account_profile(spark):
    rng = random.Random(8)
    spend_profiles = {
        "small": (5, "fuel"),
        "large": (500, "fuel"),
        "flyer": (50, "travel"),
    }
    rows = [
        (0, f"{account}{n}", account, -amount * rng.uniform(0.8, 1.2), category)
        for account, (amount, category) in spend_profiles.items()
        for n in range(200)
    ]
    rows += [
        (0, "odd size", "small", -500.0, "fuel"),
        (0, "odd kind", "flyer", -50.0, "fuel"),
    ]
    rows += [
        (0, "no amount", "large", None, "fuel"),
        (0, "harmless", "large", -0.5, "fuel"),
    ]
    transactions_df = create_extract_df(
        spark, TRANSACTIONS, "account_id amount merchant_category", *rows
    )
    transactions_df = clean(transactions_df, TRANSACTIONS)
    accounts_df = clean(create_extract_df(spark, ACCOUNTS, ""), ACCOUNTS)
    scores_df = anomalies.score(
        transactions_df, anomalies.fit_profiles(transactions_df, accounts_df)
    )
    first, second, third = scores_df.orderBy(F.desc("anomaly_score")).take(3)
    assert (first.transaction_id, second.transaction_id) == ("odd size", "odd kind")
    assert first.size_deviation > 5 and first.usual_size == pytest.approx(5, rel=0.2)
    assert second.kind_share < 0.02 < third.kind_share


def test_every_transaction_gets_a_finite_anomaly_score(spark, data_dir):
    result_df = materialise(jobs.transaction_anomaly_model(spark, data_dir))
    all_ids_sql = expand_definitions("SELECT transaction_id FROM $transactions")
    assert_matches_sql(result_df.select("transaction_id"), all_ids_sql, data_dir)
    assert all(0 <= row.anomaly_score < math.inf for row in result_df.collect())
