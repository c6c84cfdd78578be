"""Tests for text statistics, robust covariance estimation and quality verdicts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bankstrata.llm import robust_covariance
from bankstrata.llm.quality import drop_low_quality, evaluate_quality
from bankstrata.llm.robust_covariance import fit_estimates
from bankstrata.llm.text_statistics import statistics_of
from bankstrata.session import small_frame
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

TEXTS = st.lists(st.sampled_from(["a ", "a ", "b ", "é#\n", "\n", " \r", "\xa0|"])).map(
    "".join
)


def generate_table_like_text(seed: int) -> str:
    """Generate deliberately corrupted text with pipe-separated words."""
    return generate_prose(seed, 200).replace(" ", " | ")


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(TEXTS.map(lambda text: text + text[5:]) | TEXTS, min_size=1, max_size=4)
)
def test_text_statistics_match_reference(texts):
    actual = statistics_of(pa.array(["cut off", *texts, *texts])[1:]).to_pylist()
    assert [tuple(row.values())[:5] for row in actual] == 2 * list(
        map(plain.base_statistics, texts)
    )


def test_estimates_are_robust_to_outlier_cluster(spark, monkeypatch):
    monkeypatch.setattr(robust_covariance, "MAX_BROADCAST_GROUPS", 0)
    rng = np.random.default_rng(1)
    covariance = np.array([[1.0, 1.6], [1.6, 4.0]])
    inliers = rng.multivariate_normal([3, -2], covariance, 6_000)
    contaminated = np.vstack([inliers, rng.normal([9, -9], 0.1, (1_500, 2))])
    rows = [("sound", p) for p in inliers.tolist()] + [
        ("mixed", p) for p in contaminated.tolist()
    ]
    points_df = small_frame(
        spark, [*rows, ("few", [0, 0])], "group string, point array<double>"
    )
    estimates = dict(
        fit_estimates(points_df, [0.01, 0.01], 0.6, F.lit(10)).table.collect()
    )
    assert set(estimates) == {"sound", "mixed"}
    # With only 80% inliers, the same support fraction covers more of them, inflating the covariance.
    for group, inflation_factor in (("sound", 1.0), ("mixed", 1.38)):
        whitener = np.reshape(estimates[group].whitener, (2, 2))
        assert estimates[group].centre == pytest.approx([3, -2], abs=0.15)
        assert np.linalg.inv(whitener.T @ whitener) == pytest.approx(
            inflation_factor * covariance, rel=0.2
        )


def test_quality_is_evaluated_per_peer_group(spark):
    inliers = [
        (1, generate_prose(seed, 30 + 10 * seed), "en", "web") for seed in range(80)
    ]
    inliers += [
        (2, generate_table_like_text(seed), "en", "tables") for seed in range(60)
    ]
    inliers += [
        (3, generate_prose(7, 20_000), "en", "web"),
        (None, generate_prose(8, 100), None, None),
        inliers[0],
    ]
    outliers = 200 * [(4, generate_table_like_text(99), "en", "web")] + [
        (5, generate_prose(9, 200).upper(), "en", "web")
    ]
    outliers.append(
        (
            5,
            " ".join(3 * f"{word} " for word in generate_prose(3, 10).split()),
            "en",
            "web",
        )
    )
    base_failures = [
        (6, text, "en", "web") for text in [*EDGE_CASE_TEXTS[:6], "a b c d e " * 9]
    ]
    verdicts_df = evaluate_quality(
        with_conflicting_columns(
            documents(spark, inliers + outliers + base_failures), "kept", "point"
        )
    )
    expected = [(row[0], False, True) for row in inliers] + [
        (row[0], False, False) for row in outliers
    ]
    assert_rows_equal(
        verdicts_df.select("doc_id", "base_failed", "kept"),
        expected + 7 * [(6, True, False)],
    )


def test_drop_low_quality_preserves_valid_rows_in_tiny_corpus(spark):
    valid_rows = [*2 * [(1, generate_prose(1, 100))], (None, generate_prose(2, 100))]
    docs_df = with_conflicting_columns(
        documents(spark, [*valid_rows, (1, "too short"), (None, None)])
    )
    filtered_df = drop_low_quality(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and "hashpartitioning" not in get_physical_plan(filtered_df)
    )
    assert_rows_equal(filtered_df.select("doc_id", "text"), valid_rows)
