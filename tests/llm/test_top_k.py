"""Tests for top-k inner product search against a brute-force reference."""

import numpy as np
import pytest

from bankstrata.llm import norm_buckets
from bankstrata.llm.norm_buckets import Vectors, search
from bankstrata.llm.top_k import find_top_k_inner_products
from bankstrata.session import small_frame
from tests.llm import plain
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal


def generate_vectors(distribution: str, count: int = 5_000) -> np.ndarray:
    rng = np.random.default_rng(3)
    noise = rng.normal(size=(count, 8))
    centres = rng.normal(size=(40, 8))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    clustered = centres[rng.integers(40, size=count)] + 0.02 * noise
    vectors_by_distribution = {
        "skewed lengths": 20 * noise * rng.lognormal(0, 1.2, (count, 1)),
        "tight clusters": 1e5 * clustered / np.linalg.norm(clustered, axis=1)[:, None],
        "ties": rng.integers(-1, 2, (count, 3)),
        "beyond doubles": 7e8 + 3 * noise,
    }
    return vectors_by_distribution[distribution].astype(np.int64)


@pytest.mark.parametrize(
    "shape, most_verified",
    [
        ("skewed lengths", 0.2),
        ("tight clusters", 0.2),
        ("ties", 1),
        ("beyond doubles", 1),
    ],
)
def test_pruning_skips_inner_products_without_changing_results(
    shape, most_verified, monkeypatch
):
    values = generate_vectors(shape)
    product_counts = []
    original_products = norm_buckets._products

    def spy_on_products(queries, items):
        product_counts.append(len(queries.ids) * len(items.ids))
        return original_products(queries, items)

    monkeypatch.setattr(norm_buckets, "_products", spy_on_products)
    items = Vectors(np.arange(len(values)), values, np.linalg.norm(values, axis=1))
    queries = items.take(slice(0, 40))
    top_matches, _ = search(items, queries, np.full(40, -np.inf), 5, skip_own=True)
    expected = plain.top_k(
        *(dict(enumerate(v.values.tolist())) for v in (items, queries)), 5
    )
    assert list(zip(*(column.tolist() for column in top_matches))) == [
        (q, i, s) for q, _, i, s in expected
    ]
    assert sum(product_counts) <= most_verified * 40 * len(values)


def test_partitioned_search_is_exact_with_edge_case_rows(spark):
    valid_vectors = dict(enumerate(generate_vectors("skewed lengths", 300).tolist()))
    valid_vectors |= {i: valid_vectors[0] for i in range(300, 450)} | {
        500: [0] * 8,
        510: [],
        520: [9_000, 1],
    }
    edge_case_rows = [
        (None, [1] * 8),
        (600, None),
        (610, [1, None]),
        (620, [2**62]),
        (0, valid_vectors[0]),
    ]
    edge_case_rows.append((10, [10**6] * 8))
    df = small_frame(
        spark,
        [*valid_vectors.items(), *edge_case_rows],
        "vec_id long, embedding array<long>",
    )
    df = with_conflicting_columns(df, "id", "length", "segment")
    top_k_df = find_top_k_inner_products(
        df, df.filter("vec_id % 10 = 0"), 5, segment_rows=90, block_rows=20
    )
    assert_rows_equal(
        top_k_df,
        plain.top_k(
            valid_vectors, {i: v for i, v in valid_vectors.items() if i % 10 == 0}, 5
        ),
    )


def test_returns_fewer_than_k_rows_for_small_or_empty_input(spark):
    vectors = [
        (1, [0.5, 1.0]),
        (2, [-1.0, 0.25]),
        (3, [float("nan"), 1]),
        (4, [float("inf"), 1]),
    ]
    df = small_frame(spark, vectors, "vec_id int, embedding array<float>")
    assert_rows_equal(
        find_top_k_inner_products(df, df, 5), [(1, 1, 2, -0.25), (2, 1, 1, -0.25)]
    )
    assert find_top_k_inner_products(df.limit(0), df, 5).isEmpty()
    assert find_top_k_inner_products(df.limit(0), df.limit(0), 5).isEmpty()
