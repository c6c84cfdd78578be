"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bankstrata.llm import popcount_join
from bankstrata.llm.popcount_join import (
    embed,
    choose_grid_masks,
    find_neighbour_roots,
    find_spanning_edges,
    tile_non_core_members,
)
from bankstrata.llm.simhash import (
    drop_near_duplicates,
    fingerprints_of,
    find_near_duplicate_groups,
)
from bankstrata.session import small_frame
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

UINT64_MODULUS = 2**64


def create_fingerprint_df(spark, fingerprints):
    signed_rows = [
        ((value + UINT64_MODULUS // 2) % UINT64_MODULUS - UINT64_MODULUS // 2,)
        for value in fingerprints
    ]
    return small_frame(spark, signed_rows, "fingerprint long")


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉ😀 \t\x0b\n\xa0", max_size=40), min_size=1, max_size=5))
def test_fingerprints_match_reference(texts):
    actual = fingerprints_of(pa.array(["cut off", *texts])[1:], 4).to_pylist()
    assert [value % UINT64_MODULUS for value in actual] == list(
        map(plain.fingerprint, texts)
    )


@pytest.mark.parametrize("points", [100, 10**8])
def test_any_four_axes_are_disjoint_from_some_grid_mask(points):
    masks = choose_grid_masks(points, 4, 32)
    for axes in combinations([3 << start for start in range(0, 64, 2)], 4):
        assert any(not mask & sum(axes) for mask in masks)


def test_embed_encodes_segment_popcounts_in_unary(spark):
    points_df = create_fingerprint_df(spark, [0xFF00_8001_0A0F_70C3]).select(
        embed(F.col("fingerprint"), 8)
    )
    assert points_df.first()[0] % UINT64_MODULUS == 0xFF00_0101_030F_070F


@pytest.mark.parametrize("segments, tile_rows", [(32, 1_024), (8, 64)])
def test_spanning_edges_match_all_pairs_components(spark, segments, tile_rows):
    rng, fingerprints = random.Random(8), {0, UINT64_MODULUS - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([3, 4, 4, 5]))
            )
            fingerprints.add(value)
    fingerprints |= {rng.getrandbits(16) for _ in range(300)}
    edges = (
        find_spanning_edges(
            create_fingerprint_df(spark, fingerprints), 4, segments, tile_rows
        )
        .distinct()
        .collect()
    )
    components = plain.connected_components(
        fingerprints, [(a % UINT64_MODULUS, b % UINT64_MODULUS) for a, b in edges]
    )
    assert components == plain.cluster_fingerprints(
        {value: value for value in fingerprints}
    )


def test_tiling_finds_edges_missed_by_sorted_neighbour_pass(spark, monkeypatch):
    monkeypatch.setattr(popcount_join, "_STRETCH_BITS", 1)
    rng = random.Random(10)
    fingerprints = {rng.getrandbits(9) for _ in range(150)}
    for _ in range(250):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(9, 64), rng.choice([3, 4, 5]))
        )
        fingerprints.add(rng.getrandbits(9) | flip_mask)
    edges = (
        find_spanning_edges(create_fingerprint_df(spark, fingerprints), 4, tile_rows=32)
        .distinct()
        .collect()
    )
    components = plain.connected_components(
        fingerprints, [(a % UINT64_MODULUS, b % UINT64_MODULUS) for a, b in edges]
    )
    assert components == plain.cluster_fingerprints(
        {value: value for value in fingerprints}
    )


def create_fingerprint_cell_df(spark, fingerprints, *cells):
    cell_col = F.explode(F.lit(list(cells)).cast("array<long>")).alias("cell")
    point_col = embed(F.col("fingerprint"), 32).alias("point")
    return create_fingerprint_df(spark, fingerprints).select(
        cell_col, "fingerprint", point_col
    )


def test_tiling_pairs_non_core_members_with_all_cell_members(spark):
    roots = [(node, 0) for node in range(60)] + [(node, 60) for node in range(60, 70)]
    roots_df = small_frame(spark, roots, "node long, root long")
    tiles = tile_non_core_members(
        create_fingerprint_cell_df(spark, range(100), 7), roots_df, 16
    ).groupBy("cell")
    candidate_pairs = set()
    for _, tile_members in tiles.agg(F.collect_set("fingerprint")).collect():
        candidate_pairs.update(combinations(sorted(tile_members), 2))
    assert candidate_pairs >= {
        (a, b) for a, b in combinations(range(100), 2) if b >= 60
    }


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    rng = random.Random(9)
    dense_cluster = rng.sample(range(2**17), 20_000)
    members_df = create_fingerprint_cell_df(
        spark, dense_cluster + [rng.getrandbits(64) for _ in range(10)], 0, 53, 58
    )
    assert (
        tile_non_core_members(
            members_df, find_neighbour_roots(members_df, 4), 64
        ).count()
        < 2 * members_df.count()
    )


def test_groups_exact_duplicates_near_duplicates_and_blank_texts(spark):
    long_text = generate_prose(1, 5_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text + " and more",
        long_text.upper(),
        long_text,
        *30 * [generate_prose(2, 50)],
    ]
    texts += [generate_prose(seed, 100) for seed in range(10, 30)]
    fingerprints = dict(enumerate(map(plain.fingerprint, texts)))
    group_ids = plain.cluster_fingerprints(fingerprints)
    assert group_ids[11] == group_ids[10] == 9
    rows = [
        *enumerate(texts),
        (11, long_text),
        (None, long_text),
        (None, "without an id"),
    ]
    actual = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows), "fingerprint")
    ).collect()
    expected = [(i, fingerprints[i], group_ids[i]) for i in [*fingerprints, 11]]
    expected += [
        (None, fingerprints[11], 9),
        (None, plain.fingerprint("without an id"), None),
    ]
    assert_rows_equal(
        [(i, value % UINT64_MODULUS, group) for i, value, group in actual], expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    expected = [
        (1, "same", "de", None),
        (2, None, None, "x"),
        (None, "alone", "en", "web"),
    ]
    expected.append((1, "the same id on another text", "en", "web"))
    duplicates = [
        expected[0],
        (1, "same", "en", "web"),
        (None, "same"),
        (5, "SAME"),
        (3, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, duplicates + expected))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(deduped_df.select("doc_id", "text", "lang", "source"), expected)
