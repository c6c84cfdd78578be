"""Tests for lookup table balance and stability, shard assignment and shard writes."""

from collections import Counter

import pytest
from xxhash import xxh64_digest

from bankstrata.llm.sharding import (
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(shard_names(100))
    assert set(Counter(lookup_table).values()) == {655, 656}
    assert build_lookup_table(shard_names(100)[::-1]) == lookup_table


def test_adding_shard_remaps_few_slots_between_existing_shards():
    before = build_lookup_table(shard_names(100))
    after = build_lookup_table(shard_names(101))
    num_extra_remaps = sum(
        old != new != "shard-00100" for old, new in zip(before, after)
    )
    assert num_extra_remaps < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, slots", [(["a"], 9), ([], 7), (["a", "a"], 7), (list("abc"), 2)]
)
def test_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_rows_are_sharded_by_key_and_written_once(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 50_000)]),
        (3, "again"),
        (None, "a"),
        (None, "b"),
    ]
    lookup_table = build_lookup_table(shard_names(4), 101)
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, rows), "slot"),
        shard_names(4),
        slots=101,
    )
    actual = sharded_df.collect()
    assert_rows_equal([row[:2] for row in actual], rows)
    for row in actual:
        digest = int.from_bytes(xxh64_digest(str(row.doc_id).encode(), 42), signed=True)
        assert row.slot == (42 if row.doc_id is None else digest % 101)
        assert row.shard == lookup_table[row.slot] and all(
            row[name] == name for name in CONFLICTING_COLUMNS
        )
    files = write_shards(
        sharded_df, str(tmp_path / "shards"), rows_per_file=2
    ).collect()
    assert max(file.n_rows for file in files) == 2
    written_counts = Counter(file.shard for file in files for _ in range(file.n_rows))
    assert written_counts == Counter(row.shard for row in actual)
    assert assign_shards(documents(spark, []), ["only"]).isEmpty()


def test_shard_assignment_avoids_shuffle(spark):
    plan = get_physical_plan(
        assign_shards(spark.range(9), shard_names(3), key="id", slots=7)
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
