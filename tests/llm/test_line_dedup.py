"""Tests for the perfect hash, and for both line deduplication strategies against a dict-based reference."""

import random

import numpy as np
import pytest

from bankstrata.llm.line_dedup import dedupe_lines
from bankstrata.llm.perfect_hash import PerfectHash
from bankstrata.operators import keys
from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

STRATEGY_OPTIONS = {
    "broadcast": {},
    "sharded": {"max_broadcast_bytes": -1, "probes_per_task": 300},
}


@pytest.mark.parametrize("size", [0, 1, 2, 1_000, 100_000])
def test_hash_is_minimal_perfect_and_compact(size):
    keys = np.random.default_rng(size).integers(2**64, size=(size, 2), dtype=np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert np.array_equal(np.sort(perfect_hash.slots(keys)), np.arange(size))
    assert 8 * perfect_hash.words.nbytes <= 3.6 * size + 512
    assert (perfect_hash.slots(keys + np.uint64(1)) < size).all()


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="differ"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize("route", STRATEGY_OPTIONS)
def test_keeps_duplicate_lines_only_in_document_with_max_id(spark, route):
    rng = random.Random(2)
    lines = [generate_prose(seed, 10) for seed in range(300)] + [
        "",
        "é" * 19,
        "é" * 20,
        "É" * 20,
    ]

    def generate_text() -> str:
        sampled_lines = [
            *rng.choices(lines, k=rng.randint(0, 9)),
            "A line on every single page",
        ]
        padded_lines = [
            rng.choice(["{}", " {}\r", "\t{}\x0b", "{}\xa0"]).format(line)
            for line in sampled_lines
        ]
        return "\n".join(
            rng.choice([line, line.upper()]) for line in padded_lines + padded_lines[:1]
        )

    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text() for _ in range(200)),
                generate_prose(0, 30_000),
            ],
            -5,
        )
    )
    rows += [rows[-2], (None, lines[0]), *3 * [(None, "only in rows that have no id")]]
    rows += [(900 + n, "\n".join(lines[-4:])) for n in range(3)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_lines", "holder", "shard"
    )
    deduped_df = dedupe_lines(docs_df, with_counts=True, **STRATEGY_OPTIONS[route])
    deduped_rows = deduped_df.collect()
    actual = [
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in deduped_rows
    ]
    assert_rows_equal(actual, plain.deduplicate_lines(rows))
    assert all(row.n_chars == len(row.text) for row in deduped_rows if row.n_dropped)
    assert all(
        deduped_rows[0][name] == name
        for name in (*CONFLICTING_COLUMNS, "holder", "shard")
    )
    assert ("Join" in get_physical_plan(deduped_df)) == (route == "sharded")


def test_hot_keys_use_broadcast_join_for_dropped_lines(
    spark, spark_settings, monkeypatch
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(keys, "HOT_ROWS", 50)
    footer = "\nA line on every single page"
    rows = 200 * [(None, "flood" + footer)] + [
        (n, generate_prose(n, 10) + footer) for n in range(20)
    ]
    deduped_df = dedupe_lines(
        documents(spark, rows), with_counts=True, **STRATEGY_OPTIONS["sharded"]
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped"),
        plain.deduplicate_lines(rows),
    )
    assert "BroadcastHashJoin" in get_physical_plan(deduped_df)


@pytest.mark.parametrize("route", STRATEGY_OPTIONS)
def test_empty_input_returns_no_rows_and_preserves_schema(spark, route):
    deduped_df = dedupe_lines(documents(spark, []), **STRATEGY_OPTIONS[route])
    assert deduped_df.dtypes == documents(spark, []).dtypes and deduped_df.isEmpty()
