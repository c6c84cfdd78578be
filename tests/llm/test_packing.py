"""Tests for sequence packing against sequential best-fit decreasing and direct tokenizer output."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bankstrata.llm.best_fit import plan_runs
from bankstrata.llm.jobs import PACKING_TOKENIZER, tokenizer_file
from bankstrata.llm.packing import assemble_sequences, pack_documents, pack_pieces
from bankstrata.llm.tokens import TOKEN_DTYPE, tokenize_into_pieces
from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 9_000), "a " * 63, "a " * 64]),
    *2 * [(None, "twice")],
]


def get_contiguous_fills(placements) -> list[int]:
    """Return sorted sequence lengths from (sequence, offset, length) tuples, asserting no gaps."""
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 12)), st.integers(32, 40))
def test_plan_matches_sequential_best_fit(counts, capacity):
    placements = [
        (
            run.first_bin + i // run.per_bin,
            run.filled + i % run.per_bin * run.length,
            run.length,
        )
        for run in plan_runs(counts, capacity)
        for i in range(run.count)
    ]
    assert get_contiguous_fills(placements) == plain.best_fit_fills(
        list(Counter(counts).elements()), capacity
    )


def test_plan_size_is_bounded_for_trillions_of_items():
    counts = {length: 10**12 // length for length in range(1, 4_097)}
    runs = list(plan_runs(counts, 4_096))
    assert sum(run.count for run in runs) == sum(counts.values()) and len(runs) < 30_000


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    for doc_id, text in ROWS:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_DTYPE,
        )
        for piece, start in enumerate(range(0, len(token_ids), 64)):
            piece_tokens = token_ids[start : start + 64]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes())
            )
    docs_df = with_conflicting_columns(
        documents(spark, ROWS), "piece", "length", "token_ids"
    )
    assert_rows_equal(
        tokenize_into_pieces(docs_df, tokenizer_file(name), 64, 1), expected
    )


def test_packing_matches_reference_with_skewed_lengths_and_duplicate_rows(spark):
    pieces_df = spark.range(1_500).selectExpr(
        "if(id % 7 = 0, NULL, id div 2) AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 37, 1 + pmod(hash(id), 100)) AS length",
    )
    actual = pack_pieces(
        with_conflicting_columns(pieces_df, "lane", "offset", "first"), 100
    ).collect()
    assert_rows_equal([row[:3] for row in actual], pieces_df.collect())
    fills = get_contiguous_fills(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert fills == plain.best_fit_fills([row.length for row in actual], 100)
    assert all(
        actual[0][name] == name for name in (*CONFLICTING_COLUMNS, "lane", "first")
    )
    with pytest.raises(ValueError, match="between 1 and 99"):
        pack_pieces(pieces_df, 99)


def test_sequences_contain_each_piece_at_its_offset(spark):
    packed_df = pack_documents(
        documents(spark, ROWS), tokenizer_file(PACKING_TOKENIZER), 64, 1
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.token_ids[4 * piece.offset :].startswith(piece.token_ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        assert len(sequence.token_ids) <= 4 * 64
