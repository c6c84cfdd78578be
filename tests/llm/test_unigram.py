"""Tests for SentencePiece encoding against a reference Viterbi search, and for lossless round trips."""

import struct
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from bankstrata.llm import unigram
from bankstrata.llm.jobs import PIECE_MODEL, tokenizer_file
from bankstrata.llm.trie import DoubleArrayTrie
from bankstrata.llm.unigram import (
    UNKNOWN_TEXT,
    UnigramModel,
    decode_tokens,
    encode_texts,
)
from bankstrata.llm.word_cache import WordCache
from bankstrata.session import small_frame
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_file(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


@settings(deadline=None, database=None)
@given(
    st.sets(st.text("ab\x00ÿ", min_size=1, max_size=4)), st.text("ab\x00ÿ", max_size=12)
)
def test_trie_matches_brute_force_substring_search(keys, text):
    entries = {key.encode("latin-1"): value for value, key in enumerate(keys)}
    data, size = text.encode("latin-1"), len(text)
    actual = DoubleArrayTrie.build(entries).matches(
        np.frombuffer(data, np.uint8), np.arange(size), np.full(size, size)
    )
    spans = [
        (a, b)
        for a in range(size)
        for b in range(a + 1, size + 1)
        if data[a:b] in entries
    ]
    expected = [(a, b, entries[data[a:b]]) for a, b in spans]
    assert sorted(match for group in actual for match in zip(*group)) == expected


def test_encode_finds_highest_scoring_segmentation(model, library):
    scores = {library.id_to_piece(i): model.scores[i] for i in range(259, len(library))}
    texts = [
        generate_prose(1, 200),
        "The  quick brown   fox's über-naïve 王 =====",
        "a" * 300,
    ]
    texts = [text.replace("\n", " ") for text in texts]
    for text, token_ids in zip(texts, model.encode(pa.array(texts)).to_pylist()):
        normalised, best_scores = f" {text}".replace(" ", "▁"), [0.0]
        for end in range(1, len(normalised) + 1):
            starts = range(max(0, end - 16), end)
            best_scores.append(
                max(
                    best_scores[s] + scores.get(normalised[s:end], -np.inf)
                    for s in starts
                )
            )
        assert model.scores[token_ids].sum() == pytest.approx(
            best_scores[-1], rel=1e-12
        )
        assert library.decode(token_ids) == text


@pytest.mark.parametrize("window", [1, 7, 100])
def test_token_ids_are_independent_of_window_size(model, window, monkeypatch):
    repetitive_texts = [" " * 500 + "x", "a" * 301, "=" * 200 + "王é" * 90, "ha" * 150]
    texts = pa.array([*EDGE_CASE_TEXTS[1:], generate_prose(3, 100), *repetitive_texts])
    expected = model.encode(texts)
    monkeypatch.setattr(unigram, "_WINDOW_CHARACTERS", window)
    assert UnigramModel.from_file(tokenizer_file(PIECE_MODEL)).encode(texts) == expected


def test_lattice_memory_is_bounded_for_long_character_run(model, monkeypatch):
    monkeypatch.setattr(unigram, "_WINDOW_CHARACTERS", 500)
    text = " " * 30_000 + "x"
    tracemalloc.start()
    try:
        token_ids = model.encode(pa.array([text]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert model.decode(token_ids).to_pylist() == [text.encode()]
    assert peak_bytes < 100 * len(text)


def serialize_unigram_model(processor, scores) -> bytes:
    """Serialize the processor's vocabulary as a unigram model protobuf with the given scores."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(i: int) -> bytes:
        piece_type = (
            1
            + processor.is_unknown(i)
            + 2 * processor.is_control(i)
            + 5 * processor.is_byte(i)
        )
        text_field = encode_field(1, processor.id_to_piece(i).encode())
        return encode_field(
            1, text_field + struct.pack("<BfBB", 0x15, scores[i], 0x18, piece_type)
        )

    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    whitespace_preserving_normaliser = encode_field(
        3, encode_field(1, b"identity") + b"\x20\x00"
    )
    pieces = b"".join(map(encode_piece, range(len(processor))))
    return pieces + unigram_with_byte_fallback + whitespace_preserving_normaliser


def test_unigram_token_ids_match_sentencepiece(model, library, tmp_path):
    path = tmp_path / "unigram.model"
    # Round scores to multiples of 1/64 so that sums are also exact in SentencePiece's float32.
    path.write_bytes(serialize_unigram_model(library, np.round(64 * model.scores) / 64))
    texts = [*EDGE_CASE_TEXTS[1:-1], *(generate_prose(seed, 100) for seed in range(50))]
    texts += [" " * 1_001 + "x", "a" * 999, "=" * 700, "ha" * 400]
    actual = UnigramModel.from_file(path).encode(pa.array(texts)).to_pylist()
    assert actual == SentencePieceProcessor(model_file=str(path)).encode(
        texts, num_threads=1
    )


def test_prefers_best_path_over_longest_match_and_falls_back_to_bytes():
    piece_scores = {
        "▁": -1,
        "▁ab": -2,
        "▁a": -2,
        "bc": -2,
        "c": -9,
        "x": -1,
        "xx": -2,
        "éé": -1,
    }
    small_model = UnigramModel(dict(enumerate(piece_scores.items(), 256)), range(256))
    piece_ids = dict(zip(piece_scores, range(256, 300)))
    assert small_model.encode(pa.array(["abc", "xxx", "", "ééé\n"])).to_pylist() == [
        [piece_ids["▁a"], piece_ids["bc"]],
        [piece_ids["▁"], piece_ids["x"], piece_ids["xx"]],
        [],
        [piece_ids["▁"], 0xC3, 0xA9, piece_ids["éé"], 10],
    ]
    with pytest.raises(ValueError, match="256"):
        UnigramModel({}, range(255))


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.text(), min_size=1, max_size=4))
def test_encode_and_decode_round_trip(model, texts):
    decoded = model.decode(model.encode(pa.array(texts, pa.string())))
    assert decoded.cast(pa.string()).to_pylist() == texts


def test_word_cache_is_correct_and_respects_size_limit():
    def encode_as_bytes(words):
        return pa.array(
            [list(word) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_as_bytes, max_bytes=2_000)
    for seed in range(5):
        words = pa.array(generate_prose(seed, 300).encode().split())
        assert cache.encode(words) == encode_as_bytes(words)
        assert 0 < cache.nbytes <= 2_000


def test_edge_case_long_and_duplicate_rows_round_trip(spark):
    model = UnigramModel.from_file(tokenizer_file(PIECE_MODEL))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(2, 60_000), "王" * 50_000]),
        *2 * [(None, "twice")],
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "token_ids", "encoded")
    encoded_df = encode_texts(docs_df, model, verify=True)
    actual = decode_tokens(encoded_df.drop("text"), model).collect()
    assert_rows_equal([(row.doc_id, row.text) for row in actual], rows)
    for row in actual:
        assert row.restored is (None if row.text is None else True)
        assert bool(row.token_ids) == bool(row.text)
        assert all(row[name] == name for name in (*CONFLICTING_COLUMNS, "encoded"))
    assert encode_texts(docs_df.limit(0), model).isEmpty()


def test_decode_handles_control_invalid_and_null_ids(spark):
    small_model = UnigramModel({256: ("▁hi", -1.0)}, range(256), control_ids=[257])
    cases = [
        ([257, 256, 256, 257], "hi hi"),
        ([0xC3], "\ufffd"),
        ([], ""),
        (None, None),
    ]
    cases.append(([256, None, -5, 999], "hi" + 3 * UNKNOWN_TEXT))
    tokens_df = small_frame(spark, [case[:1] for case in cases], "token_ids array<int>")
    assert_rows_equal(decode_tokens(tokens_df, small_model), cases)
