"""SentencePiece encoding and decoding with a unigram model (Kudo, 2018).

Each text is segmented into the pieces with the highest total log score, using the Viterbi algorithm
over matches from a double-array trie. Out-of-vocabulary characters use byte fallback. Texts are not
normalised, so the round trip is lossless. The model, whose size depends only on the vocabulary, is
broadcast, and rows are never shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bankstrata.llm.batches import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    flatten_to_bytes,
    flatten_lists,
    map_slices,
)
from bankstrata.llm.documents import unique_column_name, text_or_empty
from bankstrata.llm.trie import DoubleArrayTrie
from bankstrata.llm.viterbi import Edges, find_best_path
from bankstrata.llm.word_cache import TEXT_SLICE_BYTES, WordCache

# SentencePiece's space marker, its decoded text for unknown IDs, and the penalty it subtracts from
# the lowest piece score for out-of-vocabulary characters.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
_FALLBACK_PENALTY = 10.0

_FALLBACK_ID = -1
# Limits lattice memory usage: in a run of spaces, a dozen or more pieces start at every character.
_WINDOW_CHARACTERS = 1 << 15


def encode_texts(
    rows: DataFrame, model: "UnigramModel", verify: bool = False
) -> DataFrame:
    """Add `token_ids` and, with `verify`, a `restored` flag for whether they decode to the input.

    Null text produces nulls, and empty text produces an empty array. Texts are never truncated.
    Ties between segmentations favour the longer final piece. Rows are encoded independently, so
    duplicates are preserved and empty input produces empty output. Existing columns with the same
    names are overwritten.
    """
    broadcast_model = rows.sparkSession.sparkContext.broadcast(model)
    fields = {"token_ids": "array<int>"} | ({"restored": "boolean"} if verify else {})

    def encode_batch(texts: pa.Array) -> pa.Array:
        columns = [broadcast_model.value.encode(texts)]
        if verify:
            columns.append(
                pc.equal(
                    broadcast_model.value.decode(columns[0]), texts.cast(pa.binary())
                )
            )
        return pa.StructArray.from_arrays(columns, list(fields))

    schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    encoded = map_slices(
        rows.sparkSession, encode_batch, text_or_empty(), schema, TEXT_SLICE_BYTES
    )
    encoded_col = unique_column_name(rows, "encoded")
    output_columns = {
        name: F.when(F.col("text").isNotNull(), F.col(encoded_col)[name])
        for name in fields
    }
    return (
        rows.withColumn(encoded_col, encoded)
        .withColumns(output_columns)
        .drop(encoded_col)
    )


def decode_tokens(rows: DataFrame, model: "UnigramModel") -> DataFrame:
    """Decode each row's `token_ids` into the `text` column.

    A null array decodes to null. Control IDs decode to an empty string, null and unknown IDs to
    `UNKNOWN_TEXT`, and byte pieces that form invalid UTF-8 to U+FFFD.
    """
    broadcast_model = rows.sparkSession.sparkContext.broadcast(model)
    decoded = map_slices(
        rows.sparkSession,
        lambda ids: broadcast_model.value.decode(ids),
        F.col("token_ids"),
        "binary",
    )
    text = F.when(
        F.col("token_ids").isNotNull(), F.make_valid_utf8(decoded.cast("string"))
    )
    return rows.withColumn("text", text)


class UnigramModel:
    """A unigram vocabulary with each piece's text and log score by ID, plus 256 byte fallback IDs."""

    def __init__(
        self,
        pieces: Mapping[int, tuple[str, float]],
        byte_ids: Sequence[int],
        control_ids: Sequence[int] = (),
    ) -> None:
        if len(set(byte_ids)) != 256:
            raise ValueError("Byte fallback needs a piece for each of the 256 bytes")
        # Match markers as spaces, so a literal marker in the input is preserved via byte fallback.
        piece_bytes = {
            i: text.replace(SPACE_MARKER, " ").encode()
            for i, (text, _) in pieces.items()
        }
        surfaces = piece_bytes | {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        surfaces |= dict.fromkeys(control_ids, b"")
        # Both lookup tables reserve their last entry for out-of-vocabulary values.
        table_size = max(surfaces) + 2
        self._surfaces = pa.array(
            [surfaces.get(i, UNKNOWN_TEXT.encode()) for i in range(table_size)]
        )
        scores = [score for _, score in pieces.values()]
        self.scores = np.full(table_size, min(scores, default=0.0) - _FALLBACK_PENALTY)
        self.scores[list(pieces)] = scores
        self._byte_ids = np.array(byte_ids, np.int32)
        self._trie = DoubleArrayTrie.build({text: i for i, text in piece_bytes.items()})
        # It is safe to split between two bytes that are never adjacent within a piece or character.
        self._cuts = np.tile(_is_character_start(np.arange(256)), 256)
        self._cuts[
            [a << 8 | b for text in piece_bytes.values() for a, b in pairwise(text)]
        ] = False

    @classmethod
    def from_file(cls, path: str) -> "UnigramModel":
        """Load a SentencePiece model file.

        BPE models store merge ranks instead of log probabilities, so their ranks are converted to
        log probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=str(path))
        all_ids = range(len(processor))
        special_token_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = [
            i for i in all_ids if not any(check(i) for check in special_token_checks)
        ]
        scores = np.array([processor.get_score(i) for i in ids])
        if np.all(scores % 1 == 0):
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(weights / weights.sum())
        pieces = {i: (processor.id_to_piece(i), score) for i, score in zip(ids, scores)}
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return cls(pieces, byte_ids, [i for i in all_ids if processor.is_control(i)])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs, prepending a space to non-empty texts."""
        data, offsets = flatten_to_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + sizes_to_offsets(is_nonempty)
        is_split_point = np.ones(len(data) + 1, bool)
        is_split_point[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        ids, id_offsets = flatten_lists(
            self._cache.encode(to_binary_array(data, split_points))
        )
        return to_list_array(ids, id_offsets[np.searchsorted(split_points, offsets)])

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes, removing one leading space if present."""
        ids, offsets = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        unknown_id = len(self._surfaces) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, byte_offsets = flatten_to_bytes(self._surfaces.take(lookup_ids))
        texts = to_binary_array(data, byte_offsets[offsets])
        trimmed = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), trimmed, texts)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._segment, max_bytes=24 << 20)

    def _segment(self, words: pa.BinaryArray) -> pa.ListArray:
        data, offsets = flatten_to_bytes(words)
        path = find_best_path(self._lattice(data, offsets), self.scores, len(data))
        # Emit one ID at the first byte of each piece, and one per byte for fallback characters.
        ids_by_byte = np.repeat(path.ids, path.ends - path.starts)
        emit_mask = ids_by_byte == _FALLBACK_ID
        ids_by_byte[emit_mask] = self._byte_ids[data[emit_mask]]
        emit_mask[path.starts] = True
        return to_list_array(
            ids_by_byte[emit_mask], sizes_to_offsets(emit_mask)[offsets]
        )

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Edges]:
        """Yield lattice edges per window for matching pieces and out-of-vocabulary characters."""
        char_offsets = np.append(np.flatnonzero(_is_character_start(data)), len(data))
        fallback_ends = np.zeros(len(data), np.int32)
        for window_start in range(0, len(char_offsets) - 1, _WINDOW_CHARACTERS):
            window = char_offsets[window_start : window_start + _WINDOW_CHARACTERS + 1]
            char_starts = window[:-1]
            fallback_ends[char_starts] = window[1:]
            limits = offsets[np.searchsorted(offsets, char_starts, "right")]
            edges = list(self._trie.matches(data, char_starts, limits))
            for starts, ends, _ in edges:
                fallback_ends[starts[fallback_ends[starts] == ends]] = 0
            fallback_starts = char_starts[fallback_ends[char_starts] > 0]
            edges.append(
                (
                    fallback_starts,
                    fallback_ends[fallback_starts],
                    np.full(len(fallback_starts), _FALLBACK_ID, np.int32),
                )
            )
            yield Edges(*map(np.concatenate, zip(*edges)))


def _is_character_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
