"""Tokenize documents into chunks of token IDs using a `tokenizers` file."""

from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bankstrata.llm.batches import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    flatten_lists,
    map_slices,
    offsets_to_segment_ids,
    split_words,
)
from bankstrata.llm.documents import text_or_empty
from bankstrata.llm.word_cache import TEXT_SLICE_BYTES, WordCache

# Token IDs are stored as little-endian uint32, the format that training data loaders memory-map.
TOKEN_DTYPE = np.dtype("<u4")

_SPACING_PROBE = " It's  a\ttest,\r\nof 12\x0b3 spaced\x0c. words \n"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, chunk_size: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split into chunks of at most `chunk_size` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset), `length` and
    `token_ids` (the raw bytes of a `TOKEN_DTYPE` array). A null or empty text produces only
    `eos_id`. Each row is treated as a document, even if its ID is null or duplicated. Other columns
    are ignored.
    """
    if chunk_size < 1:
        raise ValueError("A piece must hold at least one token")
    encoder = _Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_and_chunk(texts: pa.Array) -> pa.Array:
        ids, offsets = broadcast_encoder.value.encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id).astype(TOKEN_DTYPE)
        offsets = offsets + np.arange(len(offsets))
        chunk_offsets = sizes_to_offsets(-(-np.diff(offsets) // chunk_size))
        text_indices = offsets_to_segment_ids(chunk_offsets)
        starts = (
            offsets[text_indices]
            + (np.arange(len(text_indices)) - chunk_offsets[text_indices]) * chunk_size
        )
        chunks = to_binary_array(
            ids, np.append(starts, len(ids)) * TOKEN_DTYPE.itemsize
        )
        return to_list_array(chunks, chunk_offsets)

    chunks = map_slices(
        docs.sparkSession,
        tokenize_and_chunk,
        text_or_empty(),
        "array<binary>",
        TEXT_SLICE_BYTES,
    )
    return (
        docs.select("doc_id", chunks.alias("pieces"))
        .select("doc_id", F.posexplode("pieces").alias("piece", "token_ids"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("long") * chunk_size).alias("start"),
            (F.octet_length("token_ids") / TOKEN_DTYPE.itemsize)
            .cast("long")
            .alias("length"),
            "token_ids",
        )
    )


class _Encoder:
    """A tokenizer loaded once per worker. Encodes word by word if it ignores whitespace."""

    def __init__(self, definition: str) -> None:
        self._definition = definition

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the per-text offsets."""
        if self._ignores_spacing:
            words, word_offsets = split_words(texts)
            ids, offsets = flatten_lists(self._cache.encode(words.cast(pa.binary())))
            return ids.to_numpy(), offsets[word_offsets]
        id_arrays = [np.array(self._ids(text), np.int32) for text in texts.to_pylist()]
        return np.concatenate(id_arrays), sizes_to_offsets(
            np.array([len(ids) for ids in id_arrays])
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        return self._ids(_SPACING_PROBE) == list(
            chain(*map(self._ids, _SPACING_PROBE.split()))
        )

    @cached_property
    def _cache(self) -> WordCache:
        tokenizer = self._tokenizer

        def encode_words(words: pa.BinaryArray) -> pa.ListArray:
            texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            encoding = tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            token_counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(texts)
            )
            return to_list_array(
                np.array(encoding.ids, np.int32), sizes_to_offsets(token_counts)
            )

        return WordCache(encode_words)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids
