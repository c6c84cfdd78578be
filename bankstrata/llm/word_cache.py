"""Cache token ids per distinct word, since a few frequent words make up most of a corpus."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bankstrata.llm.batches import iter_bounded_slices

# Larger text slices contain more duplicate words, so they need fewer cache lookups.
TEXT_SLICE_BYTES = 6 << 20

_WORD_SLICE_BYTES = 128 << 10


class WordCache:
    """LFU cache of `encode` results per word, limited to `max_bytes` between calls."""

    def __init__(
        self,
        encode: Callable[[pa.BinaryArray], pa.ListArray],
        max_bytes: int = 48 << 20,
    ) -> None:
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.empty(0, np.int32)

    @property
    def nbytes(self) -> int:
        return self._words.nbytes + self._ids.nbytes + self._uses.nbytes

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word."""
        dict_encoded = words.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        while len(self._uses) and self.nbytes > self._max_bytes:
            self._forget_rarer_half()
        return ids

    def _places(self, distinct_words: pa.BinaryArray) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any cache misses."""
        query_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(query_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[query_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            encoded = map(
                self._encode, iter_bounded_slices(new_words, _WORD_SLICE_BYTES)
            )
            self._ids = pa.concat_arrays([self._ids, *encoded])
            self._words = pa.concat_arrays([self._words, new_words])
            self._uses = np.append(self._uses, np.ones(len(misses), np.int32))
        return cache_indices

    def _forget_rarer_half(self) -> None:
        retained_indices = np.sort(
            np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        )
        self._words, self._ids = self._words.take(retained_indices), self._ids.take(
            retained_indices
        )
        # Decay the counts so the cache adapts when the corpus changes language.
        self._uses = (self._uses[retained_indices] + 1) // 2
