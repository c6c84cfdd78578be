"""Compute exact statistics over full texts for quality scoring."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bankstrata.llm.batches import (
    flatten_to_bytes,
    split_lines,
    offsets_to_segment_ids,
    sum_segments,
    split_words,
)

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
    "n_stutters",
)


def statistics_of(texts: pa.Array) -> pa.StructArray:
    """Compute the `STATISTICS` for each text.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Blank lines are
    ignored; a line is a duplicate if it equals an earlier one. `n_repeat_words` counts words in any
    n-gram of length `WINDOW_WORDS` that occurs more than once in the text. `n_stutters` counts words
    equal to the preceding word. Uppercase and punctuation counts cover ASCII only.
    """
    words, word_offsets = split_words(texts)
    lines, line_offsets = split_lines(texts)
    data, byte_offsets = flatten_to_bytes(texts)
    raw_bytes = data.tobytes()
    word_codes = _dictionary_encode_per_text(words, word_offsets)

    def count_characters(characters: str) -> np.ndarray:
        mask = raw_bytes.translate(
            bytes(chr(byte) in characters for byte in range(256))
        )
        return np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), byte_offsets)
        )

    is_nonblank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    is_duplicate = is_nonblank.copy()
    is_duplicate[
        np.unique(_dictionary_encode_per_text(lines, line_offsets), return_index=True)[
            1
        ]
    ] = False
    columns = [
        np.diff(word_offsets),
        sum_segments(pc.utf8_length(words).to_numpy(), word_offsets),
        count_characters(SYMBOLS),
        sum_segments(is_duplicate, line_offsets),
        sum_segments(_in_repeated_window(word_codes), word_offsets),
        sum_segments(is_nonblank, line_offsets),
        count_characters(string.ascii_uppercase),
        count_characters(string.punctuation),
        sum_segments(np.diff(word_codes, prepend=-1) == 0, word_offsets),
    ]
    return pa.StructArray.from_arrays(columns, STATISTICS)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Encode values as integers below `len(values)`, with one code per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _dictionary_encode_per_text(values: pa.Array, offsets: np.ndarray) -> np.ndarray:
    return _dictionary_encode(
        pa.array(
            offsets_to_segment_ids(offsets) * len(values) + _dictionary_encode(values)
        )
    )


def _in_repeated_window(word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a repeated n-gram of length `WINDOW_WORDS`.

    N-grams are extended one word at a time, pruning those that no longer repeat. Word codes are
    not shared between texts, so an n-gram that crosses a text boundary never repeats.
    """
    starts = np.arange(len(word_codes))
    ngram_codes = word_codes
    for width in range(1, WINDOW_WORDS):
        can_extend = (np.bincount(ngram_codes)[ngram_codes] > 1) & (
            starts + width < len(word_codes)
        )
        starts = starts[can_extend]
        ngram_codes = _dictionary_encode(
            pa.array(
                ngram_codes[can_extend] * len(word_codes) + word_codes[starts + width]
            )
        )
    starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    is_repeated = np.zeros(len(word_codes), bool)
    for offset in range(WINDOW_WORDS):
        is_repeated[starts + offset] = True
    return is_repeated
