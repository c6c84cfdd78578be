"""Detect near-duplicate documents with SimHash (Charikar, 2002).

Texts are read once to compute fingerprints. Fingerprints are deduplicated before the search, so
exact copies add no search cost. `popcount_join` builds edges between the distinct fingerprints, and
each connected component forms a near-duplicate group.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bankstrata.functions.columns import column
from bankstrata.llm.batches import (
    sizes_to_offsets,
    flatten_to_bytes,
    map_slices,
    offsets_to_segment_ids,
    split_words,
)
from bankstrata.llm.documents import document_key, unique_column_name, text_or_empty
from bankstrata.llm.popcount_join import find_spanning_edges
from bankstrata.operators.graph import component_roots
from bankstrata.operators.joins import join_lookup, select_join_keys, rows_for_keys
from bankstrata.operators.keys import hot_keys
from bankstrata.operators.ordered import top_per_group
from bankstrata.scratch import materialise, materialise_observed

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id` (its group's lowest ID).

    Documents are linked if their fingerprints have a Hamming distance of at most `max_distance`,
    and groups are the connected components. Words are split on ASCII whitespace, and ASCII letters
    are lowercased. Texts are not truncated; one shorter than a shingle forms a single shingle. Null
    and blank texts have fingerprint 0 and are linked normally. Duplicate rows are preserved. Rows
    with a null ID are also grouped, and a group with only null IDs has a null `component_id`. Other
    columns are ignored.
    """
    return _with_groups(
        _compute_fingerprints(docs, shingle_words), max_distance
    ).select(
        "key.doc_id", "fingerprint", F.col("first.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the lowest ID is kept, with nulls last. Ties are broken by a hash of the text, then
    by the remaining columns. Empty input produces empty output. The keys to drop are broadcast if
    there are few enough; otherwise the documents are shuffled once.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    by_key = _with_groups(fingerprints_df, max_distance).groupBy("key")
    key_stats_df = by_key.agg(
        F.expr("bool_or(key != first.key) AS goes"), F.count("*").alias("rows")
    )
    duplicate_keys_df, metrics = materialise_observed(
        key_stats_df.filter("goes OR rows > 1"),
        count=F.count("*"),
        repeated=F.count_if(~F.col("goes")),
    )
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    keyed_df = docs.withColumn(key_col, document_key())
    duplicate_keys_df = duplicate_keys_df.withColumnRenamed("key", key_col)
    deduplicated_df = keyed_df.join(
        select_join_keys(duplicate_keys_df, [key_col], metrics["count"]),
        key_col,
        "left_anti",
    )
    if metrics["repeated"]:
        tied_df = rows_for_keys(
            keyed_df, duplicate_keys_df.filter("NOT goes"), key_col, metrics["repeated"]
        )
        tiebreakers = [
            column(name).cast("string") for name in docs.columns if name != "text"
        ]
        deduplicated_df = deduplicated_df.unionByName(
            top_per_group(tied_df, [key_col], tiebreakers, 1, rank_col).drop(rank_col)
        )
    return deduplicated_df.drop(key_col)


def fingerprints_of(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words, word_offsets = split_words(pc.ascii_lower(texts))
    data, byte_offsets = flatten_to_bytes(words)
    joined_words = np.insert(data, byte_offsets[1:], ord(" ")).tobytes()
    word_starts = byte_offsets + np.arange(len(byte_offsets))

    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_offsets = sizes_to_offsets(shingle_counts)
    text_indices = offsets_to_segment_ids(shingle_offsets)
    start_word = (
        np.arange(len(text_indices)) + (word_offsets - shingle_offsets)[text_indices]
    )
    end_word = np.minimum(start_word + shingle_words, word_offsets[text_indices + 1])
    spans = map(
        slice,
        memoryview(word_starts[start_word]),
        memoryview(word_starts[end_word] - 1),
    )
    hash_iter = map(
        xxh64_intdigest, map(joined_words.__getitem__, spans), repeat(_SEED)
    )
    hashes = np.fromiter(hash_iter, np.uint64, len(text_indices))

    # Count set bits one byte position at a time, using a per-text histogram of byte values.
    majority_bits = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histogram = np.bincount(
            text_indices * 256 + byte, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority_bits.append(2 * (histogram @ _BITS_OF_BYTE) > shingle_counts[:, None])
    return pa.array(np.packbits(np.hstack(majority_bits)).view(np.int64))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle must have at least one word")
    compute_simhash = partial(fingerprints_of, shingle_words=shingle_words)
    fingerprint = map_slices(
        docs.sparkSession, compute_simhash, text_or_empty(), "long"
    )
    return materialise(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )


def _with_groups(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Add a `first` column identifying the canonical document of each row's group."""
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_df = materialise(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("own"), F.count("*").alias("copies")
        )
    )
    roots_df = component_roots(find_spanning_edges(distinct_df, max_distance)).toDF(
        "fingerprint", "root"
    )
    canonical_df = (
        roots_df.join(distinct_df, "fingerprint")
        .groupBy("root")
        .agg(F.min("own").alias("first"))
    )
    components_df = join_lookup(roots_df, materialise(canonical_df), ["root"])
    duplicates_df = materialise(
        distinct_df.join(components_df, "fingerprint", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .select("fingerprint", "copies", F.coalesce("first", "own").alias("first"))
    )
    hot_fingerprints = hot_keys(duplicates_df, ["fingerprint"], "copies")
    joined_df = join_lookup(
        fingerprints_df, duplicates_df, ["fingerprint"], hot=hot_fingerprints
    )
    return joined_df.withColumn("first", F.coalesce("first", sort_key))
