"""A sharded perfect hash index of lines shared between documents, backed by compact arrays.

Each normalised line is identified by a 128-bit hash. The first half selects a shard, whose minimal
perfect hash gives a slot. Three arrays store, per slot, the second half as a fingerprint, the
document frequency and the largest document id: 21 bytes per line, regardless of line length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from bankstrata.llm.batches import (
    to_list_array,
    flatten_to_bytes,
    split_lines,
    map_slices,
    offsets_to_segment_ids,
)
from bankstrata.llm.documents import text_or_empty
from bankstrata.llm.perfect_hash import PerfectHash
from bankstrata.scratch import materialise, materialise_counted

BYTES_PER_LINE = 21

_MIN_SHARDS = 16
# Storage dtype of each array in a shard.
_ARRAY_DTYPES = {
    "levels": "<i8",
    "words": "<u8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "owners": "<i8",
}


class LineIndex(NamedTuple):
    """A table with one row per non-empty shard, plus the metadata needed to probe it."""

    table: DataFrame
    shards: int
    lines: int
    min_chars: int


class Shard:
    """A shard deserialised from one row of the index table."""

    def __init__(self, row: dict[str, bytes]) -> None:
        arrays = [
            np.frombuffer(row[name], dtype) for name, dtype in _ARRAY_DTYPES.items()
        ]
        self._hash = PerfectHash(*arrays[:2])
        self._fingerprints, self._counts, self._owners = arrays[2:]

    def drops(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Flag lines that occur in at least `min_documents` and are owned by another document."""
        slots = self._hash.slots(hashes)
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == hashes[:, 1])
        return (
            is_indexed
            & (self._counts[slots] >= min_documents)
            & (self._owners[slots] != doc_ids)
        )


def build_line_index(
    docs_df: DataFrame, min_chars: int, lines_per_shard: int = 200_000
) -> LineIndex:
    """Compute and index the document frequency of each distinct line of at least `min_chars`.

    Lines found in only one document are not stored; a failed fingerprint check identifies them.
    With map-side aggregation, even a line in every document is shuffled only once per task.
    """
    doc_lines_df = docs_df.select(
        holder().alias("holder"), line_hashes_column(docs_df, min_chars).alias("lines")
    )
    counts_df = (
        doc_lines_df.select("holder", F.inline("lines"))
        .filter("is_first")
        .groupBy("high", "low")
        .agg(F.count("*").alias("count"), F.max("holder").alias("owner"))
    )
    duplicates_df, num_lines = materialise_counted(counts_df.filter("count > 1"))
    num_shards = max(_MIN_SHARDS, -(-num_lines // lines_per_shard))
    schema = ", ".join(["shard long", *(f"{name} binary" for name in _ARRAY_DTYPES)])
    by_shard = duplicates_df.withColumn(
        "shard", F.pmod("high", F.lit(num_shards))
    ).groupBy("shard")
    return LineIndex(
        materialise(by_shard.applyInArrow(_build_shard, schema)),
        num_shards,
        num_lines,
        min_chars,
    )


def holder() -> Column:
    """Return `doc_id` as a long, mapping null to the minimum value."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))


def line_hashes_column(docs_df: DataFrame, min_chars: int) -> Column:
    """Return the number, hash and first-in-document flag of each line of at least `min_chars`."""

    def compute_line_hashes(texts: pa.Array) -> pa.Array:
        lines, offsets = split_lines(texts)
        line_indices, hashes = hash_lines(lines, min_chars)
        doc_indices, (high, low) = (
            offsets_to_segment_ids(offsets)[line_indices],
            hashes.view(np.int64).T,
        )
        order = np.lexsort((low, high, doc_indices))
        is_first = np.ones(len(line_indices), bool)
        is_first[order[1:]] = np.diff(np.stack([doc_indices, high, low])[:, order]).any(
            axis=0
        )
        fields = {
            "number": line_indices - offsets[doc_indices],
            "high": high,
            "low": low,
            "is_first": is_first,
        }
        line_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return to_list_array(line_structs, np.searchsorted(line_indices, offsets))

    return_type = (
        "array<struct<number: long, high: long, low: long, is_first: boolean>>"
    )
    return map_slices(
        docs_df.sparkSession, compute_line_hashes, text_or_empty(), return_type
    )


def hash_lines(lines: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Normalise lines and return the indices and hashes of those with at least `min_chars`."""
    normalised = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
    line_indices = np.flatnonzero(pc.utf8_length(normalised).to_numpy() >= min_chars)
    data, offsets = flatten_to_bytes(normalised)
    spans = map(
        slice, offsets[line_indices].tolist(), offsets[line_indices + 1].tolist()
    )
    digests = b"".join(map(xxh3_128_digest, map(data.data.__getitem__, spans)))
    return line_indices, np.frombuffer(digests, "<u8").reshape(-1, 2)


def extract_hashes(lines: pa.Table) -> np.ndarray:
    """Stack the `high` and `low` columns into the hash format returned by `hash_lines`."""
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    hashes = extract_hashes(lines)
    perfect_hash = PerfectHash.build(hashes)
    slot_order = np.argsort(perfect_hash.slots(hashes))
    counts = np.minimum(
        lines["count"].to_numpy(), np.iinfo(_ARRAY_DTYPES["counts"]).max
    )
    slot_arrays = [
        values[slot_order]
        for values in (hashes[:, 1], counts, lines["owner"].to_numpy())
    ]
    arrays = zip(
        _ARRAY_DTYPES.items(),
        [perfect_hash.level_words, perfect_hash.words, *slot_arrays],
    )
    serialised = {
        name: [values.astype(dtype).tobytes()] for (name, dtype), values in arrays
    }
    return pa.table({"shard": lines["shard"][:1], **serialised})
