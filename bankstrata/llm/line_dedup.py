"""Line-level deduplication: keep each boilerplate line in only one of the documents sharing it.

Documents probe a `line_index` instead of being joined to a table of lines. An index within the size
limit is broadcast, so no text is shuffled. A larger index stays sharded, and the probes are
shuffled to the matching shards.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.columns import column
from bankstrata.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    flatten_lists,
    split_lines,
    map_slices,
    offsets_to_segment_ids,
)
from bankstrata.llm.documents import (
    document_key,
    unique_column_name,
    text_or_empty,
    replace_text,
)
from bankstrata.llm.line_index import (
    BYTES_PER_LINE,
    LineIndex,
    Shard,
    build_line_index,
    hash_lines,
    line_hashes_column,
    extract_hashes,
    holder,
)
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.keys import hot_keys
from bankstrata.scratch import materialise

MIN_CHARS = 20
MIN_DOCUMENTS = 3

_RESULT_SCHEMA = "kept string, n_lines long, n_dropped long"


def dedupe_lines(
    docs_df: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    *,
    with_counts: bool = False,
    max_broadcast_bytes: int = 64 << 20,
    probes_per_task: int = 1_000_000,
) -> DataFrame:
    """Remove each boilerplate line from all documents except the largest `doc_id` containing it.

    Texts are split on newlines. For comparison, lines are normalised by trimming ASCII whitespace
    and lowercasing A to Z. A normalised line is boilerplate if it has at least `min_chars` code
    points and occurs in at least `min_documents` rows. Remaining lines are rejoined with newlines.

    Null and empty texts count as one empty line and are unchanged. Every row counts as a document,
    and all rows tied for the largest id keep the line; null ids sort lowest. No rows are added or
    removed. `n_chars` is updated, and other columns pass through. `with_counts` adds `n_lines`
    (before deduplication) and `n_dropped`, overwriting any existing columns with those names.
    """
    index = build_line_index(docs_df, min_chars)
    result_col = unique_column_name(docs_df, "outcome")
    if index.lines * BYTES_PER_LINE <= max_broadcast_bytes:
        probed_df = _dedupe_with_broadcast(docs_df, index, min_documents, result_col)
    else:
        probed_df = _dedupe_with_shuffle(
            docs_df, index, min_documents, result_col, probes_per_task
        )
    cleaned_df = replace_text(probed_df, F.col(result_col).kept)
    if with_counts:
        cleaned_df = cleaned_df.withColumns(
            {n: F.col(result_col)[n] for n in ("n_lines", "n_dropped")}
        )
    return cleaned_df.drop(result_col)


def _dedupe_with_broadcast(
    docs_df: DataFrame, index: LineIndex, min_documents: int, result_col: str
) -> DataFrame:
    shards_by_id = {
        row["shard"]: Shard(row) for row in index.table.toArrow().to_pylist()
    }
    broadcast_shards = docs_df.sparkSession.sparkContext.broadcast(shards_by_id)
    num_shards = index.shards
    min_chars = index.min_chars

    def drop_lines(documents: pa.StructArray) -> pa.Array:
        doc_ids, texts = documents.flatten()
        lines, offsets = split_lines(texts)
        line_indices, hashes = hash_lines(lines, min_chars)
        line_doc_ids = doc_ids.to_numpy()[offsets_to_segment_ids(offsets)[line_indices]]
        shard_ids = hashes.view(np.int64)[:, 0] % num_shards
        drop_mask = np.zeros(len(lines), bool)
        for shard_id, shard in broadcast_shards.value.items():
            in_shard = np.flatnonzero(shard_ids == shard_id)
            drop_mask[line_indices[in_shard]] = shard.drops(
                hashes[in_shard], line_doc_ids[in_shard], min_documents
            )
        return _build_result(lines, offsets, drop_mask)

    document = F.struct(holder().alias("id"), text_or_empty().alias("text"))
    return docs_df.withColumn(
        result_col,
        map_slices(docs_df.sparkSession, drop_lines, document, _RESULT_SCHEMA),
    )


def _dedupe_with_shuffle(
    docs_df: DataFrame,
    index: LineIndex,
    min_documents: int,
    result_col: str,
    probes_per_task: int,
) -> DataFrame:
    def drop_lines(documents: pa.StructArray) -> pa.Array:
        line_numbers, texts = documents.flatten()
        (line_numbers, number_offsets), (lines, offsets) = flatten_lists(
            line_numbers
        ), split_lines(texts)
        drop_mask = np.zeros(len(lines), bool)
        drop_mask[
            offsets[offsets_to_segment_ids(number_offsets)] + line_numbers.to_numpy()
        ] = True
        return _build_result(lines, offsets, drop_mask)

    key_col = unique_column_name(docs_df, "key")
    drops_col = unique_column_name(docs_df, "lost")
    line_hashes = line_hashes_column(docs_df, index.min_chars).alias("lines")
    doc_lines_df = docs_df.select(
        document_key().alias("key"), holder().alias("holder"), line_hashes
    )
    # Combine duplicate rows map-side; otherwise all their probes would land in the same tasks.
    agg_exprs = F.first("lines").alias("lines"), F.count("*").alias("rows")
    hashed_df = materialise(doc_lines_df.groupBy("key", "holder").agg(*agg_exprs))
    drops_df = _find_lines_to_drop(
        hashed_df, index, min_documents, probes_per_task
    ).toDF(key_col, drops_col)
    skewed_keys = hot_keys(
        hashed_df.withColumnRenamed("key", key_col), [key_col], "rows"
    )
    document = F.struct(drops_col, text_or_empty().alias("text"))
    result = map_slices(
        docs_df.sparkSession, drop_lines, document, _RESULT_SCHEMA
    ).alias(result_col)
    joined_df = join_lookup(
        docs_df.withColumn(key_col, document_key()),
        materialise(drops_df),
        [key_col],
        hot=skewed_keys,
    )
    return joined_df.select(*map(column, docs_df.columns), result)


def _find_lines_to_drop(
    hashed_df: DataFrame, index: LineIndex, min_documents: int, probes_per_task: int
) -> DataFrame:
    """Return the line numbers to drop per document key, replicating hot shards across tasks."""

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(probes), bool)
        for row in shard.to_pylist():
            drop_mask = Shard(row).drops(
                extract_hashes(probes), probes["holder"].to_numpy(), min_documents
            )
        return probes.select(["key", "number"]).filter(drop_mask)

    shard_id = F.pmod("high", F.lit(index.shards))
    probes_df = hashed_df.select("key", "holder", F.inline("lines")).withColumn(
        "shard", shard_id
    )
    counts_df = materialise(probes_df.groupBy("shard").count())
    num_replicas = F.ceil(F.col("count") / probes_per_task)
    salted_probes_df = join_lookup(
        probes_df, counts_df, ["shard"], hot=hot_keys(counts_df, ["shard"], "count")
    ).withColumn("copy", F.pmod(F.xxhash64("key", "number"), num_replicas))
    replicas_df = index.table.join(counts_df, "shard").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )
    return (
        salted_probes_df.drop("count", "is_first")
        .groupBy("shard", "copy")
        .cogroup(replicas_df.drop("count").groupBy("shard", "copy"))
        .applyInArrow(probe_shard, probes_df.select("key", "number").schema)
        .groupBy("key")
        .agg(F.collect_set("number"))
    )


def _build_result(
    lines: pa.Array, offsets: np.ndarray, drop_mask: np.ndarray
) -> pa.StructArray:
    kept_offsets = sizes_to_offsets(~drop_mask)[offsets]
    cleaned_texts = pc.binary_join(
        to_list_array(lines.filter(~drop_mask), kept_offsets), "\n"
    )
    counts = np.diff(offsets), np.diff(offsets - kept_offsets)
    return pa.StructArray.from_arrays(
        [cleaned_texts, *counts], ["kept", "n_lines", "n_dropped"]
    )
