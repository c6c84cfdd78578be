"""Exact top-k maximum inner product search, with vectors partitioned by norm.

Vectors are range-partitioned by norm into segments. The highest-norm vectors provide an initial
score threshold for each query, which is then routed only to segments whose norms are large enough
to meet it. Each task searches one segment for one block of queries (see `norm_buckets`), so neither
input has to fit in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from bankstrata.llm.batches import flatten_lists, ship_code
from bankstrata.llm.norm_buckets import TOLERANCE, Vectors, search
from bankstrata.operators.ordered import top_per_group
from bankstrata.scratch import materialise, materialise_counted

_SEED_ROWS = 1_024
# Upper bound on the squared norm that ensures no inner product overflows.
_MAX_SQUARED_NORM = {"long": 9e18, "double": 1e308}


def find_top_k_inner_products(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    segment_rows: int = 8_192,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return each query's top `k` items by inner product as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need an integer `vec_id` and an `embedding`; other columns are ignored. Scores are
    exact longs if both embeddings are integral, and doubles otherwise. Ties are broken by lowest
    ID. With `skip_own`, the item with the same ID as the query is excluded. A query returns fewer
    than `k` rows, possibly none, if there are not enough items.

    Rows are excluded if the ID or vector is null, the vector contains a null or non-finite value,
    or its norm is too large for the score type. Duplicate IDs are resolved by keeping the
    lexicographically smallest vector. Vectors with fewer dimensions are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = items.sparkSession
    ship_code(spark)
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (items, queries)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    items, item_count = materialise_counted(_prepare_vectors(items, score_type))
    norm_order = F.desc("length"), F.col("id")
    # Range boundaries are sampled, so materialise the result to give both plans the same segments.
    partitioned_df = items.repartitionByRange(
        item_count // segment_rows + 1, *norm_order
    )
    items = materialise(partitioned_df.withColumn("segment", F.spark_partition_id()))
    seeds = items.orderBy(*norm_order).limit(max(_SEED_ROWS, k + 1))
    routed_df = _with_score_thresholds(
        _prepare_vectors(queries, score_type), items, seeds, k, skip_own, block_rows
    )
    routed_df, query_count = materialise_counted(routed_df)
    block_count = query_count // block_rows + 1

    def search_segment(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        query_vectors, item_vectors = _to_vectors(query_table, item_table)
        top_matches, _ = search(
            item_vectors, query_vectors, query_table["bar"].to_numpy(), k, skip_own
        )
        columns = [
            query_vectors.ids[top_matches.query_rows],
            top_matches.ids,
            top_matches.scores,
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    replicated_queries_df = routed_df.withColumn(
        "block", F.pmod(F.hash("id"), F.lit(block_count))
    ).withColumn("segment", F.explode(F.sequence(F.lit(0), "last_segment")))
    replicated_items_df = items.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
    )
    candidates_df = (
        replicated_queries_df.groupBy("segment", "block")
        .cogroup(replicated_items_df.groupBy("segment", "block"))
        .applyInArrow(search_segment, f"query_id long, vec_id long, score {score_type}")
    )
    ranked_df = top_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame, element_type: str) -> DataFrame:
    """Drop invalid vectors, deduplicate by `id` and add each vector's L2 norm as `length`."""
    squared_norm = F.reduce(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    vectors_df = df.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast(f"array<{element_type}>").alias("vector"),
    )
    # The norm check also drops nulls and NaNs: nulls propagate, and NaN compares above any number.
    valid_df = vectors_df.filter(
        F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM[element_type])
    )
    deduplicated_df = valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    return deduplicated_df.withColumn("length", F.sqrt(squared_norm))


def _with_score_thresholds(
    queries: DataFrame,
    items: DataFrame,
    seeds: DataFrame,
    k: int,
    skip_own: bool,
    block_rows: int,
) -> DataFrame:
    """Add each query's score threshold (`bar`) and the `last_segment` that can meet it.

    Thresholds are computed from the seeds, which are broadcast with each segment's maximum norm.
    """
    max_norms = items.groupBy("segment").agg(F.max("length").alias("length")).toArrow()
    sc = queries.sparkSession.sparkContext
    broadcast_tables = sc.broadcast((seeds.toArrow(), max_norms.sort_by("segment")))

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_table, segments = broadcast_tables.value
        segment_ids = np.append(0, segments["segment"].to_numpy()).astype(np.int32)
        for batch in batches:
            for query_batch in pa.table(batch).to_batches(block_rows):
                query_vectors, seed_vectors = _to_vectors(
                    pa.table(query_batch), seed_table
                )
                _, thresholds = search(
                    seed_vectors,
                    query_vectors,
                    np.full(len(query_batch), -np.inf),
                    k,
                    skip_own,
                )
                min_norms = np.divide(
                    thresholds,
                    query_vectors.lengths,
                    out=np.zeros(len(thresholds)),
                    where=thresholds > 0,
                )
                segment_counts = np.searchsorted(
                    -segments["length"].to_numpy(),
                    -min_norms * (1 - TOLERANCE),
                    "right",
                )
                query_batch = query_batch.append_column("bar", pa.array(thresholds))
                yield query_batch.append_column(
                    "last_segment", pa.array(segment_ids[segment_counts])
                )

    return queries.mapInArrow(
        route_queries, f"{queries.schema.toDDL()}, bar double, last_segment int"
    )


def _to_vectors(*tables: pa.Table) -> Iterator[Vectors]:
    """Convert each Arrow table to `Vectors`, zero-padded to a common dimension."""
    dimension = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1 for table in tables
    )
    for table in tables:
        elements, offsets = flatten_lists(table["vector"].combine_chunks())
        elements = elements.to_numpy()
        matrix = np.zeros((len(table), dimension), elements.dtype)
        matrix[np.arange(dimension) < np.diff(offsets)[:, None]] = elements
        yield Vectors(table["id"].to_numpy(), matrix, table["length"].to_numpy())
