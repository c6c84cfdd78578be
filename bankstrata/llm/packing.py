"""Pack documents into training sequences using best-fit decreasing over the whole corpus.

Spark counts the pieces of each length, `best_fit` builds a plan from those counts alone, and each
piece is assigned a position from its rank among pieces of the same length. Unlike per-partition
packing, this leaves no half-empty sequences per partition and does not depend on the partitioning.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.functions.columns import column
from bankstrata.llm.best_fit import Run, plan_runs
from bankstrata.llm.tokens import tokenize_into_pieces
from bankstrata.scratch import materialise
from bankstrata.session import small_frame

# Pieces are ranked within about this many evenly sized salt buckets (`lane`), so common lengths get
# more buckets. There are at most this many plus one per length, which bounds the size of the
# packing plan regardless of corpus size.
_NUM_SALT_BUCKETS = 32_768


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents with `tokenize_into_pieces` and pack the result with `pack_pieces`."""
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_file, capacity, end_id), capacity
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and an `offset` to each (`doc_id`, `piece`, `length`) row.

    Sequences are numbered from 0, filled contiguously from offset 0, and hold at most `capacity`
    tokens. Pieces of equal length are ordered by a hash of their ids. Duplicate rows and rows with
    a null id each get their own position, and empty input gives empty output. Other columns pass
    through in a single shuffle; existing `sequence_id` and `offset` columns are replaced. A length
    outside 1 to `capacity` raises ValueError.
    """
    spark = pieces.sparkSession
    pieces = materialise(pieces.drop("sequence_id", "offset"))
    counts = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    runs = list(plan_runs(counts, capacity))

    total = sum(counts.values())
    bucket_counts = [
        (length, -(-count * _NUM_SALT_BUCKETS // total))
        for length, count in counts.items()
    ]
    salt = F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.col("lanes"))
    salted = (
        pieces.select("length", F.struct(*map(column, pieces.columns)).alias("row"))
        .join(
            F.broadcast(small_frame(spark, bucket_counts, "length long, lanes long")),
            "length",
        )
        .select("length", salt.alias("lane"), "row")
    )
    bucket_sizes = salted.groupBy("length", "lane").count().collect()
    plan_schema = ", ".join(f"{name} long" for name in ("lane", "before", *Run._fields))
    plan = small_frame(spark, _split_runs_by_bucket(bucket_sizes, runs), plan_schema)
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    return (
        salted.withColumn("place", F.row_number().over(bucket_window) - 1)
        .join(F.broadcast(plan), ["length", "lane"])
        .withColumn("item", F.col("before") + F.col("place") - F.col("first"))
        .filter("item >= 0 AND item < count")
        .selectExpr(
            "row.*",
            "first_bin + item div per_bin AS sequence_id",
            "filled + item % per_bin * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per `sequence_id` with `token_ids`, `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = F.reduce(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _split_runs_by_bucket(
    bucket_sizes: Iterable[tuple[int, int, int]], runs: Iterable[Run]
) -> Iterator[tuple]:
    """Yield (bucket, start rank, *run) for every run that overlaps each (length, bucket, size).

    Buckets and runs split the same ranks into intervals, so the output has fewer rows than there
    are buckets and runs combined.
    """
    runs_by_length = {
        length: list(length_runs)
        for length, length_runs in groupby(runs, attrgetter("length"))
    }
    rank_offsets = Counter()
    first_rank = attrgetter("first")
    for length, bucket, size in sorted(bucket_sizes):
        length_runs, start = runs_by_length[length], rank_offsets[length]
        rank_offsets[length] += size
        low, high = (
            bisect_right(length_runs, rank, key=first_rank)
            for rank in (start, start + size - 1)
        )
        yield from ((bucket, start, *run) for run in length_runs[low - 1 : high])
