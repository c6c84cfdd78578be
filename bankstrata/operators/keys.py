"""Key distribution statistics and skew detection, used by jobs to choose an execution plan."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bankstrata.functions.columns import column, quoted

# A key with more rows than this is considered hot.
HOT_ROWS = 10_000
MAX_HOT_KEYS = 10_000

# These define the layout of tables partitioned by `key_range`. Existing tables depend on both.
RANGE_CHARACTERS = 5
KEY_RANGES = 4_096

_MIN_BUCKETS = 32

# The column added by `repartition_by_key_range`, and bounds on the target row count of a shuffle
# bucket, which a task sorts in memory.
SHUFFLE_BUCKET = "_lane"
_MIN_LANE_ROWS, _MAX_LANE_ROWS = 10_000, 250_000


class KeyStats(NamedTuple):
    """Batch statistics computed in a single pass over the key column."""

    rows: int
    null_keys: int
    ranges: list[str]
    is_even: bool | None = None
    earliest: datetime | None = None
    range_rows: Mapping[int, int] | None = None


def is_even(rows: DataFrame, key: str) -> bool:
    """Return whether shuffling on `key` would produce partitions without significant skew."""
    return _is_fair(
        rows, [count for (count,) in _collect_bucket_stats(rows, key, F.count("*"))]
    )


def key_range(key: str) -> Column:
    """Return a key's partition value, shared by IDs that differ only in their trailing characters.

    This co-locates 100,000 consecutive numeric IDs, so new IDs touch few partitions. The prefix is
    hashed to bound the number of partitions.
    """
    return _key_range_id(key).cast("string")


def compute_key_stats(rows: DataFrame, key: str, time: str | None = None) -> KeyStats:
    """Compute a batch's row count, null key count, key ranges, skew and earliest `time`."""
    bucketed = rows.select(
        _bucket(rows, key), _key_range_id(key), column(key), time or F.lit(None)
    )
    groups = (
        bucketed.toDF("bucket", "range", "key", "time")
        .groupingSets([["bucket"], ["range"]], "bucket", "range")
        .agg(
            F.count("*").alias("rows"),
            F.count("key").alias("keys"),
            F.min("time").alias("time"),
        )
        .collect()
    )
    range_stats = [group for group in groups if group.range is not None]
    return KeyStats(
        rows=sum(group.rows for group in range_stats),
        null_keys=sum(group.rows - group.keys for group in range_stats),
        ranges=sorted(str(group.range) for group in range_stats),
        is_even=_is_fair(rows, [group.rows for group in groups if group.range is None]),
        earliest=min((group.time for group in range_stats if group.time), default=None),
        range_rows={group.range: group.rows for group in range_stats},
    )


def repartition_by_key_range(rows: DataFrame, key: str, span: KeyStats) -> DataFrame:
    """Repartition once for both `key_partition_columns` windows and a write by key range.

    Each shuffle bucket holds one key range, or a subset of the keys of a large range. The task
    count scales with the row count in `span`, so the sort size per task stays bounded. Skewed
    input is returned unchanged, because its hot keys need separate handling.
    """
    if not span.is_even:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    bucket_size = min(max(span.rows // (2 * cores), _MIN_LANE_ROWS), _MAX_LANE_ROWS)
    splits_csv = ",".join(
        str(span.range_rows.get(n, 0) // bucket_size + 1) for n in range(KEY_RANGES)
    )
    range_id = _key_range_id(key)
    num_splits = F.get(F.split(F.lit(splits_csv), ",").cast("array<int>"), range_id)
    bucket = range_id + KEY_RANGES * F.pmod(F.xxhash64(column(key)), num_splits)
    return rows.withColumn(SHUFFLE_BUCKET, bucket).repartition(
        span.rows // bucket_size + 1, SHUFFLE_BUCKET
    )


def key_partition_columns(rows: DataFrame, key: str) -> list[str]:
    """Return the columns that group rows by key, reusing any `repartition_by_key_range` shuffle."""
    return [SHUFFLE_BUCKET, key] if SHUFFLE_BUCKET in rows.columns else [key]


def hot_keys(rows: DataFrame, on: Sequence[str], size: str | None = None) -> DataFrame:
    """Return the hot keys with their row counts in `_rows`. The result is safe to broadcast.

    If `rows` is already aggregated to one row per key, pass the name of its count column as `size`.
    """
    key_cols = list(map(quoted, on))
    counts = rows.select(*key_cols, size) if size else rows.groupBy(*key_cols).count()
    return filter_hot_keys(counts.toDF(*on, "_rows"))


def filter_hot_keys(key_counts: DataFrame) -> DataFrame:
    """Filter a DataFrame of per-key row counts (`_rows`) to the hot keys.

    Only the `MAX_HOT_KEYS` largest are returned. Any key beyond that limit holds less than
    `1 / MAX_HOT_KEYS` of all rows and gets no special handling.
    """
    hot = key_counts.filter(F.col("_rows") > HOT_ROWS)
    return hot.orderBy(F.desc("_rows"), *map(quoted, key_counts.columns)).limit(
        MAX_HOT_KEYS
    )


def _key_range_id(key: str) -> Column:
    key_str = column(key).cast("string")
    prefix = F.substring(key_str, 1, F.length(key_str) - RANGE_CHARACTERS)
    return F.pmod(F.xxhash64(prefix), F.lit(KEY_RANGES)).cast("int")


def _bucket(rows: DataFrame, key: str) -> Column:
    return F.pmod(F.hash(column(key)), F.lit(_num_buckets(rows)))


def _num_buckets(rows: DataFrame) -> int:
    return max(
        _MIN_BUCKETS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _collect_bucket_stats(rows: DataFrame, key: str, *measures: Column) -> list[Row]:
    """Collect one small row of `measures` per partition that a shuffle on `key` would fill."""
    bucket = _bucket(rows, key).alias("_bucket")
    return rows.groupBy(bucket).agg(*measures).drop("_bucket").collect()


def _is_fair(rows: DataFrame, counts: Sequence[int]) -> bool:
    return max(counts, default=0) <= max(HOT_ROWS, 2 * sum(counts) / _num_buckets(rows))
