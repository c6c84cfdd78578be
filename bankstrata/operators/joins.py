"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.functions.columns import column, quoted
from bankstrata.operators.keys import hot_keys
from bankstrata.operators.sieve import BloomFilter

MAX_BROADCAST_KEYS = 200_000

# Salt buckets are assigned to tasks by hash, so many small ones are needed to balance the load.
_ROWS_PER_PART = 1_000


def select_join_keys(batch: DataFrame, on: Sequence[str], size: int) -> DataFrame:
    """Select the keys of a batch of `size` rows for a semi or anti join; broadcast if small."""
    keys = batch.select(*map(column, on))
    return (
        F.broadcast(keys)
        if size <= MAX_BROADCAST_KEYS
        else prepare_for_aqe_skew_join(keys.distinct())
    )


def build_bloom_filter(batch: DataFrame, key: str, size: int) -> BloomFilter | None:
    """Return a Bloom filter of the batch's keys, or None if `size` is small enough to broadcast."""
    return None if size <= MAX_BROADCAST_KEYS else BloomFilter(batch, key, size)


def rows_for_keys(
    stored: DataFrame, batch: DataFrame, key: str, size: int
) -> DataFrame:
    """Return the stored rows whose key appears in a batch of `size` rows."""
    matched = stored.join(select_join_keys(batch, [key], size), key, "left_semi")
    return matched.select(*map(column, stored.columns))


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with one row per key.

    Rows with a hot key, which may be null, are never shuffled: their lookup rows, at most
    `MAX_HOT_KEYS`, are broadcast instead. Pass `hot` if there is a cheaper way to find those keys
    than counting `rows`; it affects performance only. The lookup is read twice when there are hot
    keys, so materialise it first if it is expensive to compute.
    """
    hot_keys_df = hot_keys(rows, on) if hot is None else hot
    return skew_join(rows, lookup, on, how, key_hashes(hot_keys_df, on))


def key_hashes(hot: DataFrame, on: Sequence[str]) -> list[int]:
    """Collect key hashes for `skew_join` from a bounded table, such as the result of `hot_keys`."""
    return [key_hash for (key_hash,) in hot.selectExpr(_key_hash(on)).collect()]


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, hot: Sequence[int]
) -> DataFrame:
    """Join like `join_lookup`, given precomputed hot key hashes. With none, use a regular join."""
    if not hot:
        return rows.join(lookup, list(on), how)
    is_hot = F.expr(f"{_key_hash(on)} IN ({', '.join(map(str, hot))})")
    hot_rows = rows.filter(is_hot).join(
        F.broadcast(lookup.filter(is_hot)), list(on), how
    )
    return rows.filter(~is_hot).join(lookup, list(on), how).unionByName(hot_rows)


def _key_hash(on: Sequence[str]) -> str:
    """Build SQL that hashes keys as strings, so both sides match even if type widths differ."""
    return f"xxhash64({', '.join(f'CAST({quoted(name)} AS STRING)' for name in on)})"


def prepare_for_aqe_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame so that AQE can apply its skew join optimisation.

    AQE only splits skewed partitions if both sides come directly from a shuffle, which is not the
    case right after grouping by the join key. Rebalancing restores that plan shape, and also lets
    Spark measure the result and broadcast it if it is small.
    """
    return aggregated.hint("rebalance")


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    version_time: str,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time.

    `versions` must have at most one row per key and time. Unmatched events get nulls. Events and
    versions are unioned and sorted rather than joined pairwise. Events with hot keys are salted
    into small buckets, and the key's versions are replicated to each bucket.
    """
    hot = F.broadcast(hot_keys(events, [key]) if hot is None else hot)
    # For the largest keys, the square root limits both bucket size and version replication.
    target_salts = F.least(F.col("_rows") / _ROWS_PER_PART, F.sqrt("_rows"))
    num_salts = F.coalesce(F.ceil(target_salts), F.lit(1))
    row_hash = F.xxhash64(*events.columns)
    salted_events = events.join(hot, key, "left").select(
        *events.columns,
        F.when(F.col(key).isNull(), row_hash)
        .otherwise(F.pmod(row_hash, num_salts))
        .alias("_part"),
    )
    value_cols = [name for name in versions.columns if name not in (key, version_time)]
    replicated_versions = (
        versions.dropna(subset=[key, version_time])
        .join(hot, key, "left")
        .select(
            key,
            F.col(version_time).alias(event_time),
            F.struct(*value_cols).alias("_version"),
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_part"),
        )
    )
    is_event = F.col("_version").isNull()
    running_window = (
        Window.partitionBy(key, "_part")
        .orderBy(event_time, is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        salted_events.unionByName(replicated_versions, allowMissingColumns=True)
        .withColumn(
            "_in_force", F.last("_version", ignorenulls=True).over(running_window)
        )
        .filter(is_event)
        .select(*events.columns, "_in_force.*")
    )
