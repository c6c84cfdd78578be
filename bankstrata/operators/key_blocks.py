"""Distinct and duplicate key detection without shuffling one row per key.

Keys that differ only in their trailing digits form a block, which is aggregated map-side into a
single integer. Any string is a valid key: one with no such neighbours forms its own block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.columns import column
from bankstrata.tables import TEXT

_SUFFIX_DIGITS = 2
# Keys per bitmap block, at one bit per key.
_BITMAP_SIZE = 50
# Keys per counter block, at one counter per key, and the bit width of each counter.
_COUNTERS, _COUNTER_BITS = 10, 6


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys, including null."""
    if df.schema[key].dataType != TEXT:
        return df.select(column(key)).distinct()
    blocks = _assign_key_blocks(df, key, _BITMAP_SIZE).groupBy("stem", "first")
    slots = _explode_slots(
        blocks.agg(F.expr("bit_or(shiftleft(1L, slot)) AS flags")), _BITMAP_SIZE
    )
    return slots.filter("getbit(flags, slot) = 1").select(_reconstruct_key().alias(key))


def candidate_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return all duplicate keys as strings, possibly with false positives.

    If a block has enough rows for a counter to overflow, every key in that block is returned.
    """
    max_count = 2**_COUNTER_BITS - 1
    offset_sql = f"slot * {_COUNTER_BITS}"
    blocks = _assign_key_blocks(df, key, _COUNTERS).groupBy("stem", "first")
    block_counts = blocks.agg(
        F.count("*").alias("size"),
        F.expr(f"try_sum(shiftleft(1L, {offset_sql})) AS counters"),
    )
    slots = _explode_slots(block_counts.filter("size > 1"), _COUNTERS)
    candidates = slots.filter(
        f"size > {max_count} OR (shiftright(counters, {offset_sql}) & {max_count}) > 1"
    )
    return candidates.select(_reconstruct_key().alias(key))


def _assign_key_blocks(df: DataFrame, key: str, block_size: int) -> DataFrame:
    """Split each key into a prefix (`stem`) and a numeric suffix (`first + slot`).

    `first` is null for keys without a numeric suffix.
    """
    key_str = column(key).cast("string")
    suffix = F.substring(key_str, -_SUFFIX_DIGITS, _SUFFIX_DIGITS)
    suffix_number = F.when(
        suffix.rlike(f"[0-9]{{{_SUFFIX_DIGITS}}}"), suffix.cast("int")
    )
    return df.select(key_str.alias("text"), suffix_number.alias("number")).selectExpr(
        f"if(number IS NULL, text, left(text, length(text) - {_SUFFIX_DIGITS})) AS stem",
        f"number - number % {block_size} AS first",
        f"coalesce(number % {block_size}, 0) AS slot",
    )


def _explode_slots(blocks: DataFrame, block_size: int) -> DataFrame:
    slots = F.when(F.isnull("first"), F.lit([0])).otherwise(
        F.sequence(F.lit(0), F.lit(block_size - 1))
    )
    return blocks.withColumn("slot", F.explode(slots))


def _reconstruct_key() -> Column:
    suffix = F.lpad(
        (F.col("first") + F.col("slot")).cast("string"), _SUFFIX_DIGITS, "0"
    )
    return F.concat("stem", F.coalesce(suffix, F.lit("")))
