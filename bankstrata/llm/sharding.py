"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard's name determines its preference order over the slots of a prime-sized lookup table.
Shards take their preferred free slot in round-robin order, so their slot counts differ by at most
one, and adding or removing a shard reassigns few rows other than its own. The table is broadcast,
so assigning a row costs one hash and one lookup.
"""

from collections.abc import Sequence
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bankstrata.functions.columns import column
from bankstrata.llm.documents import unique_column_name
from bankstrata.session import small_frame

DEFAULT_SLOTS = 65_537
# Limits the broadcast size. With 100 slots per shard, slot counts are within 1% of each other.
MAX_SLOTS = 1 << 21


def shard_names(count: int) -> list[str]:
    """Return `count` shard names that remain stable when more shards are added."""
    return [f"shard-{index:05d}" for index in range(count)]


def build_lookup_table(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard assigned to each slot. The result is independent of the order of `shards`."""
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"The number of slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError(
            f"Between 1 and {slots} shards with different names are needed"
        )
    # The table size is prime, so any stride visits every slot before repeating.
    next_slot = {
        name: xxh64_intdigest(name.encode(), seed=0) % slots for name in shards
    }
    stride = {
        name: xxh64_intdigest(name.encode(), seed=1) % (slots - 1) + 1
        for name in shards
    }
    shard_by_slot: dict[int, str] = {}
    for name in islice(cycle(sorted(shards)), slots):
        while next_slot[name] in shard_by_slot:
            next_slot[name] = (next_slot[name] + stride[name]) % slots
        shard_by_slot[next_slot[name]] = name
    return [shard_by_slot[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add `slot` and `shard` columns without a shuffle.

    Assignment depends only on the key, which is hashed as a string, so 7 and "7" map to the same
    shard. Duplicate rows share a shard, as do all rows with a null key. Existing `slot` and `shard`
    columns are overwritten; other columns pass through. Empty input produces empty output.
    """
    slot_assignments = enumerate(build_lookup_table(shards, slots))
    lookup_df = small_frame(df.sparkSession, slot_assignments, "slot int, shard string")
    join_key = unique_column_name(df, "wanted")
    slot = F.pmod(F.xxhash64(column(key).cast("string")), F.lit(slots)).cast("int")
    keyed_df = df.withColumn(join_key, slot).drop("slot", "shard")
    return keyed_df.join(
        F.broadcast(lookup_df), F.col(join_key) == F.col("slot"), "left"
    ).drop(join_key)


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Write Parquet partitioned by shard to a new directory, and return `n_rows` for each `file`.

    The rebalance hint splits large shards across tasks and coalesces each small one into one file.
    """
    writer = sharded_df.hint("rebalance", "shard").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(output_dir)
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        output_dir
    )
    by_file = written_df.groupBy("shard", F.col("_metadata.file_path").alias("file"))
    return by_file.agg(F.count("*").alias("n_rows"))
