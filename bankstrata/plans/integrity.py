"""Internal consistency checks for a store.

Daily runs trust the stored hashes and update Silver incrementally. These checks require a full
scan, so they are for occasional use: after a restore, a manual repair or an upgrade.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.columns import snake_case
from bankstrata.functions.hashing import row_hash
from bankstrata.operators import versions
from bankstrata.operators.checksums import compute_checksums
from bankstrata.operators.keys import (
    SHUFFLE_BUCKET,
    repartition_by_key_range,
    key_range,
    compute_key_stats,
)
from bankstrata.plans import bronze, silver
from bankstrata.quality.checks import Check, count_failures
from bankstrata.sources.store import Store
from bankstrata.tables import TableSpec


def verify(store: Store, spec: TableSpec) -> DataFrame:
    """Verify a table's Bronze and Silver data; return checked and failed row counts per check."""
    counts = _check_history(store, spec).unionByName(_check_silver(store, spec))
    return counts.select(F.lit(spec.name).alias("table_name"), "*")


def _check_history(store: Store, spec: TableSpec) -> DataFrame:
    stored = bronze.read_versions(store, spec)
    stored_hash = F.col(versions.ROW_HASH)
    key_stats = compute_key_stats(stored, spec.key)
    hash_mismatch = (stored_hash != versions.DELETED) & (
        stored_hash != row_hash(stored.schema)
    )
    splits = versions.split_by_version_count(stored, spec.key, key_stats)
    multi_version, single_version = (
        rows.withColumn("_altered", hash_mismatch) for rows in splits
    )
    timeline = versions.version_timeline(multi_version, spec.key, key_stats.is_even)
    with_previous = timeline.with_previous(
        repartition_by_key_range(multi_version, spec.key, key_stats),
        "_previous",
        stored_hash,
    )
    return count_failures(
        with_previous.drop(SHUFFLE_BUCKET).unionByName(
            single_version, allowMissingColumns=True
        ),
        [
            Check("hash_matches_values", F.col("_altered")),
            Check("version_changes_something", F.col("_previous") == stored_hash),
        ],
    )


def _check_silver(store: Store, spec: TableSpec) -> DataFrame:
    """Reconcile Silver with a full rebuild, row by row in key ranges whose checksums differ."""
    key = snake_case(spec.key)
    rebuilt = silver.to_silver_rows(bronze.current(store, spec), spec)
    stored = silver.read(store, spec)
    expected = rebuilt.select(key, row_hash(rebuilt.schema).alias("wanted"))
    actual = stored.select(key, row_hash(stored.schema).alias("found"))
    partition_col = key_range(key)
    checksums = (
        compute_checksums(rows.toDF(key, "_hash"), "range", partition_col)
        for rows in (expected, actual)
    )
    matching_checksums = set.intersection(*checksums)
    in_mismatched_range = ~partition_col.isin(
        [checksum.range for checksum in matching_checksums]
    )
    hash_check = Check("silver_matches_history", ~F.equal_null("wanted", "found"))
    joined = expected.filter(in_mismatched_range).join(
        actual.filter(in_mismatched_range), key, "full"
    )
    checked_count = F.col("row_count") + sum(
        checksum.rows for checksum in matching_checksums
    )
    return count_failures(joined, [hash_check]).withColumn("row_count", checked_count)
