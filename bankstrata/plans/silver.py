"""Silver layer: the cleaned, typed, current row for each key, with lineage columns.

A Silver table is either rebuilt from the Bronze history or maintained incrementally by merging
extracts. Both produce the same columns, source values and hashes. `ingested_at` is when a rebuilt
row last changed, or when a merged row was last extracted. Tables are partitioned by key range, and
a change reads and rewrites only the partitions containing its keys.
"""

import logging
from dataclasses import replace
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.columns import column, snake_case
from bankstrata.functions.dates import time_literal, utc_now
from bankstrata.functions.hashing import row_hash
from bankstrata.operators import versions
from bankstrata.operators.cleaning import clean, snake_case_columns
from bankstrata.operators.keys import (
    SHUFFLE_BUCKET,
    repartition_by_key_range,
    key_range,
    compute_key_stats,
)
from bankstrata.operators.sieve import BloomFilter
from bankstrata.operators.timeline import latest_rows
from bankstrata.plans import bronze
from bankstrata.scratch import materialise
from bankstrata.session import empty_frame
from bankstrata.sources.keyed import AffectedKeys
from bankstrata.sources.store import (
    SILVER,
    STATE,
    Store,
    Table,
    repartition_for_write,
    is_compact,
)
from bankstrata.tables import EXTRACTED_AT, Book, TableSpec

log = logging.getLogger(__name__)

PIPELINE_VERSION = "1.0.0"
CHANGE_TYPE = "_change"


class MergeReport(NamedTuple):
    table: str
    inserted: int = 0
    updated: int = 0
    deleted: int = 0


class ChangeSet:
    """Pending changes to a Silver table, with each row's change type in `_change`."""

    def __init__(self, table: Table, key: str, changes_df: DataFrame) -> None:
        self.table = table
        self._touched = AffectedKeys.storing(changes_df, key)
        self.changes = self._touched.batch
        self._incoming = self.changes.filter(F.col(CHANGE_TYPE) != "deleted").drop(
            CHANGE_TYPE
        )

    def both_forms(self) -> DataFrame:
        """Return the before and after images of the changed rows."""
        return self._incoming.unionByName(
            self._touched.rows_in(self.table, self._incoming)
        )

    def table_after(self) -> DataFrame:
        """Return the full table with the changes applied, without writing it."""
        existing_df = self.table.read(self._incoming.schema)
        if not self._touched:
            return existing_df
        return self._incoming.unionByName(self._touched.others_among(existing_df))

    def apply(self) -> None:
        """Rewrite the affected key ranges. The old data is readable until the write completes."""
        self._touched.replace_in(self.table, self._incoming)


def to_silver_rows(
    current_df: DataFrame, spec: TableSpec, now: datetime | None = None
) -> DataFrame:
    """Convert current Bronze versions to Silver: rename, cast, fill nulls and add metadata."""
    silver_spec = replace(
        spec,
        key=snake_case(spec.key),
        numbers=tuple(map(snake_case, spec.numbers)),
        dates=tuple(map(snake_case, spec.dates)),
        booleans=tuple(map(snake_case, spec.booleans)),
    )
    return with_processing_metadata(
        clean(snake_case_columns(current_df), silver_spec), now
    )


def with_processing_metadata(rows: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add columns for the version of the cleaning rules and the processing timestamp."""
    return rows.withColumns(
        {
            "_pipeline_version": F.lit(PIPELINE_VERSION),
            "_processed_at": time_literal(now or utc_now()),
        }
    )


def rebuild(store: Store, spec: TableSpec, now: datetime | None = None) -> int:
    """Rebuild the Silver table from Bronze and return the number of rows written.

    Keys deleted by a stored tombstone are excluded. An empty history means that nothing was ever
    loaded, so the existing table is left unchanged.
    """
    bronze_table = bronze.deliveries(store, spec)
    table = store.table(SILVER, spec.name)
    history_df = bronze.read_versions(store, spec)
    key_stats = compute_key_stats(history_df, spec.key)
    if not key_stats.rows:
        log.warning("%s has no history; its Silver table is left as it is", spec.name)
        return 0
    key = snake_case(spec.key)
    tombstones = _tombstone_table(store, spec)
    silver_df = to_silver_rows(
        versions.current_rows(history_df, spec.key, key_stats), spec, now
    )
    if tombstones.exists():
        ingested_df = bronze_table.read().select(
            column(spec.key).alias(key), versions.INGESTED_AT
        )
        events_by_key = (
            tombstones.read()
            .unionByName(ingested_df, allowMissingColumns=True)
            .groupBy(key)
        )
        delete_flags_df = events_by_key.agg(
            (F.max("deleted_at") >= F.max(versions.INGESTED_AT)).alias("ended")
        )
        silver_df = silver_df.join(delete_flags_df.filter("ended"), key, "left_anti")
    is_prepartitioned = (
        key_stats.is_even
        and is_compact(history_df, key_stats.ranges)
        and not tombstones.exists()
    )
    with store.exclusively(spec.name):
        return table.replace(
            silver_df,
            key_range(key),
            {*bronze_table.parts(), *table.parts()},
            is_prepartitioned,
        )


def read(store: Store, spec: TableSpec) -> DataFrame:
    """Read the Silver table, or return an empty DataFrame with its schema if it does not exist."""
    table = store.table(SILVER, spec.name)
    if table.exists():
        return table.read()
    return from_extracts(empty_frame(store.spark, spec.extract_schema), spec)


def read_book(store: Store) -> Book:
    """Read the bank's four Silver tables."""
    return Book.load(lambda spec: read(store, spec))


def from_extracts(extracts_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert the latest extracted row for each key to a Silver row, bypassing Bronze."""
    lineage = {
        versions.ROW_HASH: row_hash(extracts_df.schema, exclude=[EXTRACTED_AT]),
        versions.INGESTED_AT: F.col(EXTRACTED_AT),
        versions.SOURCE_NAME: F.lit(spec.name),
        versions.IS_CURRENT: F.lit(True),
    }
    latest_df = latest_rows(extracts_df, spec.key)
    return to_silver_rows(
        latest_df.withColumns(lineage).drop(EXTRACTED_AT, SHUFFLE_BUCKET), spec
    )


def merge(
    store: Store,
    spec: TableSpec,
    extracts_df: DataFrame,
    deletions_df: DataFrame | None = None,
) -> MergeReport:
    """Upsert extracts into the Silver table and apply the source's deletions.

    A tombstone at or after a key's latest extract deletes the key; a later extract reinserts it.
    Tombstones are persisted, so out-of-order or replayed batches produce the same result.
    """
    table = store.table(SILVER, spec.name)
    with store.exclusively(spec.name):
        tombstones_df = (
            None
            if deletions_df is None
            else _upsert_tombstones(store, spec, deletions_df)
        )
        if table.exists():
            change_set = plan_merge(store, spec, extracts_df, tombstones_df)
            counts = dict(change_set.changes.groupBy(CHANGE_TYPE).count().collect())
            change_set.apply()
        else:
            counts = {"inserted": _initial_load(store, spec, extracts_df)}
    report = MergeReport(spec.name, **counts)
    log.info("%s", report)
    return report


def plan_merge(
    store: Store,
    spec: TableSpec,
    extracts_df: DataFrame,
    tombstones_df: DataFrame | None = None,
) -> ChangeSet:
    """Compute the changes from the extracts and the stored tombstones of `tombstones_df`'s keys."""
    key = snake_case(spec.key)
    table = store.table(SILVER, spec.name)
    extracts_df = repartition_by_key_range(
        extracts_df, spec.key, compute_key_stats(extracts_df, spec.key)
    )
    incoming_df = from_extracts(extracts_df, spec)
    tombstones = _tombstone_table(store, spec)
    # The batch holds incoming rows and tombstone keys. Only those keys are looked up in the table.
    batch_df = (
        incoming_df
        if tombstones_df is None
        else incoming_df.join(tombstones_df.select(key), key, "full")
    )
    affected_keys = AffectedKeys.storing(batch_df, key)
    existing_df = affected_keys.rows_in(table, incoming_df).select(
        key, F.col("ingested_at").alias("_stored_at")
    )
    batch_df = affected_keys.batch.join(existing_df, key, "left")
    stored_at = F.col("_stored_at")
    deleted_at = F.lit(None)
    if tombstones.exists():
        batch_df = batch_df.join(
            affected_keys.rows_in(tombstones, incoming_df).toDF(key, "_deleted_at"),
            key,
            "left",
        )
        deleted_at = F.col("_deleted_at")
    is_deleted = deleted_at >= F.greatest("ingested_at", stored_at)
    change_type = (
        F.when(is_deleted, F.when(stored_at.isNotNull(), "deleted"))
        .when(F.col("ingested_at").isNotNull() & stored_at.isNull(), "inserted")
        .when(F.col("ingested_at") > stored_at, "updated")
    )
    changes_df = batch_df.select(
        *incoming_df.columns, change_type.alias(CHANGE_TYPE)
    ).dropna(subset=CHANGE_TYPE)
    return ChangeSet(table, key, changes_df)


def pending_versions(store: Store, spec: TableSpec, keys_df: DataFrame) -> ChangeSet:
    """Compute the changes that sync the given keys in Silver with the Bronze history."""
    key = snake_case(spec.key)
    affected_keys = AffectedKeys(keys_df, spec.key)
    latest_df = versions.latest_versions(
        bronze.read_versions(store, spec, affected_keys), spec.key
    )
    change_type = F.when(F.col("is_current"), "updated").otherwise("deleted")
    changes_df = to_silver_rows(latest_df, spec).withColumn(CHANGE_TYPE, change_type)
    return ChangeSet(store.table(SILVER, spec.name), key, changes_df)


def _initial_load(store: Store, spec: TableSpec, extracts_df: DataFrame) -> int:
    """Write a new Silver table. Rows whose key has no tombstone are shuffled only once."""
    key = snake_case(spec.key)
    key_stats = compute_key_stats(extracts_df, spec.key)
    tombstones = _tombstone_table(store, spec)
    active_dfs = []
    if tombstones.exists():
        tombstones_df = tombstones.read().withColumnRenamed(key, "_key")
        bloom_filter = BloomFilter(
            tombstones_df.withColumnRenamed("_key", spec.key),
            spec.key,
            tombstones_df.count(),
        )
        delete_candidates_df, extracts_df = bloom_filter.split(extracts_df)
        is_deleted = (F.col(key) == F.col("_key")) & F.expr("deleted_at >= ingested_at")
        active_df = from_extracts(delete_candidates_df, spec).join(
            tombstones_df, is_deleted, "left_anti"
        )
        active_dfs.append(
            repartition_for_write(active_df, key_range(key), key_stats.ranges)
        )
    no_tombstone_df = from_extracts(
        repartition_by_key_range(extracts_df, spec.key, key_stats), spec
    )
    silver_df = reduce(DataFrame.unionByName, active_dfs, no_tombstone_df)
    return store.table(SILVER, spec.name).replace(
        silver_df, key_range(key), gathered=key_stats.is_even
    )


def _tombstone_table(store: Store, spec: TableSpec) -> Table:
    return store.table(STATE, f"{spec.name}_deletions")


def _upsert_tombstones(
    store: Store, spec: TableSpec, deletions_df: DataFrame
) -> DataFrame:
    """Upsert the latest tombstone per key and return those for the keys in `deletions_df`."""
    key = snake_case(spec.key)
    tombstones = _tombstone_table(store, spec)
    typed_key = F.col("record_key").try_cast(
        spec.schema[spec.key].dataType.simpleString()
    )
    incoming_df = deletions_df.filter(F.col("source_name") == spec.name).select(
        typed_key.alias(key), "deleted_at"
    )
    affected_keys = AffectedKeys(incoming_df.dropna(), key)
    combined_df = affected_keys.batch.unionByName(
        affected_keys.rows_in(tombstones, incoming_df)
    )
    latest_df = materialise(
        combined_df.groupBy(key).agg(F.max("deleted_at").alias("deleted_at"))
    )
    affected_keys.replace_in(tombstones, latest_df)
    return latest_df
