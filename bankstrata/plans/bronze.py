"""Bronze layer: the full version history of every source row, with out-of-order extract support.

Each history is exposed in the catalog as the view `bronze.<table>`. The underlying table,
`<table>_deliveries`, is partitioned by key range and is append-only unless a late-arriving extract
changes existing history.
"""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankstrata.functions.dates import time_literal
from bankstrata.operators import versions
from bankstrata.operators.checksums import (
    DAY_CHECKSUM_SCHEMA,
    compute_day_checksums,
    exclude_days,
)
from bankstrata.operators.keys import (
    SHUFFLE_BUCKET,
    KeyStats,
    repartition_by_key_range,
    key_range,
    compute_key_stats,
)
from bankstrata.operators.versions import (
    CONFLICT,
    RECEIPT,
    REVIVED,
    VERSION,
    WITHDRAWN,
    filter_by_kind,
)
from bankstrata.scratch import materialise_observed, with_observation
from bankstrata.session import small_frame
from bankstrata.sources.keyed import AffectedKeys
from bankstrata.sources.store import BRONZE, STATE, Store, Table, is_compact
from bankstrata.tables import (
    EXTRACTED_AT,
    TIMESTAMP,
    LONG,
    TableSpec,
    require_schema,
    schema_of,
)

log = logging.getLogger(__name__)


class ConflictingDelivery(ValueError):
    """Raised when rows conflict with the stored history. Nothing in the batch is written."""


class IngestReport(NamedTuple):
    table: str
    source_rows: int
    inserted_rows: int = 0
    withdrawn_rows: int = 0


class RetentionReport(NamedTuple):
    table: str
    dropped_rows: int
    kept_rows: int


def ingest(
    store: Store, spec: TableSpec, rows: DataFrame, taken_at: datetime | None = None
) -> IngestReport:
    """Add new and changed rows to the table's history in a single write.

    `rows` holds either extracts, which may be late or replayed, or a snapshot as of `taken_at`.
    Absent keys stay current, so a snapshot may contain only the changed rows.
    Snapshots store no receipts, so one older than an already ingested snapshot is rejected. A
    missing key column, a null key, a schema mismatch, or conflicting values for a stored key and
    timestamp also raise before anything is written.
    """
    versions.require_key(rows, spec.key)
    arrivals = versions.with_lineage(rows, spec.name, taken_at)
    if taken_at is None:
        return ingest_arrivals(store, spec, arrivals)
    snapshots = store.table(STATE, f"{spec.name}_snapshots")
    schema = schema_of(taken_at=TIMESTAMP)
    snapshot_times = [time for (time,) in snapshots.read(schema).collect()]
    if taken_at not in snapshot_times and taken_at < max(
        snapshot_times, default=taken_at
    ):
        raise ConflictingDelivery(
            f"{spec.name}: a later snapshot than {taken_at} is stored"
        )
    report = ingest_arrivals(store, spec, arrivals, receipts=False)
    if taken_at not in snapshot_times:
        snapshots.append(small_frame(store.spark, [(taken_at,)], schema))
    return report


def ingest_all(store: Store, spec: TableSpec, extracts: DataFrame) -> IngestReport:
    """Ingest from a source that returns all its extracts on every run.

    All rows are scanned to compute a checksum per day. Days that match an earlier run are skipped,
    and only the rest are merged into the history. Checksums are saved last, so those days are
    reprocessed after an interrupted run. Saved checksums are ignored if the history has since
    shrunk, as happens when an older backup is restored.
    """
    table = deliveries(store, spec)
    checksum_table = store.table(STATE, f"{spec.name}_days")
    checksums, unchanged = compute_day_checksums(extracts), set()
    if checksum_table.exists():
        valid_checksums = checksum_table.read().filter(
            F.col("deliveries") <= table.read().count()
        )
        unchanged = checksums & set(valid_checksums.drop("deliveries").collect())
    report = ingest(
        store, spec, exclude_days(extracts, [checksum.day for checksum in unchanged])
    )
    if checksums != unchanged:
        with store.exclusively(spec.name):
            checksums_df = small_frame(
                store.spark, checksums, DAY_CHECKSUM_SCHEMA
            ).coalesce(1)
            checksum_table.replace(
                checksums_df.withColumn(
                    "deliveries", F.lit(table.read().count()).cast(LONG)
                )
            )
    return report._replace(source_rows=sum(checksum.rows for checksum in checksums))


def ingest_arrivals(
    store: Store, spec: TableSpec, arrivals: DataFrame, *, receipts: bool = True
) -> IngestReport:
    """Ingest rows that already have lineage columns, reading only the affected key ranges."""
    table, stored = deliveries(store, spec), None
    with store.exclusively(spec.name):
        key_stats = compute_key_stats(arrivals, spec.key, versions.INGESTED_AT)
        affected_keys = AffectedKeys(arrivals, spec.key, key_stats)
        if key_stats.null_keys:
            raise ValueError(
                f"{spec.name}: {key_stats.null_keys} rows have a null {spec.key}"
            )
        if table.exists():
            stored = affected_keys.candidates_in(table, arrivals)
            expected_schema = stored.drop(
                versions.ROW_HASH, versions.KIND, versions.WAS_NEW
            ).schema
            require_schema(
                arrivals.drop(versions.IS_DELETION).schema, expected_schema, spec.name
            )
        report = IngestReport(spec.name, key_stats.rows)
        if affected_keys:
            combined_stats = key_stats
            if stored is not None:
                combined_stats = compute_key_stats(
                    arrivals.unionByName(stored, allowMissingColumns=True), spec.key
                )
            changes = versions.classify(arrivals, stored, spec.key, span=combined_stats)
            if not receipts:
                changes = changes.filter(F.col(versions.KIND) != RECEIPT)
            if _is_append_only_batch(table, key_stats):
                counts = _append_changes(
                    table,
                    spec,
                    changes,
                    key_stats.ranges,
                    gathered=combined_stats.is_even,
                )
            else:
                counts = _merge_changes(table, spec, changes, key_stats.ranges)
            report = IngestReport(*report[:2], *counts)
            register(store, spec)
    log.info("%s", report)
    return report


def deliveries(store: Store, spec: TableSpec) -> Table:
    """Return the table that stores versions and receipts."""
    return store.table(BRONZE, f"{spec.name}_deliveries")


def read_versions(
    store: Store, spec: TableSpec, keys: AffectedKeys | None = None
) -> DataFrame:
    """Read all versions, optionally filtered to `keys`; empty if nothing has been ingested."""
    table = deliveries(store, spec)
    all_deliveries = table.read(_stored_schema(spec))
    return filter_by_kind(
        all_deliveries if keys is None else keys.rows_in(table, all_deliveries), VERSION
    )


def history(store: Store, spec: TableSpec) -> DataFrame:
    """Return all versions with their lineage columns and the `_is_current` flag."""
    stored = read_versions(store, spec)
    return versions.mark_current(
        stored, spec.key, span=compute_key_stats(stored, spec.key)
    )


def current(
    store: Store, spec: TableSpec, keys: AffectedKeys | None = None
) -> DataFrame:
    """Return only the current versions. This is cheaper than filtering `history`."""
    stored = read_versions(store, spec, keys)
    return versions.current_rows(stored, spec.key, compute_key_stats(stored, spec.key))


def register(store: Store, spec: TableSpec, anew: bool = False) -> None:
    """Register the history view in the catalog, replacing an existing one if `anew` is set."""
    table = deliveries(store, spec)
    view = store.identifier(BRONZE, spec.name)
    if table.exists() and (anew or not store.spark.catalog.tableExists(view)):
        table.register()
        deliveries_table = store.identifier(BRONZE, f"{spec.name}_deliveries")
        statement = versions.mark_current_sql(
            deliveries_table, spec.key, table.read().columns
        )
        store.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {statement}")


def migrate(store: Store, spec: TableSpec) -> None:
    """Add the new columns in `spec` to the stored schema; they are null for earlier versions.

    Row hashes ignore nulls, so no version is rewritten or detected as changed.
    """
    with store.exclusively(spec.name):
        deliveries(store, spec).widen(_stored_schema(spec))
        register(store, spec, anew=True)


def import_history(
    store: Store, spec: TableSpec, external_history: DataFrame
) -> IngestReport:
    """Import history from another system, recomputing hashes to avoid spurious changes."""
    rows = external_history.select(*spec.columns, versions.INGESTED_AT)
    return ingest(
        store, spec, rows.withColumnRenamed(versions.INGESTED_AT, EXTRACTED_AT)
    )


def apply_retention(
    store: Store, spec: TableSpec, keep_from: datetime
) -> RetentionReport:
    """Compact the history, dropping versions that were superseded before `keep_from`.

    Their hashes are retained so that replaying old extracts does not restore them. Readers see the
    full history until compaction completes.
    """
    table = deliveries(store, spec)
    kind = F.col(versions.KIND)
    with store.exclusively(spec.name):
        stored = read_versions(store, spec)
        key_stats = compute_key_stats(stored, spec.key)
        non_versions = table.read(stored.schema).filter(kind != VERSION)
        multi_version, single_version = versions.split_by_version_count(
            stored, spec.key, key_stats
        )
        multi_version = repartition_by_key_range(multi_version, spec.key, key_stats)
        after_expiry = versions.expire_versions(
            multi_version, spec.key, keep_from, key_stats.is_even
        ).drop(SHUFFLE_BUCKET)
        compacted = after_expiry.unionByName(single_version).unionByName(non_versions)
        is_clustered = key_stats.is_even and is_compact(stored, key_stats.ranges)
        table.replace(compacted, key_range(spec.key), gathered=is_clustered)
        retained_count = read_versions(store, spec).count()
    report = RetentionReport(spec.name, key_stats.rows - retained_count, retained_count)
    log.info("%s", report)
    return report


def _is_append_only_batch(table: Table, span: KeyStats) -> bool:
    """Return whether a batch is newer than all rows in its key ranges, reading only timestamps."""
    is_recent = F.col(versions.INGESTED_AT) >= time_literal(span.earliest)
    return (
        not table.exists()
        or not table.read(parts=span.ranges).filter(is_recent).count()
    )


def _append_changes(
    table: Table, spec: TableSpec, changes: DataFrame, ranges: list[str], gathered: bool
) -> tuple[int, int]:
    """Append a batch and return the same counts as `_merge_changes`.

    The batch cannot affect existing history, so it needs no checks before the write.
    """
    changes, observation = with_observation(
        changes, added=F.count_if(F.col(versions.KIND) == VERSION)
    )
    table.append(changes, key_range(spec.key), ranges, gathered)
    return observation.get["added"], 0


def _merge_changes(
    table: Table, spec: TableSpec, changes: DataFrame, ranges: list[str]
) -> tuple[int, int]:
    """Merge the changes from `classify` and return the counts of added and withdrawn versions."""
    kind = F.col(versions.KIND)
    partition_col = key_range(spec.key)
    counts = {
        name: F.count_if(kind == name)
        for name in (VERSION, RECEIPT, WITHDRAWN, CONFLICT)
    }
    amended_ranges = F.collect_set(F.when(kind.isin(REVIVED, WITHDRAWN), partition_col))
    changes, metrics = materialise_observed(changes, **counts, amends=amended_ranges)
    if metrics[CONFLICT]:
        raise ConflictingDelivery(
            f"{spec.name}: {metrics[CONFLICT]} rows differ from those stored for their key and time"
        )
    new_rows = filter_by_kind(changes, VERSION, RECEIPT)
    revived_count = 0
    if ranges_to_rewrite := list(metrics["amends"]):
        amended_keys = AffectedKeys(
            filter_by_kind(changes, REVIVED, WITHDRAWN), spec.key
        )
        amended_rows = versions.apply_amendments(
            amended_keys.rows_in(table, changes), changes, spec.key
        )
        amended_keys.replace_in(
            table,
            amended_rows.unionByName(
                new_rows.filter(partition_col.isin(ranges_to_rewrite))
            ),
        )
        new_rows = new_rows.filter(~partition_col.isin(ranges_to_rewrite))
        revived_count = filter_by_kind(changes, REVIVED).count()
    if metrics[VERSION] or metrics[RECEIPT]:
        table.append(new_rows, partition_col, ranges)
    return metrics[VERSION] + revived_count, metrics[WITHDRAWN]


def _stored_schema(spec: TableSpec) -> StructType:
    return StructType([*spec.schema, *versions.VERSION_SCHEMA])
