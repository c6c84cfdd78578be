"""Row version history with hash-based change detection.

Every delivery of a key is recorded with its hash, timestamp, source name and a position that breaks
timestamp ties. A delivery that differs from the previous one is a version and keeps its values. An
unchanged delivery is stored as a metadata-only receipt. Receipts distinguish replays from
late-arriving extracts, and show that a value reverted after a late-arriving change.

The current version is derived from the ordering at read time, so a failure cannot leave a key with
two current rows or none.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.columns import column, quoted
from bankstrata.functions.dates import time_literal
from bankstrata.functions.hashing import row_hash
from bankstrata.operators.cleaning import nans_to_nulls
from bankstrata.operators.joins import prepare_for_aqe_skew_join
from bankstrata.operators.key_blocks import candidate_duplicate_keys
from bankstrata.operators.keys import (
    SHUFFLE_BUCKET,
    KeyStats,
    repartition_by_key_range,
    compute_key_stats,
    key_partition_columns,
)
from bankstrata.operators.ordered import latest_per_key
from bankstrata.operators.sieve import BloomFilter
from bankstrata.operators.timeline import Timeline
from bankstrata.scratch import materialise_counted, materialise_observed
from bankstrata.tables import BOOLEAN, EXTRACTED_AT, TEXT, TIMESTAMP, LONG, schema_of

ROW_HASH = "_row_hash"
INGESTED_AT = "_ingested_at"
SOURCE_NAME = "_source_query"
POSITION = "_position"
KIND = "_kind"
# Whether the key had no earlier delivery when this one was recorded.
WAS_NEW = "_was_new"
IS_CURRENT = "_is_current"

VERSION_ORDER = (INGESTED_AT, POSITION)
VERSION_SCHEMA = schema_of(
    _row_hash=TEXT,
    _ingested_at=TIMESTAMP,
    _source_query=TEXT,
    _position=LONG,
    _kind=TEXT,
    _was_new=BOOLEAN,
)
# Internal columns used to derive versions and the current flag; not exposed to readers.
HIDDEN_FIELDS = (POSITION, KIND, WAS_NEW)

# Kinds of stored delivery. An expired delivery is a version whose values were purged by retention.
VERSION = "version"
RECEIPT = "receipt"
EXPIRED = "expired"
# Additional `classify` results: a receipt that must become a version, a version that must become a
# receipt, and an incoming row that conflicts with the one stored at the same time and position.
REVIVED = "revived"
WITHDRAWN = "withdrawn"
CONFLICT = "conflict"

# Optional column that marks an incoming row as a deletion of its key.
IS_DELETION = "_is_deletion"
# Sentinel hash for the tombstone version that records a deletion.
DELETED = "deleted"

# Up to this many versions, a full shuffle is faster than finding the rows that need shuffling.
_SMALL_HISTORY = 500_000
_IS_LAST = "_is_last"


def with_lineage(
    rows: DataFrame, source_name: str, taken_at: datetime | None = None
) -> DataFrame:
    """Add lineage columns, using `taken_at` for a snapshot and each row's own time for extracts."""
    missing_timestamp_error = F.raise_error(
        f"{source_name}: a row has no {EXTRACTED_AT}"
    )
    lineage_cols = {
        INGESTED_AT: (
            time_literal(taken_at)
            if taken_at
            else F.coalesce(EXTRACTED_AT, missing_timestamp_error)
        ),
        SOURCE_NAME: F.lit(source_name),
        POSITION: F.lit(0).cast("long"),
    }
    return nans_to_nulls(rows.withColumns(lineage_cols).drop(EXTRACTED_AT))


def with_row_hash(rows: DataFrame) -> DataFrame:
    """Add the `_row_hash` column if it is missing."""
    return (
        rows
        if ROW_HASH in rows.columns
        else rows.withColumn(ROW_HASH, row_hash(rows.schema))
    )


def filter_by_kind(deliveries: DataFrame, *kinds: str) -> DataFrame:
    """Return the deliveries of the given kinds."""
    return deliveries.filter(F.col(KIND).isin(*kinds))


def latest_versions(
    history: DataFrame, key: str, span: KeyStats | None = None
) -> DataFrame:
    """Return the latest version of each key, flagged as current unless it is a deletion.

    Given key statistics (`span`) for an unskewed stored history, the result stays clustered by key
    range.
    """
    if span and span.is_even:
        unresolved, resolved = _split_and_mark_latest(history, key, span)
        # The hash can be recomputed from the values, so exclude it from the shuffle.
        unresolved = repartition_by_key_range(
            unresolved.withColumn(ROW_HASH, F.when(_is_deletion(), DELETED)), key, span
        )
        latest = latest_per_key(
            unresolved, key_partition_columns(unresolved, key), VERSION_ORDER
        ).drop(SHUFFLE_BUCKET)
        hashed = latest.withColumn(
            ROW_HASH, F.coalesce(ROW_HASH, row_hash(history.schema))
        )
        latest = hashed.unionByName(resolved.filter(_IS_LAST).drop(_IS_LAST))
    else:
        latest = latest_per_key(history, [key], VERSION_ORDER)
    return latest.drop(*HIDDEN_FIELDS).withColumn(IS_CURRENT, ~_is_deletion())


def current_rows(
    history: DataFrame, key: str, span: KeyStats | None = None
) -> DataFrame:
    """Return the current version of every key that has not been deleted."""
    return latest_versions(history, key, span).filter(IS_CURRENT)


def split_by_version_count(
    history: DataFrame, key: str, span: KeyStats
) -> tuple[DataFrame, DataFrame]:
    """Split the history into keys that may have multiple versions and keys with exactly one.

    Single-version rows need no comparison, so at most their keys are shuffled.
    """
    if span.rows <= _SMALL_HISTORY:
        return history, history.limit(0)
    return _repeated(history, key).split(history)


def current_hashes(history: DataFrame, key: str) -> DataFrame:
    """Return the key and hash of every current version without reading source values."""
    return current_rows(history, key).select(column(key), ROW_HASH)


def version_timeline(
    history: DataFrame, key: str, even: bool | None = None
) -> Timeline:
    """Build a timeline of each key's versions, ordered by `VERSION_ORDER`."""
    return Timeline(history, key, VERSION_ORDER, even)


def mark_current(
    history: DataFrame, key: str, even: bool | None = None, span: KeyStats | None = None
) -> DataFrame:
    """Return all versions, flagged as current or superseded.

    Given key statistics (`span`) for a stored history, which is cheap to rescan, most rows avoid
    the shuffle.
    """
    history = history.withColumn(IS_CURRENT, ~_is_deletion())
    if span:
        unresolved, resolved = _split_and_mark_latest(history, key, span)
        flagged = mark_current(
            repartition_by_key_range(unresolved, key, span), key, span.is_even
        )
        resolved = resolved.withColumn(IS_CURRENT, F.col(_IS_LAST) & F.col(IS_CURRENT))
        return flagged.unionByName(resolved.select(*map(column, flagged.columns)))
    if even is None:
        span = compute_key_stats(history, key)
        history = repartition_by_key_range(history, key, span)
        even = span.is_even
    return _with_current_flag(history, version_timeline(history, key, even)).drop(
        SHUFFLE_BUCKET
    )


def mark_current_sql(deliveries_table: str, key: str, columns: Sequence[str]) -> str:
    """Return the SQL equivalent of `mark_current` for a view over a deliveries table.

    Each key's latest time and position are aggregated map-side and joined back on key, time and
    position. That join key is unique, so no task has to hold all versions of a key.
    """
    select_list = ", ".join(
        f"v.{quoted(name)}" for name in columns if name not in HIDDEN_FIELDS
    )
    sort_key = f"struct({', '.join(VERSION_ORDER)})"
    quoted_key = quoted(key)
    return f"""
        WITH v AS (SELECT *, {ROW_HASH} != '{DELETED}' AS _exists
                   FROM {deliveries_table} WHERE {KIND} = '{VERSION}'),
             latest AS (SELECT {quoted_key}, max({sort_key}) AS _moment FROM v GROUP BY {quoted_key})
        SELECT {select_list}, _moment IS NOT NULL AND _exists AS {IS_CURRENT}
        FROM v LEFT JOIN latest ON v.{quoted_key} = latest.{quoted_key} AND {sort_key} = _moment
    """


def changed_rows(rows: DataFrame, known_hashes: DataFrame, key: str) -> DataFrame:
    """Return the rows that are new or changed relative to `known_hashes`, with `_row_hash`."""
    require_key(rows, key)
    rows = with_row_hash(rows)
    changed = rows.join(
        prepare_for_aqe_skew_join(known_hashes), [key, ROW_HASH], "left_anti"
    )
    return changed.select(*map(quoted, rows.columns))


def classify(
    arrivals: DataFrame,
    stored: DataFrame | None,
    key: str,
    even: bool | None = None,
    span: KeyStats | None = None,
) -> DataFrame:
    """Return the changes that `arrivals` make to the `stored` deliveries, classified in `_kind`.

    Incoming rows must have lineage columns and may be arbitrarily late. Both inputs are sorted into
    one timeline, and each row is compared with the previous one. Rows that are already stored are
    ignored. Among duplicates for a key, time and position, the row with the highest values is kept.
    Stored deliveries are compared and returned without their source values. Given key statistics
    (`span`) for both inputs, the shuffle uses `repartition_by_key_range`.
    """
    source_cols = [
        quoted(n)
        for n in arrivals.columns
        if n not in (*VERSION_SCHEMA.names, IS_DELETION)
    ]
    entries = arrivals.withColumns(
        {name: F.lit(None).cast("string") for name in (ROW_HASH, KIND)}
    )
    if stored is not None:
        stored_metadata = stored.select(column(key), *VERSION_SCHEMA.names).drop(
            WAS_NEW
        )
        entries = entries.unionByName(stored_metadata, allowMissingColumns=True)
    entries = entries.withColumn("_arrives", F.col(KIND).isNull())
    if span:
        entries = repartition_by_key_range(entries, key, span)
        even = span.is_even
    timeline = Timeline(entries, key, (*VERSION_ORDER, "_arrives"), even)
    # Hash incoming rows after the shuffle, since the hashes would double its size.
    hash_expr = row_hash(arrivals.schema)
    if IS_DELETION in arrivals.columns:
        hash_expr = F.when(F.col(IS_DELETION), DELETED).otherwise(hash_expr)
    hashed = timeline.without_copies(entries, source_cols).withColumn(
        ROW_HASH, F.coalesce(ROW_HASH, hash_expr)
    )
    sort_key = F.struct(*VERSION_ORDER)
    with_previous = timeline.with_previous(
        hashed, "_before", F.struct(ROW_HASH, sort_key.alias("moment"))
    )
    hash_changed = F.col(ROW_HASH) != F.coalesce(f"_before.{ROW_HASH}", F.lit(DELETED))
    kind = (
        F.when(sort_key == F.col("_before.moment"), F.when(hash_changed, CONFLICT))
        .when(F.col("_arrives"), F.when(hash_changed, VERSION).otherwise(RECEIPT))
        .when((F.col(KIND) == RECEIPT) & hash_changed, REVIVED)
        .when((F.col(KIND) == VERSION) & ~hash_changed, WITHDRAWN)
    )
    changes = with_previous.withColumns(
        {KIND: kind, WAS_NEW: F.isnull("_before")}
    ).dropna(subset=KIND)
    return nullify_non_version_values(
        changes.select(*source_cols, *VERSION_SCHEMA.names), key
    )


def apply_amendments(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply the `REVIVED` and `WITHDRAWN` changes from `classify` to the stored deliveries."""
    delivery_key = [key, *VERSION_ORDER]
    lineage_cols = [*VERSION_ORDER, SOURCE_NAME, WAS_NEW]
    stored_values = filter_by_kind(stored, VERSION).drop(*lineage_cols)
    to_revive = filter_by_kind(changes, REVIVED).select(
        column(key), ROW_HASH, *lineage_cols
    )
    matched_values = stored_values.join(
        to_revive, [key, ROW_HASH], "left_semi"
    ).dropDuplicates([key, ROW_HASH])
    revived = to_revive.join(matched_values, [key, ROW_HASH], "left").withColumn(
        KIND, F.coalesce(KIND, F.when(_is_deletion(), VERSION).otherwise(EXPIRED))
    )
    withdrawn = filter_by_kind(changes, WITHDRAWN).withColumn(KIND, F.lit(RECEIPT))
    unchanged = stored.join(
        filter_by_kind(changes, REVIVED, WITHDRAWN), delivery_key, "left_anti"
    )
    return withdrawn.unionByName(revived).unionByName(unchanged)


def nullify_non_version_values(deliveries: DataFrame, key: str) -> DataFrame:
    """Set the source values of non-version deliveries to null to save storage."""
    value_cols = set(deliveries.columns) - {key, *VERSION_SCHEMA.names}
    return deliveries.withColumns(
        {n: F.when(F.col(KIND) == VERSION, column(n)) for n in value_cols}
    )


def expire_versions(
    history: DataFrame, key: str, keep_from: datetime, even: bool | None = None
) -> DataFrame:
    """Expire the versions that are not needed to rebuild the state from `keep_from` on."""
    with_end_time = version_timeline(history, key, even).with_next(
        history, "_until", F.col(INGESTED_AT)
    )
    kind = F.when(F.col("_until") < time_literal(keep_from), EXPIRED).otherwise(VERSION)
    return nullify_non_version_values(
        with_end_time.withColumn(KIND, kind).drop("_until"), key
    )


def versions_at(history: DataFrame, ingested_at: datetime) -> DataFrame:
    """Return the versions at `ingested_at`, with the `change_type` determined at ingestion."""
    matching = history.filter(F.col(INGESTED_AT) == time_literal(ingested_at))
    return matching.withColumn(
        "change_type", F.when(F.col(WAS_NEW), "new").otherwise("changed")
    )


def with_cdc_operation(history: DataFrame, key: str) -> DataFrame:
    """Flag versions like `mark_current` and add the CDC `operation`: insert, update or delete."""
    timeline = version_timeline(history, key)
    was_absent = F.coalesce("_previous_hash", F.lit(DELETED)) == DELETED
    operation = (
        F.when(_is_deletion(), "delete").when(was_absent, "insert").otherwise("update")
    )
    with_previous = timeline.with_previous(history, "_previous_hash", F.col(ROW_HASH))
    with_operation = with_previous.withColumns(
        {"operation": operation, IS_CURRENT: ~_is_deletion()}
    )
    return _with_current_flag(with_operation.drop("_previous_hash"), timeline)


def require_key(rows: DataFrame, key: str) -> None:
    """Raise `KeyError` if the key column is missing."""
    if key not in rows.columns:
        raise KeyError(f"The key {key!r} is not among the columns {rows.columns}")


def _is_deletion() -> Column:
    return F.col(ROW_HASH) == DELETED


def _repeated(history: DataFrame, key: str) -> BloomFilter:
    """Build a Bloom filter of the keys with multiple versions."""
    duplicate_keys, count = materialise_counted(candidate_duplicate_keys(history, key))
    return BloomFilter(duplicate_keys, key, count)


def _split_and_mark_latest(
    history: DataFrame, key: str, span: KeyStats
) -> tuple[DataFrame, DataFrame]:
    """Return all versions of the few keys that still need sorting, and the rest with `_is_last`.

    Only the key and ordering columns of multi-version keys are shuffled, to build a Bloom filter of
    superseded versions. Probing it with the latest versions reveals the keys with false positives.
    The filter is exact for all other keys, so their versions are flagged without a shuffle.
    """
    if span.rows <= _SMALL_HISTORY or not span.is_even:
        return history, history.limit(0).withColumn(_IS_LAST, F.lit(True))
    duplicate_filter = _repeated(history, key)
    version_keys = repartition_by_key_range(
        duplicate_filter.split(history.select(column(key), *VERSION_ORDER))[0],
        key,
        span,
    )
    flagged = version_timeline(version_keys, key, even=True).with_next(
        version_keys, "_retired", F.lit(True)
    )
    version_keys, metrics = materialise_observed(
        flagged.drop(SHUFFLE_BUCKET), retired=F.count("_retired")
    )
    superseded_filter = BloomFilter(
        version_keys.filter("_retired"), key, metrics["retired"], along=VERSION_ORDER
    )
    latest = version_keys.filter(F.isnull("_retired"))
    false_positives, count = materialise_counted(
        superseded_filter.split(latest)[0].select(column(key))
    )
    unresolved, resolved = BloomFilter(false_positives, key, count).split(history)
    marked = superseded_filter.mark(
        duplicate_filter.mark(resolved, "_repeated"), "_retired"
    )
    is_last = ~(F.col("_repeated") & F.col("_retired"))
    return unresolved, marked.withColumn(_IS_LAST, is_last).drop(
        "_repeated", "_retired"
    )


def _with_current_flag(history: DataFrame, timeline: Timeline) -> DataFrame:
    """Clear `_is_current` on all but the latest version of each key.

    Deletions already have the flag cleared, so no hash has to be shuffled.
    """
    with_end_time = timeline.with_next(history, "_until", F.col(INGESTED_AT))
    is_current = F.col("_until").isNull() & F.col(IS_CURRENT)
    return with_end_time.withColumn(IS_CURRENT, is_current).drop(
        "_until", *HIDDEN_FIELDS
    )
