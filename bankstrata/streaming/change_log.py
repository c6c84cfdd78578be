"""Change data capture (CDC): load the layers from the source database's change log.

The log records each source transaction's changes (grouped by `unit_id`), then its commit or
rollback. Transactions interleave, so changes are buffered in a state table until their transaction
ends and are applied in commit order. Unlike extracts, the log captures deletes and every committed
state, however short-lived. Entries must arrive in `log_position` order: anything at or before the
last processed position is treated as a duplicate.
"""

from collections.abc import Mapping
from datetime import date, datetime
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankstrata.operators import versions
from bankstrata.operators.cleaning import nans_to_nulls
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.keys import hot_keys
from bankstrata.operators.ordered import latest_per_key
from bankstrata.plans import bronze, gold, incremental
from bankstrata.scratch import materialise, materialise_observed
from bankstrata.session import run_in_parallel, small_frame
from bankstrata.sources.store import STATE, Store
from bankstrata.streaming.runner import catch_up
from bankstrata.tables import (
    ACCOUNTS,
    BANK_TABLES,
    FLAGS,
    SUMMARIES,
    TEXT,
    TIMESTAMP,
    TRANSACTIONS,
    LONG,
    TableSpec,
    schema_of,
)

# Each table's after-image column: the full row, excluding its key, after an insert or update.
IMAGE_COLUMNS = {
    ACCOUNTS.name: "account_image",
    TRANSACTIONS.name: "transaction_image",
    FLAGS.name: "flag_image",
    SUMMARIES.name: "summary_image",
}
CHANGE_LOG_SCHEMA = schema_of(
    log_position=LONG,
    unit_id=LONG,
    operation=TEXT,
    logged_at=TIMESTAMP,
    table_name=TEXT,
    record_key=TEXT,
    **{
        IMAGE_COLUMNS[spec.name]: StructType(spec.schema.fields[1:])
        for spec in BANK_TABLES
    },
)

_DML_OPERATIONS = ("insert", "update", "delete")
_TRANSACTION_END_OPERATIONS = ("commit", "rollback")
# The last position and watermark are stored with the pending changes, so one write saves both.
_PROGRESS = "progress"
_POSITION_BUCKETS = 1_024
_EPOCH = datetime(1970, 1, 1)


def consume_log(log_dir: str, store: Store, scoring_date: date | None = None) -> None:
    """Apply the deliveries (one subdirectory each) added to `log_dir` since the last call.

    If `scoring_date` is set, each batch also updates Silver and Gold and runs the Gold checks.
    """
    stream = store.spark.readStream.schema(CHANGE_LOG_SCHEMA).parquet(f"{log_dir}/*")
    with store.exclusively(gold.LAYERS_LEASE):
        catch_up(
            stream,
            store,
            "change_log",
            lambda df, _: apply_log(df, store, scoring_date),
        )
        if scoring_date:
            gold.rebuild_if_stale(store, scoring_date)


def apply_log(
    entries: DataFrame, store: Store, scoring_date: date | None = None
) -> None:
    """Apply a batch of log entries. Progress is saved last, so a retry completes a failed batch.

    Entries for other tables and changes with a null key are ignored. An unknown operation raises
    `ValueError`, since skipping it could permanently corrupt the history.
    """
    state_table = store.table(STATE, "open_units")
    operation = F.col("operation")
    state = state_table.read(CHANGE_LOG_SCHEMA)
    checkpoint = (
        state.filter(operation == _PROGRESS).select("log_position", "logged_at").first()
    )
    if checkpoint:
        entries = entries.filter(F.col("log_position") > checkpoint.log_position)
    entries, metrics = materialise_observed(
        entries.unionByName(state.filter(operation != _PROGRESS)),
        store.spark,
        first=F.min("log_position"),
        last=F.max("log_position"),
        unknown=F.max(
            F.when(
                ~operation.isin(*_DML_OPERATIONS, *_TRANSACTION_END_OPERATIONS),
                operation,
            )
        ),
    )
    if metrics["unknown"]:
        raise ValueError(f"Unknown log operation {metrics['unknown']}")
    if metrics["last"] is None or (
        checkpoint and metrics["last"] <= checkpoint.log_position
    ):
        return

    txn_end = F.when(
        operation.isin(*_TRANSACTION_END_OPERATIONS),
        F.struct("log_position", "operation", "logged_at"),
    )
    txns = materialise(
        entries.groupBy("unit_id").agg(
            F.min(txn_end).alias("end"), F.count("*").alias("entries")
        )
    )
    changes = entries.filter(
        operation.isin(*_DML_OPERATIONS) & F.col("table_name").isin(*IMAGE_COLUMNS)
    )
    changes = changes.dropna(subset="record_key")
    skewed_keys = hot_keys(txns, ["unit_id"], "entries")
    commits, watermark = _assign_commit_times(
        txns,
        metrics["first"],
        metrics["last"],
        checkpoint.logged_at if checkpoint else _initial_watermark(store),
    )
    committed = join_lookup(changes, commits, ["unit_id"], "inner", skewed_keys)
    dedup_keys = ["table_name", "record_key", "unit_id"]
    changes_by_table = _split_by_table(
        materialise(latest_per_key(committed, dedup_keys, ["log_position"]))
    )
    run_in_parallel(
        store.spark,
        lambda spec: bronze.ingest_arrivals(store, spec, changes_by_table[spec.name]),
        BANK_TABLES,
    )
    if scoring_date:
        incremental.propagate_bronze_changes(store, changes_by_table, scoring_date)
        gold.check_required(store)

    pending = join_lookup(
        changes, txns.filter("end IS NULL"), ["unit_id"], "left_semi", skewed_keys
    )
    progress = small_frame(
        store.spark,
        [(metrics["last"], None, _PROGRESS, watermark)],
        CHANGE_LOG_SCHEMA[:4],
    )
    state_table.replace(pending.unionByName(progress, allowMissingColumns=True))


def read_audit_trail(store: Store, spec: TableSpec) -> DataFrame:
    """Return a table's history as applied CDC operations, in a schema shared by all tables."""
    return versions.with_cdc_operation(
        bronze.read_versions(store, spec), spec.key
    ).select(
        F.lit(spec.name).alias("table_name"),
        F.col(spec.key).cast("string").alias("record_key"),
        F.col(versions.INGESTED_AT).alias("committed_at"),
        "operation",
        F.col(versions.IS_CURRENT).alias("is_current"),
    )


def _initial_watermark(store: Store) -> datetime:
    """Return the latest ingestion time from before CDC began, or the epoch if there is none."""
    schema = schema_of(**{versions.INGESTED_AT: TIMESTAMP})
    tables = (bronze.deliveries(store, spec) for spec in BANK_TABLES)
    timestamps = (table.read(schema).select(*schema.names) for table in tables)
    return (
        reduce(DataFrame.union, timestamps).agg(F.max(versions.INGESTED_AT)).first()[0]
        or _EPOCH
    )


def _assign_commit_times(
    txns: DataFrame, min_position: int, max_position: int, watermark: datetime
) -> tuple[DataFrame, datetime]:
    """Return each committed transaction's log position and commit time, and the new watermark.

    Only log positions define the order, so commit times are made non-decreasing with a running
    maximum. It is computed within position buckets and carried forward from one bucket to the next.
    """
    bucket = F.expr(
        f"(log_position - {min_position}) div {(max_position - min_position) // _POSITION_BUCKETS + 1}"
    )
    commits = txns.select("unit_id", "end.*").filter("operation = 'commit'")
    commits = commits.withColumn("stretch", bucket)
    max_time_by_bucket = dict(
        sorted(commits.groupBy("stretch").agg(F.max("logged_at")).collect())
    )
    watermarks = list(accumulate(max_time_by_bucket.values(), max, initial=watermark))
    schema = schema_of(stretch=LONG, clock=TIMESTAMP)
    bucket_watermarks = small_frame(
        txns.sparkSession, zip(max_time_by_bucket, watermarks), schema
    )
    running_max = F.max("logged_at").over(
        Window.partitionBy("stretch").orderBy("log_position")
    )
    commit_times = commits.join(F.broadcast(bucket_watermarks), "stretch").select(
        "unit_id",
        F.greatest("clock", running_max).alias(versions.INGESTED_AT),
        F.col("log_position").alias(versions.POSITION),
    )
    return commit_times, watermarks[-1]


def _split_by_table(committed: DataFrame) -> Mapping[str, DataFrame]:
    def select_changes(spec: TableSpec) -> DataFrame:
        return committed.filter(F.col("table_name") == spec.name).select(
            F.col("record_key").alias(spec.key),
            f"{IMAGE_COLUMNS[spec.name]}.*",
            versions.INGESTED_AT,
            F.col("table_name").alias(versions.SOURCE_NAME),
            versions.POSITION,
            (F.col("operation") == "delete").alias(versions.IS_DELETION),
        )

    return {spec.name: nans_to_nulls(select_changes(spec)) for spec in BANK_TABLES}
