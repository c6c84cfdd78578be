"""End-to-end jobs that run the layers over a folder of extracts.

Each job creates a new store in the shared checkpoint folder and returns a DataFrame, which suits
one-off rebuilds and simulations. For a persistent store, use the other modules in this package.
"""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import date, datetime, time
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.functions.dates import just_before, time_literal
from bankstrata.functions.money import nan_to_null, size, total
from bankstrata.operators import versions
from bankstrata.operators.timeline import extracted_by, split_by_time
from bankstrata.plans import (
    backfill,
    bronze,
    gate,
    gold,
    incremental,
    integrity,
    silver,
)
from bankstrata.plans.layers import LayerCatalog
from bankstrata.plans.publication import publish_history
from bankstrata.plans.refresh import RefreshStopped, refresh, report_frame
from bankstrata.quality.control_totals import CONTROL_COLUMNS
from bankstrata.reporting import QUARTERLY_SCORING_DATES, SCORING_DATE, YEAR_START
from bankstrata.scratch import materialise, create_scratch_dir
from bankstrata.session import run_in_parallel, small_frame
from bankstrata.sources.connectors import FolderSource, Source
from bankstrata.sources.serving import target_from_config
from bankstrata.sources.store import BRONZE, GOLD, SILVER, Store
from bankstrata.tables import (
    ACCOUNTS,
    BANK_TABLES,
    EXTRACTED_AT,
    FLAGS,
    SOURCE_DELETIONS_SCHEMA,
    SUMMARIES,
    TRANSACTIONS,
    TableSpec,
)

BRANCH_SPEND_SQL = """
WITH by_account AS (
    SELECT account_id,
           count(*) AS transaction_count,
           sum(if(rint(cents) / 100 = -amount, rint(cents), cents)) AS spend
    FROM (SELECT *, greatest(-amount, 0) * 100 AS cents FROM {transactions})
    WHERE status = :status AND transaction_date BETWEEN :from_date AND :to_date
    GROUP BY account_id
)
SELECT branch_code,
       sum(transaction_count) AS transaction_count,
       count(DISTINCT customer_id) AS customer_count,
       sum(spend) / 100 AS total_spend
FROM by_account JOIN {accounts} USING (account_id)
WHERE currency = :currency
GROUP BY branch_code
"""

POLL_TIMES = (
    datetime(2025, 6, 29, 6, 0),
    datetime(2025, 6, 29, 6, 15),
    datetime(2025, 6, 30, 6, 0),
    datetime(2025, 6, 30, 6, 15),
)


def bronze_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account history: each account's initial version and every later change."""
    return _history(FolderSource(spark, data_dir), ACCOUNTS)


def bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction history, including settlements, reversals and corrections."""
    return _history(FolderSource(spark, data_dir), TRANSACTIONS)


def bronze_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk flag history, including escalations, resolutions and reopenings."""
    return _history(FolderSource(spark, data_dir), FLAGS)


def bronze_monthly_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly summary history, including restatements."""
    return _history(FolderSource(spark, data_dir), SUMMARIES)


def bronze_snapshot_ingest(
    spark: SparkSession,
    data_dir: str,
    first_snapshot_at: datetime = datetime(2025, 6, 1, 6),
    second_snapshot_at: datetime = datetime(2025, 7, 1, 6),
) -> DataFrame:
    """Ingest two full transaction snapshots and return only the rows appended by the second."""
    source = FolderSource(spark, data_dir)
    store = Store.scratch(spark)
    for as_of in (first_snapshot_at, second_snapshot_at):
        bronze.ingest(
            store, TRANSACTIONS, source.until(as_of).latest(TRANSACTIONS), as_of
        )
    versions_df = bronze.read_versions(store, TRANSACTIONS)
    appended_df = versions.versions_at(versions_df, second_snapshot_at)
    return appended_df.select(*TRANSACTIONS.columns, "change_type")


def bronze_late_extracts(
    spark: SparkSession, data_dir: str, late_days: Sequence[int] = (10, 11, 12)
) -> DataFrame:
    """Simulate late-arriving data by ingesting the extracts from `late_days` of each month last.

    The final history matches an in-order load. `backfilled` marks versions added by the late batch.
    """
    extracts_df = FolderSource(spark, data_dir).read_stable(TRANSACTIONS.name)
    store = Store.scratch(spark)
    is_late = F.dayofmonth(EXTRACTED_AT).isin(*late_days)
    join_keys = [TRANSACTIONS.key, versions.INGESTED_AT]
    bronze.ingest(store, TRANSACTIONS, extracts_df.filter(~is_late))
    on_time_df = materialise(
        bronze.read_versions(store, TRANSACTIONS).select(*join_keys)
    )
    bronze.ingest(store, TRANSACTIONS, extracts_df.filter(is_late))
    return (
        bronze.history(store, TRANSACTIONS)
        .join(on_time_df.withColumn("backfilled", F.lit(False)), join_keys, "left")
        .select(
            *TRANSACTIONS.columns,
            versions.INGESTED_AT,
            versions.IS_CURRENT,
            "backfilled",
        )
        .fillna({"backfilled": True})
    )


def publish_bronze_history(
    spark: SparkSession,
    data_dir: str,
    second_batch_start: datetime = datetime(2025, 6, 1),
    target_config: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Publish the account history after each of two batches and return both published snapshots.

    The target is a new folder unless `target_config` specifies another, such as a database.
    """
    source = FolderSource(spark, data_dir)
    store = Store.scratch(spark)
    config = target_config or {"kind": "folder", "folder": create_scratch_dir(spark)}
    target = target_from_config(spark, config, ACCOUNTS.name)
    snapshots = []
    batches = source.until(just_before(second_batch_start)), source.since(
        second_batch_start
    )
    for batch_no, batch in enumerate(batches, start=1):
        bronze.ingest(store, ACCOUNTS, batch.read_stable(ACCOUNTS.name))
        publish_history(store, ACCOUNTS, target)
        snapshots.append(
            materialise(
                target.read().select(F.lit(batch_no).alias("publication_no"), "*")
            )
        )
    return reduce(DataFrame.unionByName, snapshots)


def history_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = YEAR_START
) -> DataFrame:
    """Return the transaction history after purging versions superseded before `cutoff`."""
    store = _build_bronze_store(FolderSource(spark, data_dir), TRANSACTIONS)
    bronze.apply_retention(store, TRANSACTIONS, cutoff)
    return bronze.history(store, TRANSACTIONS).select(
        TRANSACTIONS.key, versions.INGESTED_AT, "status", "amount", versions.IS_CURRENT
    )


def silver_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned current row for each account and when it last changed."""
    return _build_silver_table(FolderSource(spark, data_dir), ACCOUNTS)


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned current row for each transaction and when it last changed."""
    return _build_silver_table(FolderSource(spark, data_dir), TRANSACTIONS)


def silver_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned current row for each risk flag and when it last changed."""
    return _build_silver_table(FolderSource(spark, data_dir), FLAGS)


def silver_monthly_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned current row for each monthly summary and when it last changed."""
    return _build_silver_table(FolderSource(spark, data_dir), SUMMARIES)


def silver_merge_with_deletes(
    spark: SparkSession, data_dir: str, merge_from: datetime = YEAR_START
) -> DataFrame:
    """Load the transactions before `merge_from`, then merge in later rows and deletions."""
    source = FolderSource(spark, data_dir)
    store = Store.scratch(spark)
    df = source.read_stable(TRANSACTIONS.name)
    deletions_df = source.read_feed("source_deletions", SOURCE_DELETIONS_SCHEMA)
    is_early_row = extracted_by(just_before(merge_from))
    is_early_delete = F.col("deleted_at") < time_literal(merge_from)
    silver.merge(
        store,
        TRANSACTIONS,
        df.filter(is_early_row),
        deletions_df.filter(is_early_delete),
    )
    silver.merge(
        store,
        TRANSACTIONS,
        df.filter(~is_early_row),
        deletions_df.filter(~is_early_delete),
    )
    last_extracted_at = F.col("ingested_at").alias(EXTRACTED_AT)
    return silver.read(store, TRANSACTIONS).select(
        *TRANSACTIONS.columns, last_extracted_at
    )


def gold_risk_features(
    spark: SparkSession, data_dir: str, scoring_date: date = SCORING_DATE
) -> DataFrame:
    """Build the customer feature table for risk scoring: holdings, activity, flags and debits."""
    store = _build_silver_store(FolderSource(spark, data_dir))
    gold.rebuild(store, gold.RISK_TABLE, scoring_date)
    return store.table(GOLD, gold.RISK_TABLE).read()


def gold_analytics_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly dashboard table: accounts, volume, credits, debits, utilisation, flags."""
    store = _build_silver_store(FolderSource(spark, data_dir))
    gold.rebuild(store, gold.MONTHLY_TABLE, SCORING_DATE)
    return store.table(GOLD, gold.MONTHLY_TABLE).read().orderBy("month_year")


def gold_checks(
    spark: SparkSession, data_dir: str, scoring_date: date = SCORING_DATE
) -> DataFrame:
    """Build both Gold tables and validate their required fields and month format."""
    store = _build_silver_store(FolderSource(spark, data_dir))
    gold.rebuild_all(store, scoring_date)
    results_df = gold.check_required(store)
    return results_df.select(
        "check_name", "table_name", "row_count", "failing_rows", "passed"
    )


def gold_range_checks(
    spark: SparkSession, data_dir: str, scoring_date: date = SCORING_DATE
) -> DataFrame:
    """Build both Gold tables and check them for duplicate keys and out-of-range values."""
    store = _build_silver_store(FolderSource(spark, data_dir))
    gold.rebuild_all(store, scoring_date)
    return gold.check_ranges(store, scoring_date).drop("checked_at")


def full_refresh(
    spark: SparkSession, data_dir: str, scoring_date: date = SCORING_DATE
) -> DataFrame:
    """Run the daily refresh against an empty store and report on its ten tables."""
    reports = refresh(FolderSource(spark, data_dir), Store.scratch(spark), scoring_date)
    return report_frame(spark, reports)


def refresh_after_stop(
    spark: SparkSession,
    data_dir: str,
    backlog_from: datetime = datetime(2025, 6, 1),
    scoring_date: date = SCORING_DATE,
) -> DataFrame:
    """Simulate recovery: stop a refresh between Bronze writes, rerun it and return row counts.

    The store is preloaded with everything before `backlog_from`; the interrupted run loads the rest.
    """
    source = FolderSource(spark, data_dir)
    store = Store.scratch(spark)
    initial_reports = refresh(
        source.until(just_before(backlog_from)), store, scoring_date
    )
    completed = {(BRONZE, ACCOUNTS.name), (BRONZE, FLAGS.name)}
    with suppress(RefreshStopped):
        refresh(
            source,
            store,
            scoring_date,
            stop_before=lambda *target: target not in completed,
        )
    reopened_store = Store(spark, store.root, store.prefix)
    refresh(source, reopened_store, scoring_date)

    def count_rows(layer: str, name: str, rows_before: int) -> DataFrame:
        current_count = (
            F.count_if(versions.IS_CURRENT) if layer == BRONZE else F.lit(None)
        )
        table_df = LayerCatalog(reopened_store).scan(layer, name)
        return table_df.agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.lit(rows_before).cast("long").alias("rows_before"),
            F.count("*").alias("rows_after"),
            current_count.cast("long").alias("current_rows"),
        )

    count_dfs = (
        count_rows(r.layer, r.table_name, r.rows_written) for r in initial_reports
    )
    return reduce(DataFrame.unionByName, count_dfs)


def change_gated_refresh(
    spark: SparkSession, data_dir: str, poll_times: Sequence[datetime] = POLL_TIMES
) -> DataFrame:
    """Poll the source as of each poll time, refreshing only when a fingerprint has changed."""
    source = FolderSource(spark, data_dir)
    store = Store.scratch(spark)
    polls = [
        gate.poll(source.until(poll_time), store, poll_time) for poll_time in poll_times
    ]
    rows = [
        (
            poll.polled_at,
            name,
            count,
            name in poll.changed_tables,
            poll.decision,
            poll.run_key,
        )
        for poll in polls
        for name, count, _ in poll.fingerprints
    ]
    schema = (
        "polled_at timestamp_ntz, table_name string, row_count long, changed boolean, "
        "decision string, run_key string"
    )
    return small_frame(spark, rows, schema)


def store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Bronze and Silver in two batches, then verify hashes and cross-layer consistency."""
    source = FolderSource(spark, data_dir)
    store = Store.scratch(spark)

    def load_and_verify(spec: TableSpec) -> DataFrame:
        for batch_df in split_by_time(source.read_stable(spec.name), 2):
            bronze.ingest(store, spec, batch_df)
            silver.rebuild(store, spec)
        return integrity.verify(store, spec)

    return reduce(
        DataFrame.unionByName, run_in_parallel(spark, load_and_verify, source.tables)
    )


def risk_features_incremental(
    spark: SparkSession, data_dir: str, scoring_date: date = SCORING_DATE
) -> DataFrame:
    """Return customers whose features change due to rows extracted on or after `scoring_date`."""
    source = FolderSource(spark, data_dir)
    midnight = datetime.combine(scoring_date, time.min)
    store = _build_silver_store(source.until(just_before(midnight)))
    gold.rebuild(store, gold.RISK_TABLE, scoring_date)
    extracts = {
        spec.name: source.since(midnight).read(spec.name) for spec in BANK_TABLES
    }
    changes_df = incremental.update_risk_features(
        store, extracts, scoring_date, str(scoring_date)
    )
    return changes_df.drop("scoring_date")


def risk_features_backfill(
    spark: SparkSession,
    data_dir: str,
    scoring_dates: Sequence[date] = QUARTERLY_SCORING_DATES,
) -> DataFrame:
    """Backfill point-in-time risk features, using only the data available at each scoring date."""
    store = Store.scratch(spark)
    backfill.backfill(FolderSource(spark, data_dir), store, scoring_dates)
    return backfill.read_feature_history(store)


def layer_catalog(
    spark: SparkSession,
    data_dir: str,
    second_batch_start: datetime = datetime(2025, 6, 1),
    scoring_date: date = SCORING_DATE,
) -> DataFrame:
    """Refresh twice, reporting row counts and control totals of the ten catalog tables each time."""
    source = FolderSource(spark, data_dir)
    store = Store.scratch(spark)
    control_cols = {
        **{
            (layer, n): c
            for layer in (BRONZE, SILVER)
            for n, (_, c) in CONTROL_COLUMNS.items()
        },
        (GOLD, gold.RISK_TABLE): "total_spend_90d",
        (GOLD, gold.MONTHLY_TABLE): "total_transaction_volume",
    }

    def compute_metrics(table: tuple[str, str]) -> tuple:
        name = ".".join(table)
        value = nan_to_null(F.col(control_cols[table]).cast("double"))
        df = spark.table(store.prefix + name).withColumn("value", value)
        current_count = (
            F.count_if(versions.IS_CURRENT) if table[0] == BRONZE else F.lit(None)
        )
        return name, *df.agg(F.count("*"), current_count, total(size("value"))).first()

    report = []
    for run_no, run_source in enumerate(
        (source.until(just_before(second_batch_start)), source), start=1
    ):
        refresh(run_source, store, scoring_date)
        report += [
            (run_no, *row)
            for row in run_in_parallel(spark, compute_metrics, control_cols)
        ]
    schema = (
        "refresh_no int, qualified_name string, row_count long, current_rows long, "
        "control_total double"
    )
    return small_frame(spark, report, schema)


def layer_query(
    spark: SparkSession,
    data_dir: str,
    from_date: date = date(2025, 1, 1),
    to_date: date = date(2025, 3, 31),
    currency: str = "GBP",
    status: str = "posted",
) -> DataFrame:
    """Query the Silver tables with parameterised SQL for spend per branch over a date range."""
    store = _build_silver_store(FolderSource(spark, data_dir, [ACCOUNTS, TRANSACTIONS]))
    accounts, transactions = (
        store.identifier(SILVER, s.name) for s in (ACCOUNTS, TRANSACTIONS)
    )
    return LayerCatalog(store).sql(
        BRANCH_SPEND_SQL.format(accounts=accounts, transactions=transactions),
        {
            "from_date": from_date,
            "to_date": to_date,
            "currency": currency,
            "status": status,
        },
    )


def layer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the Bronze history for the keys and hashes of currently unresolved flags."""
    catalog = LayerCatalog(_build_bronze_store(FolderSource(spark, data_dir), FLAGS))
    columns = [
        FLAGS.key,
        "customer_id",
        "severity",
        versions.INGESTED_AT,
        versions.ROW_HASH,
    ]
    return catalog.scan(
        BRONZE, FLAGS.name, columns, where="_is_current AND resolved = 0"
    )


def _history(source: Source, spec: TableSpec, num_batches: int = 2) -> DataFrame:
    """Build the Bronze history in batches, each of which shuffles only its own time range."""
    store = Store.scratch(source.spark)
    for batch_df in split_by_time(source.read_stable(spec.name), num_batches):
        bronze.ingest(store, spec, batch_df)
    return bronze.history(store, spec)


def _build_bronze_store(source: Source, spec: TableSpec) -> Store:
    store = Store.scratch(source.spark)
    bronze.ingest(store, spec, source.read_stable(spec.name))
    return store


def _build_silver_table(source: Source, spec: TableSpec) -> DataFrame:
    store = _build_bronze_store(source, spec)
    silver.rebuild(store, spec)
    return silver.read(store, spec).select(*spec.columns, "ingested_at")


def _build_silver_store(source: Source) -> Store:
    """Build a store with Silver tables only, since Gold does not need the Bronze history."""
    store = Store.scratch(source.spark)

    def load_table(spec: TableSpec) -> None:
        silver.merge(store, spec, source.read(spec.name))

    run_in_parallel(source.spark, load_table, source.tables)
    return store
