"""Entry points that replay a directory of extracts through the streaming jobs.

A replay backfills a new live table. The extracts arrive in a few ordered deliveries. After each
one, the job resumes from its checkpoint, processes the available data and stops.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.filesystem import stage_folder
from bankstrata.operators.timeline import split_by_time
from bankstrata.plans import bronze, gold
from bankstrata.plans.refresh import refresh
from bankstrata.reporting import LOG_START, SCORING_DATE
from bankstrata.scratch import materialise, create_scratch_dir
from bankstrata.session import run_in_parallel
from bankstrata.sources.connectors import FolderSource, Source
from bankstrata.sources.store import GOLD, Store
from bankstrata.streaming.alerts import Dormancy, LimitBreaches
from bankstrata.streaming.change_log import (
    CHANGE_LOG_SCHEMA,
    read_audit_trail,
    consume_log,
)
from bankstrata.streaming.fraud_watch import SpendAfterFlagAlerts
from bankstrata.streaming.layers import ingest_landed, refresh_from_inbox
from bankstrata.streaming.live_tables import DailyVolume, Watchlist
from bankstrata.streaming.runner import Inbox
from bankstrata.tables import ACCOUNTS, BANK_TABLES, FLAGS, TRANSACTIONS, TableSpec


def replay(
    source: Source,
    tables: Sequence[TableSpec],
    on_delivery: Callable[[Inbox], object],
    num_deliveries: int = 3,
) -> Inbox:
    """Publish the tables' extracts to a new inbox, calling `on_delivery` after each delivery."""
    spark = source.spark
    inbox = Inbox(spark, create_scratch_dir(spark))

    def stage_table(spec: TableSpec) -> list[Callable[[], None]]:
        time_slices = split_by_time(source.read(spec.name), num_deliveries)
        return run_in_parallel(spark, partial(inbox.stage, spec), time_slices)

    for publish_callbacks in zip(*run_in_parallel(spark, stage_table, tables)):
        for publish in publish_callbacks:
            publish()
        on_delivery(inbox)
    return inbox


def replay_log(
    source: FolderSource, on_delivery: Callable[[str], object], num_deliveries: int = 3
) -> None:
    """Publish the change log to a new directory in order, calling `on_delivery` per delivery."""
    log = source.read_feed("source_change_log", CHANGE_LOG_SCHEMA)
    position = F.col("log_position")
    min_pos, max_pos = (
        bound or 0 for bound in log.agg(F.min(position), F.max(position)).first()
    )
    boundaries = [
        min_pos + (max_pos + 1 - min_pos) * n // num_deliveries
        for n in range(num_deliveries + 1)
    ]
    scratch_dir = create_scratch_dir(source.spark)

    def stage_range(bounds: tuple[int, int]) -> Callable[[], None]:
        entries = log.filter(position.between(bounds[0], bounds[1] - 1))
        return stage_folder(entries, f"{scratch_dir}/staging", f"{scratch_dir}/log")

    for publish in run_in_parallel(source.spark, stage_range, pairwise(boundaries)):
        publish()
        on_delivery(f"{scratch_dir}/log")


def source_log_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log in commit order and return each committed change that altered a row."""
    store = Store.scratch(spark)
    replay_log(
        FolderSource(spark, data_dir), lambda log_dir: consume_log(log_dir, store), 2
    )
    return reduce(
        DataFrame.union, (read_audit_trail(store, spec) for spec in BANK_TABLES)
    )


def stream_log_refresh(
    spark: SparkSession,
    data_dir: str,
    log_start: datetime = LOG_START,
    scoring_date: date = SCORING_DATE,
) -> DataFrame:
    """Load the extracts up to `log_start`, apply the change log and return the monthly table."""
    source = FolderSource(spark, data_dir)
    store = Store.scratch(spark)
    refresh(source.until(log_start), store, scoring_date)
    replay_log(source, lambda log_dir: consume_log(log_dir, store, scoring_date))
    return store.table(GOLD, gold.MONTHLY_TABLE).read().orderBy("month_year")


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction extracts into Bronze and return the resulting history."""
    source = FolderSource(spark, data_dir)
    store = Store.scratch(spark)
    ingest = partial(ingest_landed, store=store, spec=TRANSACTIONS)
    inbox = replay(source, [TRANSACTIONS], ingest)
    # Restart once more to confirm that the stream has caught up: this run is a no-op.
    ingest(inbox)
    return bronze.history(store, TRANSACTIONS)


def stream_gold_refresh(
    spark: SparkSession, data_dir: str, scoring_date: date = SCORING_DATE
) -> DataFrame:
    """Stream all four tables through Bronze, Silver and Gold and return the risk features."""
    source = FolderSource(spark, data_dir)
    store = Store.scratch(spark)
    replay(
        source,
        BANK_TABLES,
        lambda inbox: refresh_from_inbox(inbox, store, scoring_date),
        2,
    )
    return store.table(GOLD, gold.RISK_TABLE).read()


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per category, including late rows and corrections to earlier days."""
    job = DailyVolume(Store.scratch(spark))
    replay(FolderSource(spark, data_dir), [TRANSACTIONS], job.catch_up)
    return job.read()


def stream_open_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist, updated as flags are raised, escalated, resolved and reopened."""
    job = Watchlist(Store.scratch(spark))
    replay(FolderSource(spark, data_dir), [FLAGS], job.catch_up)
    return job.read()


def stream_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each time an account's balance goes over its credit limit."""
    job = LimitBreaches(Store.scratch(spark))
    replay(FolderSource(spark, data_dir), [ACCOUNTS], job.catch_up)
    return job.read()


def stream_dormancy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for accounts inactive for more than 90 days, and for their reactivation."""
    job = Dormancy(Store.scratch(spark))
    replay(FolderSource(spark, data_dir), [TRANSACTIONS], job.catch_up)
    return job.read()


def stream_spend_after_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits extracted within seven days after a fraud watch flag on their customer."""
    source = FolderSource(spark, data_dir)
    account_holders = materialise(
        source.latest(ACCOUNTS).select("account_id", "customer_id")
    )
    job = SpendAfterFlagAlerts(Store.scratch(spark), account_holders)
    replay(source, [TRANSACTIONS, FLAGS], job.catch_up)
    return job.read()
