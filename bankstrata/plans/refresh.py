"""Daily refresh: load the source through Bronze, Silver and Gold, then run data quality checks.

Writes are atomic, Bronze ingestion is idempotent, and the other layers are derived from Bronze.
To recover from a run interrupted at any point, rerun it.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.dates import utc_now
from bankstrata.plans import bronze, gold, silver
from bankstrata.session import run_in_parallel, small_frame
from bankstrata.sources.connectors import Source
from bankstrata.sources.store import BRONZE, GOLD, SILVER, Store
from bankstrata.tables import TableSpec

StopCondition = Callable[[str, str], bool]


class RefreshStopped(RuntimeError):
    """Raised when a refresh is stopped on request between two writes."""


class TableReport(NamedTuple):
    """Row counts and check result for one table in a refresh."""

    layer: str
    table_name: str
    source_rows: int | None
    rows_written: int
    check_passed: bool | None = None


def refresh(
    source: Source,
    store: Store,
    scoring_date: date | None = None,
    *,
    now: datetime | None = None,
    stop_before: StopCondition | None = None,
) -> list[TableReport]:
    """Refresh all layers from the source, whether or not it appears to have changed.

    `scoring_date` defaults to the date of `now`. The source is read in full, so late-arriving rows
    are never missed. Afterwards all ten tables can be read from the catalog by name. If another
    run is writing the layers, this one raises `ConcurrentRunError` and writes nothing.

    `stop_before(layer, table)` is called before each write. If it returns True, the run raises
    `RefreshStopped` once in-flight writes have finished.
    """
    now = now or utc_now()
    scoring_date = scoring_date or now.date()

    def raise_if_stop_requested(layer: str, name: str) -> None:
        if stop_before and stop_before(layer, name):
            raise RefreshStopped(f"Stopped before writing {layer}.{name}")

    def load_table(spec: TableSpec) -> tuple[TableReport, TableReport]:
        raise_if_stop_requested(BRONZE, spec.name)
        source_df = source.read_stable(spec.name)
        if source.snapshots:
            ingest_report = bronze.ingest(store, spec, source_df, now)
        else:
            ingest_report = bronze.ingest_all(store, spec, source_df)
        raise_if_stop_requested(SILVER, spec.name)
        if not ingest_report.source_rows:
            _create_if_missing(store, spec)
        return (
            TableReport(
                BRONZE,
                spec.name,
                ingest_report.source_rows,
                ingest_report.inserted_rows,
            ),
            TableReport(SILVER, spec.name, None, silver.rebuild(store, spec, now)),
        )

    def rebuild_gold_table(name: str) -> TableReport:
        raise_if_stop_requested(GOLD, name)
        return TableReport(GOLD, name, None, gold.rebuild(store, name, scoring_date))

    with store.exclusively(gold.LAYERS_LEASE):
        bronze_reports, silver_reports = zip(
            *run_in_parallel(store.spark, load_table, source.tables)
        )
        gold_reports = run_in_parallel(
            store.spark, rebuild_gold_table, gold.GOLD_TABLES
        )
        passed = dict(
            gold.check_required(store, now).select("table_name", "passed").collect()
        )
    return [
        *bronze_reports,
        *silver_reports,
        *(r._replace(check_passed=passed[r.table_name]) for r in gold_reports),
    ]


def report_frame(spark: SparkSession, reports: Sequence[TableReport]) -> DataFrame:
    """Convert a run's table reports to a DataFrame."""
    schema = "layer string, table_name string, source_rows long, rows_written long, check_passed boolean"
    return small_frame(spark, reports, schema)


def _create_if_missing(store: Store, spec: TableSpec) -> None:
    """Create missing Bronze and Silver tables so an empty source table is queryable by name."""
    if not bronze.deliveries(store, spec).exists():
        bronze.migrate(store, spec)
    if not store.table(SILVER, spec.name).exists():
        store.table(SILVER, spec.name).replace(silver.read(store, spec))
