"""Streaming ingestion of extracts into the Bronze, Silver and Gold layers."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.plans import bronze, gold, incremental
from bankstrata.scratch import materialise
from bankstrata.session import run_in_parallel
from bankstrata.sources.store import Store
from bankstrata.streaming.runner import Inbox, catch_up
from bankstrata.tables import BANK_TABLES, TableSpec


def ingest_landed(inbox: Inbox, store: Store, spec: TableSpec) -> None:
    """Ingest the extracts that have arrived since the last call into a table's Bronze history.

    The history is the only state. Ingestion is idempotent and order-independent, so a backlog can
    be split at any point and a batch can be retried.
    """
    stream = inbox.stream(spec)
    catch_up(
        stream,
        store,
        f"bronze_{spec.name}",
        lambda df, _: bronze.ingest(store, spec, df),
    )


def refresh_from_inbox(inbox: Inbox, store: Store, scoring_date: date) -> DataFrame:
    """Incrementally refresh all layers from the inbox and return the Gold check results.

    Each batch rewrites the affected key ranges, customers and months. The four streams need not be
    in sync: a transaction that arrives before its account is included once the account arrives.
    """

    def read_tagged_stream(spec: TableSpec) -> DataFrame:
        row_struct = F.struct("*").alias(spec.name)
        return inbox.stream(spec).select(F.lit(spec.name).alias("table"), row_struct)

    def process_batch(batch: DataFrame, _: str) -> None:
        materialised = materialise(batch, store.spark)
        rows_by_table = {
            spec.name: materialised.filter(F.col("table") == spec.name).select(
                f"{spec.name}.*"
            )
            for spec in BANK_TABLES
        }
        run_in_parallel(
            store.spark,
            lambda spec: bronze.ingest(store, spec, rows_by_table[spec.name]),
            BANK_TABLES,
        )
        incremental.propagate_bronze_changes(store, rows_by_table, scoring_date)

    streams = map(read_tagged_stream, BANK_TABLES)
    combined_stream = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), streams
    )
    with store.exclusively(gold.LAYERS_LEASE):
        catch_up(combined_stream, store, "layers", process_batch)
        gold.rebuild_if_stale(store, scoring_date)
        return gold.check_required(store)
