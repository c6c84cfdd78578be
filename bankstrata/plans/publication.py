"""Sync a Bronze history, including its current-version flag, to a serving store."""

import logging
from typing import NamedTuple

from pyspark.sql import functions as F

from bankstrata.functions.columns import column
from bankstrata.operators.keys import key_range
from bankstrata.operators.versions import INGESTED_AT, IS_CURRENT, ROW_HASH
from bankstrata.plans import bronze
from bankstrata.scratch import materialise
from bankstrata.sources.serving import ServingTable, publish
from bankstrata.sources.store import UNDIVIDED, Store, Table
from bankstrata.tables import TableSpec

log = logging.getLogger(__name__)


class PublishReport(NamedTuple):
    """Counts of versions inserted, marked no longer current, and deleted in the target."""

    added: int
    retired: int
    withdrawn: int


def publish_history(
    store: Store, spec: TableSpec, target: ServingTable
) -> PublishReport:
    """Sync `target` with the stored history, writing nothing if it is already up to date.

    The diff uses only keys, timestamps, hashes and current flags. For a folder target, only the
    key ranges that differ are rewritten. Spark cannot update rows in a catalog or database table,
    so those targets are fully overwritten.
    """
    history_df = materialise(bronze.history(store, spec))
    target_exists = target.exists()
    version_keys = column(spec.key), INGESTED_AT, ROW_HASH
    combined_df = history_df.select(*version_keys, IS_CURRENT, F.lit(1).alias("side"))
    if target_exists:
        combined_df = combined_df.union(
            target.read().select(*version_keys, IS_CURRENT, F.lit(-1))
        )
    row_delta = F.col("gained")
    current_flag_delta = F.col("flagged")
    *counts, changed_ranges = (
        combined_df.groupBy(*version_keys)
        .agg(
            F.sum("side").alias("gained"),
            F.sum(F.col("side") * F.col(IS_CURRENT).cast("int")).alias("flagged"),
        )
        .filter((row_delta != 0) | (current_flag_delta != 0))
        .agg(
            F.count_if(row_delta > 0),
            F.count_if((row_delta == 0) & (current_flag_delta < 0)),
            F.count_if(row_delta < 0),
            F.collect_set(key_range(spec.key)),
        )
        .first()
    )
    if changed_ranges and isinstance(target, Table) and UNDIVIDED not in target.parts():
        target.replace(
            history_df.filter(key_range(spec.key).isin(changed_ranges)),
            key_range(spec.key),
            changed_ranges,
        )
    elif changed_ranges or not target_exists:
        publish(history_df, target, "replace")
    report = PublishReport(*counts)
    log.info("%s: %s", spec.name, report)
    return report
