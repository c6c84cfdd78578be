"""Ingestion and publishing jobs that run the connectors against a folder of source files."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.scratch import materialise, create_scratch_dir
from bankstrata.sources import landed
from bankstrata.sources.connectors import FolderSource, source_from_config
from bankstrata.sources.cursor import CursorExtractor
from bankstrata.sources.serving import TableExists, publish, target_from_config
from bankstrata.sources.store import LANDING, Store
from bankstrata.tables import (
    FLAGS,
    ISO_DATE,
    LANDED_RECORDS_SCHEMA,
    SUMMARIES,
    TRANSACTIONS,
)

log = logging.getLogger(__name__)

# Flag dates in the landed feed can also be in day-first format.
LANDED_FLAGS = replace(FLAGS, date_formats=(ISO_DATE, "dd/MM/yyyy"))


def source_cursor_extract(
    spark: SparkSession,
    data_dir: str,
    cursor: datetime = datetime(2025, 3, 31, 6),
    pull_times: Sequence[datetime] = (
        datetime(2025, 5, 15, 12),
        datetime(2025, 7, 1, 12),
    ),
    source_config: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Incrementally extract the transactions delivered since `cursor`, once per pull time.

    The source is `data_dir` unless `source_config` specifies another, such as a database.
    """
    source = source_from_config(
        spark, source_config or {"kind": "folder", "folder": data_dir}
    )
    extractor = CursorExtractor(source, Store.scratch(spark), TRANSACTIONS)
    extractor.start_from(cursor)
    for until in pull_times:
        log.info("Pulled %d rows up to %s", extractor.pull(until), until)
    return extractor.landed()


def publish_serving_table(
    spark: SparkSession,
    data_dir: str,
    first_open_month: str = "2025-01",
    target_config: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Publish the cleaned monthly summaries in every write mode and read them back.

    This is the acceptance test for a new serving store: an initial load, an overwrite with the
    closed months, an append of the open months, and a final write that must be rejected.
    """
    config = target_config or {"kind": "folder", "folder": create_scratch_dir(spark)}
    table = target_from_config(spark, config, SUMMARIES.name)
    summaries_df = materialise(FolderSource(spark, data_dir).current(SUMMARIES))
    is_closed = F.col("month_year") < first_open_month
    for df, mode in (
        (summaries_df, "append"),
        (summaries_df.filter(is_closed), "replace"),
        (summaries_df.filter(~is_closed), "append"),
        (summaries_df, "fail"),
    ):
        try:
            log.info("Published %d rows in %s mode", publish(df, table, mode), mode)
        except TableExists as error:
            log.info("Published nothing: %s", error)
    return table.read()


def landed_field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw field name in the landed feed to its column to detect schema drift."""
    return landed.profile_field_names(_read_landed_records(spark, data_dir))


def landed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed feed and return the quarantined records with their rejection reasons."""
    store = Store.scratch(spark)
    log.info(
        "%s", landed.validate_and_route(_read_landed_records(spark, data_dir), store)
    )
    return store.table(LANDING, landed.QUARANTINE).read()


def landed_transactions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's transaction records into a typed table with one row per transaction."""
    return landed.load_typed(
        _read_landed_records(spark, data_dir), Store.scratch(spark), TRANSACTIONS
    )


def landed_flags_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's risk flag records into a typed table with one row per flag."""
    return landed.load_typed(
        _read_landed_records(spark, data_dir), Store.scratch(spark), LANDED_FLAGS
    )


def _read_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderSource(spark, data_dir).read_feed(
        "landed_records", LANDED_RECORDS_SCHEMA
    )
