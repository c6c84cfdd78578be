"""Backfill point-in-time risk features, using only data extracted by each scoring date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.features.risk import risk_features
from bankstrata.operators.cleaning import clean
from bankstrata.operators.timeline import known_on
from bankstrata.sources.connectors import Source
from bankstrata.sources.store import GOLD, Store
from bankstrata.tables import Book, TableSpec

# Partitioned by scoring date.
FEATURE_HISTORY = "risk_feature_history"


def build_point_in_time_features(
    source: Source, scoring_dates: Sequence[date]
) -> DataFrame:
    """Build one row per customer as of each scoring date, reading each source table once."""

    def load_snapshots(spec: TableSpec) -> DataFrame:
        rows = known_on(
            source.read(spec.name), spec.key, scoring_dates, into="known_on"
        )
        return clean(rows, spec).withColumn("known_on", F.explode("known_on"))

    return risk_features(Book.load(load_snapshots), F.col("known_on"), by=["known_on"])


def backfill(
    source: Source, store: Store, scoring_dates: Sequence[date]
) -> dict[date, int]:
    """Overwrite only the given dates' feature partitions and return the row count per date."""
    dates = sorted(set(scoring_dates))
    partitions = [day.isoformat() for day in dates]
    partition_col = F.col("scoring_date")
    table = store.table(GOLD, FEATURE_HISTORY)
    table.replace(
        build_point_in_time_features(source, dates), partition_col, partitions
    )
    row_counts = dict(
        table.read(parts=partitions).groupBy(partition_col).count().collect()
    )
    return {day: row_counts.get(day.isoformat(), 0) for day in dates}


def read_feature_history(store: Store) -> DataFrame:
    """Read the features for all backfilled scoring dates."""
    table = store.table(GOLD, FEATURE_HISTORY)
    if not table.exists():
        raise LookupError("No scoring date has been backfilled in this store")
    return table.read()
