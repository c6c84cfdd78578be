"""Reconcile source-computed row counts and control totals against the Bronze history."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.columns import quoted
from bankstrata.plans import bronze
from bankstrata.quality.fingerprints import source_fingerprints
from bankstrata.session import run_in_parallel
from bankstrata.sources.connectors import Source
from bankstrata.sources.store import QUALITY, Store
from bankstrata.tables import ACCOUNTS, FLAGS, SUMMARIES, TRANSACTIONS, TableSpec

# Per table: (date column whose first seven characters give the period, column to sum).
CONTROL_COLUMNS = {
    ACCOUNTS.name: ("open_date", "balance"),
    TRANSACTIONS.name: ("transaction_date", "amount"),
    FLAGS.name: ("flag_date", "resolved"),
    SUMMARIES.name: ("month_year", "total_debits"),
}

_AMOUNT_TOLERANCE = 0.005

# Standard SQL, portable between databases and Spark. NaN fails both comparisons and maps to 0.
_MEASURES_SQL = """
COALESCE(CAST(SUBSTR({dated}, 1, 7) AS VARCHAR(7)), 'unknown') AS row_period,
CASE WHEN {summed} < 0 THEN -1e0 * {summed} WHEN -1e0 * {summed} < 0 THEN {summed} ELSE 0e0 END
    AS row_size
"""
_LATEST_ROWS_SQL = """
SELECT DISTINCT latest.row_key, {measures}
FROM {table} delivered JOIN (
    SELECT {key} AS row_key, MAX({time}) AS row_time FROM {table} every_row
    WHERE {time} <= :as_of GROUP BY {key}
) latest ON {key} = latest.row_key AND {time} = latest.row_time
"""
_TOTALS_SQL = """
SELECT row_period, COUNT(*) AS row_count, SUM(row_size) AS row_total
FROM ({rows}) measured GROUP BY row_period
"""


def reconcile(source: Source, store: Store, as_of: datetime) -> DataFrame:
    """Write the source fingerprints, then write and return each table's control total comparison.

    Mismatches are only reported: they do not raise an exception or modify the history.
    """
    source_as_of = source if source.snapshots else source.until(as_of)
    store.table(QUALITY, "source_fingerprints").replace(
        source_fingerprints(source_as_of)
    )

    def compare_totals(spec: TableSpec) -> DataFrame:
        source_totals_df = source_totals(source, spec, as_of)
        joined_df = source_totals_df.join(_stored_totals(store, spec), "period", "full")
        total_cols = F.col("source_total"), F.col("stored_total")
        within_tolerance = F.abs(total_cols[0] - total_cols[1]) < _AMOUNT_TOLERANCE
        return joined_df.fillna(0).select(
            F.lit(spec.name).alias("table_name"),
            "period",
            "source_rows",
            "stored_rows",
            *total_cols,
            (within_tolerance & (F.col("source_rows") == F.col("stored_rows"))).alias(
                "agrees"
            ),
        )

    table = store.table(QUALITY, "control_totals")
    table.replace(
        reduce(
            DataFrame.unionByName,
            run_in_parallel(store.spark, compare_totals, source.tables),
        )
    )
    return table.read()


def source_totals(source: Source, spec: TableSpec, as_of: datetime) -> DataFrame:
    """Return `source_rows` and `source_total` per `period`, aggregated in the database for JDBC."""
    identifiers = source.sql_names(spec)
    date_col, sum_col = (
        identifiers.columns[name] for name in CONTROL_COLUMNS[spec.name]
    )
    measures_sql = _MEASURES_SQL.format(dated=date_col, summed=sum_col)
    if source.snapshots:
        rows_sql = f"SELECT {measures_sql} FROM {identifiers.table} present"
    else:
        key_col = identifiers.columns[spec.key]
        time_col = identifiers.columns["extracted_at"]
        rows_sql = _LATEST_ROWS_SQL.format(
            measures=measures_sql, table=identifiers.table, key=key_col, time=time_col
        )
    return _named(
        source.query(spec, _TOTALS_SQL.format(rows=rows_sql), {"as_of": as_of}),
        "source",
    )


def _stored_totals(store: Store, spec: TableSpec) -> DataFrame:
    date_col, sum_col = map(quoted, CONTROL_COLUMNS[spec.name])
    rows_sql = f"SELECT {_MEASURES_SQL.format(dated=date_col, summed=sum_col)} FROM {{present}}"
    totals_df = store.spark.sql(
        _TOTALS_SQL.format(rows=rows_sql), present=bronze.current(store, spec)
    )
    return _named(totals_df, "stored")


def _named(totals_df: DataFrame, prefix: str) -> DataFrame:
    return totals_df.toDF("period", "rows", "total").select(
        "period",
        F.col("rows").cast("long").alias(f"{prefix}_rows"),
        F.col("total").cast("double").alias(f"{prefix}_total"),
    )
