"""Test helpers for building small inputs and comparing results with DuckDB or expected rows."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from bankstrata.session import small_frame
from bankstrata.tables import BANK_TABLES, EXTRACTED_AT, TableSpec

FEEDS = ("landed_records", "source_deletions", "source_change_log")
TABLE_NAMES = (*(spec.name for spec in BANK_TABLES), *FEEDS)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_extract_df(
    spark: SparkSession, spec: TableSpec, columns: str, *rows: Sequence
) -> DataFrame:
    """Create an extract from rows of (timestamp, key, values of `columns`); other columns are null.

    An integer timestamp is treated as a day offset (see `day`).
    """
    column_names = [EXTRACTED_AT, spec.key, *columns.split()]
    schema = spec.extract_schema
    records = [
        dict(zip(column_names, (_to_datetime(row[0]), *row[1:]), strict=True))
        for row in rows
    ]
    return small_frame(
        spark, [[r.get(name) for name in schema.names] for r in records], schema
    )


def day(offset: int) -> datetime:
    """Return the extract timestamp `offset` days after 2024-01-01 06:00."""
    return datetime(2024, 1, 1, 6) + timedelta(days=offset)


def run_duckdb(query: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over `data_dir` and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        result = connection.sql(query)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected_dtypes, expected_rows = run_duckdb(query, data_dir)
    assert actual_df.dtypes == expected_dtypes
    assert_rows_equal(actual_df, expected_rows)


def assert_rows_equal(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing doubles with a small tolerance."""
    actual = result.collect() if isinstance(result, DataFrame) else result
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def list_data_files(folder: str) -> set[Path]:
    """Recursively list the Parquet files under a store directory."""
    return set(Path(folder.removeprefix("file:")).rglob("*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive (AQE) plan once an action has run."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def _to_datetime(value: datetime | int) -> datetime:
    return day(value) if isinstance(value, int) else value


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list[str]:
    numeric_types = (int, float)
    return [
        f"{round(v, 5) + 0.0:.5f}" if isinstance(v, numeric_types) else repr(v)
        for v in row
    ]
