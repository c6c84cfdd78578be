"""Data quality checks on stored tables. Checks are read-only and report failures without raising."""

import math
import operator
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.dates import time_literal, utc_now
from bankstrata.functions.parsing import parse_month
from bankstrata.session import small_frame
from bankstrata.sources.store import QUALITY, Store
from bankstrata.tables import UNKNOWN

CHECK_RESULTS = "check_results"


class Check(NamedTuple):
    """A rule that fails rows where `fails` is true or, if `unique_key` is set, duplicate keys."""

    name: str
    fails: Column | None = None
    unique_key: str | None = None


def not_null(name: str, *columns: str) -> Check:
    """Check that none of the columns is null."""
    return Check(name, reduce(operator.or_, (F.col(c).isNull() for c in columns)))


def matches(name: str, column: str, pattern: str) -> Check:
    """Check that the entire value matches the regex. Nulls fail."""
    return Check(name, _is_not_true(F.col(column).rlike(rf"\A(?:{pattern})\z")))


def known(name: str, column: str) -> Check:
    """Check that the value is not the `UNKNOWN` placeholder for missing strings."""
    return Check(name, F.col(column) == UNKNOWN)


def in_range(
    name: str, column: str, min_value: float, max_value: float = math.inf
) -> Check:
    """Check that the value is in range, rounding to nine decimals to ignore floating-point error."""
    return Check(name, ~F.round(column, 9).between(min_value, max_value))


def valid_month(name: str, column: str, latest: date) -> Check:
    """Check that the value is a valid `YYYY-MM` month starting on or before `latest`."""
    return Check(name, _is_not_true(parse_month(F.col(column)) <= F.lit(latest)))


def unique(name: str, key: str) -> Check:
    """Check that there are no duplicate keys."""
    return Check(name, unique_key=key)


def count_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return `check_name`, `row_count` and `failing_rows` per check. Row checks share one scan."""
    row_aggs = {
        check.name: F.count_if(check.fails) for check in checks if not check.unique_key
    }
    count_dfs = (
        [_aggregate_check_counts(df, F.count("*"), row_aggs)] if row_aggs else []
    )
    for check in checks:
        if check.unique_key:
            rows_per_key = F.col("count")
            duplicate_count = F.sum(F.when(rows_per_key > 1, rows_per_key))
            key_counts_df = df.groupBy(check.unique_key).count()
            count_dfs.append(
                _aggregate_check_counts(
                    key_counts_df, F.sum(rows_per_key), {check.name: duplicate_count}
                )
            )
    return reduce(DataFrame.unionByName, count_dfs)


def run_suite(
    store: Store,
    layer: str,
    suite: Mapping[str, Sequence[Check]],
    now: datetime | None = None,
) -> DataFrame:
    """Run checks on stored tables, append the results to the results table, and return them.

    A check passes if its table has rows and none fails, so a missing table fails all its checks.
    """
    count_dfs = [
        _check_table(store, layer, name, checks) for name, checks in suite.items()
    ]
    results_df = reduce(DataFrame.unionByName, count_dfs).select(
        "table_name",
        "check_name",
        "row_count",
        "failing_rows",
        ((F.col("row_count") > 0) & (F.col("failing_rows") == 0)).alias("passed"),
        time_literal(now or utc_now()).alias("checked_at"),
    )
    collected_df = small_frame(store.spark, results_df.collect(), results_df.schema)
    store.table(QUALITY, CHECK_RESULTS).append(collected_df.coalesce(1))
    return collected_df


def _check_table(
    store: Store, layer: str, name: str, checks: Sequence[Check]
) -> DataFrame:
    table = store.table(layer, name)
    if table.exists():
        counts_df = count_failures(table.read(), checks)
    else:
        schema = "check_name string, row_count long, failing_rows long"
        counts_df = small_frame(
            store.spark, [(check.name, 0, 0) for check in checks], schema
        )
    return counts_df.withColumn("table_name", F.lit(name))


def _aggregate_check_counts(
    df: DataFrame, row_count: Column, failure_counts: Mapping[str, Column]
) -> DataFrame:
    result_structs = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.zeroifnull(row_count).alias("row_count"),
            F.zeroifnull(count).alias("failing_rows"),
        )
        for name, count in failure_counts.items()
    ]
    return df.agg(F.array(*result_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )


def _is_not_true(condition: Column) -> Column:
    return ~F.coalesce(condition, F.lit(False))
