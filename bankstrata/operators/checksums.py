"""Per-group checksums that limit row-level comparison to the groups that differ."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bankstrata.functions.columns import column
from bankstrata.tables import EXTRACTED_AT, LONG, schema_of

DAY_CHECKSUM_SCHEMA = schema_of(day=LONG, rows=LONG, high=LONG, low=LONG)

_EXTRACT_DAY_SQL = f"unix_date(CAST({EXTRACTED_AT} AS DATE))"


def compute_checksums(df: DataFrame, group_name: str, group_expr: Column) -> set[Row]:
    """Collect the group key (as `group_name`), row count and sum of row hashes for each group.

    Checksums cover every column and are independent of row order. Only partial aggregates are
    shuffled. Intended for at most a few thousand groups, as results are collected to the driver.
    """
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    cols = map(column, sorted(df.columns))
    row_hash = F.xxhash64(*(part for col in cols for part in (col.isNull(), col)))
    # Sum the high and low 32 bits separately to avoid overflow.
    hash_halves = F.shiftright("digest", 32), F.shiftright(
        F.shiftleft("digest", 32), 32
    )
    grouped = df.select(group_expr.alias(group_name), row_hash.alias("digest")).groupBy(
        group_name
    )
    checksums = grouped.agg(F.count("*"), *map(F.sum, hash_halves))
    return set(checksums.toDF(group_name, "rows", "high", "low").collect())


def compute_day_checksums(extracts: DataFrame) -> set[Row]:
    """Compute one checksum per extract date."""
    return compute_checksums(extracts, "day", F.expr(_EXTRACT_DAY_SQL))


def exclude_days(extracts: DataFrame, days: Collection[int]) -> DataFrame:
    """Drop rows extracted on any of `days`, keeping rows with a null extract timestamp.

    `days` are days since the Unix epoch, as returned by `compute_day_checksums`.
    """
    if not days:
        return extracts
    return extracts.filter(
        f"({_EXTRACT_DAY_SQL} IN ({', '.join(map(str, days))})) IS NOT TRUE"
    )
