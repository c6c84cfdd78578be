"""Ranks, running totals and exact quantiles over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.functions.columns import quoted
from bankstrata.scratch import materialise


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_col`.

    For limits up to 1,000, Spark applies the limit to each input partition before the shuffle, so
    even a very large group sends few rows to its task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, group_by)).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts last by the `order_by` columns."""
    return top_per_group(
        df, keys, [F.desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def top_n_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the `n` rows with the highest keys, without a full sort."""
    return df.orderBy(F.desc(quoted(key))).limit(n)


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in `exprs`.

    A plain window would sort each group in a single task. Instead, the data is range-partitioned
    by `group_by` and `order_by`, so a large group spans many partitions. Each partition is summed
    independently, then offset by the group's totals from earlier partitions. `order_by` must be
    unique within a group, and neither the group columns nor the expressions may be null.
    """
    # Range boundaries are sampled, so materialise to give both downstream plans the same ones.
    partitioned = materialise(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_ranges = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carried_{name}" for name in exprs}
    # Only groups that cross a range boundary have an offset: at most one row per partition.
    offsets = (
        partitioned.groupBy(*group_by, "_range")
        .agg(*(F.sum(expr).alias(offset_cols[name]) for name, expr in exprs.items()))
        .withColumns(
            {name: F.sum(name).over(preceding_ranges) for name in offset_cols.values()}
        )
        .dropna(subset=list(offset_cols.values()))
    )
    running_window = (
        Window.partitionBy(*group_by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.sum(expr).over(running_window) + F.coalesce(offset_cols[name], F.lit(0))
        for name, expr in exprs.items()
    }
    return (
        partitioned.join(offsets, [*group_by, "_range"], "left")
        .withColumns(totals)
        .select(*df.columns, *exprs)
    )


def quantile_edges(
    df: DataFrame, columns: Sequence[str], parts: int
) -> dict[str, list[float]]:
    """Compute the `parts - 1` exact quantile boundaries of each numeric column.

    Boundary k is the smallest value with at least `k / parts` of the values at or below it.
    Boundaries repeat when one value spans several quantiles. Nulls are ignored, and a column with
    no values yields an empty list.
    """
    frequencies = (
        df.select(*(F.col(name).cast("double") for name in columns))
        .unpivot([], list(columns), "name", "value")
        .dropna()
        .groupBy("name", "value")
        .agg(F.count("*").alias("frequency"))
    )
    counts = df.agg(*(F.count(name).alias(name) for name in columns)).unpivot(
        [], list(columns), "name", "size"
    )
    cumulative = running_totals(
        frequencies, ["name"], ["value"], {"through": F.col("frequency")}
    )
    edges_crossed = F.expr(
        f"through * {parts} div size - (through - frequency) * {parts} div size"
    )
    # Safe to broadcast and collect: each column has one count and at most `parts` boundary values.
    edge_rows = (
        cumulative.join(F.broadcast(counts), "name")
        .select("name", "value", edges_crossed.alias("completed"))
        .filter(F.col("completed") > 0)
        .collect()
    )
    edges: dict[str, list[float]] = {name: [] for name in columns}
    for name, value, repeats in sorted(edge_rows):
        edges[name] += [value] * repeats
    return {name: values[: parts - 1] for name, values in edges.items()}
