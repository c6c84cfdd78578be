"""Time-ordered, per-key operations on a series of extracts or a versioned history table."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.functions.columns import column, quoted
from bankstrata.functions.dates import end_of_day, time_literal
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.keys import (
    SHUFFLE_BUCKET,
    filter_hot_keys,
    is_even,
    key_partition_columns,
)
from bankstrata.operators.ordered import latest_per_key, running_totals
from bankstrata.scratch import materialise_counted
from bankstrata.tables import EXTRACTED_AT


class Timeline:
    """Skew-aware lag and lead operations per key. The first `order_by` column must be a timestamp.

    `rows` is checked for key skew once, unless the caller passes `even`. The methods then accept
    that DataFrame or any derived from it. Without skew, all steps share one shuffle. Otherwise,
    duplicates are removed map-side first, and each hot key is split into time buckets that are
    processed separately, with boundary values passed between adjacent buckets.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        order_by: Sequence[str] = (EXTRACTED_AT,),
        even: bool | None = None,
    ) -> None:
        self.key = key
        self.order = tuple(order_by)
        self._even = is_even(rows, key) if even is None else even
        self._hot = None if self._even else self._long_timelines(rows)

    def without_copies(
        self, rows: DataFrame, tiebreakers: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate by key and order columns, keeping the highest row by `tiebreakers`."""
        if self._even and SHUFFLE_BUCKET not in rows.columns:
            rows = rows.repartition(column(self.key))
        return latest_per_key(
            rows,
            [*key_partition_columns(rows, self.key), *self.order],
            tiebreakers or self.order,
        )

    def with_state(self, rows: DataFrame, state: DataFrame) -> DataFrame:
        """Left join `state`, which must have at most one row per key. Unmatched keys get nulls."""
        if self._hot is None:
            return rows.join(state, self.key, "left")
        return join_lookup(rows, state, [self.key], hot=self._hot)

    def with_previous(
        self, rows: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the previous row's `value` as `output_col`. `value` must not be null."""
        return self._with_adjacent(rows, output_col, value, -1)

    def with_next(self, rows: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the next row's `value` as `output_col`. `value` must not be null."""
        return self._with_adjacent(rows, output_col, value, 1)

    def turning_points(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Filter deduplicated rows to those where a key first appears or any of `columns` changes."""
        values = F.struct(*columns)
        lagged = self.with_previous(rows, "_previous", values)
        return lagged.filter(~values.eqNullSafe(F.col("_previous"))).drop("_previous")

    def numbered(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number per key as `output_col`."""
        if self._hot is None:
            key_window = Window.partitionBy(column(self.key)).orderBy(*self.order)
            return rows.withColumn(output_col, F.row_number().over(key_window))
        running_counts = running_totals(
            rows, [self.key], self.order, {output_col: F.lit(1)}
        )
        return running_counts.withColumn(output_col, F.col(output_col).cast("int"))

    def _long_timelines(self, rows: DataFrame) -> DataFrame | None:
        """Return the keys still hot after deduplication, with their time ranges, or None."""
        key, time_col = column(self.key), self.order[0]
        deduplicated = rows.select(key, *self.order).distinct()
        key_stats = deduplicated.groupBy(key).agg(
            F.count("*").alias("_rows"),
            F.min(time_col).alias("_first"),
            F.max(time_col).alias("_last"),
        )
        hot, hot_count = materialise_counted(filter_hot_keys(key_stats))
        return F.broadcast(hot) if hot_count else None

    def _with_adjacent(
        self, rows: DataFrame, output_col: str, value: Column, offset: int
    ) -> DataFrame:
        key = column(self.key)
        if self._hot is None:
            key_window = Window.partitionBy(
                *map(column, key_partition_columns(rows, self.key))
            )
            return rows.withColumn(
                output_col, F.lead(value, offset).over(key_window.orderBy(*self.order))
            )
        bucketed = rows.join(self._hot, self.key, "left").withColumn(
            "_span", self._span()
        )
        boundary_value = (F.min_by if offset > 0 else F.max_by)(
            value, F.struct(*self.order)
        )
        cross_bucket_window = Window.partitionBy(key).orderBy("_span")
        boundaries = (
            bucketed.filter(F.col("_rows").isNotNull())
            .groupBy(key, "_span")
            .agg(
                F.lead(boundary_value, offset).over(cross_bucket_window).alias("_edge")
            )
        )
        bucket_window = Window.partitionBy(key, "_span").orderBy(*self.order)
        return bucketed.join(boundaries, [self.key, "_span"], "left").select(
            *map(quoted, rows.columns),
            F.coalesce(F.lead(value, offset).over(bucket_window), "_edge").alias(
                output_col
            ),
        )

    def _span(self) -> Column:
        """Return a row's time bucket. Hot keys get about sqrt(row count) buckets; others get one."""
        elapsed = F.timestamp_diff("MICROSECOND", "_first", self.order[0])
        duration = F.timestamp_diff("MICROSECOND", "_first", "_last") + 1
        return F.coalesce(F.floor(elapsed / duration * F.sqrt("_rows")), F.lit(0))


def extracted_by(cutoff: datetime) -> Column:
    """Return a predicate for rows extracted at or before `cutoff`."""
    return F.col(EXTRACTED_AT) <= time_literal(cutoff)


def extract_day() -> Column:
    """Return the extract timestamp as a date."""
    return F.col(EXTRACTED_AT).cast("date")


def latest_rows(extracts: DataFrame, key: str) -> DataFrame:
    """Return the most recently extracted row for each key."""
    return latest_per_key(
        extracts, key_partition_columns(extracts, key), [EXTRACTED_AT]
    )


def without_copies(extracts: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key and extract timestamp."""
    return latest_per_key(extracts, [key, EXTRACTED_AT], [EXTRACTED_AT])


def known_on(
    extracts: DataFrame, key: str, days: Sequence[date], into: str
) -> DataFrame:
    """Return the latest row per key as of the end of each of `days`.

    The array column `into` lists the days on which each row was current. All days are computed in
    one pass, and rows are only replicated when the caller explodes the array, after the shuffles.
    """
    days = sorted(set(days))
    day_index = sum((~extracted_by(end_of_day(day))).cast("int") for day in days)
    relevant = extracts.filter(extracted_by(end_of_day(days[-1]))).withColumn(
        "_from", day_index
    )
    start = F.col("_from")
    end = F.lead(start, default=len(days)).over(Window.partitionBy(key).orderBy(start))
    return (
        latest_per_key(relevant, [key, "_from"], [EXTRACTED_AT])
        .withColumn(into, F.slice(F.lit(days), start + 1, end - start))
        .drop("_from")
    )


def split_by_time(extracts: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split extracts into consecutive, equal-length time intervals; each row is in exactly one."""
    start, end = extracts.agg(F.min(EXTRACTED_AT), F.max(EXTRACTED_AT)).first()
    if start is None:
        return [extracts] * num_splits
    cutoffs = [
        extracted_by(start + (end - start) * n / num_splits)
        for n in range(1, num_splits)
    ]
    bounds = [F.lit(False), *cutoffs, F.lit(True)]
    return [extracts.filter(~lower & upper) for lower, upper in zip(bounds, bounds[1:])]
