"""Tables partitioned by ranges of a key, so that a change costs only the ranges it is in."""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.functions.columns import column
from bankstrata.operators.joins import (
    select_join_keys,
    rows_for_keys,
    build_bloom_filter,
)
from bankstrata.operators.keys import KeyStats, key_range, compute_key_stats
from bankstrata.operators.sieve import BloomFilter
from bankstrata.scratch import materialise_observed
from bankstrata.sources.store import Table, repartition_for_write, is_compact


class AffectedKeys:
    """The keys that a batch touches. The batch is read again, so it should be stored."""

    def __init__(
        self, batch: DataFrame, key: str, span: KeyStats | None = None
    ) -> None:
        self.batch = batch
        self.key = key
        self.span = span or compute_key_stats(batch, key)

    @classmethod
    def storing(
        cls, rows: DataFrame, key: str, session: SparkSession | None = None
    ) -> Self:
        """Materialise `rows` as the batch, and measure its keys in the same pass."""
        batch, seen = materialise_observed(
            rows,
            session,
            count=F.count("*"),
            nulls=F.count_if(column(key).isNull()),
            ranges=F.collect_set(key_range(key)),
        )
        return cls(
            batch, key, KeyStats(seen["count"], seen["nulls"], sorted(seen["ranges"]))
        )

    def __bool__(self) -> bool:
        return self.span.rows > 0

    def ranges_in(self, table: Table, like: DataFrame) -> DataFrame:
        """All rows of these keys' ranges. A missing table has the columns of `like`."""
        return table.read(like.schema, self.span.ranges)

    def rows_in(self, table: Table, like: DataFrame) -> DataFrame:
        """The stored rows of these keys."""
        candidates = self.candidates_in(table, like)
        if self._sieve is None:
            return candidates
        return rows_for_keys(candidates, self.batch, self.key, self.span.rows)

    def candidates_in(self, table: Table, like: DataFrame) -> DataFrame:
        """All stored rows of these keys, and perhaps of a few others. Nothing is shuffled."""
        stored = self.ranges_in(table, like)
        if self._sieve is None:
            return rows_for_keys(stored, self.batch, self.key, self.span.rows)
        return self._sieve.split(stored)[0]

    def others_among(self, stored: DataFrame) -> DataFrame:
        """The rows that have none of these keys."""
        unmoved, moved = self._staying(stored, [self.key])
        return unmoved.unionByName(moved)

    def replace_in(
        self, table: Table, rows: DataFrame, match: Sequence[str] = ()
    ) -> None:
        """Put `rows` in the place of the stored rows of these keys, rewriting only their ranges.

        With `match`, a stored row gives way if it equals a row of the batch in those columns.
        """
        if self:
            place = key_range(self.key)
            ranges = self.span.ranges
            stored = self.ranges_in(table, rows)
            unmoved, moved = self._staying(stored, list(match or [self.key]))
            rows = rows.unionByName(moved)
            if compact := is_compact(stored, ranges):
                rows = repartition_for_write(rows, place, ranges)
            table.replace(rows.unionByName(unmoved), place, ranges, gathered=compact)

    @cached_property
    def _sieve(self) -> BloomFilter | None:
        return build_bloom_filter(self.batch, self.key, self.span.rows)

    def _staying(self, stored: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
        """The rows that match none of the batch: those found without a shuffle, and the rest."""
        leaving = select_join_keys(self.batch, on, self.span.rows)
        if self._sieve is None:
            return stored.join(leaving, on, "left_anti"), stored.limit(0)
        doubtful, clear = (
            self._sieve.split(stored) if self.key in on else (stored, stored.limit(0))
        )
        return clear, doubtful.join(leaving, on, "left_anti")
