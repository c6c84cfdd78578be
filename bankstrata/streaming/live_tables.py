"""Incrementally maintained tables that tolerate late, duplicate and out-of-order rows.

The state table holds the latest row per key, and each batch reads and rewrites the affected key
ranges. Totals are recomputed rather than adjusted by deltas, so batches are idempotent and an
extreme bad amount leaves no residual error once corrected. There is no watermark, so late rows are
never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankstrata.functions.money import size, spend, to_rounded_amount
from bankstrata.functions.scales import severity_score
from bankstrata.operators.cleaning import clean
from bankstrata.operators.keys import key_range
from bankstrata.operators.timeline import latest_rows
from bankstrata.sources.keyed import AffectedKeys
from bankstrata.sources.store import GOLD, STATE, Store
from bankstrata.streaming.runner import Inbox, catch_up
from bankstrata.tables import EXTRACTED_AT, FLAGS, TRANSACTIONS


class DailyVolume:
    """Transaction count, volume and spend per day and merchant category."""

    _GROUP = ("transaction_date", "merchant_category")
    _SCHEMA = (
        "transaction_date date, merchant_category string, transaction_count long, "
        "volume double, spend double"
    )

    def __init__(self, store: Store) -> None:
        self.store = store
        self.transactions = store.table(STATE, "daily_volume_transactions")
        self.subtotals = store.table(STATE, "daily_volume_subtotals")
        self.totals = store.table(GOLD, "daily_volume")

    def catch_up(self, inbox: Inbox) -> None:
        """Process the transactions that have arrived since the last call."""
        transactions = clean(inbox.stream(TRANSACTIONS), TRANSACTIONS)
        projected = transactions.select(
            TRANSACTIONS.key, EXTRACTED_AT, *self._GROUP, "amount"
        )
        catch_up(projected, self.store, "daily_volume", self.apply)

    def apply(self, batch: DataFrame, _: str) -> None:
        """Upsert the batch, recompute subtotals for the affected key ranges and roll up totals."""
        affected = AffectedKeys.storing(batch, TRANSACTIONS.key, self.store.spark)
        key, batch = affected.key, affected.batch
        if not affected:
            return
        existing = affected.rows_in(self.transactions, batch)
        affected.replace_in(
            self.transactions, latest_rows(batch.unionByName(existing), key)
        )
        subtotals = (
            affected.ranges_in(self.transactions, batch)
            .dropna(subset="transaction_date")
            .groupBy(key_range(key).alias("keys"), *self._GROUP)
            .agg(
                F.count("*").alias("count"),
                F.sum(size()).alias("volume"),
                F.sum(spend()).alias("spend"),
            )
        )
        self.subtotals.replace(subtotals, F.col("keys"), affected.span.ranges)
        amount_aggs = (
            to_rounded_amount(F.sum(name)).alias(name) for name in ("volume", "spend")
        )
        grouped = self.subtotals.read().groupBy(*self._GROUP)
        self.totals.replace(
            grouped.agg(F.sum("count").alias("transaction_count"), *amount_aggs)
        )

    def read(self) -> DataFrame:
        """Return the current totals, rounded to cents."""
        return self.totals.read(StructType.fromDDL(self._SCHEMA))


class Watchlist:
    """Customers with unresolved flags, with the flag count, maximum severity and oldest date."""

    _SCHEMA = "customer_id string, open_flags long, max_open_severity int, oldest_open_date date"

    def __init__(self, store: Store) -> None:
        self.store = store
        self.flags = store.table(STATE, "watchlist_flags")
        # A second copy of the open flags, partitioned by customer key range.
        self.open_flags = store.table(STATE, "watchlist_open_flags")
        self.customers = store.table(GOLD, "watchlist")

    def catch_up(self, inbox: Inbox) -> None:
        """Process the flags that have arrived since the last call."""
        flags = clean(inbox.stream(FLAGS), FLAGS).withColumn("score", severity_score())
        projected = flags.drop("flag_type", "severity", "resolved_date", "notes")
        catch_up(projected, self.store, "watchlist", self.apply)

    def apply(self, batch: DataFrame, _: str) -> None:
        """Recompute the watchlist for the current and previous customers of the batch's flags."""
        flag_keys = AffectedKeys.storing(batch, FLAGS.key, self.store.spark)
        flag_versions = flag_keys.batch.unionByName(
            flag_keys.rows_in(self.flags, batch)
        )
        customer_keys = AffectedKeys.storing(flag_versions, "customer_id")
        latest = latest_rows(customer_keys.batch, FLAGS.key)
        customer_keys.replace_in(
            self.open_flags, latest.filter("NOT resolved"), match=[FLAGS.key]
        )
        flags_by_customer = customer_keys.rows_in(self.open_flags, batch).groupBy(
            "customer_id"
        )
        watchlist_rows = flags_by_customer.agg(
            F.count("*").alias("open_flags"),
            F.max("score").alias("max_open_severity"),
            F.min("flag_date").alias("oldest_open_date"),
        )
        customer_keys.replace_in(self.customers, watchlist_rows)
        # Write the flag state last, so a retried batch can still find the previous customers.
        flag_keys.replace_in(self.flags, latest)

    def read(self) -> DataFrame:
        """Return the current watchlist."""
        return self.customers.read(StructType.fromDDL(self._SCHEMA))
