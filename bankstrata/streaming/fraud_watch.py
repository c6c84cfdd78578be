"""Detect spending after a fraud watch flag by joining the transaction and flag streams.

Spark's native stream-stream join would compare each of a customer's debits with each of their
fraud flags in a single task. Instead, flags are pre-aggregated to one row per customer and day,
which each debit looks up once, so the cost stays linear even for a customer with millions of both.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.dates import month_label, time_literal
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.timeline import extract_day, without_copies
from bankstrata.scratch import materialise, materialise_observed
from bankstrata.sources.store import GOLD, STATE, Store
from bankstrata.streaming.runner import Inbox, catch_up
from bankstrata.tables import (
    EXTRACTED_AT,
    FLAGS,
    MONEY,
    TEXT,
    TIMESTAMP,
    TRANSACTIONS,
    schema_of,
)


class SpendAfterFlagAlerts:
    """Alert on each debit extracted within `watch_days` after an open fraud flag on its customer.

    `holders` is a materialised table mapping `account_id` to `customer_id`. Each stream must arrive
    in order, but either may lead: an unmatched debit is buffered until the flag watermark passes it.
    """

    _SCHEMA = schema_of(
        transaction_id=TEXT,
        extracted_at=TIMESTAMP,
        account_id=TEXT,
        customer_id=TEXT,
        amount=MONEY,
    )

    def __init__(self, store: Store, holders: DataFrame, watch_days: int = 7) -> None:
        self.store = store
        self.holders = holders
        self.watch = timedelta(days=watch_days)
        # Fraud flags that a debit can still match. The latest flag row is always retained to track
        # the flag watermark, with a null customer if it is not an open fraud flag.
        self.warnings = store.table(STATE, "fraud_warnings")
        # Unmatched debits, buffered until the flag watermark passes them.
        self.spends = store.table(STATE, "watched_spends")
        self.alerts = store.table(GOLD, "spend_after_flag")

    def catch_up(self, inbox: Inbox) -> None:
        """Process the rows that have arrived on either stream since the last call."""
        debits = (
            inbox.stream(TRANSACTIONS, in_order=True)
            .filter("amount < 0 AND account_id IS NOT NULL")
            .select("transaction_id", EXTRACTED_AT, "account_id", "amount")
        )
        is_open_fraud_flag = (F.col("flag_type") == "fraud_watch") & (
            F.zeroifnull("resolved") == 0
        )
        flags = inbox.stream(FLAGS, in_order=True).select(
            F.when(is_open_fraud_flag, F.col("customer_id")).alias("customer_id"),
            EXTRACTED_AT,
        )
        events = debits.unionByName(flags, allowMissingColumns=True)
        catch_up(events, self.store, "spend_after_flag", self.apply)

    def apply(self, batch: DataFrame, _: str) -> None:
        """Match new and buffered debits to fraud flags, write alerts and evict expired flags."""
        batch = materialise(batch, self.store.spark)
        extracted_at = F.col(EXTRACTED_AT)
        is_debit = F.col("transaction_id").isNotNull()
        flags = batch.filter(~is_debit).select("customer_id", EXTRACTED_AT)
        flags = flags.unionByName(self.warnings.read(flags.schema)).distinct()
        fraud_flags, metrics = materialise_observed(
            flags, last=F.max(extracted_at).cast("string")
        )
        new_debits = batch.filter(is_debit).drop("customer_id")
        debits = join_lookup(new_debits, self.holders.dropna(), ["account_id"], "inner")
        debits = materialise(debits.unionByName(self.spends.read(self._SCHEMA)))
        watermark = F.lit(metrics["last"]).cast("timestamp_ntz")
        match_results = materialise(self._judge(debits, fraud_flags, watermark))
        self._alert(match_results.filter("matched").drop("matched"))
        self.spends.replace(match_results.filter("NOT matched").drop("matched"))

        # Debits arrive in order, so no future debit can be earlier than the latest one seen.
        max_debit_time = new_debits.agg(F.max(extracted_at)).first()[0]
        can_match = F.col("customer_id").isNotNull()
        if max_debit_time:
            can_match &= (
                extracted_at
                >= F.least(time_literal(max_debit_time), watermark) - self.watch
            )
        self.warnings.replace(
            fraud_flags.filter(can_match | (extracted_at == watermark))
        )

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self.alerts.read(self._SCHEMA)

    def _judge(
        self, debits: DataFrame, fraud_flags: DataFrame, watermark: Column
    ) -> DataFrame:
        """Add a `matched` column and drop unmatched debits older than the flag watermark."""
        extracted_at = F.col(EXTRACTED_AT)
        dated_debits = debits.withColumn("day", extract_day())
        joined = join_lookup(
            dated_debits, self._watched_days(fraud_flags), ["customer_id", "day"]
        )
        is_match = (extracted_at <= F.col("watched_until")) | (
            extracted_at >= F.col("watched_from")
        )
        return joined.select(
            *self._SCHEMA.names, F.coalesce(is_match, F.lit(False)).alias("matched")
        ).filter(F.col("matched") | watermark.isNull() | (extracted_at >= watermark))

    def _alert(self, matches: DataFrame) -> None:
        """Append new matches as alerts, reading only their month partitions to deduplicate."""
        month = month_label(extract_day())
        months = [label for (label,) in matches.select(month).distinct().collect()]
        if months:
            existing = self.alerts.read(self._SCHEMA, months)
            new_alerts = matches.join(
                existing, ["transaction_id", EXTRACTED_AT], "left_anti"
            )
            self.alerts.append(
                without_copies(new_alerts, "transaction_id"), month, months
            )

    def _watched_days(self, fraud_flags: DataFrame) -> DataFrame:
        """Aggregate fraud flags into watch window bounds per customer and day.

        `watched_until` is the latest expiry among flags from earlier days, and `watched_from` is
        the time of that day's first flag.
        """
        age_days = F.col("age")
        return (
            fraud_flags.dropna()
            .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(self.watch.days))))
            .groupBy("customer_id", F.date_add(extract_day(), age_days).alias("day"))
            .agg(
                F.max(F.when(age_days > 0, F.col(EXTRACTED_AT) + self.watch)).alias(
                    "watched_until"
                ),
                F.min(F.when(age_days == 0, F.col(EXTRACTED_AT))).alias("watched_from"),
            )
        )
