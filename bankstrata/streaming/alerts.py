"""Streaming account alerts over extracts that arrive in extraction order.

Each job keeps one state row per account, and reads and rewrites only the batch's key-range
partitions. Alerts are written before the state is updated, so a retried batch does not lose them.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.functions.dates import time_literal
from bankstrata.operators.cleaning import clean
from bankstrata.operators.timeline import Timeline, extract_day, latest_rows
from bankstrata.scratch import materialise
from bankstrata.sources.keyed import AffectedKeys
from bankstrata.sources.store import GOLD, STATE, Store
from bankstrata.streaming.runner import Inbox, catch_up
from bankstrata.tables import (
    ACCOUNTS,
    EXTRACTED_AT,
    MONEY,
    TEXT,
    TIMESTAMP,
    TRANSACTIONS,
    schema_of,
)


class LimitBreaches:
    """Emits an alert each time an account's balance crosses above its credit limit."""

    _SCHEMA = schema_of(
        account_id=TEXT,
        breached_at=TIMESTAMP,
        customer_id=TEXT,
        balance=MONEY,
        credit_limit=MONEY,
    )

    def __init__(self, store: Store) -> None:
        self.store = store
        # The latest limit crossing per account, in either direction. Most accounts have none.
        self.crossings = store.table(STATE, "limit_crossings")
        self.alerts = store.table(GOLD, "limit_breaches")

    def catch_up(self, inbox: Inbox) -> None:
        """Process the extracts that have landed since the last call."""
        accounts_df = clean(inbox.stream(ACCOUNTS, in_order=True), ACCOUNTS)
        balances_df = accounts_df.select(
            "account_id", EXTRACTED_AT, "customer_id", "balance", "credit_limit"
        )
        catch_up(balances_df, self.store, "limit_breaches", self.apply)

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        """Write alerts for a batch's limit breaches and save each account's latest crossing."""
        account_keys = AffectedKeys.storing(batch_df, "account_id", self.store.spark)
        crossing_keys = AffectedKeys.storing(
            self._new_crossings(account_keys), "account_id"
        )
        breaches_df = crossing_keys.batch.filter("is_over").drop("is_over")
        self.alerts.append_once(
            breaches_df.withColumnRenamed(EXTRACTED_AT, "breached_at"), batch_label
        )
        crossing_keys.replace_in(
            self.crossings, latest_rows(crossing_keys.batch, "account_id")
        )

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self.alerts.read(self._SCHEMA)

    def _new_crossings(self, account_keys: AffectedKeys) -> DataFrame:
        timeline = Timeline(account_keys.batch, "account_id")
        balances_df = timeline.without_copies(account_keys.batch).withColumn(
            "is_over", F.expr("credit_limit > 0 AND balance > credit_limit")
        )
        state_df = account_keys.rows_in(self.crossings, balances_df).select(
            "account_id",
            F.col(EXTRACTED_AT).alias("crossed_at"),
            F.col("is_over").alias("was_over"),
        )
        new_balances_df = timeline.with_state(balances_df, state_df).filter(
            F.col("crossed_at").isNull() | (F.col(EXTRACTED_AT) > F.col("crossed_at"))
        )
        return (
            timeline.with_previous(new_balances_df, "in_batch", F.col("is_over"))
            .filter(
                F.col("is_over") != F.coalesce("in_batch", "was_over", F.lit(False))
            )
            .select(*balances_df.columns)
        )


class Dormancy:
    """Emits an alert when an account becomes dormant and updates it when activity resumes.

    Inactivity is measured in event time (extract timestamps), not processing time.
    """

    _SCHEMA = schema_of(
        account_id=TEXT, last_activity_at=TIMESTAMP, resumed_at=TIMESTAMP
    )

    def __init__(self, store: Store, inactivity_days: int = 90) -> None:
        self.store = store
        self.silence = timedelta(days=inactivity_days)
        # Null account IDs are tracked under a sentinel key because they also advance event time.
        self.last_activity = store.table(STATE, "account_activity")
        self.alerts = store.table(GOLD, "dormancy_alerts")

    def catch_up(self, inbox: Inbox) -> None:
        """Process the extracts that have landed since the last call."""
        activity_df = inbox.stream(TRANSACTIONS, in_order=True).select(
            "account_id", EXTRACTED_AT
        )
        catch_up(activity_df, self.store, "dormancy_alerts", self.apply)

    def apply(self, batch_df: DataFrame, _: str) -> None:
        """Upsert alerts for accounts that become dormant or resume. Stale rows are ignored."""
        # A dormant period cannot fit within a day, so each day's first and last activity suffice.
        by_day = batch_df.groupBy(
            _encode_account_id().alias("id"), extract_day().alias("day")
        )
        time_bounds = F.min(EXTRACTED_AT).alias("first"), F.max(EXTRACTED_AT).alias(
            "last"
        )
        daily_df = materialise(by_day.agg(*time_bounds).drop("day"), self.store.spark)
        account_keys = AffectedKeys(daily_df, "id")
        template_df = daily_df.select("id", "last")
        if not account_keys:
            return
        state_df = account_keys.rows_in(self.last_activity, template_df)
        joined_df = daily_df.join(state_df.toDF("id", "seen"), "id", "left")
        new_activity_df = joined_df.filter("seen IS NULL OR last > seen").drop("seen")
        activity_df = new_activity_df.unionByName(state_df, allowMissingColumns=True)
        resumed_at = F.lead("first").over(Window.partitionBy("id").orderBy("last"))
        gaps_df = materialise(
            activity_df.select("id", "last", resumed_at.alias("resumed_at"))
        )

        full_state_df = self.last_activity.read(template_df.schema)
        prev_ts, batch_ts = (
            df.agg(F.max("last")).first()[0] for df in (full_state_df, daily_df)
        )
        prev_ts, current_ts = (
            time_literal(ts)
            for ts in (prev_ts or batch_ts, max(prev_ts or batch_ts, batch_ts))
        )
        newly_dormant_df = full_state_df.filter(
            self._is_long(current_ts) & ~self._is_long(prev_ts)
        )
        alerts_df = (
            gaps_df.filter(self._is_long(F.coalesce("resumed_at", current_ts)))
            .unionByName(
                newly_dormant_df.join(daily_df, "id", "left_anti"),
                allowMissingColumns=True,
            )
            .filter(F.col("id") != "")
            .select(F.substr("id", F.lit(2)), "last", "resumed_at")
            .toDF(*self._SCHEMA.names)
        )
        alert_keys = AffectedKeys.storing(alerts_df, "account_id")
        alert_keys.replace_in(
            self.alerts, alert_keys.batch, match=["account_id", "last_activity_at"]
        )
        latest_activity_df = gaps_df.filter("resumed_at IS NULL").drop("resumed_at")
        account_keys.replace_in(self.last_activity, latest_activity_df)

    def read(self) -> DataFrame:
        """Return all alerts emitted so far. `resumed_at` is null while the account is dormant."""
        return self.alerts.read(self._SCHEMA)

    def _is_long(self, as_of: Column) -> Column:
        return F.col("last") < as_of - self.silence


def _encode_account_id() -> Column:
    """Prefix the account ID with `#` so that an empty string can represent a null ID."""
    return F.coalesce(F.concat(F.lit("#"), "account_id"), F.lit(""))
