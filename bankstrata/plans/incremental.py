"""Incrementally update Gold for the customers and months affected by changed rows.

Gold is computed from the post-merge state of Silver, and Silver is written last. If a run fails in
between, a retry detects the same changes.
"""

import operator
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.features.monthly import active_accounts, analytics_monthly
from bankstrata.features.risk import RISK_FEATURES, risk_features
from bankstrata.functions.dates import month_label, month_of
from bankstrata.operators.joins import MAX_BROADCAST_KEYS, join_lookup, rows_for_keys
from bankstrata.plans import bronze, gold, silver
from bankstrata.scratch import materialise_counted
from bankstrata.session import run_in_parallel
from bankstrata.sources.keyed import AffectedKeys
from bankstrata.sources.store import GOLD, Store
from bankstrata.tables import BANK_TABLES, Book, TableSpec

FEATURE_CHANGES = "risk_feature_changes"

# Tolerance for comparing doubles, relative to the larger magnitude.
_TOLERANCE = 1e-9

# Once a large batch reaches this fraction of the history, a full rebuild moves less data.
_REBUILD_THRESHOLD = 0.25


def update_risk_features(
    store: Store,
    extracts: Mapping[str, DataFrame],
    scoring_date: date,
    delivery_id: str,
) -> DataFrame:
    """Merge one delivery of all four tables into Silver and the features; return feature changes.

    The changes are published once, to the `delivery_id` partition of `gold.risk_feature_changes`.
    The stored features must match `scoring_date`: a new date changes every customer's recency and
    requires a rebuild.
    """
    if gold.get_scoring_date(store) not in (None, scoring_date):
        raise ValueError(
            f"The stored features are of {gold.get_scoring_date(store)}, not {scoring_date}"
        )

    def plan_changes(spec: TableSpec) -> silver.ChangeSet:
        return silver.plan_merge(store, spec, extracts[spec.name])

    with store.exclusively(gold.LAYERS_LEASE):
        change_sets = run_in_parallel(store.spark, plan_changes, BANK_TABLES)
        customers = _feature_changes(
            store,
            *_build_merged_and_changed_books(change_sets),
            scoring_date,
            _TOLERANCE,
        )
        changes = customers.batch
        change_feed = store.table(GOLD, FEATURE_CHANGES)
        if (
            delivery_id in change_feed.parts()
            and not changes.subtract(change_feed.read(parts=[delivery_id])).isEmpty()
        ):
            raise ValueError(
                f"The delivery {delivery_id!r} was already applied, with other rows"
            )
        change_feed.append_once(changes, delivery_id)
        _upsert_features(store, customers)
        run_in_parallel(store.spark, silver.ChangeSet.apply, change_sets)
    return changes


def propagate_bronze_changes(
    store: Store, keys_by_table: Mapping[str, DataFrame], scoring_date: date
) -> None:
    """Propagate the current Bronze versions of the given keys to Silver and Gold.

    Deleted keys are removed from Silver. Falls back to a full rebuild if the layers are missing or
    were built for another scoring date, or if the batch is a large fraction of the history.
    """
    spark = store.spark
    if gold.needs_rebuild(store, scoring_date) or _exceeds_rebuild_threshold(
        store, keys_by_table
    ):
        run_in_parallel(spark, lambda spec: silver.rebuild(store, spec), BANK_TABLES)
        # Write the features last, because their scoring date marks the rebuild as complete.
        for name in (gold.MONTHLY_TABLE, gold.RISK_TABLE):
            gold.rebuild(store, name, scoring_date)
        return

    def plan_changes(spec: TableSpec) -> silver.ChangeSet:
        return silver.pending_versions(store, spec, keys_by_table[spec.name])

    change_sets = run_in_parallel(spark, plan_changes, BANK_TABLES)
    after, changed = _build_merged_and_changed_books(change_sets)
    updates = (
        lambda: _upsert_features(
            store, _feature_changes(store, after, changed, scoring_date, 0)
        ),
        lambda: _update_monthly_analytics(store, after, changed),
    )
    run_in_parallel(spark, operator.call, updates)
    run_in_parallel(spark, silver.ChangeSet.apply, change_sets)


def find_affected_customers(accounts: DataFrame, changed: Book) -> DataFrame:
    """Return the customers linked to the before or after image of any `changed` row.

    Transactions and summaries are mapped to customers through the post-merge `accounts`. If the
    account also changed, its own before and after images already cover both holders.
    """
    account_ids = [
        rows.select("account_id") for rows in (changed.transactions, changed.summaries)
    ]
    affected_accounts = accounts.join(
        reduce(DataFrame.union, account_ids).distinct(), "account_id", "left_semi"
    )
    customer_ids = (
        rows.select("customer_id")
        for rows in (changed.accounts, changed.flags, affected_accounts)
    )
    return reduce(DataFrame.union, customer_ids).distinct()


def diff_features(
    before: DataFrame, after: DataFrame, tolerance: float = _TOLERANCE
) -> DataFrame:
    """Return one row per changed customer with `change_type` and new values (null if deleted)."""
    dtypes = dict(after.dtypes)

    def has_changed(name: str) -> Column:
        new, old = F.col(name), F.col(f"_old.{name}")
        if dtypes[name] != "double" or not tolerance:
            return new != old
        return F.abs(new - old) > tolerance * F.greatest(F.abs(new), F.abs(old))

    change_type = (
        F.when(F.col("_old").isNull(), "insert")
        .when(F.col("scoring_date").isNull(), "delete")
        .when(reduce(operator.or_, map(has_changed, RISK_FEATURES)), "update")
    )
    old = before.select("customer_id", F.struct(*RISK_FEATURES).alias("_old"))
    return (
        after.join(old, "customer_id", "full")
        .select(
            "customer_id",
            change_type.alias("change_type"),
            *RISK_FEATURES,
            "scoring_date",
        )
        .filter(F.col("change_type").isNotNull())
    )


def _exceeds_rebuild_threshold(
    store: Store, keys_by_table: Mapping[str, DataFrame]
) -> bool:
    """Return whether the batch is large enough to warrant a full rebuild.

    Bronze already contains the batch, so the result is the same on a replay.
    """
    batch_size = reduce(
        DataFrame.union, (rows.select() for rows in keys_by_table.values())
    ).count()
    stored_counts = (
        bronze.deliveries(store, spec).read(spec.schema).count() for spec in BANK_TABLES
    )
    return batch_size > MAX_BROADCAST_KEYS and batch_size >= _REBUILD_THRESHOLD * sum(
        stored_counts
    )


def _build_merged_and_changed_books(
    change_sets: Sequence[silver.ChangeSet],
) -> tuple[Book, Book]:
    """Return the post-merge Silver tables and the before and after images of changed rows."""
    return Book(*(c.table_after() for c in change_sets)), Book(
        *(c.both_forms() for c in change_sets)
    )


def _feature_changes(
    store: Store, after: Book, changed: Book, scoring_date: date, tolerance: float
) -> AffectedKeys:
    customers, customer_count = materialise_counted(
        find_affected_customers(after.accounts, changed)
    )
    accounts, account_count = materialise_counted(
        join_lookup(after.accounts, customers, ["customer_id"], "left_semi")
    )
    affected_book = Book(
        accounts,
        _prefilter_by_ids(after.transactions, accounts, "account_id", account_count),
        _prefilter_by_ids(after.flags, customers, "customer_id", customer_count),
        _prefilter_by_ids(after.summaries, accounts, "account_id", account_count),
    )
    recomputed = risk_features(affected_book, F.lit(scoring_date))
    stored = store.table(GOLD, gold.RISK_TABLE).read(recomputed.schema)
    before = rows_for_keys(stored, customers, "customer_id", customer_count)
    return AffectedKeys.storing(
        diff_features(before, recomputed, tolerance), "customer_id"
    )


def _upsert_features(store: Store, changes: AffectedKeys) -> None:
    upserts = changes.batch.filter("change_type != 'delete'").drop("change_type")
    changes.replace_in(store.table(GOLD, gold.RISK_TABLE), upserts)


def _update_monthly_analytics(store: Store, after: Book, changed: Book) -> None:
    """Recompute the analytics for the affected months.

    A changed account also affects the months of its summaries, through its credit limit.
    """
    affected_summaries = after.summaries.join(
        changed.accounts, "account_id", "left_semi"
    )
    month_dfs = (
        rows.select("month_year")
        for rows in (*_with_months(changed), affected_summaries)
    )
    months, count = materialise_counted(reduce(DataFrame.union, month_dfs).distinct())
    if not count:
        return
    affected_book = Book(
        *(
            _prefilter_by_ids(df, months, "month_year", count)
            for df in _with_months(after)
        )
    )
    recomputed = analytics_monthly(affected_book._replace(accounts=after.accounts))
    table = store.table(GOLD, gold.MONTHLY_TABLE)
    other_months = table.read().join(months, "month_year", "left_anti")
    other_months = other_months.withColumn(
        "total_active_accounts", active_accounts(after.accounts).scalar()
    )
    updated = rows_for_keys(recomputed, months, "month_year", count).unionByName(
        other_months
    )
    table.replace(updated.orderBy("month_year"))


def _with_months(book: Book) -> Book:
    def add_month(rows: DataFrame, date_col: str) -> DataFrame:
        bucketed = rows.withColumn("month_year", month_of(date_col))
        return bucketed.withColumn("month_year", month_label("month_year"))

    date_cols = ("open_date", "transaction_date", "flag_date")
    return Book(*map(add_month, book, date_cols), book.summaries)


def _prefilter_by_ids(
    rows: DataFrame, ids: DataFrame, join_key: str, count: int
) -> DataFrame:
    """Filter rows to the given ids if there are few enough to broadcast.

    Otherwise keep all rows: map-side aggregation is cheaper than shuffling them.
    """
    return (
        rows
        if count > MAX_BROADCAST_KEYS
        else rows_for_keys(rows, ids, join_key, count)
    )
