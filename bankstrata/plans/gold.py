"""Gold layer: full rebuilds of the two serving tables from Silver, and their quality checks."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.features.monthly import analytics_monthly
from bankstrata.features.risk import risk_features
from bankstrata.operators.keys import key_range
from bankstrata.plans import silver
from bankstrata.quality import checks
from bankstrata.session import run_in_parallel
from bankstrata.sources.store import GOLD, Store

log = logging.getLogger(__name__)

RISK_TABLE = "risk_features"
MONTHLY_TABLE = "analytics_monthly"
GOLD_TABLES = (RISK_TABLE, MONTHLY_TABLE)
# Held by every run that writes multiple layers, to prevent concurrent runs.
LAYERS_LEASE = "layers"


def rebuild(store: Store, table_name: str, scoring_date: date) -> int:
    """Rebuild one Gold table from the stored Silver tables and return the row count."""
    table = store.table(GOLD, table_name)
    book = silver.read_book(store)
    if table_name == RISK_TABLE:
        row_count = table.replace(
            risk_features(book, F.lit(scoring_date)), key_range("customer_id")
        )
    else:
        row_count = table.replace(analytics_monthly(book))
    log.info("Wrote %d rows to %s.%s", row_count, GOLD, table_name)
    return row_count


def rebuild_all(store: Store, scoring_date: date) -> list[int]:
    """Rebuild both Gold tables in parallel."""
    return run_in_parallel(
        store.spark, lambda name: rebuild(store, name, scoring_date), GOLD_TABLES
    )


def get_scoring_date(store: Store) -> date | None:
    """Return the scoring date of the stored features, or None if there are none."""
    table = store.table(GOLD, RISK_TABLE)
    first_row = table.exists() and table.read().select("scoring_date").first()
    return date.fromisoformat(first_row.scoring_date) if first_row else None


def needs_rebuild(store: Store, scoring_date: date) -> bool:
    """Return whether a Gold table is missing or the features have a different scoring date."""
    missing = not all(store.table(GOLD, name).exists() for name in GOLD_TABLES)
    return missing or get_scoring_date(store) not in (None, scoring_date)


def rebuild_if_stale(store: Store, scoring_date: date) -> None:
    """Rebuild Gold if `needs_rebuild` returns True."""
    if needs_rebuild(store, scoring_date):
        rebuild_all(store, scoring_date)


def check_required(store: Store, now: datetime | None = None) -> DataFrame:
    """Check that required customer fields are not null and that months are well formed."""
    suite = {
        RISK_TABLE: [
            checks.not_null("required_fields_not_null", "customer_id", "scoring_date")
        ],
        MONTHLY_TABLE: [
            checks.matches("monthly_rows_valid", "month_year", r"\d{4}-\d{2}")
        ],
    }
    return checks.run_suite(store, GOLD, suite, now)


def check_ranges(
    store: Store, scoring_date: date, now: datetime | None = None
) -> DataFrame:
    """Check that keys are unique and that values are within valid ranges."""
    suite = {
        RISK_TABLE: [
            checks.unique("key_unique", "customer_id"),
            checks.known("customer_known", "customer_id"),
            checks.in_range("utilisation_range", "credit_utilisation_ratio", 0, 1),
            checks.in_range("recency_range", "days_since_last_transaction", 0),
        ],
        MONTHLY_TABLE: [
            checks.unique("key_unique", "month_year"),
            checks.valid_month("month_real", "month_year", latest=scoring_date),
            checks.in_range("utilisation_range", "avg_credit_utilisation", 0, 1),
        ],
    }
    return checks.run_suite(store, GOLD, suite, now)
