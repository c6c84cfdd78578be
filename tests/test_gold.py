"""Tests for the Gold tables and their data quality checks, using hand-calculated results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from bankstrata.features.monthly import active_accounts, analytics_monthly
from bankstrata.features.risk import risk_features
from bankstrata.operators.cleaning import clean
from bankstrata.plans import gold
from bankstrata.quality import checks
from bankstrata.session import small_frame
from bankstrata.sources.store import GOLD, QUALITY
from bankstrata.tables import ACCOUNTS, FLAGS, SUMMARIES, TRANSACTIONS, Book
from tests.support import assert_rows_equal, day, create_extract_df

AS_OF = date(2024, 6, 30)

EXAMPLE_TABLES = {
    ACCOUNTS.name: (
        "customer_id open_date status credit_limit balance",
        ("A1", "C1", "2024-01-10", "active", 1000, 100),
        ("A2", "C1", "2024-01-20", "closed", 3000, 500),
        ("A3", "C2", "2024-03-05", "active", 0, 50),
        ("A4", "C3", None, "suspended", 500, -100),
    ),
    TRANSACTIONS.name: (
        "account_id transaction_date amount merchant_category",
        ("T1", "A1", "2024-04-01", -10, "travel"),
        ("T2", "A1", "2024-03-31", -20, "fuel"),
        ("T3", "A2", "2024-04-15", 30, "fuel"),
        ("T4", "A3", "2024-07-02", -40, "retail"),
        ("T5", "A9", "2024-06-01", -50, "groceries"),
    ),
    FLAGS.name: (
        "customer_id flag_date severity resolved",
        ("G1", "C1", "2024-04-02", "low", 1),
        ("G2", "C1", "2024-04-20", "critical", 1),
        ("G3", "C2", "2024-06-10", "HIGH", 0),
        ("G4", "C9", "2024-06-11", "high", 0),
    ),
    SUMMARIES.name: (
        "account_id month_year total_credits total_debits avg_balance",
        ("R1", "A1", "2024-04", 100, 10, 200),
        ("R2", "A2", "2024-04", 200, 30, 600),
        ("R3", "A9", "2024-04", 5, 7, 200),
        ("R4", "A3", "2024-03", 1, 2, 50),
    ),
}


@pytest.fixture(scope="module")
def book(spark) -> Book:
    def load_table(spec):
        columns, *rows = EXAMPLE_TABLES[spec.name]
        return clean(
            create_extract_df(spark, spec, columns, *((0, *row) for row in rows)), spec
        )

    return Book.load(load_table)


def test_risk_features(book):
    expected = [
        ("C1", 600, 2, 0.15, 76, 2, 10, 2, False, 4, 20, "2024-06-30"),
        ("C2", 50, 1, 0, -2, 1, 40, 1, True, 0, 2, "2024-06-30"),
        ("C3", -100, 1, -0.2, 99999, 0, 0, 0, False, 0, 0, "2024-06-30"),
    ]
    assert_rows_equal(risk_features(book, F.lit(AS_OF)), expected)


def test_monthly_metrics_sorted_by_month(book):
    assert [tuple(row) for row in analytics_monthly(book).collect()] == [
        ("2024-01", 2, 2, 0, 0, "unknown", 0, 0, 0, 0),
        ("2024-03", 2, 1, 20, 20, "fuel", 1, 2, 0, 0),
        ("2024-04", 2, 0, 40, 20, "fuel", 305, 47, 0.25, 1),
        ("2024-06", 2, 0, 50, 50, "groceries", 0, 0, 0, 2),
        ("2024-07", 2, 0, 40, 40, "retail", 0, 0, 0, 0),
        ("NaT", 2, 1, 0, 0, "unknown", 0, 0, 0, 0),
    ]


def test_all_accounts_are_active_without_status_column(book):
    assert_rows_equal(active_accounts(book.accounts.drop("status")), [(4,)])


@pytest.mark.parametrize(
    ("table", "customers", "months"),
    [("accounts", 0, 4), ("transactions", 3, 5), ("flags", 3, 6), ("summaries", 3, 6)],
)
def test_handles_empty_input_table(book, table, customers, months):
    partial_book = book._replace(**{table: getattr(book, table).limit(0)})
    results = (
        risk_features(partial_book, F.lit(AS_OF)).collect(),
        analytics_monthly(partial_book).collect(),
    )
    assert tuple(map(len, results)) == (customers, months)
    assert all(None not in list(row) for rows in results for row in rows)


def test_missing_silver_yields_empty_gold_with_same_schema_and_failed_checks(
    store, book
):
    result_columns = ["row_count", "failing_rows", "passed", "checked_at"]
    assert_rows_equal(
        gold.check_required(store, day(0)).select(result_columns),
        2 * [(0, 0, False, day(0))],
    )
    assert gold.rebuild_all(store, AS_OF) == [0, 0]
    stored_dtypes = [store.table(GOLD, name).read().dtypes for name in gold.GOLD_TABLES]
    assert stored_dtypes == [
        risk_features(book, F.lit(AS_OF)).dtypes,
        analytics_monthly(book).dtypes,
    ]
    assert_rows_equal(
        gold.check_required(store, day(1)).select(result_columns),
        2 * [(0, 0, False, day(1))],
    )
    assert store.table(QUALITY, checks.CHECK_RESULTS).read().count() == 4


def test_checks_count_failing_rows(spark):
    months = [
        "2024-06",
        "2024-06",
        "2024-07",
        "2024-13",
        "2024-06\n",
        "NaT",
        "unknown",
        None,
    ]
    ratios = [0, 1, 1 + 1e-12, 1.1, -0.1, 0.5, 0.5, None]
    suite = [
        checks.not_null("filled", "month", "ratio"),
        checks.matches("formed", "month", r"\d{4}-\d{2}"),
        checks.valid_month("real", "month", latest=AS_OF),
        checks.known("known", "month"),
        checks.in_range("range", "ratio", 0, 1),
        checks.unique("unique", "month"),
    ]
    df = small_frame(spark, zip(months, ratios), "month string, ratio double")
    expected_failures = {
        "filled": 1,
        "formed": 4,
        "real": 6,
        "known": 1,
        "range": 2,
        "unique": 2,
    }
    assert_rows_equal(
        checks.count_failures(df, suite),
        [(name, 8, n) for name, n in expected_failures.items()],
    )
