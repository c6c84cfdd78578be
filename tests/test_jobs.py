"""Test built-in jobs on edge-case data against their SQL references or documented error bounds."""

import hashlib
import json
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import Row

from bankstrata.cli import discover_jobs
from bankstrata.definitions import load_definition, expand_definitions
from bankstrata.functions.hashing import row_hash
from bankstrata.session import small_frame
from bankstrata.sources.store import Table
from bankstrata.tables import ACCOUNTS
from tests.support import assert_rows_equal, get_physical_plan, run_duckdb

JOBS = discover_jobs()
SLOW_PLAN_NODE_PATTERN = "Python|Pandas|InArrow|Cartesian|NestedLoop"

# Jobs with columns that SQL cannot express, mapped to the SQL reference for their other columns.
PARTIAL_SQL_REFERENCES = {
    "bronze_accounts": "account_versions",
    "bronze_transactions": "transaction_versions",
    "bronze_risk_flags": "flag_versions",
    "bronze_monthly_summaries": "summary_versions",
    "stream_bronze_ingest": "transaction_versions",
    "publish_bronze_history": "published_account_versions",
    "layer_scan": "unresolved_flag_versions",
    "change_gated_refresh": "gate_decisions",
    "source_fingerprints": "fingerprint_bounds",
    "key_range_checksums": "key_range_changes",
}
# Hashes and estimates have dedicated tests below; models and identity resolution have their own modules.
JOBS_WITH_CUSTOM_CHECKS = {
    "approx_active_customers",
    "approx_amount_quantiles",
    "approx_busiest_accounts",
    "canonical_row_hashes",
    "column_profile",
    "current_hashes",
    "row_hash",
}
JOBS_TESTED_ELSEWHERE = {
    "customer_identity_resolution",
    "customer_segments",
    "merchant_category_model",
    "person_risk_features",
    "risk_score_model",
    "transaction_anomaly_model",
}
JOBS_UNDER_TEST = [name for name in JOBS if name not in JOBS_TESTED_ELSEWHERE]
JOBS_WITH_FULL_SQL_REFERENCE = [
    name
    for name in JOBS_UNDER_TEST
    if name not in JOBS_WITH_CUSTOM_CHECKS | set(PARTIAL_SQL_REFERENCES)
]


def parametrize_jobs(*names: str):
    return pytest.mark.parametrize("job", names)


class Result(NamedTuple):
    dtypes: list[tuple[str, str]]
    rows: list[Row]
    plan: str


@pytest.fixture(scope="module")
def checked_writes():
    """Fail any table write whose plan contains a Python UDF or a Cartesian or nested loop join."""
    original_write = Table._write

    def checked_write(table, df, *args):
        assert not re.search(SLOW_PLAN_NODE_PATTERN, get_physical_plan(df)), table.path
        return original_write(table, df, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", checked_write)
        yield


@pytest.fixture(scope="module")
def running_jobs(request, spark, data_dir, checked_writes):
    """Run the jobs for the selected tests concurrently, since each mostly waits on Spark."""

    def run_job(name: str) -> Result:
        df = JOBS[name](spark, data_dir)
        return Result(df.dtypes, df.collect(), get_physical_plan(df))

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(item.callspec.params["job"] for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_jobs, job) -> Result:
    return running_jobs[job].result()


@pytest.fixture
def ask(data_dir):
    """Provide a function that runs a DuckDB query and returns its rows as dictionaries."""

    def run_query(query: str) -> list[dict]:
        columns, rows = run_duckdb(expand_definitions(query), data_dir)
        return [dict(zip(dict(columns), row)) for row in rows]

    return run_query


def assert_one_to_one(pairs) -> None:
    """Assert a one-to-one mapping between row contents and MD5 digests."""
    contents, digests = zip(*set(pairs))
    assert len(contents) == len(set(contents)) == len(set(digests))
    assert all(re.fullmatch("[0-9a-f]{32}", digest) for digest in digests)


def assert_within_tolerance(estimate: int, expected: int) -> None:
    assert abs(estimate - expected) <= max(2, 0.05 * expected)


@parametrize_jobs(*PARTIAL_SQL_REFERENCES)
def test_job_matches_partial_sql_reference(job, result, data_dir):
    columns, expected = run_duckdb(
        load_definition(PARTIAL_SQL_REFERENCES[job]), data_dir
    )
    assert [column for column in result.dtypes if column in columns] == columns
    assert expected
    assert_rows_equal(
        [[row[name] for name, _ in columns] for row in result.rows], expected
    )


@parametrize_jobs(*JOBS_UNDER_TEST)
def test_plan_avoids_python_udfs_and_non_equi_joins(result):
    assert not re.search(SLOW_PLAN_NODE_PATTERN, result.plan)


@parametrize_jobs(*(name for name in PARTIAL_SQL_REFERENCES if "bronze" in name))
def test_history_hashes_map_one_to_one_to_values(result):
    start_index = int(result.dtypes[0][0] == "publication_no")
    assert_one_to_one((row[start_index:-4], row["_row_hash"]) for row in result.rows)


@parametrize_jobs("row_hash")
def test_source_row_hashes_map_one_to_one_to_values(result, ask):
    source_rows = ask(
        "FROM $delivered_contents WHERE table_name = 'account_transactions'"
    )
    contents = {
        (row["record_key"], row["extracted_at"]): row["content"] for row in source_rows
    }
    assert_one_to_one(
        ((key, contents[key, extracted_at]), digest)
        for key, extracted_at, digest in result.rows
    )


@parametrize_jobs("current_hashes")
def test_current_hashes_match_latest_row_per_key(spark, result, ask):
    is_latest = "extracted_at = max(extracted_at) OVER (PARTITION BY account_id)"
    rows = ask(
        f"SELECT * EXCLUDE (extracted_at) FROM $account_rows QUALIFY {is_latest}"
    )
    latest_df = small_frame(spark, [row.values() for row in rows], ACCOUNTS.schema)
    assert_rows_equal(
        result.rows, latest_df.select(ACCOUNTS.key, row_hash(ACCOUNTS.schema)).collect()
    )


@parametrize_jobs("key_range_checksums")
def test_checksums_differ_only_for_changed_key_ranges(result):
    assert {row.changed for row in result.rows} == {True, False}
    for row in result.rows:
        assert row.changed == (row.checksum_before != row.checksum_after)
        assert (row.checksum_before is None) == (row.rows_before == 0)


@parametrize_jobs("change_gated_refresh")
def test_run_key_is_unique_per_run_and_null_when_skipped(result):
    assert {row.run_key for row in result.rows if row.decision == "skip"} == {None}
    assert_one_to_one(
        (row.polled_at, row.run_key) for row in result.rows if row.decision == "run"
    )


@parametrize_jobs("canonical_row_hashes")
def test_canonical_hashes_match_python_json_reference(result, ask):
    def to_canonical_json(row: dict) -> str:
        return json.dumps(row, sort_keys=True, separators=(",", ":"))

    expected = []
    for row in ask("FROM $account_rows"):
        extracted_at = row.pop("extracted_at")
        payloads = to_canonical_json(row), to_canonical_json(
            {name: row[name] for name in row if name != "balance"}
        )
        digests = (hashlib.md5(payload.encode()).hexdigest() for payload in payloads)
        expected.append((row["account_id"], extracted_at, payloads[0], *digests))
    assert_rows_equal(result.rows, expected)


@parametrize_jobs("column_profile")
def test_column_profile_is_exact_except_for_distinct_estimate(result, ask):
    exact_profiles = {
        (r["table_name"], r["column_name"]): r
        for r in ask("FROM $exact_column_profile")
    }
    assert len(result.rows) == len(exact_profiles)
    for row in result.rows:
        actual = row.asDict()
        expected = exact_profiles[row.table_name, row.column_name]
        assert_within_tolerance(
            actual.pop("distinct_estimate"), expected.pop("distinct_estimate")
        )
        assert actual == expected


@parametrize_jobs("approx_active_customers")
def test_active_customer_estimates_are_within_tolerance(result, ask):
    customers_by_month = defaultdict(list)
    for row in ask("FROM $transactions JOIN $accounts USING (account_id)"):
        if transaction_date := row["transaction_date"]:
            customers_by_month[
                transaction_date.year * 12 + transaction_date.month
            ].append(row["customer_id"])
    assert len(result.rows) == len(customers_by_month)
    for year_month, count, monthly_estimate, trailing_estimate in result.rows:
        month = int(year_month[:4]) * 12 + int(year_month[5:])
        assert count == len(customers_by_month[month])
        assert_within_tolerance(monthly_estimate, len(set(customers_by_month[month])))
        assert_within_tolerance(
            trailing_estimate,
            len({c for n in range(3) for c in customers_by_month[month - n]}),
        )


@parametrize_jobs("approx_amount_quantiles")
def test_quantile_estimates_are_within_rank_tolerance(result, ask):
    amounts_by_group = defaultdict(list)
    for row in ask(
        "FROM $transactions WHERE transaction_date IS NOT NULL ORDER BY abs(amount)"
    ):
        amounts_by_group[
            str(row["transaction_date"])[:7], row["merchant_category"]
        ].append(abs(row["amount"]))
    assert len(result.rows) == len(amounts_by_group)
    for month, category, count, *estimates, max_amount in result.rows:
        amounts = amounts_by_group[month, category]
        assert (count, max_amount) == (len(amounts), amounts[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


@parametrize_jobs("approx_busiest_accounts")
def test_busiest_accounts_match_exact_counts(result, ask):
    counts = ask(
        "SELECT account_id, count(account_id) AS n FROM account_transactions GROUP BY ALL"
    )
    total = sum(row["n"] for row in counts)
    expected = [
        (row["account_id"], row["n"], total)
        for row in counts
        if row["n"] > 0.002 * total
    ]
    assert_rows_equal(result.rows, expected)
