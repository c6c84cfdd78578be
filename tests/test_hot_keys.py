"""Test that skew handling preserves job results by treating nearly every key as hot."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bankstrata.cli import discover_jobs
from bankstrata.definitions import load_definition
from bankstrata.operators import graph, joins, keys
from bankstrata.plans import incremental
from tests.support import assert_rows_equal, run_duckdb

SKEW_AWARE_JOBS = (
    "risk_features_incremental",
    "transfer_groups",
    "transfer_hops_from_flags",
    "stream_spend_after_flag",
    "stream_limit_breaches",
    "history_retention",
    "bronze_snapshot_ingest",
    "account_validity_periods",
    "account_field_changes",
    "transaction_status_transitions",
    "monthly_restatements",
    "transactions_with_account_version",
    "double_booked_transactions",
    "summary_reconciliation",
    "spend_around_flags",
    "unusual_spend",
)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def run_job(name: str) -> list:
        return discover_jobs()[name](spark, data_dir).collect()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        patch.setattr(keys, "HOT_ROWS", 1)
        patch.setattr(keys, "MAX_HOT_KEYS", 500)
        patch.setattr(keys, "_is_fair", lambda *_: False)
        patch.setattr(joins, "_ROWS_PER_PART", 5)
        patch.setattr(graph, "HOT_ROWS", 1)
        for module in (graph, incremental, joins):
            patch.setattr(module, "MAX_BROADCAST_KEYS", 0)
        return {name: pool.submit(run_job, name) for name in SKEW_AWARE_JOBS}


@pytest.mark.parametrize("job", SKEW_AWARE_JOBS)
def test_job_matches_sql_reference_with_skew_handling(results, job, data_dir):
    assert_rows_equal(
        results[job].result(), run_duckdb(load_definition(job), data_dir)[1]
    )
