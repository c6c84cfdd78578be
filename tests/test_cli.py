"""End-to-end tests that invoke the CLI as a scheduler would."""

import signal
from pathlib import Path
from uuid import uuid4

import pytest

from bankstrata.cli import main, discover_jobs
from bankstrata.config import Config
from bankstrata.definitions import load_definition
from bankstrata.plans import bronze
from bankstrata.plans.refresh import RefreshStopped
from bankstrata.session import small_frame
from bankstrata.sources.store import Store
from bankstrata.streaming.change_log import CHANGE_LOG_SCHEMA
from bankstrata.streaming.runner import Inbox
from bankstrata.tables import ACCOUNTS, FLAGS, TRANSACTIONS
from tests.support import assert_matches_sql, day, create_extract_df

CONFIG = """
store = "${HOME_FOLDER}/store"
prefix = "${PREFIX}"
inbox = "${HOME_FOLDER}/inbox"
source = { kind = "folder", folder = "${EXTRACTS}" }
serving = { kind = "folder", folder = "${HOME_FOLDER}/served" }
"""


@pytest.fixture
def run(spark, data_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setenv("HOME_FOLDER", str(tmp_path))
    monkeypatch.setenv("PREFIX", f"t{uuid4().hex}_")
    monkeypatch.setenv("EXTRACTS", data_dir)
    (tmp_path / "bank.toml").write_text(CONFIG)

    def invoke_cli(*args: str) -> str:
        assert main(["--config", str(tmp_path / "bank.toml"), *args]) == 0
        return capsys.readouterr().out

    return invoke_cli


def test_batch_workflow_end_to_end(spark, run, data_dir, tmp_path, monkeypatch):
    monkeypatch.setenv("PREFIX", "")
    assert run("poll").startswith("run")
    assert "analytics_monthly" in run("refresh", "--scoring-date", "2025-07-01")
    assert "month_real" in run("check")
    # Simulate a new Spark application, whose in-memory catalog starts without the table.
    spark.sql("DROP TABLE gold.risk_features")
    query = "SELECT upper(customer_id) FROM gold.risk_features WHERE customer_id = :id"
    assert "UNKNOWN" in run("sql", query, "id=unknown")
    run("publish", "gold", "risk_features")
    published_df = (
        Store(spark, tmp_path / "served").table("serving", "risk_features").read()
    )
    assert_matches_sql(published_df, load_definition("gold_risk_features"), data_dir)
    assert (
        len(run("sql", "TABLE gold.risk_features").splitlines())
        == 1 + published_df.count()
        > 21
    )
    run("publish", "bronze", "risk_flags")
    assert "added=0" not in run("mirror", "risk_flags")
    for name in ("risk_flags", "risk_flags_history"):
        columns = (
            Store(spark, tmp_path / "served").table("serving", name).read().columns
        )
        assert (
            columns == spark.table("bronze.risk_flags").columns
            and "_is_current" in columns
        )
    assert "dropped_rows=0" in run("retain", "risk_flags", "2020-01-01")


def test_pull_and_stream_commands(spark, run, tmp_path):
    assert run("pull", "risk_flags") != run("pull", "risk_flags") == "0 rows\n"
    flags_df = create_extract_df(spark, FLAGS, "customer_id", (0, "F", "C77"))
    Inbox(spark, tmp_path / "inbox").deliver(FLAGS, flags_df)
    assert "C77" in run("stream", "watchlist")


def test_spend_after_flag_looks_up_accounts_ingested_by_cdc(spark, run, tmp_path):
    insert = (
        1,
        1,
        "insert",
        day(0),
        ACCOUNTS.name,
        "A",
        {"customer_id": "C"},
        None,
        None,
        None,
    )
    commit = (2, 1, "commit", day(0), *6 * [None])
    small_frame(spark, [insert, commit], CHANGE_LOG_SCHEMA).write.parquet(
        str(tmp_path / "log" / "first")
    )
    run("capture", str(tmp_path / "log"))
    run("migrate", ACCOUNTS.name)
    inbox = Inbox(spark, tmp_path / "inbox")
    flags_df = create_extract_df(
        spark, FLAGS, "customer_id flag_type", (1, "F", "C", "fraud_watch")
    )
    transactions_df = create_extract_df(
        spark, TRANSACTIONS, "account_id amount", (2, "T77", "A", -5.0)
    )
    inbox.deliver(FLAGS, flags_df)
    inbox.deliver(TRANSACTIONS, transactions_df)
    assert "T77" in run("stream", "spend-after-flag")


def test_sigterm_stops_refresh_between_writes(run, monkeypatch):
    def ingest_with_sigterm(_, spec, *__):
        signal.getsignal(signal.SIGTERM)()
        return bronze.IngestReport(spec.name, 0, 0)

    original_handler = signal.getsignal(signal.SIGTERM)
    monkeypatch.setattr(bronze, "ingest", ingest_with_sigterm)
    with pytest.raises(RefreshStopped):
        run("refresh")
    assert signal.getsignal(signal.SIGTERM) == original_handler


def test_lists_and_runs_builtin_jobs(spark, run, data_dir, tmp_path):
    assert "vanished_accounts: Accounts that" in run("jobs")
    output_path = str(tmp_path / "result")
    run("--output", output_path, "run", "vanished_accounts", data_dir)
    assert_matches_sql(
        spark.read.parquet(output_path), load_definition("vanished_accounts"), data_dir
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []


def test_config_error_names_missing_environment_variable(tmp_path):
    (tmp_path / "bank.toml").write_text('store = "${NOT_SET_ANYWHERE}"')
    with pytest.raises(KeyError, match="NOT_SET_ANYWHERE"):
        Config.load(tmp_path / "bank.toml")
