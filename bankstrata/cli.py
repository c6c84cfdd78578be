"""The command line. A scheduler calls these commands; each is one Spark application."""

import argparse
import csv
import importlib
import inspect
import logging
import signal
import sys
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from bankstrata.config import Config
from bankstrata.functions.dates import utc_now
from bankstrata.plans import backfill, bronze, gate, gold, integrity
from bankstrata.plans.layers import LayerCatalog
from bankstrata.plans.publication import publish_history
from bankstrata.plans.refresh import StopCondition, refresh, report_frame
from bankstrata.scratch import materialise
from bankstrata.session import build_session
from bankstrata.sources.connectors import Source, source_from_config
from bankstrata.sources.cursor import CursorExtractor
from bankstrata.sources.serving import PUBLISH_MODES, publish, target_from_config
from bankstrata.sources.store import Store
from bankstrata.streaming.alerts import Dormancy, LimitBreaches
from bankstrata.streaming.change_log import consume_log
from bankstrata.streaming.fraud_watch import SpendAfterFlagAlerts
from bankstrata.streaming.layers import refresh_from_inbox
from bankstrata.streaming.live_tables import DailyVolume, Watchlist
from bankstrata.streaming.runner import Inbox
from bankstrata.tables import ACCOUNTS

JOB_MODULES = (
    "plans.jobs",
    "sources.jobs",
    "quality.jobs",
    "audit.jobs",
    "analytics.jobs",
    "network.jobs",
    "models.jobs",
    "streaming.jobs",
    "plans.steps",
    "features.steps",
)
LIVE_TABLES = {
    "daily-volume": DailyVolume,
    "watchlist": Watchlist,
    "limit-breaches": LimitBreaches,
    "dormancy": Dormancy,
    "spend-after-flag": lambda store: SpendAfterFlagAlerts(
        store,
        materialise(
            bronze.current(store, ACCOUNTS).select("account_id", "customer_id")
        ),
    ),
}


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the job modules that takes a session and a data folder."""
    modules = (importlib.import_module(f"bankstrata.{name}") for name in JOB_MODULES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


class Deployment:
    """The commands that work on the store and the source of a configuration file."""

    def __init__(self, config: Config) -> None:
        self.config = config
        self.spark = build_session(settings=config.spark)
        self.store = Store(self.spark, config.store, config.prefix)

    @property
    def source(self) -> Source:
        return source_from_config(self.spark, self.config.source)

    def refresh(self, scoring_date: date) -> DataFrame:
        """Bring all layers up to date with the source."""
        with _stop_on_termination() as asked_to_stop:
            reports = refresh(
                self.source, self.store, scoring_date, stop_before=asked_to_stop
            )
        return report_frame(self.spark, reports)

    def poll(self) -> str:
        """Refresh only if the source's fingerprints have moved."""
        outcome = gate.poll(self.source, self.store)
        return f"{outcome.decision}: {outcome.reason}"

    def pull(self, table: str) -> str:
        """Land the rows that a table has delivered since the last pull."""
        source = self.source
        return f"{CursorExtractor(source, self.store, source.spec(table)).pull(utc_now())} rows"

    def stream(self, target: str, scoring_date: date) -> DataFrame:
        """Catch the layers, or one live table, up with the inbox."""
        if not self.config.inbox:
            raise ValueError("The configuration names no inbox")
        inbox = Inbox(self.spark, self.config.inbox)
        if target == "layers":
            return refresh_from_inbox(inbox, self.store, scoring_date)
        live_table = LIVE_TABLES[target](self.store)
        live_table.catch_up(inbox)
        return live_table.read()

    def capture(self, log_folder: str, scoring_date: date) -> str:
        """Apply the new deliveries of the source database's change log to all layers."""
        consume_log(log_folder, self.store, scoring_date)
        return "caught up"

    def check(self, scoring_date: date) -> DataFrame:
        """Run all checks on the Gold tables."""
        return gold.check_required(self.store).union(
            gold.check_ranges(self.store, scoring_date)
        )

    def verify(self, table: str) -> DataFrame:
        """Check a table's stored hashes, and that its Silver rows agree with its history."""
        return integrity.verify(self.store, self.source.spec(table))

    def backfill(self, scoring_dates: Sequence[date]) -> str:
        """Store the risk features of past scoring dates."""
        written = backfill.backfill(self.source, self.store, scoring_dates)
        return "\n".join(f"{day}: {count} customers" for day, count in written.items())

    def sql(self, statement: str, parameters: Sequence[str]) -> DataFrame:
        """Run SQL over the layers, with parameters given as name=value."""
        layers = LayerCatalog(self.store)
        layers.register()
        return layers.sql(statement, dict(pair.split("=", 1) for pair in parameters))

    def publish(self, layer: str, table: str, mode: str) -> str:
        """Load a stored table into the serving target."""
        layers = LayerCatalog(self.store)
        if not layers.exists(layer, table):
            raise LookupError(f"The store has no table {layer}.{table}")
        target = target_from_config(self.spark, self.config.serving, table)
        return f"{publish(materialise(layers.scan(layer, table)), target, mode)} rows"

    def mirror(self, table: str) -> str:
        """Bring the serving target's copy of a Bronze history in step with the store."""
        target = target_from_config(self.spark, self.config.serving, f"{table}_history")
        return str(publish_history(self.store, self.source.spec(table), target))

    def migrate(self, table: str) -> str:
        """Give a stored history the columns that its table's declaration has gained."""
        bronze.migrate(self.store, self.source.spec(table))
        return "migrated"

    def retain(self, table: str, keep_from: datetime) -> str:
        """Compact a history, dropping the versions that were superseded before a time."""
        return str(
            bronze.apply_retention(self.store, self.source.spec(table), keep_from)
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. A table that it returns is printed as CSV, or written to `--output`."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    command, config, output = (
        arguments.pop(name) for name in ("command", "config", "output")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("bankstrata").setLevel(logging.INFO)
    if command == "jobs":
        result = "\n".join(
            f"{name}: {_get_docstring_summary(job)}"
            for name, job in discover_jobs().items()
        )
    elif command == "run":
        result = discover_jobs()[arguments["job"]](
            build_session(), arguments["data_dir"]
        )
    elif config is None:
        parser.error(f"{command} needs --config")
    else:
        result = getattr(Deployment(Config.load(config)), command)(**arguments)
    if not isinstance(result, DataFrame):
        print(result)
    elif output:
        result.write.parquet(output)
    else:
        csv.writer(sys.stdout).writerows(
            chain([result.columns], result.toLocalIterator())
        )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bankstrata")
    parser.add_argument(
        "--config", help="TOML file that names the store and the source"
    )
    parser.add_argument("--output", help="new folder for the result, as Parquet")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the ready-made jobs.")
    run = commands.add_parser(
        "run", help="Run a ready-made job over a folder of extracts."
    )
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data_dir")

    def command(method: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            method.__name__, help=_get_docstring_summary(method)
        )
        if "scoring_date" in inspect.signature(method).parameters:
            added.add_argument(
                "--scoring-date", type=date.fromisoformat, default=utc_now().date()
            )
        return added

    for method in (Deployment.refresh, Deployment.poll, Deployment.check):
        command(method)
    for method in (
        Deployment.pull,
        Deployment.verify,
        Deployment.migrate,
        Deployment.mirror,
    ):
        command(method).add_argument("table")
    command(Deployment.capture).add_argument("log_folder")
    command(Deployment.stream).add_argument("target", choices=["layers", *LIVE_TABLES])
    command(Deployment.backfill).add_argument(
        "scoring_dates", type=date.fromisoformat, nargs="+"
    )
    sql = command(Deployment.sql)
    sql.add_argument("statement")
    sql.add_argument("parameters", nargs="*")
    serve = command(Deployment.publish)
    serve.add_argument("layer")
    serve.add_argument("table")
    serve.add_argument("--mode", choices=PUBLISH_MODES, default="fail")
    retain = command(Deployment.retain)
    retain.add_argument("table")
    retain.add_argument("keep_from", type=datetime.fromisoformat)
    return parser


@contextmanager
def _stop_on_termination() -> Iterator[StopCondition]:
    """On SIGTERM, let the writes under way finish rather than lose their work."""
    asked = threading.Event()
    previous = signal.signal(signal.SIGTERM, lambda *_: asked.set())
    try:
        yield lambda *_: asked.is_set()
    finally:
        signal.signal(signal.SIGTERM, previous)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
