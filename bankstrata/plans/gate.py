"""Trigger a refresh only when the source fingerprints change. A scheduler calls `poll`."""

import hashlib
import json
import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from bankstrata.functions.dates import utc_now
from bankstrata.plans.refresh import refresh
from bankstrata.quality.fingerprints import source_fingerprints
from bankstrata.session import small_frame
from bankstrata.sources.connectors import Source
from bankstrata.sources.store import STATE, Store

log = logging.getLogger(__name__)


class Fingerprint(NamedTuple):
    table_name: str
    row_count: int
    recent_checksum: str


class PollResult(NamedTuple):
    """Result of a poll. `run_key` identifies the source state if it triggers a refresh."""

    polled_at: datetime
    reason: str
    fingerprints: tuple[Fingerprint, ...] = ()
    changed_tables: tuple[str, ...] = ()
    run_key: str | None = None

    @property
    def decision(self) -> str:
        return "run" if self.run_key else "skip"


def poll(source: Source, store: Store, now: datetime | None = None) -> PollResult:
    """Refresh all layers if any fingerprint differs from the saved one; otherwise write nothing.

    The fingerprints are saved only after the refresh succeeds, so the next poll retries a failure.
    """
    result = evaluate_poll(source, store, now or utc_now())
    log.info("%s: %s", result.decision, result.reason)
    if result.run_key:
        refresh(source, store, now=result.polled_at)
        schema = "table_name string, row_count long, recent_checksum string"
        state = small_frame(store.spark, result.fingerprints, schema)
        store.table(STATE, "fingerprints").replace(state)
    return result


def evaluate_poll(source: Source, store: Store, now: datetime) -> PollResult:
    """Return the result of `poll` as a dry run, without refreshing."""
    missing = [spec.name for spec in source.tables if not source.exists(spec.name)]
    if missing:
        return PollResult(now, f"The source lacks {', '.join(missing)}")
    table = store.table(STATE, "fingerprints")
    saved = _collect_fingerprints(table.read()) if table.exists() else ()
    current = _collect_fingerprints(source_fingerprints(source))
    changed_tables = tuple(
        fingerprint.table_name for fingerprint in current if fingerprint not in saved
    )
    if not changed_tables:
        return PollResult(now, "All fingerprints are as they were saved", current)
    run_key = hashlib.md5(
        json.dumps(current).encode(), usedforsecurity=False
    ).hexdigest()
    return PollResult(
        now, f"Changed: {', '.join(changed_tables)}", current, changed_tables, run_key
    )


def _collect_fingerprints(fingerprints_df: DataFrame) -> tuple[Fingerprint, ...]:
    rows = fingerprints_df.select(*Fingerprint._fields).collect()
    return tuple(sorted(Fingerprint(*row) for row in rows))
