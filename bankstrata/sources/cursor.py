"""Incremental extraction of the rows a source has delivered since the last successful pull."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from bankstrata.session import small_frame
from bankstrata.sources.connectors import Source
from bankstrata.sources.store import LANDING, STATE, Store
from bankstrata.tables import EXTRACTED_AT, TableSpec

_PULL_SQL = """
SELECT DISTINCT *, CAST(:pull_no AS INT) AS pull_no
FROM {{{table}}}
WHERE extracted_at > :after AND extracted_at <= :until
"""


class CursorExtractor:
    """Incrementally loads one source table into the landing layer, one partition per pull."""

    def __init__(self, source: Source, store: Store, spec: TableSpec) -> None:
        self.source = source
        self.spec = spec
        self._landing = store.table(LANDING, f"{spec.name}_pulls")
        self._cursor = store.table(STATE, f"{spec.name}_cursor")

    def start_from(self, cursor: datetime) -> None:
        """Set the cursor so that the next pull reads the rows extracted after it."""
        self._save(cursor, self.position()[1])

    def position(self) -> tuple[datetime, int]:
        """Return the saved cursor and the number of the pull that saved it."""
        return tuple(self._cursor.read().first() or (datetime.min, 0))

    def pull(self, until: datetime) -> int:
        """Load the rows extracted after the cursor and up to `until`, then save the cursor.

        Returns the row count. If an earlier pull wrote its rows but failed before saving the
        cursor, the cursor is first recovered from those rows to avoid loading duplicates.
        """
        cursor, last_pull_no = self.position()
        pull_no = last_pull_no + 1
        if _partition_label(pull_no) in self._landing.parts():
            self._finish(cursor, pull_no)
            return self.pull(until)
        parameters = {"after": cursor, "until": until, "pull_no": pull_no}
        incremental_df = self.source.sql(
            _PULL_SQL.format(table=self.spec.name), parameters
        )
        row_count = self._landing.append_once(incremental_df, _partition_label(pull_no))
        self._finish(cursor, pull_no)
        return row_count

    def landed(self) -> DataFrame:
        """Return the rows from all pulls, each with its `pull_no`."""
        return self._landing.read(
            self.spec.extract_schema.add("pull_no", IntegerType())
        )

    def _finish(self, cursor: datetime, pull_no: int) -> None:
        pulled_df = self._landing.read(
            self.spec.extract_schema, [_partition_label(pull_no)]
        )
        self._save(pulled_df.agg(F.max(EXTRACTED_AT)).first()[0] or cursor, pull_no)

    def _save(self, cursor: datetime, pull_no: int) -> None:
        schema = "cursor timestamp_ntz, pull_no int"
        self._cursor.replace(
            small_frame(self.source.spark, [(cursor, pull_no)], schema)
        )


def _partition_label(pull_no: int) -> str:
    return f"pull{pull_no}"
