"""Read landing directories as streams and run queries with the `availableNow` trigger."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bankstrata.filesystem import stage_folder
from bankstrata.sources.store import Store
from bankstrata.tables import TableSpec

# The first `foreachBatch` of a process sets up Python callbacks, which is not thread-safe.
_CALLBACK_SETUP_LOCK = threading.Lock()


class Inbox:
    """A landing directory for the source's Parquet extracts, with one subdirectory per table.

    Move a multi-file delivery in as a single directory, so that no batch sees a partial delivery.
    """

    def __init__(
        self, spark: SparkSession, folder: str, batch_bytes: int = 64 << 30
    ) -> None:
        self.spark = spark
        self.batch_bytes = batch_bytes
        self.folder = str(folder).rstrip("/")

    def stream(self, spec: TableSpec, in_order: bool = False) -> DataFrame:
        """Return a stream of the table's extracts, read with the declared schema.

        A backlog is split into batches of `batch_bytes` at file boundaries, regardless of extract
        time. Jobs that need ordered input set `in_order` to get whole deliveries instead.
        """
        reader = self.spark.readStream.schema(spec.extract_schema)
        if not in_order:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        return reader.parquet(f"{self.folder}/{spec.name}/*")

    def stage(self, spec: TableSpec, extracts: DataFrame) -> Callable[[], None]:
        """Write a delivery to staging and return a callback that publishes it to the stream."""
        return stage_folder(
            extracts, f"{self.folder}/_staging", f"{self.folder}/{spec.name}"
        )

    def deliver(self, spec: TableSpec, extracts: DataFrame) -> None:
        """Stage the extracts and publish them immediately."""
        self.stage(spec, extracts)()


def catch_up(
    stream: DataFrame,
    store: Store,
    name: str,
    handler: Callable[[DataFrame, str], object],
) -> None:
    """Process all new data since the last call with `handler(batch, tag)`, then stop.

    The checkpoint is saved in the store under `name`. After a failure the last batch is replayed
    with the same rows and tag, so the handler must be idempotent.
    """
    with _CALLBACK_SETUP_LOCK:
        writer = stream.writeStream.foreachBatch(
            lambda df, batch_id: handler(df, f"batch{batch_id}")
        )
    checkpoint_dir = store.folder("streams", name)
    query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()
