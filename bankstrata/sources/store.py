"""Partitioned Parquet tables under one root folder, with the medallion layers in Spark's catalog.

No metadata is stored beyond Spark's own. Rows are replaced by dynamic partition overwrite: Spark
writes to a staging directory and swaps in each partition only after every task has succeeded. A
failed write therefore leaves the old table intact, and a table can be rebuilt from itself. A
DataFrame read before an overwrite must not be used after it.
"""

import json
from collections.abc import Collection
from contextlib import AbstractContextManager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bankstrata.filesystem import PARQUET_OPTIONS, lease, glob_paths, qualify_path
from bankstrata.functions.columns import quoted
from bankstrata.functions.dates import utc_now
from bankstrata.scratch import with_observation, create_scratch_dir
from bankstrata.session import empty_frame
from bankstrata.tables import require_schema

BRONZE, SILVER, GOLD = LAYERS = "bronze", "silver", "gold"
# Incoming data, data quality results, and job state persisted between runs.
LANDING = "landing"
QUALITY = "quality"
STATE = "state"

# The partition column, and its default value for single-partition tables.
PART, UNDIVIDED = "_part", "all"

# Each task writes one file per partition. Rebalance first if both counts exceed this threshold.
_SMALL_COUNT_THRESHOLD = 16
_MAX_FILES_PER_PARTITION = 4


class Table:
    """A table in a store. Each write assigns rows to partitions by a label or an expression.

    Pass `gathered=True` to skip the shuffle when each task already holds only a few partitions.
    """

    def __init__(self, store: "Store", layer: str, name: str) -> None:
        self.spark = store.spark
        self.path = store.folder(layer, name)
        self._namespace = store.namespace(layer) if layer in LAYERS else None
        self._identifier = store.identifier(layer, name)
        self._schema: StructType | None = None
        self._registered: tuple | None = None

    def parts(self) -> list[str]:
        return list(self._folders())

    def exists(self) -> bool:
        return self._schema is not None or bool(self.parts())

    def read(
        self,
        default_schema: StructType | None = None,
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        """Read all partitions or only `parts`. A missing table is empty, with `default_schema`."""
        if not self.exists():
            return empty_frame(self.spark, default_schema or StructType())
        paths = [self.path] if parts is None else self._folders(parts).values()
        return self.spark.read.schema(self._stored_schema()).parquet(*paths).drop(PART)

    def append(
        self,
        df: DataFrame,
        partition: Column | str = UNDIVIDED,
        parts: Collection[str] = (),
        gathered: bool = False,
    ) -> int:
        """Append `df` and return its row count. Its schema must match the table's.

        `parts` lists the partitions that are expected to receive rows.
        """
        if self.exists():
            table_schema = StructType(self._stored_schema().fields[:-1])
            require_schema(df.schema, table_schema, self.path)
            df = df.select(*map(quoted, table_schema.names))
        return self._write(df, partition, parts, "append", gathered)

    def append_once(self, df: DataFrame, label: str) -> int:
        """Idempotently append `df` as partition `label`, skipping the write if it exists."""
        return 0 if label in self.parts() else self._write(df, label, (), "overwrite")

    def replace(
        self,
        df: DataFrame,
        partition: Column | str = UNDIVIDED,
        parts: Collection[str] | None = None,
        gathered: bool = False,
    ) -> int:
        """Overwrite `parts` or the whole table with `df`, even if empty. Return the row count."""
        parts = self.parts() if parts is None else parts
        row_count = self._write(df, partition, parts, "overwrite", gathered)
        if not self.exists():
            self.widen(df.schema)
        return row_count

    def widen(self, schema: StructType) -> None:
        """Evolve the schema by adding columns, null in existing rows. No data is rewritten."""
        table_schema = self.read(schema).schema
        require_schema(
            StructType([f for f in schema if f.name in table_schema.names]),
            table_schema,
            self.path,
        )
        empty_frame(self.spark, schema).write.parquet(
            f"{self.path}/{PART}={UNDIVIDED}", "append"
        )
        self._schema = schema
        self.register()

    def register(self) -> None:
        """Sync the catalog entry of a bronze, silver or gold table with its files."""
        if not self._namespace:
            return
        spark = self.spark
        name = self._identifier
        schema = self._stored_schema()
        # New files only need a refresh. Partition or schema changes require a catalog update.
        layout = self.parts(), schema.toNullable().toDDL()
        if layout == self._registered and spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)
            return
        if is_registered := spark.catalog.tableExists(name):
            metadata = json.loads(
                spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0]
            )
            if qualify_path(spark, metadata["location"]) != qualify_path(
                spark, self.path
            ):
                raise ValueError(
                    f"{name} belongs to another store; give this one a prefix"
                )
        if (
            not is_registered
            or spark.table(name).dtypes != empty_frame(spark, schema).dtypes
        ):
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self._namespace}")
            if is_registered:
                # Dropping an external table removes its catalog entry but keeps its files.
                spark.sql(f"DROP TABLE {name}")
            storage = f"USING parquet PARTITIONED BY ({PART}) LOCATION {_quote_sql_string(self.path)}"
            spark.sql(f"CREATE TABLE {name} ({layout[1]}) {storage}")
        spark.sql(f"REPAIR TABLE {name}")
        self._registered = layout

    def _folders(self, parts: Collection[str] | None = None) -> dict[str, str]:
        paths = glob_paths(self.spark, f"{self.path}/{PART}=*")
        labelled_paths = (
            (unquote(path.rpartition(f"/{PART}=")[2]), path) for path in paths
        )
        return {
            label: path
            for label, path in labelled_paths
            if parts is None or label in parts
        }

    def _stored_schema(self) -> StructType:
        if self._schema is None:
            self._schema = (
                self.spark.read.parquet(self.path, mergeSchema=True).drop(PART).schema
            )
        return StructType([*self._schema, StructField(PART, StringType())])

    def _write(
        self,
        df: DataFrame,
        partition: Column | str,
        parts: Collection[str],
        mode: str,
        gathered: bool = False,
    ) -> int:
        output_df = (
            df if gathered else repartition_for_write(df, partition, parts)
        ).withColumn(PART, F.lit(partition))
        existing_paths = self._folders(parts) if parts and mode == "overwrite" else {}
        partition_metrics = {"parts": F.collect_set(PART)} if existing_paths else {}
        output_df, observation = with_observation(
            output_df, count=F.count("*"), **partition_metrics
        )
        writer = output_df.write.partitionBy(PART).option(
            "partitionOverwriteMode", "dynamic"
        )
        # With the default attempt ID, Hadoop would also commit leftover output from a killed run.
        writer.option("mapreduce.job.application.attempt.id", uuid4().int % 2**31)
        writer.options(**PARQUET_OPTIONS).parquet(self.path, mode)
        metrics = observation.get
        # Dynamic overwrite skips partitions that receive no rows, so truncate them explicitly.
        stale_paths = [
            path
            for label, path in existing_paths.items()
            if label not in metrics["parts"]
        ]
        for path in stale_paths:
            empty_frame(self.spark, df.schema).write.parquet(path, mode)
        if metrics["count"] or stale_paths:
            self._schema = df.schema
            self.register()
        return metrics["count"]


class Store:
    """All tables under `root`. Stores that share a catalog need a unique namespace `prefix`."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = qualify_path(spark, str(root))
        self.prefix = prefix
        self._tables: dict[tuple[str, str], Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an application-scoped store in the cluster's shared checkpoint directory."""
        return cls(spark, create_scratch_dir(spark), f"scratch_{uuid4().hex}_")

    def table(self, layer: str, name: str) -> Table:
        return self._tables.setdefault((layer, name), Table(self, layer, name))

    def table_names(self, layer: str) -> list[str]:
        paths = glob_paths(self.spark, self.folder(layer, "*", f"{PART}=*"))
        return sorted({path.split("/")[-2] for path in paths})

    def identifier(self, layer: str, name: str) -> str:
        """Return the qualified catalog identifier of a table in `layer`."""
        return f"{quoted(self.prefix + layer)}.{quoted(name)}"

    def namespace(self, layer: str) -> str:
        """Return a layer's name and `LOCATION` clause for `CREATE NAMESPACE`."""
        return f"{quoted(self.prefix + layer)} LOCATION {_quote_sql_string(self.folder(layer))}"

    def exclusively(self, lease_name: str) -> AbstractContextManager[None]:
        """Hold an exclusive lease. Other runs that request it raise `ConcurrentRunError`."""
        return lease(self.spark, self.folder("leases", lease_name))

    def folder(self, *parts: str) -> str:
        """Return a path in the store for a table or other data, such as models or checkpoints."""
        return "/".join((self.root, *parts))

    def new_folder(self, *parts: str) -> str:
        """Return a new timestamped path under `folder(*parts)`. Paths sort chronologically."""
        return self.folder(*parts, f"{utc_now():%Y%m%dT%H%M%S%f}")


def repartition_for_write(
    df: DataFrame, partition: Column | str, parts: Collection[str]
) -> DataFrame:
    """Rebalance `df` by partition if the write would otherwise produce many small files."""
    has_many_tasks = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _SMALL_COUNT_THRESHOLD
    )
    if (
        not has_many_tasks
        or isinstance(partition, str)
        or 0 < len(parts) <= _SMALL_COUNT_THRESHOLD
    ):
        return df
    return df.withColumn(PART, partition).hint("rebalance", PART).drop(PART)


def is_compact(df: DataFrame, parts: Collection[str]) -> bool:
    """Return whether `df` has few enough input files to be rewritten without rebalancing."""
    return len(df.inputFiles()) <= _MAX_FILES_PER_PARTITION * len(parts)


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
