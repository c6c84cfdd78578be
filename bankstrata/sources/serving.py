"""Publish tables to a serving target: a folder, a catalog or a database."""

import hashlib
from collections.abc import Mapping
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.columns import quoted
from bankstrata.sources.store import Store

PUBLISH_MODES = ("append", "replace", "fail")
_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


class TableExists(RuntimeError):
    """Raised when a write in `fail` mode targets an existing table."""


class VerificationFailed(RuntimeError):
    """Raised when a table's row count after a write differs from the expected count."""


class ServingTable(Protocol):
    """Target interface for `publish`. Writes create the namespace and table if they are missing."""

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def append(self, df: DataFrame) -> object: ...

    def replace(self, df: DataFrame) -> object: ...


class CatalogTable:
    """A table in the session's catalog."""

    def __init__(self, spark: SparkSession, namespace: str, name: str) -> None:
        self.spark = spark
        self.namespace = ".".join(map(quoted, namespace.split(".")))
        self.identifier = f"{self.namespace}.{quoted(name)}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def read(self) -> DataFrame:
        return self.spark.table(self.identifier)

    def append(self, df: DataFrame) -> None:
        self._create_namespace()
        df.write.saveAsTable(self.identifier, mode="append")

    def replace(self, df: DataFrame) -> None:
        self._create_namespace()
        df.write.saveAsTable(self.identifier, mode="overwrite")

    def _create_namespace(self) -> None:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}")


class DatabaseTable(CatalogTable):
    """A database table, accessed through Spark's JDBC catalog to support any dialect.

    `options` are Spark's JDBC options. `numPartitions` limits concurrent connections, and
    `batchsize` sets the number of rows per insert.
    """

    def __init__(
        self, spark: SparkSession, options: Mapping[str, str], namespace: str, name: str
    ) -> None:
        digest = hashlib.sha256(repr(sorted(options.items())).encode()).hexdigest()
        catalog = f"database_{digest[:12]}"
        spark.conf.set(f"spark.sql.catalog.{catalog}", _JDBC_CATALOG)
        for option, value in {"preferTimestampNTZ": "true", **options}.items():
            spark.conf.set(f"spark.sql.catalog.{catalog}.{option}", value)
        super().__init__(spark, f"{catalog}.{namespace}", name)

    def append(self, df: DataFrame) -> None:
        if self.exists():
            df.writeTo(self.identifier).append()
        else:
            self.replace(df)

    def replace(self, df: DataFrame) -> None:
        self._create_namespace()
        df.writeTo(self.identifier).createOrReplace()


def target_from_config(
    spark: SparkSession, config: Mapping[str, Any], name: str
) -> ServingTable:
    """Return the serving table `name` in the target described by `config`.

    `kind` is `folder` (with `folder`), `catalog`, or `jdbc` (with `options`). `namespace` is
    optional for all three.
    """
    namespace = config.get("namespace", "serving")
    match config.get("kind"):
        case "folder":
            return Store(spark, config["folder"]).table(namespace, name)
        case "catalog":
            return CatalogTable(spark, namespace, name)
        case "jdbc":
            return DatabaseTable(spark, config["options"], namespace, name)
        case kind:
            raise ValueError(
                f"The target's kind must be folder, catalog or jdbc, not {kind!r}"
            )


def publish(df: DataFrame, table: ServingTable, mode: str = "append") -> int:
    """Write a stored or materialised DataFrame to `table` and return its row count.

    An empty append is a no-op, while an empty replace leaves an empty table with the new schema.
    The table's row count is verified afterwards: database writes commit per task, so a task
    retried after executor loss could otherwise insert duplicates silently.
    """
    if mode not in PUBLISH_MODES:
        raise ValueError(f"The mode must be one of {PUBLISH_MODES}, not {mode!r}")
    table_existed = table.exists()
    if mode == "fail" and table_existed:
        raise TableExists("The serving table exists, and the mode is 'fail'")
    row_count = expected_count = df.count()
    if mode != "append":
        table.replace(df)
    elif row_count:
        expected_count += table.read().count() if table_existed else 0
        table.append(df)
    else:
        return 0
    if (actual_count := table.read().count()) != expected_count:
        raise VerificationFailed(
            f"The serving table holds {actual_count} rows instead of {expected_count}"
        )
    return row_count
