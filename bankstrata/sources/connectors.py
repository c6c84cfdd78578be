"""Connectors that read source tables by name from files or a JDBC database."""

import copy
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bankstrata.filesystem import glob_paths
from bankstrata.functions.columns import column, quoted, snake_case
from bankstrata.functions.dates import just_before
from bankstrata.operators.cleaning import clean
from bankstrata.operators.key_blocks import distinct_keys
from bankstrata.operators.ordered import top_n_by_key
from bankstrata.operators.timeline import extracted_by, latest_rows
from bankstrata.scratch import materialise
from bankstrata.sources.database import jdbc_table_exists
from bankstrata.sources.statements import run_sql, inline_parameters
from bankstrata.tables import BANK_TABLES, EXTRACTED_AT, TableSpec, require_schema

_READ_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}


class SqlIdentifiers(NamedTuple):
    """Table and column identifiers to use in a statement passed to `Source.query`."""

    table: str
    columns: dict[str, str]


class Source(ABC):
    """Base class for reading a set of registered tables.

    A source provides either extracts, where a key can repeat and each row has an extraction
    timestamp, or `snapshots`, which contain only the current row for each key.
    """

    def __init__(
        self, spark: SparkSession, tables: Sequence[TableSpec], snapshots: bool = False
    ) -> None:
        self.spark = spark
        self.tables = tuple(tables)
        self.snapshots = snapshots
        self._bounds: tuple[tuple[str, datetime], ...] = ()

    def spec(self, name: str) -> TableSpec:
        """Return the spec registered as `name`, or raise a `KeyError` listing the valid names."""
        specs = {spec.name: spec for spec in self.tables}
        if name not in specs:
            raise KeyError(
                f"No source table is called {name!r}; choose from {sorted(specs)}"
            )
        return specs[name]

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table. On schema drift, raise `SchemaMismatch` naming the columns."""
        declared_schema = self._declared_schema(name)
        require_schema(
            self._delivered_schema(name, declared_schema), declared_schema, name
        )
        df = self._load(name, declared_schema)
        for operator, timestamp in self._bounds:
            df = df.filter(
                extracted_by(timestamp)
                if operator == "<="
                else ~extracted_by(timestamp)
            )
        return df

    def read_stable(self, name: str) -> DataFrame:
        """Read a table for ingestion, so that re-evaluating the result yields the same rows."""
        return self.read(name)

    def key_count(self, spec: TableSpec) -> DataFrame:
        """Return the table's distinct key count as a single-value DataFrame."""
        keys_df = self.read(spec.name).select(column(spec.key))
        return (keys_df if self.snapshots else distinct_keys(keys_df, spec.key)).agg(
            F.count("*")
        )

    def highest_rows(self, spec: TableSpec, limit: int) -> DataFrame:
        """Return the `latest` rows for the `limit` highest keys, shuffling only keys for the rest."""
        df = self.read(spec.name)
        if self.snapshots:
            return top_n_by_key(df, spec.key, limit)
        top_keys_df = top_n_by_key(distinct_keys(df, spec.key), spec.key, limit)
        matched_df = df.join(F.broadcast(top_keys_df), spec.key, "left_semi")
        return latest_rows(matched_df, spec.key).drop(EXTRACTED_AT)

    def latest(self, spec: TableSpec) -> DataFrame:
        """Return the latest raw row for each key."""
        df = self.read(spec.name)
        return df if self.snapshots else latest_rows(df, spec.key).drop(EXTRACTED_AT)

    def current(self, spec: TableSpec) -> DataFrame:
        """Return the cleaned current state of a table, as it would appear in Silver."""
        return clean(self.latest(spec), spec)

    def until(self, timestamp: datetime) -> Self:
        """Return a copy of this source limited to extracts at or before `timestamp`."""
        return self._showing("<=", timestamp)

    def since(self, timestamp: datetime) -> Self:
        """Return a copy of this source limited to extracts at or after `timestamp`."""
        return self._showing(">", just_before(timestamp))

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run SQL in which `{name}` is a registered table and `:name` a parameter.

        Spark pushes the statement's filters down to the files or the database.
        """
        table_names = [
            spec.name for spec in self.tables if f"{{{spec.name}}}" in statement
        ]
        return run_sql(
            self.spark, statement, parameters, {n: self.read(n) for n in table_names}
        )

    def sql_names(self, spec: TableSpec) -> SqlIdentifiers:
        """Return the identifiers to use in a `query` statement. The caller must alias the table."""
        col_names = self._declared_schema(spec.name).names
        return SqlIdentifiers(
            f"{{{spec.name}}}", {name: quoted(name) for name in col_names}
        )

    def query(
        self, spec: TableSpec, statement: str, parameters: Mapping[str, Any]
    ) -> DataFrame:
        """Run standard SQL on one table. JDBC sources push the whole query down to the database."""
        return self.sql(statement, parameters)

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table currently exists in the source."""

    @abstractmethod
    def _load(self, name: str, declared_schema: StructType) -> DataFrame:
        """Load the table with the declared schema."""

    @abstractmethod
    def _delivered_schema(self, name: str, declared_schema: StructType) -> StructType:
        """Return the table's actual schema in the source."""

    def _showing(self, operator: str, timestamp: datetime) -> Self:
        if self.snapshots:
            raise ValueError("A source of snapshots has no extract times to choose by")
        bounded_source = copy.copy(self)
        bounded_source._bounds = (*self._bounds, (operator, timestamp))
        return bounded_source

    def _declared_schema(self, name: str) -> StructType:
        spec = self.spec(name)
        return spec.schema if self.snapshots else spec.extract_schema


class FolderSource(Source):
    """File source with each table at `<folder>/<name>.<format>`, a Parquet or ORC file or folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Sequence[TableSpec] = BANK_TABLES,
        *,
        snapshots: bool = False,
        file_format: str = "parquet",
    ) -> None:
        super().__init__(spark, tables, snapshots)
        self.folder = str(folder).rstrip("/")
        self.file_format = file_format

    def read_feed(self, name: str, schema: StructType) -> DataFrame:
        """Read an auxiliary feed stored alongside the tables, such as the deletion notices."""
        require_schema(self._delivered_schema(name, schema), schema, name)
        return self._load(name, schema)

    def exists(self, name: str) -> bool:
        return bool(glob_paths(self.spark, self._path(name)))

    def _load(self, name: str, declared_schema: StructType) -> DataFrame:
        return self.spark.read.load(self._path(name), self.file_format, declared_schema)

    def _delivered_schema(self, name: str, declared_schema: StructType) -> StructType:
        return self.spark.read.load(
            self._path(name), self.file_format, mergeSchema=True
        ).schema

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.file_format}"


class JdbcSource(Source):
    """Source that reads database tables or queries over JDBC.

    `options` are Spark's JDBC connection options. `table_options` adds per-table options:
    `dbtable` or `query` if the result set is not a table of the same name, and `partitionColumn`
    with its bounds to read a large table in parallel.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        tables: Sequence[TableSpec] = BANK_TABLES,
        *,
        snapshots: bool = False,
        table_options: Mapping[str, Mapping[str, str]] | None = None,
    ) -> None:
        super().__init__(spark, tables, snapshots)
        self.options = options
        self.table_options = table_options or {}

    def read_stable(self, name: str) -> DataFrame:
        """Materialise the table, because repeated reads of a live database may differ."""
        return materialise(super().read_stable(name))

    def key_count(self, spec: TableSpec) -> DataFrame:
        table, columns = self.sql_names(spec)
        statement = f"SELECT COUNT(DISTINCT {columns[spec.key]}) AS n FROM {table} t"
        return self.query(spec, statement, {})

    def highest_rows(self, spec: TableSpec, limit: int) -> DataFrame:
        table, columns = self.sql_names(spec)
        key_col = columns[spec.key]
        select_list = ", ".join(columns[name] for name in spec.columns)
        top_n_clause = f"ORDER BY {key_col} DESC FETCH FIRST {limit:d} ROWS ONLY"
        if self.snapshots:
            statement = f"SELECT {select_list} FROM {table} t {top_n_clause}"
        else:
            time_col = columns[EXTRACTED_AT]
            statement = f"""
                SELECT {select_list} FROM {table} t JOIN (
                    SELECT {key_col} AS row_key, MAX({time_col}) AS row_time FROM {table} u
                    GROUP BY {key_col} {top_n_clause}
                ) latest ON {key_col} = latest.row_key AND {time_col} = latest.row_time
            """
        df = _cast_to_schema(
            self.query(spec, statement, {}).toDF(*spec.columns), spec.schema
        )
        return df.dropDuplicates([spec.key])

    def sql_names(self, spec: TableSpec) -> SqlIdentifiers:
        options = self.table_options.get(spec.name, {})
        declared_schema = self._declared_schema(spec.name)
        source_cols = self._reader(spec.name).load().columns
        quoted_cols = ('"' + name.replace('"', '""') + '"' for name in source_cols)
        columns = dict(
            zip(
                self._with_declared_names(spec.name, declared_schema).columns,
                quoted_cols,
            )
        )
        table = (
            f"({options['query']})"
            if "query" in options
            else options.get("dbtable", spec.name)
        )
        for operator, timestamp in self._bounds:
            predicate = inline_parameters(
                f"{columns[EXTRACTED_AT]} {operator} :at", {"at": timestamp}
            )
            table = f"(SELECT * FROM {table} visible WHERE {predicate})"
        return SqlIdentifiers(table, columns)

    def query(
        self, spec: TableSpec, statement: str, parameters: Mapping[str, Any]
    ) -> DataFrame:
        options = {
            **_READ_OPTIONS,
            **self.options,
            "query": inline_parameters(statement, parameters),
        }
        return self.spark.read.format("jdbc").options(**options).load()

    def exists(self, name: str) -> bool:
        return jdbc_table_exists(self.spark, self._reader(name))

    def _load(self, name: str, declared_schema: StructType) -> DataFrame:
        return _cast_to_schema(
            self._with_declared_names(name, declared_schema), declared_schema
        )

    def _delivered_schema(self, name: str, declared_schema: StructType) -> StructType:
        """Return source columns with declared types. Types are cast on read, so only names drift."""
        declared_types = {field.name: field.dataType for field in declared_schema}
        source_schema = self._with_declared_names(name, declared_schema).schema
        return StructType(
            [
                StructField(f.name, declared_types.get(f.name, f.dataType))
                for f in source_schema
            ]
        )

    def _with_declared_names(self, name: str, declared_schema: StructType) -> DataFrame:
        """Load the table with its declared column names, undoing the database's case folding."""
        declared_names = {
            snake_case(col_name): col_name for col_name in declared_schema.names
        }
        df = self._reader(name).load()
        return df.toDF(
            *(
                declared_names.get(snake_case(col_name), col_name)
                for col_name in df.columns
            )
        )

    def _reader(self, name: str) -> DataFrameReader:
        options = {**_READ_OPTIONS, **self.options}
        options.update(self.table_options.get(name, {}))
        if "query" not in options:
            options.setdefault("dbtable", name)
        return self.spark.read.format("jdbc").options(**options)


def read_current_tables(
    spark: SparkSession, folder: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read the cleaned current state of the given tables from a folder of extracts."""
    source = FolderSource(spark, folder, specs)
    return [source.current(spec) for spec in specs]


def source_from_config(spark: SparkSession, config: Mapping[str, Any]) -> Source:
    """Build a source from config: `kind` is `folder` or `jdbc`; other keys go to the constructor."""
    source_classes = {"folder": FolderSource, "jdbc": JdbcSource}
    kwargs = dict(config)
    kind = kwargs.pop("kind", None)
    if kind not in source_classes:
        raise ValueError(
            f"The source's kind must be one of {sorted(source_classes)}, not {kind!r}"
        )
    return source_classes[kind](spark, **kwargs)


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*(column(f.name).cast(f.dataType.simpleString()) for f in schema))
