"""Ad hoc queries over the stored layers: by table name, with SQL or with a filter."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame

from bankstrata.functions.columns import quoted
from bankstrata.plans import bronze, silver
from bankstrata.session import empty_frame
from bankstrata.sources.statements import run_sql
from bankstrata.sources.store import BRONZE, LAYERS, SILVER, Store
from bankstrata.tables import BANK_TABLES, TEXT, TableSpec, schema_of


class LayerCatalog:
    """Access to a store's tables, named `bronze.x`, `silver.x` and `gold.x` in the catalog."""

    def __init__(self, store: Store, tables: Sequence[TableSpec] = BANK_TABLES) -> None:
        self.store = store
        self.specs = {spec.name: spec for spec in tables}

    def exists(self, layer: str, name: str) -> bool:
        """Return whether the table has ever been written."""
        if layer == BRONZE and name in self.specs:
            return bronze.deliveries(self.store, self.specs[name]).exists()
        return self.store.table(layer, name).exists()

    def scan(
        self,
        layer: str,
        name: str,
        columns: Sequence[str] | None = None,
        where: Column | str | None = None,
    ) -> DataFrame:
        """Read the given columns. `where` may use any column; a missing table reads as empty."""
        if name in self.specs and layer in (BRONZE, SILVER):
            read_table = bronze.history if layer == BRONZE else silver.read
            df = read_table(self.store, self.specs[name])
        elif self.exists(layer, name):
            df = self.store.table(layer, name).read()
        else:
            return empty_frame(
                self.store.spark, schema_of(**dict.fromkeys(columns or (), TEXT))
            )
        if where is not None:
            df = df.filter(where)
        return df.select(*map(quoted, columns)) if columns else df

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run SQL over the catalog's tables, binding `:name` placeholders from `parameters`."""
        return run_sql(self.store.spark, statement, parameters)

    def register(self) -> None:
        """Register all stored tables in a catalog that lacks them, such as a new in-memory one."""
        for layer in LAYERS:
            for name in self.store.table_names(layer):
                self.store.table(layer, name).register()
        for spec in self.specs.values():
            bronze.register(self.store, spec)
