"""Run SQL with named parameters."""

import math
import re
from collections.abc import Mapping
from datetime import date, datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.dates import time_literal

_PARAMETER_PATTERN = re.compile(
    r"""(?s)'[^']*'|"[^"]*"|--[^\n]*|/\*.*?\*/|::|:([A-Za-z_]\w*)"""
)


def run_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run `statement` with `:name` bound to a parameter and `{name}` to a table.

    Spark binds parameters as values, which prevents SQL injection.
    """
    bind_values = {
        name: time_literal(value) if isinstance(value, datetime) else value
        for name, value in (parameters or {}).items()
    }
    return spark.sql(statement, args=bind_values, **(tables or {}))


def inline_parameters(statement: str, parameters: Mapping[str, Any]) -> str:
    """Replace each `:name` outside quotes and comments with a standard SQL literal.

    Spark's JDBC reader cannot bind parameters. Only types with an unambiguous literal form are
    supported, and strings with backslashes are rejected because escaping varies by database.
    """
    return _PARAMETER_PATTERN.sub(
        lambda m: _to_sql_literal(parameters[m[1]]) if m[1] else m[0], statement
    )


def _to_sql_literal(value: Any) -> str:
    match value:
        case datetime():
            return f"{{ts '{value.isoformat(' ', 'microseconds')}'}}"
        case date():
            return f"{{d '{value.isoformat()}'}}"
        case int() | float() | Decimal() if math.isfinite(value):
            return f"({value})"
        case str() if "\\" not in value and "\0" not in value:
            return "'" + value.replace("'", "''") + "'"
    raise ValueError(f"{value!r} cannot be passed to a database as a literal")
