"""Type coercion and null filling for raw source data. No step drops rows.

Columns in the table spec but missing from the input are skipped; extra columns pass through.
"""

from collections import Counter
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from bankstrata.functions.columns import column, snake_case
from bankstrata.functions.money import nan_to_null
from bankstrata.functions.parsing import parse_boolean, parse_date, parse_number
from bankstrata.tables import ISO_DATE, UNKNOWN, TableSpec


def clean(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Coerce a table's numeric, date and boolean columns, then fill null strings.

    The key is never null and is left untouched, which preserves partitioning for the next join.
    """
    return (
        rows.transform(coerce_numbers, spec.numbers)
        .transform(coerce_dates, spec.dates, spec.date_formats)
        .transform(coerce_booleans, spec.booleans)
        .transform(fill_unknown, skip=[spec.key])
    )


def snake_case_columns(rows: DataFrame) -> DataFrame:
    """Rename all columns to snake case; raise `ValueError` on empty or colliding names."""
    names = [snake_case(name) for name in rows.columns]
    name_counts = Counter(names)
    invalid = [
        old for old, new in zip(rows.columns, names) if not new or name_counts[new] > 1
    ]
    if invalid:
        raise ValueError(f"Column names are empty or collide in snake case: {invalid}")
    return rows.toDF(*names)


def coerce_numbers(rows: DataFrame, names: Collection[str]) -> DataFrame:
    """Coerce columns to numbers, replacing null, NaN and unparseable values with 0.

    Columns that are already numeric keep their type.
    """

    def to_number(col: Column, dtype: DataType) -> Column:
        if isinstance(dtype, (DoubleType, FloatType)):
            return F.coalesce(nan_to_null(col), F.lit(0.0))
        if isinstance(dtype, NumericType):
            return F.coalesce(col, F.lit(0).cast(dtype.simpleString()))
        return F.coalesce(parse_number(col.cast("string")), F.lit(0.0))

    return _convert_columns(rows, names, to_number)


def coerce_dates(
    rows: DataFrame, names: Collection[str], formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Coerce columns to dates, dropping any time component. Invalid dates become null."""

    def to_date(col: Column, dtype: DataType) -> Column:
        if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
            return col.cast("date")
        return parse_date(col.cast("string"), formats)

    return _convert_columns(rows, names, to_date)


def coerce_booleans(rows: DataFrame, names: Collection[str]) -> DataFrame:
    """Coerce non-zero numbers and truthy strings to true, and all else, including null, to false."""

    def to_boolean(col: Column, dtype: DataType) -> Column:
        if isinstance(dtype, NumericType):
            col = nan_to_null(col) != 0
        elif not isinstance(dtype, BooleanType):
            col = parse_boolean(col.cast("string"))
        return F.coalesce(col, F.lit(False))

    return _convert_columns(rows, names, to_boolean)


def fill_unknown(rows: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Fill nulls in string columns with `unknown`, leaving empty strings unchanged."""
    names = [
        name for name, dtype in rows.dtypes if dtype == "string" and name not in skip
    ]
    unknown = F.lit(UNKNOWN)
    return _convert_columns(rows, names, lambda col, _: F.coalesce(col, unknown))


def nans_to_nulls(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, leaving other values unchanged."""
    names = [name for name, dtype in rows.dtypes if dtype in ("double", "float")]
    return _convert_columns(rows, names, lambda col, _: nan_to_null(col))


def _convert_columns(
    rows: DataFrame,
    names: Collection[str],
    converter: Callable[[Column, DataType], Column],
) -> DataFrame:
    converted = {
        field.name: converter(column(field.name), field.dataType)
        for field in (rows.schema if names else ())
        if field.name in names
    }
    return rows.withColumns(converted) if converted else rows
