"""Strict string parsers that return null for unparseable values instead of raising.

Spark's built-in casts are too lenient for source data: they accept `5.00D` as a number and `2024`
as a date. Each value is therefore validated against a pattern first.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankstrata.tables import ISO_DATE

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"
_ISO_MONTH_PATTERN = r"^(?!0000)\d{4}-(0[1-9]|1[0-2])\z"
_DECIMAL_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
_TRUE_PATTERN = r"(?i)^ *(1|true|t|yes|y) *\z"


def parse_date(text: Column, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse a valid date from the start of `text`, using the first matching fixed-width format."""
    return F.coalesce(*(_parse_date_as(text, date_format) for date_format in formats))


def parse_month(text: Column) -> Column:
    """Parse a string that is exactly a valid `YYYY-MM` into the first day of that month."""
    return F.when(text.rlike(_ISO_MONTH_PATTERN), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point, exponent and surrounding spaces."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_boolean(text: Column) -> Column:
    """Parse `1`, `true`, `t`, `yes` and `y` (case-insensitive) as true, other strings as false."""
    return text.rlike(_TRUE_PATTERN)


def _parse_date_as(text: Column, date_format: str) -> Column:
    date_text = F.substring(text, 1, len(date_format))
    if date_format == ISO_DATE:
        return F.when(text.rlike(_ISO_DATE_PATTERN), date_text.try_cast("date"))
    parsed_date = F.try_to_date(date_text, date_format)
    return F.when(F.year(parsed_date) > 0, parsed_date)
