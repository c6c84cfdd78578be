"""Serialise rows to JSON that is byte-identical to compact `json.dumps` output with sorted keys.

Historical data hashed outside Spark can only be compared with new rows if the JSON matches byte
for byte. Spark's `to_json` formats doubles and non-ASCII text differently, so both are handled
explicitly here. Common values take a fast path; only edge cases need the expensive expressions.
"""

import json
import sys
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from bankstrata.functions.columns import column
from bankstrata.functions.hashing import content_fields

# Regex character class for printable ASCII, excluding the double quote and backslash.
_UNESCAPED_CHARS = r" !#-\[\]-~"
# Characters with a two-character escape sequence, and the second character of each sequence.
_ESCAPED = '"\\\b\f\n\r\t'
_ESCAPE_LETTERS = '"\\bfnrt'
# Before Java 19 a cast may print more digits than needed (2e23 as 1.9999999999999998E23).
# Jackson, which is bundled with Spark, always produces the shortest representation.
_NUMBER_WRITER = "com.fasterxml.jackson.core.io.NumberOutput"


def portable_json(schema: StructType, exclude: Collection[str] = ()) -> Column:
    """Serialise the row's content columns as a JSON object. Null and NaN both become `null`."""
    return json_object(json_members(schema, exclude).values())


def portable_row_hash(schema: StructType, exclude: Collection[str] = ()) -> Column:
    """Return the lowercase MD5 hex digest of `portable_json`."""
    return F.md5(portable_json(schema, exclude))


def json_members(
    schema: StructType, exclude: Collection[str] = ()
) -> dict[str, Column]:
    """Return each content column's `"name":value` fragment, for reuse across JSON objects."""
    return {
        field.name: F.concat(
            F.lit(json.dumps(field.name) + ":"),
            F.coalesce(_serialise_field(field), F.lit("null")),
        )
        for field in content_fields(schema, exclude)
    }


def json_object(members: Collection[Column]) -> Column:
    """Build a JSON object from serialised members."""
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def _serialise_field(field: StructField) -> Column:
    value = column(field.name)
    data_type = field.dataType
    if isinstance(data_type, (DoubleType, FloatType)):
        return _format_number(value.cast("double"))
    if isinstance(data_type, (IntegralType, BooleanType)):
        return value.cast("string")
    if isinstance(data_type, TimestampType):
        text = _format_iso_timestamp(F.convert_timezone(None, F.lit("UTC"), value))
    elif isinstance(data_type, TimestampNTZType):
        text = _format_iso_timestamp(value)
    else:
        text = _escape(value.cast("string"))
    return F.concat(F.lit('"'), text, F.lit('"'))


def _format_iso_timestamp(timestamp: Column) -> Column:
    """Format as ISO 8601 with six fractional digits or none. A plain cast drops trailing zeros."""
    text = F.translate(timestamp.cast("string"), " ", "T")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def _escape(text: Column) -> Column:
    pieces = F.regexp_extract_all(
        text, F.lit(f"[{_UNESCAPED_CHARS}]+|[^{_UNESCAPED_CHARS}]"), 0
    )
    escaped = F.array_join(F.transform(pieces, _escape_segment), "")
    return F.when(text.rlike(f"[^{_UNESCAPED_CHARS}]"), escaped).otherwise(text)


def _escape_segment(piece: Column) -> Column:
    """JSON-escape `piece`, which is either a run of safe characters or one special character."""
    short_escape = F.concat(F.lit("\\"), F.translate(piece, _ESCAPED, _ESCAPE_LETTERS))
    code_units = F.lower(F.hex(F.encode(piece, "UTF-16BE")))
    return (
        F.when(piece.rlike(f"^[{_UNESCAPED_CHARS}]"), piece)
        .when(F.lit(_ESCAPED).contains(piece), short_escape)
        .otherwise(F.regexp_replace(code_units, "(.{4})", r"\\u$1"))
    )


def _format_number(number: Column) -> Column:
    magnitude = F.abs(number)
    shortest = F.reflect(F.lit(_NUMBER_WRITER), F.lit("toString"), number, F.lit(True))
    # Jackson always writes at least two digits, but one can be enough for subnormal numbers.
    one_digit = F.format_string("%.0e", number)
    return (
        F.when(number.isNull() | F.isnan(number), None)
        .when(
            (magnitude < 1e7) & (F.rint(number * 100) / 100 == number),
            number.cast("string"),
        )
        .when((magnitude >= 1e-4) & (magnitude < 1e16), _to_decimal_notation(shortest))
        .when(
            (magnitude < sys.float_info.min) & (one_digit.cast("double") == number),
            one_digit,
        )
        .otherwise(_to_scientific_notation(shortest))
    )


def _to_decimal_notation(number_str: Column) -> Column:
    """Convert to decimal notation, e.g. `2.5E7` to `25000000.0`."""
    return F.regexp_replace(
        number_str.cast("decimal(38,21)").cast("string"), r"(?<=\d)0+$", ""
    )


def _to_scientific_notation(number_str: Column) -> Column:
    """Convert to Python's exponent format, e.g. `1.0E-5` to `1e-05` and `1.5E16` to `1.5e+16`."""
    signed = F.regexp_replace(number_str, r"E(?=\d)", "E+")
    padded = F.regexp_replace(signed, r"(?<=E[+-])(?=\d$)", "0")
    return F.regexp_replace(padded, r"(\.0)?E", "e")
