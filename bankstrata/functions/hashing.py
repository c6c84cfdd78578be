"""Row hashes for change detection."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from bankstrata.functions.columns import column
from bankstrata.functions.money import nan_to_null

# Spark's default formats truncate timestamps to milliseconds, which would hide changes.
_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def content_fields(
    schema: StructType, exclude: Collection[str] = ()
) -> list[StructField]:
    """Return fields sorted by name, omitting `exclude` and metadata columns (prefixed with `_`)."""
    included_fields = (
        f for f in schema if not f.name.startswith("_") and f.name not in exclude
    )
    return sorted(included_fields, key=lambda field: field.name)


def row_json(schema: StructType, exclude: Collection[str] = ()) -> Column:
    """Serialise content fields to compact JSON that is identical exactly when the values match.

    Null and NaN values are omitted, so a column can be added to a history table without changing
    its existing hashes.
    """
    normalised_cols = [
        _normalise_field(field) for field in content_fields(schema, exclude)
    ]
    return F.to_json(F.struct(*normalised_cols), _JSON_OPTIONS)


def row_hash(schema: StructType, exclude: Collection[str] = ()) -> Column:
    """Return the lowercase MD5 hex digest of `row_json`."""
    return F.md5(row_json(schema, exclude))


def _normalise_field(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        # Adding zero normalises -0.0 to 0.0, so these equal values get the same hash.
        return (nan_to_null(value) + 0.0).alias(field.name)
    return value
