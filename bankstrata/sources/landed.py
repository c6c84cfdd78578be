"""Parse, validate and load the landed feed: raw JSON lines with inconsistent field names."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.columns import snake_case_text
from bankstrata.operators.cleaning import clean
from bankstrata.operators.ordered import latest_per_key
from bankstrata.scratch import materialise
from bankstrata.session import run_in_parallel, repartition_if_small
from bankstrata.sources.store import LANDING, SILVER, Store
from bankstrata.tables import BANK_TABLES, TableSpec

QUARANTINE = "quarantine"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Captures the text up to the next JSON numeric value outside a string, then the number itself.
_NEXT_NUMBER_PATTERN = (
    r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}\]])"
)


class ValidationReport(NamedTuple):
    """Accepted record counts by source and the total rejected count."""

    accepted: dict[str, int]
    rejected: int


def parse_payload(df: DataFrame) -> DataFrame:
    """Parse the payload into `fields`, a string map of its top-level fields.

    `fields` is null unless the payload is exactly one JSON object. `from_json` ignores anything
    after the first object, so the payload is wrapped in an array and followed by a sentinel. The
    sentinel is derived from the payload's hash, so the payload cannot forge it. The payload is
    well formed if and only if the parser reads the sentinel as the second element.

    The parser would also reformat numbers, so they are temporarily encoded as strings tagged with
    the same hash.
    """
    sentinel = F.md5("payload")
    number_replacement = F.concat(F.lit('$1"'), sentinel, F.lit('<$2>"'))
    payload = F.regexp_replace(
        "payload", F.lit(_NEXT_NUMBER_PATTERN), number_replacement
    )
    tag_pattern = F.concat(F.lit('"?'), sentinel, F.lit('<([^>]*)>"?'))

    def restore_numbers(_: Column, value: Column) -> Column:
        return F.when(
            value.contains("<"), F.regexp_replace(value, tag_pattern, "$1")
        ).otherwise(value)

    wrapped_payload = F.concat(
        F.lit("["), payload, F.lit(',{"'), sentinel, F.lit('":null}]')
    )
    parsed = F.from_json(
        wrapped_payload, "array<map<string,string>>", _STRICT_JSON_OPTIONS
    )
    objects = F.col("_objects")
    is_valid = F.map_contains_key(F.get(objects, 1), sentinel)
    return (
        repartition_if_small(df)
        .withColumn("_objects", parsed)
        .withColumn(
            "fields",
            F.when(is_valid, F.transform_values(F.get(objects, 0), restore_numbers)),
        )
        .drop("_objects")
    )


def profile_field_names(
    df: DataFrame, specs: Sequence[TableSpec] = BANK_TABLES
) -> DataFrame:
    """Return each raw field name with its column name, record count and first landing time."""
    column_name = snake_case_text(F.col("raw_name"))
    is_expected = F.array_contains(
        _lookup_by_source({spec.name: spec.columns for spec in specs}), column_name
    )
    raw_names = F.explode_outer(F.array_distinct(F.map_keys("fields")))
    return (
        parse_payload(df)
        .select("source_name", "landed_at", raw_names.alias("raw_name"))
        .groupBy("source_name", "raw_name")
        .agg(
            F.count("*").alias("record_count"),
            F.min("landed_at").alias("first_landed_at"),
        )
        .filter(F.col("raw_name").isNotNull())
        .select(
            "source_name",
            "raw_name",
            column_name.alias("column_name"),
            F.coalesce(is_expected, F.lit(False)).alias("is_expected"),
            "record_count",
            "first_landed_at",
        )
    )


def validate(df: DataFrame, specs: Sequence[TableSpec] = BANK_TABLES) -> DataFrame:
    """Add a rejection `reason` to invalid records and `fields`, keyed by column, to valid ones."""
    names = F.col("_names")
    expected_columns = _lookup_by_source({spec.name: spec.columns for spec in specs})
    fields = F.map_from_arrays(names, F.map_values("fields"))
    key = F.try_element_at(
        fields, _lookup_by_source({spec.name: spec.key for spec in specs})
    )
    has_duplicate_names = F.array_size(F.array_distinct(names)) < F.array_size(names)
    reason = (
        F.when(expected_columns.isNull(), "unknown_source")
        .when(names.isNull(), "malformed")
        .when(F.array_contains(names, "") | has_duplicate_names, "bad_name")
        .when(
            F.array_size(F.array_except(names, expected_columns)) > 0,
            "unexpected_column",
        )
        .when(key.isNull() | (key == ""), "missing_key")
    )
    return (
        parse_payload(df)
        .withColumn("_names", F.transform(F.map_keys("fields"), snake_case_text))
        .withColumn("reason", reason)
        .withColumn("fields", F.when(F.col("reason").isNull(), fields))
        .drop("_names")
    )


def validate_and_route(
    df: DataFrame, store: Store, specs: Sequence[TableSpec] = BANK_TABLES
) -> ValidationReport:
    """Quarantine invalid records and write valid ones to one table of string columns per source.

    Previously quarantined records are kept for sources that do not appear in `df`.
    """
    is_rejected = F.col("reason").isNotNull()
    validated_df = materialise(
        validate(df, specs).withColumn("payload", F.when(is_rejected, F.col("payload")))
    )
    rejected_df = validated_df.filter(is_rejected).select(
        "record_id", "source_name", "reason", "payload"
    )
    sources_df = validated_df.select("source_name").distinct()
    quarantine_df = store.table(LANDING, QUARANTINE).read(rejected_df.schema)
    outputs = {
        QUARANTINE: rejected_df.unionByName(
            quarantine_df.join(sources_df, "source_name", "left_anti")
        )
    }
    for spec in specs:
        valid_df = validated_df.filter(
            ~is_rejected & (F.col("source_name") == spec.name)
        )
        columns = [F.col("fields")[name].alias(name) for name in spec.columns]
        outputs[spec.name] = valid_df.select(*columns, "record_id", "landed_at")

    def write_table(name: str) -> tuple[str, int]:
        return name, store.table(LANDING, name).replace(outputs[name])

    row_counts = dict(run_in_parallel(store.spark, write_table, outputs))
    return ValidationReport(
        {spec.name: row_counts[spec.name] for spec in specs}, rejected_df.count()
    )


def load_typed(df: DataFrame, store: Store, spec: TableSpec) -> DataFrame:
    """Validate and deduplicate one source's records, then overwrite and return its typed table.

    Keeps the latest record per key by `landed_at`, breaking ties by the highest `record_id`.
    """
    validate_and_route(df.filter(F.col("source_name") == spec.name), store, [spec])
    valid_df = store.table(LANDING, spec.name).read()
    latest_df = latest_per_key(valid_df, [spec.key], ["landed_at", "record_id"]).drop(
        "landed_at"
    )
    typed_table = store.table(SILVER, f"landed_{spec.name}")
    typed_table.replace(clean(latest_df, spec))
    return typed_table.read()


def _lookup_by_source(values_by_source: dict[str, object]) -> Column:
    """Look up the value for each record's `source_name`, returning null for unknown sources."""
    entries = [F.lit(item) for entry in values_by_source.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), F.col("source_name"))
