"""Per-extract ingestion metrics, and row hashes that other systems can reproduce."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.portable_json import json_members, json_object
from bankstrata.operators.cleaning import nans_to_nulls
from bankstrata.operators.timeline import Timeline, without_copies
from bankstrata.tables import EXTRACTED_AT, TableSpec


def compute_extract_metrics(extracts: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the total, new, changed, unchanged and duplicate rows in each extract."""
    timeline = Timeline(extracts, spec.key)
    previous = F.col("previous")
    current = F.struct(*spec.columns)
    new_count = F.count_if(previous.isNull())
    changed_count = F.count_if(previous != current)
    deduplicated = nans_to_nulls(timeline.without_copies(extracts))
    change_metrics = (
        timeline.with_previous(deduplicated, "previous", current)
        .groupBy(EXTRACTED_AT)
        .agg(
            new_count.alias("new_rows"),
            changed_count.alias("changed_rows"),
            (F.count("*") - new_count - changed_count).alias("unchanged_rows"),
            F.count("*").alias("distinct_rows"),
        )
    )
    source_counts = extracts.groupBy(EXTRACTED_AT).agg(
        F.count("*").alias("source_rows")
    )
    return source_counts.join(change_metrics, EXTRACTED_AT).select(
        F.lit(spec.name).alias("table_name"),
        *source_counts.columns,
        "new_rows",
        "changed_rows",
        "unchanged_rows",
        (F.col("source_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        (F.col("new_rows") + F.col("changed_rows")).alias("inserted_rows"),
    )


def compute_portable_hashes(
    extracts: DataFrame, spec: TableSpec, variants: Mapping[str, Collection[str]]
) -> DataFrame:
    """Compute each distinct row's canonical JSON, its MD5 hash and one extra hash per variant.

    `variants` maps each output column name to the source columns excluded from its hash.
    """
    members = json_members(spec.schema)
    serialised = without_copies(extracts, spec.key).select(
        spec.key,
        EXTRACTED_AT,
        *(member.alias(f"_{name}") for name, member in members.items()),
    )

    def build_json_excluding(excluded: Collection[str]) -> Column:
        return json_object(
            [F.col(f"_{name}") for name in members if name not in excluded]
        )

    return serialised.select(
        spec.key,
        EXTRACTED_AT,
        build_json_excluding(()).alias("canonical_json"),
        F.md5(build_json_excluding(())).alias("row_hash"),
        *(
            F.md5(build_json_excluding(excluded)).alias(name)
            for name, excluded in variants.items()
        ),
    )
