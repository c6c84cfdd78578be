"""Lightweight fingerprints and checksums to detect and locate changes in source tables."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.columns import column
from bankstrata.functions.hashing import row_hash, row_json
from bankstrata.operators.timeline import extracted_by
from bankstrata.session import run_in_parallel
from bankstrata.sources.connectors import Source
from bankstrata.tables import EXTRACTED_AT, TableSpec

RECENT_KEYS = 100


def table_fingerprint(
    source: Source, spec: TableSpec, recent: int = RECENT_KEYS
) -> DataFrame:
    """Return one row with the key count and a checksum of the rows with the `recent` highest keys.

    Only that count and those rows are fetched from a database. Updates to other rows are not
    detected; use `range_checksums` to find them.
    """
    key_col = column(spec.key)
    recent_df = source.highest_rows(spec, recent)
    hashes = F.collect_list(F.struct(key_col, row_hash(spec.schema).alias("hash")))
    summary_df = recent_df.agg(
        F.max(key_col).cast("string").alias("highest_key"),
        F.min(key_col).cast("string").alias("lowest_recent_key"),
        F.md5(F.array_join(F.sort_array(hashes, asc=False)["hash"], "")).alias(
            "recent_checksum"
        ),
    )
    row_count = source.key_count(spec).scalar().cast("long")
    return summary_df.select(
        F.lit(spec.name).alias("table_name"), row_count.alias("row_count"), "*"
    )


def source_fingerprints(source: Source, recent: int = RECENT_KEYS) -> DataFrame:
    """Return the `table_fingerprint` of every table in a source."""

    def compute_fingerprint(spec: TableSpec) -> DataFrame:
        return table_fingerprint(source, spec, recent)

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(source.spark, compute_fingerprint, source.tables),
    )


def range_checksums(
    extracts_df: DataFrame,
    spec: TableSpec,
    baseline_time: datetime,
    range_digits: int = 2,
) -> DataFrame:
    """Return checksums per key range for the table as of `baseline_time` and in its latest state.

    A range groups keys that differ only in their last `range_digits` characters. Rows are hashed
    to a 64-bit digest before the shuffle, and digests are XORed so their order does not matter.
    """
    key_col = column(spec.key).cast("string")
    digests_df = extracts_df.select(
        key_col, EXTRACTED_AT, F.xxhash64(row_json(spec.schema)).alias("digest")
    )
    key_digests_df = digests_df.groupBy(column(spec.key)).agg(
        F.max_by(
            "digest", F.when(extracted_by(baseline_time), F.col(EXTRACTED_AT))
        ).alias("before"),
        F.max_by("digest", EXTRACTED_AT).alias("after"),
    )
    ranges_df = key_digests_df.groupBy(
        F.left(key_col, F.length(key_col) - range_digits).alias("key_range")
    ).agg(
        F.count("before").alias("rows_before"),
        F.count("after").alias("rows_after"),
        F.bool_or(~F.equal_null("before", "after")).alias("changed"),
        F.lpad(F.hex(F.bit_xor("before")), 16, "0").alias("checksum_before"),
        F.lpad(F.hex(F.bit_xor("after")), 16, "0").alias("checksum_after"),
    )
    return ranges_df.select(F.lit(spec.name).alias("table_name"), "*")
