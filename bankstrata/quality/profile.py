"""Profile every column of a table in a single pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from bankstrata.functions.columns import column
from bankstrata.operators.cleaning import nans_to_nulls

# Distinct counts use HyperLogLog with 2**14 registers, for a standard error under 1%.
_SKETCH_PRECISION = 14
# Per-task sketches are pre-aggregated into this many buckets, so no single task merges them all.
_NUM_BUCKETS = 64


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's null count, distinct estimate, and string lengths or numeric range."""
    partial_agg = F.array(*map(_partial_profile, df.schema)).alias("columns")
    bucket_id = F.spark_partition_id() % _NUM_BUCKETS
    bucket_profiles_df = (
        nans_to_nulls(df)
        .withColumn("_lane", bucket_id)
        .groupBy("_lane")
        .agg(partial_agg)
    )
    # Union with a zero-row aggregate so every column is reported even if the table is empty.
    return (
        bucket_profiles_df.drop("_lane")
        .union(df.limit(0).agg(partial_agg))
        .select(F.inline("columns"))
        .groupBy(F.lit(table_name).alias("table_name"), "column_name")
        .agg(
            *(F.sum(name).alias(name) for name in ("row_count", "missing_count")),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
            F.sum("empty_count").alias("empty_count"),
            F.max("max_length").alias("max_length"),
            F.min("min_number").alias("min_number"),
            F.max("max_number").alias("max_number"),
        )
    )


def _partial_profile(field: StructField) -> Column:
    value, null_lit = column(field.name), F.lit(None)
    sketch = F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_PRECISION
    )
    empty_count = max_length = min_value = max_value = null_lit
    if isinstance(field.dataType, StringType):
        empty_count = F.count_if(value == "")
        max_length = F.max(F.length(value))
    elif isinstance(field.dataType, NumericType):
        min_value, max_value = F.min(value), F.max(value)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("missing_count"),
        sketch.alias("sketch"),
        empty_count.cast("long").alias("empty_count"),
        max_length.cast("long").alias("max_length"),
        min_value.cast("double").alias("min_number"),
        max_value.cast("double").alias("max_number"),
    )
