"""Shared column helpers for document DataFrames (`doc_id`, `text` and any other columns)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build a compact join key from `doc_id`, `text` and `extra_cols` that handles null ids."""
    key_json = F.to_json(
        F.array(*(F.col(name).cast("string") for name in ("doc_id", *extra_cols)))
    )
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(key_json, "text").alias("digest")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def replace_text(docs_df: DataFrame, text: Column) -> DataFrame:
    """Replace non-null `text` values and update `n_chars`, if present, for rows that changed."""
    updates = {"text": F.when(F.col("text").isNotNull(), text)}
    if "n_chars" in docs_df.columns:
        length = F.length(text).cast(docs_df.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(F.col("text") != text, length).otherwise(
            F.col("n_chars")
        )
    return docs_df.withColumns(updates)
