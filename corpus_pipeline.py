"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one and is materialised as Parquet in the
cluster's shared checkpoint directory, so losing an executor recomputes at most part of one stage.
Every stage except the last preserves its input columns, regardless of their names. See the
operators' docstrings for the handling of nulls, empty and long texts, ties and duplicate rows.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.llm import jobs
from bankstrata.llm.line_dedup import dedupe_lines
from bankstrata.llm.packing import pack_documents
from bankstrata.llm.quality import drop_low_quality
from bankstrata.llm.secret_scan import redact_secrets
from bankstrata.llm.simhash import drop_near_duplicates
from bankstrata.scratch import materialise


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, too short or repetitive documents, and outliers for their language and source."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate boilerplate lines across documents. Documents that end up empty are retained."""
    return dedupe_lines(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. No rows are dropped, and text without credentials is unchanged."""
    return redact_secrets(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents and return each chunk's token ids, checksum, sequence id and offset."""
    tokenizer = jobs.tokenizer_file(jobs.PACKING_TOKENIZER)
    packed = pack_documents(
        docs, tokenizer, jobs.SEQUENCE_TOKENS, jobs.END_OF_DOCUMENT_ID
    )
    return packed.withColumn("ids_crc32", F.crc32("token_ids")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("secret_scans", secret_scans),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in the directory `sf_dir`."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
