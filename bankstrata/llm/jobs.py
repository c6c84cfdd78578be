"""Predefined jobs that each apply one operator to an input table with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.llm.chat import audit_chats, format_chats
from bankstrata.llm.documents import text_or_empty
from bankstrata.llm.line_dedup import dedupe_lines
from bankstrata.llm.packing import pack_pieces
from bankstrata.llm.quality import evaluate_quality
from bankstrata.llm.secret_scan import PATTERNS, find_secrets
from bankstrata.llm.sharding import assign_shards, shard_names
from bankstrata.llm.simhash import find_near_duplicate_groups
from bankstrata.llm.text_statistics import STATISTICS
from bankstrata.llm.tokens import tokenize_into_pieces
from bankstrata.llm.top_k import find_top_k_inner_products
from bankstrata.llm.unigram import UnigramModel, encode_texts
from bankstrata.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4_096
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 256
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
QUANTISATION = 256
# Each rule is (verdict, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether decoding restores the text."""
    model = UnigramModel.from_file(tokenizer_file(PIECE_MODEL))
    encoded_df = encode_texts(
        read_table(spark, data_dir, "documents"), model, verify=True
    )
    token_count = F.array_size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", token_count, "token_ids", "restored")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product after quantisation."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * QUANTISATION
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return find_top_k_inner_products(
        vectors_df,
        vectors_df.filter(F.col("vec_id") % QUERY_STRIDE == 0),
        NUM_NEIGHBOURS,
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot and shard based on its id."""
    return assign_shards(
        read_table(spark, data_dir, "documents"), shard_names(NUM_SHARDS)
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token checksum."""
    docs_df = read_table(spark, data_dir, "documents")
    pieces_df = tokenize_into_pieces(
        docs_df, tokenizer_file(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksums_df = pieces_df.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(checksums_df, SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page against `URL_RULES`. Pages that match no rule are allowed."""
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's serialised findings, plus counts and a digest of pattern matches."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def serialise_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(serialise_spans(filter_secrets(*PATTERNS)), 256).alias("base_sha256"),
        serialise_spans(F.col("secrets")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's original and dropped line counts and a digest of its cleaned text."""
    cleaned_df = dedupe_lines(
        read_table(spark, data_dir, "documents"), with_counts=True
    )
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics, filter result and distance from its peer group."""
    verdicts_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    return verdicts_df.select(
        "doc_id", *STATISTICS[:5], "base_failed", "kept", "distance"
    )


def chat_digests(turns_df: DataFrame) -> DataFrame:
    """Format conversations, then compute turn and loss mask digests from the output."""
    return audit_chats(format_chats(turns_df))
