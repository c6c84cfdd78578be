"""Tests for the built-in corpus jobs and the pipeline, on sample tables and synthetic edge cases."""

import math
import struct
import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bankstrata.llm import jobs
from bankstrata.scratch import materialise
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

JOBS = (
    jobs.near_duplicates,
    jobs.quality_verdicts,
    jobs.url_verdicts,
    jobs.packing_manifest,
    jobs.nearest_embeddings,
    jobs.encoded_documents,
    jobs.sharded_documents,
    jobs.secret_findings,
    jobs.deduplicated_lines,
)


@pytest.fixture(scope="module")
def result(spark, data_root):
    """Yield a function returning a job's rows. Jobs run concurrently, as each mostly waits on Spark."""

    def run_job(job):
        return job(spark, data_root / "sf0.01").collect()

    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {job: pool.submit(run_job, job) for job in JOBS}
        yield lambda job: futures[job].result()


@pytest.fixture(scope="module")
def table(data_root):
    def read_column_by_id(table_name: str, column: str) -> dict:
        arrow_table = pq.read_table(data_root / "sf0.01" / f"{table_name}.parquet")
        return dict(
            zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist())
        )

    return read_column_by_id


@pytest.fixture(scope="module")
def texts(table):
    return table("documents", "text")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_near_duplicates(result, texts):
    fingerprints = {doc_id: plain.fingerprint(text) for doc_id, text in texts.items()}
    expected = [
        (i, f"{fingerprints[i]:016x}", group)
        for i, group in plain.cluster_fingerprints(fingerprints).items()
    ]
    assert_rows_equal(result(jobs.near_duplicates), expected)


def test_packing_manifest(result, texts):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file(jobs.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(token_ids), 4_096)):
            piece_tokens = token_ids[start : start + 4_096]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected.append((doc_id, piece, start, len(piece_tokens), checksum))
    actual = result(jobs.packing_manifest)
    assert_rows_equal([row[:5] for row in actual], expected)
    min_sequences = math.ceil(sum(row.length for row in actual) / 4_096)
    assert len({row.sequence_id for row in actual}) <= min_sequences + 1


def test_encoded_documents(result, texts):
    restored_ids = [
        row.doc_id for row in result(jobs.encoded_documents) if row.restored
    ]
    assert sorted(restored_ids) == sorted(texts)


def test_nearest_embeddings(result, table):
    vectors = table("embeddings", "embedding")
    items = {i: [math.floor(256 * x) for x in vector] for i, vector in vectors.items()}
    queries = {i: vector for i, vector in items.items() if i % 50 == 0}
    assert_rows_equal(result(jobs.nearest_embeddings), plain.top_k(items, queries, 5))


def test_sharded_documents(result, texts):
    actual = result(jobs.sharded_documents)
    assert_rows_equal([row[:2] for row in actual], texts.items())
    assert len({row.shard for row in actual}) > 0.9 * jobs.NUM_SHARDS


def test_url_verdicts(result, table):
    urls = table("pages", "url")
    expected = [
        (i, *plain.get_url_verdict(url, jobs.URL_RULES)) for i, url in urls.items()
    ]
    assert_rows_equal(result(jobs.url_verdicts), expected)


def test_secret_findings(result, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = plain.find_pattern_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (doc_id, *counts, digest(",".join(":".join(map(str, s)) for s in spans)))
        )
    assert_rows_equal([row[:5] for row in result(jobs.secret_findings)], expected)


def test_deduplicated_lines(result, texts):
    deduplicated = plain.deduplicate_lines(list(texts.items()))
    assert_rows_equal(
        result(jobs.deduplicated_lines),
        [(i, *n, digest(text)) for i, text, *n in deduplicated],
    )


def test_quality_verdicts_agree_with_held_out_labels(result, texts, table):
    actual = result(jobs.quality_verdicts)
    labels = table("labels", "quality")
    expected = [
        (doc_id, *plain.base_statistics(text)) for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:6] for row in actual], expected)
    for label, min_recall in ((1, 0.99), (0, 0.95)):
        predictions = [
            row.kept
            for row in actual
            if labels.get(row.doc_id) == label and not row.base_failed
        ]
        assert predictions.count(bool(label)) >= min_recall * len(predictions) > 0


def test_each_pipeline_stage_transforms_edge_case_input(spark):
    footer = "\nThe same footer under many pages"
    secret = " password = made-up-9"
    single_line = generate_prose(50, 3_000).replace("\n", " ")
    rows = [
        (n, generate_prose(n, 200) + footer * (n < 5) + secret * (n == 7))
        for n in range(20)
    ]
    rows += [(20, single_line), (21, single_line + " again")]
    rows += [rows[10], (None, generate_prose(51, 99), None, None)]
    rows += [
        (22, generate_prose(52, 200).replace(" ", "### ")),
        *((23, text) for text in EDGE_CASE_TEXTS[:6]),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "length")
    stage_outputs = []
    input_columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialise(stage(spark, docs_df, ""))
        stage_outputs.append(docs_df.collect())
    quality_filtered, line_deduped, doc_deduped, redacted, packed = stage_outputs
    assert_rows_equal(
        [row[:2] for row in quality_filtered], [row[:2] for row in rows[:24]]
    )
    assert [row.doc_id for row in line_deduped if footer in row.text] == [4] and len(
        line_deduped
    ) == 24
    assert_rows_equal([row[:1] for row in doc_deduped], zip([*range(21), None]))
    assert {row.doc_id for row in set(redacted) ^ set(doc_deduped)} == {7}
    assert not any("made-up" in row.text for row in redacted)
    assert {row.doc_id for row in packed} == {*range(21), None}


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
