"""Tests for source connectors, cursor-based extraction and serving targets.

JDBC tests use Derby, which ships with Spark and runs inside its JVM, without a server or a port.
"""

from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from bankstrata.quality.control_totals import source_totals
from bankstrata.quality.fingerprints import table_fingerprint
from bankstrata.session import small_frame
from bankstrata.sources.connectors import FolderSource, JdbcSource, source_from_config
from bankstrata.sources.cursor import CursorExtractor
from bankstrata.sources.serving import (
    TableExists,
    VerificationFailed,
    publish,
    target_from_config,
)
from bankstrata.sources.statements import inline_parameters
from bankstrata.sources.store import Table
from bankstrata.tables import FLAGS, TRANSACTIONS, SchemaMismatch
from tests.support import assert_rows_equal, day, create_extract_df, get_physical_plan

TABLE_NAME = TRANSACTIONS.name


@pytest.fixture
def database() -> dict[str, str]:
    return {"url": f"jdbc:derby:memory:{uuid4().hex};create=true"}


@pytest.fixture
def delivered(spark):
    rows = 2 * [(1, "T1", -1.5, "it's")] + [(2, "T2", None, "é"), (5, "T1", 2.0, "")]
    return create_extract_df(spark, TRANSACTIONS, "amount status", *rows)


@pytest.fixture(params=["folder", "jdbc"])
def source(request, spark, tmp_path, database, delivered):
    if request.param == "jdbc":
        delivered.write.jdbc(database["url"], TABLE_NAME)
        return source_from_config(spark, {"kind": "jdbc", "options": database})
    delivered.write.parquet(str(tmp_path / f"{TABLE_NAME}.parquet"))
    return source_from_config(spark, {"kind": "folder", "folder": tmp_path})


@pytest.fixture(params=["folder", "catalog", "jdbc"])
def target(request, spark, tmp_path, database):
    config = {"kind": request.param, "folder": tmp_path, "options": database}
    return target_from_config(
        spark, config | {"namespace": f"n{uuid4().hex}"}, "example"
    )


def test_reads_table_by_registered_name(source, delivered):
    assert source.read_stable(TABLE_NAME).dtypes == delivered.dtypes
    assert_rows_equal(source.read_stable(TABLE_NAME), delivered.collect())
    assert source.exists(TABLE_NAME) and not source.exists(FLAGS.name)
    with pytest.raises(KeyError, match="account_transactions.*risk_flags"):
        source.read("ledger")


def test_source_supports_point_in_time_reads(source):
    snapshot_df = (
        source.until(day(2)).current(TRANSACTIONS).select("transaction_id", "amount")
    )
    assert_rows_equal(snapshot_df, [("T1", -1.5), ("T2", 0)])


def test_sql_binds_parameters_and_pushes_down_filters(source):
    statement = (
        "SELECT amount FROM {account_transactions} WHERE concat(status, '.') = :status"
    )
    assert source.sql(statement, {"status": "it's."}).count() == 2
    assert source.sql(statement, {"status": "x' OR '1' = '1"}).count() == 0
    incremental_query = (
        "SELECT * FROM {account_transactions} WHERE extracted_at > :cursor"
    )
    assert "GreaterThan(extracted_at" in get_physical_plan(
        source.sql(incremental_query, {"cursor": day(1)})
    )


def test_reports_schema_drift(spark, tmp_path, delivered):
    drifted_df = delivered.withColumnRenamed("status", "state").withColumn(
        "amount", F.lit("1")
    )
    drifted_df.write.parquet(str(tmp_path / f"{TABLE_NAME}.parquet"))
    with pytest.raises(
        SchemaMismatch, match="new column state; missing column status; .* amount"
    ):
        FolderSource(spark, tmp_path).read_stable(TABLE_NAME)


def test_jdbc_source_supports_queries_and_partitioned_reads(spark, database, delivered):
    delivered.toDF(*map(str.upper, delivered.columns)).write.jdbc(
        database["url"], "bookings"
    )
    query_options = {"query": "SELECT * FROM bookings WHERE amount > 0"}
    assert (
        JdbcSource(spark, database, table_options={TABLE_NAME: query_options})
        .read_stable(TABLE_NAME)
        .count()
        == 1
    )
    partition_options = {
        "dbtable": "bookings",
        "partitionColumn": "AMOUNT",
        "numPartitions": "3",
    }
    bounds = {"lowerBound": "-3", "upperBound": "3"}
    actual_df = JdbcSource(
        spark, database, table_options={TABLE_NAME: partition_options | bounds}
    ).read(TABLE_NAME)
    assert "numPartitions=3" in get_physical_plan(actual_df)
    assert_rows_equal(actual_df, delivered.collect())


def test_jdbc_source_pushes_down_fingerprint_and_totals(
    spark, database, tmp_path, monkeypatch
):
    rows = [(0, f"T{n:03d}", "2024-01-05", -1.5) for n in range(300)]
    rows += 2 * [(1, "T299", None, 2.0)]
    rows += [(1, "T000", "no date", None), (9, "T300", "2024-01-05", 7.0)]
    df = create_extract_df(spark, TRANSACTIONS, "transaction_date amount", *rows)
    df.write.parquet(str(tmp_path / f"{TABLE_NAME}.parquet"))
    varchar_key_options = {"createTableColumnTypes": "transaction_id VARCHAR(20)"}
    df.write.options(**varchar_key_options).jdbc(database["url"], TABLE_NAME)
    folder_source = FolderSource(spark, tmp_path)
    jdbc_source = JdbcSource(spark, database)
    monkeypatch.setattr(
        JdbcSource, "_load", lambda *_: pytest.fail("The table was pulled")
    )
    fingerprints = [
        table_fingerprint(s.until(day(5)), TRANSACTIONS).first()
        for s in (folder_source, jdbc_source)
    ]
    assert fingerprints[0] == fingerprints[1] and fingerprints[0][1:4] == (
        300,
        "T299",
        "T200",
    )
    for source in (folder_source, jdbc_source):
        expected = [("2024-01", 298, 447.0), ("unknown", 1, 2.0), ("no date", 1, 0.0)]
        assert_rows_equal(source_totals(source, TRANSACTIONS, day(5)), expected)


def test_inline_parameters_renders_only_safe_literals():
    statement = "SELECT ':a', x::int FROM t WHERE y = :a AND z > 1 -:b -- :c"
    assert inline_parameters(statement, {"a": "' OR :b --", "b": -2}) == (
        "SELECT ':a', x::int FROM t WHERE y = ''' OR :b --' AND z > 1 -(-2) -- :c"
    )
    for value in ("back\\slash", float("nan"), ["a list"]):
        with pytest.raises(ValueError, match="literal"):
            inline_parameters(":a", {"a": value})


def test_exists_raises_when_database_is_unreachable(spark):
    with pytest.raises(Py4JJavaError):
        JdbcSource(spark, {"url": "jdbc:derby:memory:absent"}).exists(TABLE_NAME)


def test_pull_extracts_each_row_once_and_keeps_cursor_when_empty(source, store):
    extractor = CursorExtractor(source, store, TRANSACTIONS)
    assert [extractor.pull(day(n)) for n in (3, 4)] == [2, 0]
    assert extractor.position() == (day(2), 2)
    assert extractor.pull(day(5)) == 1
    landed_df = extractor.landed().select("extracted_at", "pull_no")
    assert_rows_equal(landed_df, [(day(1), 1), (day(2), 1), (day(5), 3)])


def test_pull_retry_after_failed_cursor_save_writes_no_duplicates(
    source, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "replace", lambda *_: 1 / 0)
        CursorExtractor(source, store, TRANSACTIONS).pull(day(2))
    extractor = CursorExtractor(source, store, TRANSACTIONS)
    assert extractor.pull(day(9)) == 1
    assert extractor.landed().count() == 3


def test_publish_supports_all_write_modes(spark, target):
    rows = [("é𠮷 ", 12.5, 2**40), ("", -0.1, 0), (None, None, None)]
    df = small_frame(spark, rows, "k string, amount double, n long")
    assert publish(df.limit(0), target, "append") == 0 and not target.exists()
    assert publish(df, target, "fail") == 3
    assert publish(df, target, "append") == 3
    with pytest.raises(TableExists):
        publish(df, target, "fail")
    assert_rows_equal(target.read(), 2 * rows)
    assert publish(df.select("n").limit(0), target, "replace") == 0
    assert (target.read().columns, target.read().count()) == (["n"], 0)


def test_publish_detects_duplicate_writes(spark, store):
    class DuplicatingTable(Table):
        def append(self, df):
            return super().append(df.union(df))

    with pytest.raises(VerificationFailed, match="4 rows instead of 2"):
        publish(spark.range(2), DuplicatingTable(store, "serving", "example"))


def test_rejects_unknown_connector_kinds_and_write_modes(spark, store):
    with pytest.raises(ValueError, match="ftp"):
        source_from_config(spark, {"kind": "ftp"})
    with pytest.raises(ValueError, match="ftp"):
        target_from_config(spark, {"kind": "ftp"}, "example")
    with pytest.raises(ValueError, match="merge"):
        publish(spark.range(1), store.table("serving", "example"), "merge")
