"""Example-based and property-based tests for column expressions."""

import hashlib
import json
import math
import random
import struct
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bankstrata.functions import dates, money
from bankstrata.functions.columns import snake_case, snake_case_text
from bankstrata.functions.hashing import row_hash
from bankstrata.functions.parsing import (
    parse_boolean,
    parse_date,
    parse_month,
    parse_number,
)
from bankstrata.functions.portable_json import portable_json, portable_row_hash
from bankstrata.functions.scales import severity_score
from bankstrata.session import small_frame

NAN = float("nan")
X = "x"


def evaluate(spark, expression, values, data_type="string") -> list:
    """Evaluate the expression on a column `x` containing `values` and return the results."""
    df = small_frame(spark, zip(values), f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_expression_results(
    spark, expression, cases: dict, data_type="string"
) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def compute_row_hashes(spark, schema: str, *rows, exclude=()) -> list[str]:
    df = small_frame(spark, rows, schema)
    return [row[0] for row in df.select(row_hash(df.schema, exclude)).collect()]


def assert_matches_json_dumps(spark, values: list, data_type: str) -> None:
    df = small_frame(spark, zip(values), f"x {data_type}")
    actual = [row[0] for row in df.select(portable_json(df.schema)).collect()]
    assert actual == [json.dumps({X: value}, separators=(",", ":")) for value in values]


def test_parse_date_uses_first_ten_characters(spark):
    leap_day = date(2024, 2, 29)
    invalid_values = [
        None,
        "",
        "2024",
        "2024-2-29",
        "2023-02-29",
        "0000-01-01",
        "29/02/2024",
    ]
    cases = {"2024-02-29": leap_day, "2024-02-29T23:59": leap_day} | dict.fromkeys(
        invalid_values
    )
    assert_expression_results(spark, parse_date(F.col(X)), cases)
    multi_format_expr = parse_date(F.col(X), ["yyyy-MM-dd", "dd/MM/yyyy"])
    assert_expression_results(
        spark, multi_format_expr, cases | {"29/02/2024": leap_day, "30/02/2024": None}
    )


def test_parse_month_requires_exact_format(spark):
    invalid_values = ["2024-13", "2024-3", "2024-03\n", "2024-03-01", "2024/03", None]
    cases = {"2024-03": date(2024, 3, 1)} | dict.fromkeys(invalid_values)
    assert_expression_results(spark, parse_month(F.col(X)), cases)


def test_parse_number_accepts_only_finite_decimal_values(spark):
    invalid_values = [
        "5.00D",
        "12,50",
        "£1",
        "NaN",
        "inf",
        "1e999",
        "0x10",
        "1\n",
        ".",
        "",
        None,
    ]
    cases = {" -1.25e+01 ": -12.5, "+.5": 0.5, "7.": 7.0} | dict.fromkeys(
        invalid_values
    )
    assert_expression_results(spark, parse_number(F.col(X)), cases)


def test_parse_boolean_is_true_only_for_recognised_truthy_strings(spark):
    cases = dict.fromkeys(["1", " TRUE ", "t", "Yes", "y"], True)
    cases |= dict.fromkeys(["false", "maybe", "", "2", "y\n"], False)
    assert_expression_results(spark, parse_boolean(F.col(X)), cases)


def test_severity_score_requires_exact_match(spark):
    cases = {
        "low": 1,
        "medium": 2,
        "high": 3,
        "critical": 4,
        "HIGH": 0,
        "low ": 0,
        None: 0,
    }
    assert_expression_results(spark, severity_score(X), cases)


def test_is_recent_includes_cutoff_and_future_dates(spark):
    as_of = F.lit(date(2024, 6, 30))
    cases = {date(2024, 3, 31): False, date(2024, 4, 1): True, date(2030, 1, 1): True}
    assert_expression_results(spark, dates.is_recent(F.col(X), as_of), cases, "date")
    days_since_cases = {date(2024, 4, 15): 76, date(2024, 7, 2): -2, None: 99999}
    assert_expression_results(
        spark, dates.days_since(F.col(X), as_of), days_since_cases, "date"
    )


def test_month_ends_handles_year_boundaries_and_leap_days():
    actual = dates.month_ends(date(2023, 12, 31), date(2024, 2, 1))
    assert actual == [date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29)]


def test_totals_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    cents = [rng.randint(-(10**11), 10**11) for _ in range(5000)]
    amounts_df = small_frame(spark, [(n / 100,) for n in cents], "x double")
    for num_partitions in (1, 7):
        actual = (
            amounts_df.repartition(num_partitions)
            .agg(money.total(money.to_cents(X)))
            .first()[0]
        )
        assert actual == sum(cents) / 100


def test_totals_preserve_sub_cent_and_very_large_amounts(spark):
    for values in ([0.001, 0.002], [1e300, 1e300], []):
        actual = evaluate(spark, money.total(money.to_cents(X)), values, "double")
        assert actual == [pytest.approx(sum(values))]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("AccountID", "account_id"),
        (" account - id. ", "account_id"),
        ("SRCSystem", "srcsystem"),
        ("line2Text", "line2_text"),
        ("_row_hash", "row_hash"),
        ("#", ""),
    ],
)
def test_snake_case(name, expected):
    assert snake_case(name) == expected


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("aZ9_ -éİ\n"), min_size=20))
def test_snake_case_is_idempotent_and_matches_column_expression(spark, names):
    expected = [snake_case(name) for name in names]
    assert [snake_case(name) for name in expected] == expected
    assert evaluate(spark, snake_case_text(F.col(X)), names) == expected


def test_row_hash_is_md5_of_json_with_sorted_keys(spark):
    expected = hashlib.md5(b'{"balance":100.0,"id":"K"}').hexdigest()
    assert compute_row_hashes(
        spark, "id string, balance double, _seen int", ("K", 100.0, 1)
    ) == [expected]
    assert compute_row_hashes(
        spark, "_seen int, balance double, id string", (2, 100.0, "K")
    ) == [expected]


def test_row_hash_ignores_excluded_columns(spark):
    rows = [("K", 1.0), ("K", 2.0)]
    assert len(set(compute_row_hashes(spark, "id string, balance double", *rows))) == 2
    assert (
        len(
            set(
                compute_row_hashes(
                    spark, "id string, balance double", *rows, exclude=["balance"]
                )
            )
        )
        == 1
    )


def test_row_hashes_match_only_for_equivalent_values(spark):
    null_hash, nan_hash, zero_hash, negative_zero_hash = compute_row_hashes(
        spark, "x double", [None], [NAN], [0.0], [-0.0]
    )
    assert null_hash == nan_hash != zero_hash == negative_zero_hash
    string_rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ("A", None),
        ("a ", None),
    ]
    assert len(
        set(compute_row_hashes(spark, "x string, `y.z` string", *string_rows))
    ) == len(string_rows)
    timestamp_rows = [(datetime(2024, 1, 1, microsecond=n),) for n in (1, 2)]
    assert len(set(compute_row_hashes(spark, "x timestamp_ntz", *timestamp_rows))) == 2


def test_portable_json_serialises_doubles_like_python(spark):
    rng = random.Random(2)
    values = [
        0.0,
        -0.0,
        100.0,
        25e6,
        1e-4,
        1e-5,
        1e16,
        1.5e16,
        2e23,
        1e23,
        5e-324,
        1e-323,
    ]
    values += [0.1 + 0.2, 2.0**-44, 9999999999999998.0, math.inf, -math.inf, None]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-8, 20) for _ in range(5000)]
    values += [round(rng.uniform(-1e9, 1e9), 2) for _ in range(2000)]
    values += [
        v for (v,) in struct.iter_unpack("d", rng.randbytes(40000)) if not math.isnan(v)
    ]
    assert_matches_json_dumps(spark, values, "double")


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(), min_size=20))
def test_portable_json_serialises_strings_like_python(spark, texts):
    ascii_chars = "".join(map(chr, range(128)))
    assert_matches_json_dumps(
        spark, [ascii_chars, "\\u00e9é𠮷$1", None, *texts], "string"
    )


def test_portable_json_serialises_other_types_as_iso_or_plain_text(spark):
    schema = "a date, b timestamp_ntz, c timestamp, d decimal(5,2), e boolean, f long, g double"
    timestamps = datetime(2024, 5, 1, 6, 0, 0, 250000), datetime(
        2024, 5, 1, 6, tzinfo=UTC
    )
    row = (date(2024, 5, 1), *timestamps, Decimal("1.50"), True, 7, NAN)
    df = small_frame(spark, [row], schema)
    json_text, digest = df.select(
        portable_json(df.schema), portable_row_hash(df.schema)
    ).first()
    assert json_text == (
        '{"a":"2024-05-01","b":"2024-05-01T06:00:00.250000","c":"2024-05-01T06:00:00",'
        '"d":"1.50","e":true,"f":7,"g":null}'
    )
    assert digest == hashlib.md5(json_text.encode()).hexdigest()
