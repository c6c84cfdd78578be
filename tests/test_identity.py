"""Test identity resolution from customer IDs to person IDs. All names are fictional."""

from collections import Counter

import pytest

from bankstrata.definitions import load_definition, expand_definitions
from bankstrata.network import identity, jobs
from bankstrata.session import run_in_parallel, small_frame
from tests.support import assert_rows_equal, run_duckdb

ROWS = (
    "customer_id string, customer_name string, branch_code string, open_date string, "
    "account_id string"
)

SAME_PERSON_RECORDS = [
    ("a1", "Orvéth Kelvamarund", "BR1"),
    ("a2", "KELVAMARUND,  ORVETH ", "br1\xa0"),
    ("a3", "Orveth Kelvamarund-Ulvomb", "BR1"),
    ("a4", "Orveth Kelvamarnd", "BR1"),
    ("a4", "Orveth D'Selvouk", "BR2"),
    ("a5", "Orveth Dselvouk", "BR2"),
]
MATCHING_NAME_PAIRS = [
    ("王小明", "王小明"),
    ("Zohn Smiv", "Zon Smiv"),
    ("Ana Vlompson", "Ana Vlompsen"),
    ("Ilka Treviak", "Ilka Terviak"),
]
DIFFERENT_PERSON_RECORDS = [
    ("another character", "王大明", "BR1"),
    ("namesake elsewhere", "Orveth Kelvamarund", "BR3"),
    ("namesake nowhere", "Orveth Kelvamarund", None),
    ("sibling", "Ulveth Kelvamarund", "BR1"),
    ("short ending", "Daniel Zelmathomax", "BR1"),
    ("long ending", "Daniela Zelmathomax", "BR1"),
    ("short name", "Al Vo", "BR1"),
    ("longer name", "Al Vio", "BR1"),
    ("no name", None, "BR1"),
    ("blank", " ", "BR1"),
    ("blank too", "", "BR1"),
    ("one word", "unknown", "BR1"),
    ("one word too", "unknown", "BR1"),
]


def resolve_identities(spark, rows):
    padded_rows = [(*row, None, None)[:5] for row in rows]
    return identity.resolve_people(small_frame(spark, padded_rows, ROWS))


def test_merges_name_variants_but_not_distinct_people(spark):
    missing_id_rows = [
        (None, "Orveth Kelvamarund", "BR1"),
        ("unknown", "Orveth Kelvamarund", "BR1"),
    ]
    pair_rows = [
        (f"{n}{i}", name, "BR1")
        for n, pair in enumerate(MATCHING_NAME_PAIRS)
        for i, name in enumerate(pair)
    ]
    actual_df = resolve_identities(
        spark,
        SAME_PERSON_RECORDS + DIFFERENT_PERSON_RECORDS + missing_id_rows + pair_rows,
    )
    expected_merged = [(f"a{n}", "a1", 5) for n in range(1, 6)]
    expected_merged += [
        (customer_id, f"{customer_id[0]}0", 2) for customer_id, _, _ in pair_rows
    ]
    assert_rows_equal(
        actual_df,
        expected_merged
        + [
            (customer_id, customer_id, 1)
            for customer_id, _, _ in DIFFERENT_PERSON_RECORDS
        ],
    )


def test_common_name_is_not_matched_on_branch_alone(spark):
    other_branch_rows = [(f"n{n}", "Ana Velo", f"BR{n}") for n in range(2, 40)]
    other_name_rows = [(f"o{n}", f"Someone {n}", "BR1") for n in range(40)]
    candidate_rows = [
        ("x", "Ana Velo", "BR1", "2020-01-01"),
        ("y", "Ana Velo", "BR1", "2021-01-01", "A"),
    ]
    candidate_rows += [
        ("x2", "Ana Velo", "BR1", "2020-01-01"),
        ("y2", "Ana Velo", "BR77", None, "A"),
    ]
    actual_df = resolve_identities(
        spark, other_branch_rows + other_name_rows + candidate_rows
    ).filter("id_count > 1")
    assert_rows_equal(
        actual_df, [("x", "x", 2), ("x2", "x", 2), ("y", "y", 2), ("y2", "y", 2)]
    )


def test_name_shared_by_many_ids_avoids_pairwise_comparison(spark):
    df = spark.range(30_000).selectExpr(
        "string(id)", "'Orveth Kelvamarund'", "'B'", "string(NULL)", "string(NULL)"
    )
    df = df.toDF(
        "customer_id", "customer_name", "branch_code", "open_date", "account_id"
    )
    assert_rows_equal(
        identity.resolve_people(df).drop("customer_id").distinct(), [("0", 30_000)]
    )


def test_person_features_aggregate_across_customer_ids(spark, data_root):
    data_dir = data_root / "sf0.01"
    identity_jobs = jobs.customer_identity_resolution, jobs.person_risk_features
    identities, features = run_in_parallel(
        spark, lambda job: job(spark, data_dir).collect(), identity_jobs
    )
    person_by_customer = {row.customer_id: row.person_id for row in identities}
    assert 0 < sum(row.id_count > 1 for row in identities) < 0.1 * len(identities)
    balances = Counter()
    for customer_id, balance, *_ in run_duckdb(
        load_definition("gold_risk_features"), data_dir
    )[1]:
        balances[person_by_customer.get(customer_id, customer_id)] += balance
    assert {row.person_id: row.total_balance for row in features} == pytest.approx(
        balances
    )
    flag_rows = run_duckdb(
        expand_definitions("SELECT customer_id FROM $flags"), data_dir
    )[1]
    flag_counts = Counter(
        person_by_customer.get(customer_id, customer_id) for (customer_id,) in flag_rows
    )
    assert any(
        person_by_customer.get(customer_id, customer_id) != customer_id
        for (customer_id,) in flag_rows
    )
    assert all(row.num_risk_flags == flag_counts[row.person_id] for row in features)
