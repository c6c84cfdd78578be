"""Generate source tables with edge cases for the tests. All values are synthetic.

Ids and values are sampled from small pools, so that ties, duplicates, reverted changes and rows
on reporting period boundaries all occur often.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from bankstrata.streaming.change_log import IMAGE_COLUMNS
from bankstrata.tables import (
    ACCOUNTS,
    BANK_TABLES,
    FLAGS,
    MERCHANT_CATEGORIES,
    SUMMARIES,
    TRANSACTIONS,
    TableSpec,
)

NAN = float("nan")
ONE_MICROSECOND = timedelta(microseconds=1)

BOUNDARY_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 2),
    datetime(2024, 12, 31, 6),
    datetime(2025, 1, 1),
    datetime(2025, 1, 2),
    datetime(2025, 1, 8),
    datetime(2025, 3, 31, 6),
    datetime(2025, 4, 1),
    datetime(2025, 4, 2),
    datetime(2025, 6, 1),
    datetime(2025, 6, 1, 6),
    datetime(2025, 6, 29, 6),
    datetime(2025, 7, 1),
    datetime(2025, 7, 1, 6),
    datetime(2025, 7, 2),
]
TIMES = [
    boundary + n * ONE_MICROSECOND
    for boundary in BOUNDARY_TIMESTAMPS
    for n in (-1, 0, 1)
] + [datetime(2023, 11, 20, 6) + timedelta(weeks=n) for n in range(86)]

# The last two ids sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = ["unknown", "", "a", "A ", "ｚ", "\U0001f600"]
ACCOUNT_IDS = EDGE_CASE_IDS + [f"X{n}" for n in range(30)]
CUSTOMER_IDS = EDGE_CASE_IDS + [None] + [f"C{n}" for n in range(8)]
AMOUNTS = [
    None,
    NAN,
    0.0,
    -0.0,
    0.1,
    0.2,
    -0.3,
    -0.3,
    -1.0,
    -1.0,
    7.5,
    -7.5,
    250.0,
    -0.0003,
]
BAD_DATES = [
    None,
    "",
    "2024",
    "2024-1-5",
    "2024-02-30",
    " 2024-05-01",
    "0000-01-01",
    "٢٠٢٤-٠١-٠١",
]
DATES = BAD_DATES + ["1500-03-01", "9999-12-31", "2025-04-02x", "2024-02-29T23:59:59"]
DATES += [
    str(boundary.date() + timedelta(n))
    for boundary in BOUNDARY_TIMESTAMPS
    for n in (-91, -90, -30, -1, 0, 29, 30)
]
BAD_MONTHS = [
    None,
    "",
    "NaT",
    "2024-13",
    "2024-00",
    "2024-1",
    "2024-03\n",
    "2024-03-01",
    "0000-01",
]
MONTHS = BAD_MONTHS + 4 * [
    f"{date(2024, 10, 1) + timedelta(31 * n):%Y-%m}" for n in range(11)
]

COLUMN_VALUE_POOLS = {
    ACCOUNTS.name: {
        "account_id": ACCOUNT_IDS[:-4],
        "customer_id": CUSTOMER_IDS,
        "customer_name": [
            None,
            "",
            'Zoë "Z" O\'Neil\\',
            "tab\there\x7f\x01",
            "𠮷 ゼルモ",
            "null",
        ],
        "account_type": [None, "ALL", "loan", "current"],
        "open_date": DATES,
        "status": [None, "", "active", "active", "Active", "active\xa0", "closed"],
        "credit_limit": [
            None,
            NAN,
            0.0,
            -0.0,
            -10.0,
            10.0,
            10.0,
            10.0,
            10.0,
            25000000.0,
        ],
        "balance": AMOUNTS + [10.0, 10.01, 11.0],
        "currency": [None, "GBP", "GBP", "gbp", "EUR"],
        "branch_code": [None, "", "ALL", "BR001"],
    },
    TRANSACTIONS.name: {
        "transaction_id": EDGE_CASE_IDS + [f"t{n}" for n in range(1500)],
        "account_id": [None] + ACCOUNT_IDS + 15 * ["X1"],
        "transaction_date": DATES + 20 * ["2025-03-31"],
        "amount": AMOUNTS + [-90.0],
        "transaction_type": [None, "transfer", "transfer", "Transfer", "purchase"],
        "merchant_category": [None, "", "other", "Fuel", *MERCHANT_CATEGORIES],
        "status": [None, "unknown", "posted", "posted", "posted ", "pending"],
        "reference_code": 60 * [None, "", "unknown", "NOREF"]
        + [f"R{n}" for n in range(200)],
    },
    FLAGS.name: {
        "flag_id": EDGE_CASE_IDS + [f"f{n}" for n in range(60)],
        "customer_id": CUSTOMER_IDS + ["nobody"],
        "flag_type": [None, "fraud_watch", "fraud_watch", "Fraud_Watch"],
        "flag_date": DATES,
        "severity": [None, "", "low", "medium", "high", "HIGH", "critical"],
        "resolved": [None, 0, 1, 1, -1, 2],
        "resolved_date": DATES,
        "notes": [None, "", "line\nbreak"],
    },
    SUMMARIES.name: {
        "summary_id": EDGE_CASE_IDS + [f"s{n}" for n in range(600)],
        "account_id": [None] + ACCOUNT_IDS,
        "month_year": MONTHS,
        "total_credits": AMOUNTS,
        "total_debits": AMOUNTS,
        "avg_balance": [None, NAN, -1.0, 2.5, 5.0, 7.5, 7.5, 10.0, 10.0, 12.0],
        "transaction_count": [None, 0, 1, 2],
        "flagged_count": [None, 0, 5],
    },
}

# Deliberately malformed or borderline JSON lines.
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    "[]",
    '[{"transaction_id": "L1"}]',
    '{"transaction_id": "L1"',
    '{"transaction_id": "L1"} trailing',
    '{"transaction_id": "L1"}{"transaction_id": "L2"}',
    '{"transaction_id": "L1"},{"transaction_id": "L2"}',
    '{"transaction_id": "L1"}]',
    "{'transaction_id': 'L1'}",
    '{"transaction_id": "L1", "transaction_id": "L2"}',
    '{"transaction_id": "L1", "Transaction ID": "L2"}',
    '{"transaction_id": "L1", "": "x"}',
    '{"transaction_id": "L1", "é": "x"}',
    '{"transaction_id": "L1", "extractedAt": "x"}',
    '{"transaction_id": "raw\nbreak"}',
    ' {"\\u0074ransaction_id": 17, "amount": -2.5, "status": {"a": [1, true]}}\n',
]
LANDED_FIELD_VALUES = {
    "amount": [
        "12,50",
        "5.00D",
        "NaN",
        "1e999",
        "0x10",
        " -1.5e1 ",
        "\t3",
        "3\n",
        "+.5",
        "7.",
        4,
    ],
    "resolved": [
        None,
        " Y ",
        "TRUE",
        "t",
        "no",
        "1.0",
        "yes\n",
        "\xa0y",
        "yeſ",
        True,
        1,
        0,
    ],
    "flag_date": BAD_DATES
    + ["31/05/2024 x", "31/04/2024", "1/5/2024", "01/01/0000", "2024-05-31"],
}


def write_edge_case_tables(output_dir: Path, base: Path, seed: int = 7) -> None:
    """Copy the tables in `base` to `output_dir`, adding edge case rows to each."""
    rng = random.Random(seed)
    rows_by_table = {
        spec.name: _generate_extract_rows(spec, rng) for spec in BANK_TABLES
    }
    rows_by_table[FLAGS.name] += _generate_interrupted_feed()
    rows_by_table["source_deletions"] = _deletions(
        rows_by_table[TRANSACTIONS.name], rng
    )
    rows_by_table["landed_records"] = _generate_landed_records(rng)
    rows_by_table["source_change_log"] = _generate_change_log(rng)
    for name, rows in rows_by_table.items():
        table = pq.read_table(base / f"{name}.parquet")
        combined = pa.concat_tables([pa.Table.from_pylist(rows, table.schema), table])
        pq.write_table(combined, output_dir / f"{name}.parquet")


def _generate_extract_rows(spec: TableSpec, rng: random.Random) -> list[dict]:
    pools, rows = COLUMN_VALUE_POOLS[spec.name], []
    for key in pools[spec.key]:
        row = {name: rng.choice(pool) for name, pool in pools.items()}
        num_deliveries = rng.randint(1, 12 if spec is ACCOUNTS else 4)
        for extracted_at in sorted(set(rng.choices(TIMES, k=num_deliveries))):
            changed_columns = rng.sample(spec.columns, rng.randint(0, 2))
            row = row | {name: rng.choice(pools[name]) for name in changed_columns}
            rows += rng.choice([1, 1, 1, 3]) * [
                row | {spec.key: key, "extracted_at": extracted_at}
            ]
    rng.shuffle(rows)
    return rows


def _generate_interrupted_feed() -> list[dict]:
    days = (datetime(2024, 8, day, 6) for day in range(1, 17))
    return 20 * [{"flag_id": "steady", "extracted_at": day} for day in days]


def _deletions(transactions: list[dict], rng: random.Random) -> list[dict]:
    return [
        {
            "record_key": rng.choice([str, str, str.upper])(row["transaction_id"]),
            "source_name": rng.choice(
                [TRANSACTIONS.name, TRANSACTIONS.name, FLAGS.name]
            ),
            "deleted_at": row["extracted_at"]
            + rng.choice([-ONE_MICROSECOND, 0 * ONE_MICROSECOND, timedelta(200)]),
        }
        for row in rng.choices(transactions, k=500)
    ]


def _generate_change_log(rng: random.Random) -> list[dict]:
    """Generate long-running, interleaved source transactions with out-of-order timestamps.

    Some are rolled back or left open.
    """
    entries = []
    for unit_id in range(-200, 0):
        sort_keys = sorted(rng.random() for _ in range(rng.randint(1, 6)))
        final_operation = rng.choice(5 * ["commit"] + ["rollback", "update"])
        entries.append(
            (sort_keys.pop(), {"unit_id": unit_id, "operation": final_operation})
        )
        for sort_key in sort_keys:
            spec = rng.choice(BANK_TABLES)
            pools = COLUMN_VALUE_POOLS[spec.name]
            change = {
                "unit_id": unit_id,
                "operation": rng.choice(["insert", "update", "delete"]),
                "table_name": rng.choice(9 * [spec.name] + ["audit_notes"]),
                "record_key": rng.choice([None, *pools[spec.key][:30]]),
                IMAGE_COLUMNS[spec.name]: {
                    name: rng.choice(pools[name]) for name in spec.columns[1:]
                },
            }
            entries.append((sort_key, change))
    entries.sort(key=lambda entry: entry[0])
    rows = [
        entry | {"log_position": index * 10**6, "logged_at": rng.choice(TIMES)}
        for index, (_, entry) in enumerate(entries, -len(entries))
    ]
    return rows + rng.sample(rows, 50)


def _generate_landed_records(rng: random.Random) -> list[dict]:
    lines = [(TRANSACTIONS.name, payload) for payload in MALFORMED_PAYLOADS]
    lines += [("Risk_Flags", '{"flag_id": "L1"}'), ("", None)]
    for spec in 120 * [TRANSACTIONS, FLAGS]:
        pools = (
            COLUMN_VALUE_POOLS[spec.name]
            | LANDED_FIELD_VALUES
            | {spec.key: [None, "", " "] + list(range(90))}
        )
        convert_case = rng.choice(
            [str, str.upper, lambda name: name.title().replace("_", "")]
        )
        fields = {
            convert_case(name): rng.choice(pools[name]) for name in spec.columns[:-1]
        }
        lines.append((spec.name, json.dumps(fields)))
    return [
        {
            "record_id": -index,
            "source_name": source,
            "landed_at": rng.choice(BOUNDARY_TIMESTAMPS[:2]),
            "payload": payload,
        }
        for index, (source, payload) in enumerate(lines, start=1)
    ]
