"""Test the landing feed parser against Python's JSON parser on synthetic and corrupted records."""

import json
import random

from pyspark.sql import functions as F

from bankstrata.session import small_frame
from bankstrata.sources import landed
from bankstrata.sources.connectors import FolderSource
from bankstrata.sources.store import LANDING
from bankstrata.tables import FLAGS, LANDED_RECORDS_SCHEMA

VALID_JSON_LINE = json.dumps(
    {
        "flag_id": "F1",
        "Notes": 'said "later" at the café',
        "resolved": -1.5e30,
        "x": [None, {}],
    }
)
JSON_FUZZ_FRAGMENTS = [
    *"{}[]\",:\\ \n\t'x0.\x00\xa0",
    "",
    "NaN",
    "null",
    ",5",
    "5,",
    ",{}",
    '"s",',
    "//",
]


def parse_field_names(payload: str) -> list[str] | None:
    """Return the top-level field names, or None if the payload is not one strictly valid JSON object."""
    try:
        value = json.loads(payload, object_pairs_hook=tuple, parse_constant=int)
    except ValueError:
        return None
    return [name for name, _ in value] if isinstance(value, tuple) else None


def test_parses_only_valid_json_objects(spark):
    rng = random.Random(9)

    def corrupt(text: str) -> str:
        offset = rng.choice([0, len(text), *3 * [rng.randint(0, len(text))]])
        return (
            text[:offset]
            + rng.choice(JSON_FUZZ_FRAGMENTS)
            + text[offset + rng.choice([0, 0, 1, 9, 99]) :]
        )

    payloads = {
        text
        for _ in range(4000)
        for text in (corrupt(VALID_JSON_LINE), corrupt(corrupt(VALID_JSON_LINE)))
    }
    parsed_df = landed.parse_payload(
        small_frame(spark, zip(payloads), "payload string")
    )
    actual = dict(parsed_df.select("payload", F.map_keys("fields")).collect())
    assert [text for text in payloads if actual[text] != parse_field_names(text)] == []
    assert 0.1 < sum(names is not None for names in actual.values()) / len(actual) < 0.9


def test_preserves_numeric_literal_formatting(spark):
    literals = [
        "1.50",
        "1.5",
        "1e2",
        "12345678.90",
        "-0",
        "0.1234567890123456789012",
        "[1.50,2E+3]",
    ]
    lines = [
        (f'{{"n": {literal} , "note": "<7.0>, \\"8.0,"}}',) for literal in literals
    ]
    actual = landed.parse_payload(small_frame(spark, lines, "payload string")).collect()
    assert sorted(row.fields["n"] for row in actual) == sorted(literals)
    assert {row.fields["note"] for row in actual} == {'<7.0>, "8.0,'}


def test_record_counts_reconcile_after_validation_and_load(spark, store, data_dir):
    records_df = FolderSource(spark, data_dir).read_feed(
        "landed_records", LANDED_RECORDS_SCHEMA
    )
    report = landed.validate_and_route(records_df, store)
    assert sum(report.accepted.values()) + report.rejected == records_df.count()
    assert (
        store.table(LANDING, FLAGS.name).read().count() == report.accepted[FLAGS.name]
    )
    landed.load_typed(records_df, store, FLAGS)
    assert store.table(LANDING, landed.QUARANTINE).read().count() == report.rejected
