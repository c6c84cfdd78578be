"""Schemas, primary keys and column cleaning rules for the bank's source tables."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EXTRACTED_AT = "extracted_at"
UNKNOWN = "unknown"
ISO_DATE = "yyyy-MM-dd"

# The merchant categories that the bank assigns.
MERCHANT_CATEGORIES = (
    "groceries",
    "travel",
    "utilities",
    "entertainment",
    "restaurants",
    "healthcare",
    "fuel",
    "retail",
)

TEXT = StringType()
MONEY = DoubleType()
LONG = LongType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()


class SchemaMismatch(ValueError):
    """Raised when data does not match a table's declared or stored schema."""


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def require_schema(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise `SchemaMismatch` listing any new, missing or retyped columns. Order is ignored."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    errors = [
        f"new column {name}" for name in actual_types if name not in expected_types
    ]
    errors += [
        f"missing column {name}" for name in expected_types if name not in actual_types
    ]
    errors += [
        f"column {name} is {actual_types[name]}, not {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name, dtype) != dtype
    ]
    if errors:
        raise SchemaMismatch(f"{table_name}: {'; '.join(errors)}")


@dataclass(frozen=True)
class TableSpec:
    """A source table definition. `schema` excludes the extraction timestamp."""

    name: str
    key: str
    schema: StructType
    numbers: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    booleans: tuple[str, ...] = ()
    date_formats: tuple[str, ...] = (ISO_DATE,)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def extract_schema(self) -> StructType:
        """The schema of the table's extracts: its columns followed by `extracted_at`."""
        return StructType([*self.schema, StructField(EXTRACTED_AT, TIMESTAMP)])


ACCOUNTS = TableSpec(
    name="customer_accounts",
    key="account_id",
    schema=schema_of(
        account_id=TEXT,
        customer_id=TEXT,
        customer_name=TEXT,
        account_type=TEXT,
        open_date=TEXT,
        status=TEXT,
        credit_limit=MONEY,
        balance=MONEY,
        currency=TEXT,
        branch_code=TEXT,
    ),
    numbers=("credit_limit", "balance"),
    dates=("open_date",),
)

TRANSACTIONS = TableSpec(
    name="account_transactions",
    key="transaction_id",
    schema=schema_of(
        transaction_id=TEXT,
        account_id=TEXT,
        transaction_date=TEXT,
        amount=MONEY,
        transaction_type=TEXT,
        merchant_category=TEXT,
        status=TEXT,
        reference_code=TEXT,
    ),
    numbers=("amount",),
    dates=("transaction_date",),
)

FLAGS = TableSpec(
    name="risk_flags",
    key="flag_id",
    schema=schema_of(
        flag_id=TEXT,
        customer_id=TEXT,
        flag_type=TEXT,
        flag_date=TEXT,
        severity=TEXT,
        resolved=LONG,
        resolved_date=TEXT,
        notes=TEXT,
    ),
    dates=("flag_date", "resolved_date"),
    booleans=("resolved",),
)

SUMMARIES = TableSpec(
    name="monthly_summaries",
    key="summary_id",
    schema=schema_of(
        summary_id=TEXT,
        account_id=TEXT,
        month_year=TEXT,
        total_credits=MONEY,
        total_debits=MONEY,
        avg_balance=MONEY,
        transaction_count=LONG,
        flagged_count=LONG,
    ),
    numbers=(
        "total_credits",
        "total_debits",
        "avg_balance",
        "transaction_count",
        "flagged_count",
    ),
)

BANK_TABLES = (ACCOUNTS, TRANSACTIONS, FLAGS, SUMMARIES)

# Auxiliary feeds: raw JSON lines for the four tables, and delete events.
LANDED_RECORDS_SCHEMA = schema_of(
    record_id=LONG, source_name=TEXT, landed_at=TIMESTAMP, payload=TEXT
)
SOURCE_DELETIONS_SCHEMA = schema_of(
    record_key=TEXT, source_name=TEXT, deleted_at=TIMESTAMP
)


class Book(NamedTuple):
    """The bank's four cleaned tables, in `BANK_TABLES` order."""

    accounts: DataFrame
    transactions: DataFrame
    flags: DataFrame
    summaries: DataFrame

    @classmethod
    def load(cls, read_table: Callable[[TableSpec], DataFrame]) -> "Book":
        """Load the tables by calling `read_table` with each table spec."""
        return cls(*map(read_table, BANK_TABLES))
