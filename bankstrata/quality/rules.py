"""Validation rules for raw source rows, applied before cleaning masks data quality issues."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.parsing import parse_date, parse_month
from bankstrata.functions.scales import SEVERITIES
from bankstrata.operators.cleaning import nans_to_nulls
from bankstrata.tables import ACCOUNTS, FLAGS, SUMMARIES, TRANSACTIONS, TableSpec


@dataclass(frozen=True)
class TableRules:
    """Validation rules for a table, in addition to the default not-null and valid-date checks.

    `not_before` maps a date column to the date column it must not precede.
    """

    spec: TableSpec
    optional: Sequence[str] = ()
    months: Sequence[str] = ()
    accepted: Mapping[str, Sequence[str | int]] = field(default_factory=dict)
    not_before: Mapping[str, str] = field(default_factory=dict)


BANK_RULES = (
    TableRules(
        ACCOUNTS,
        accepted={
            "status": ("active", "closed", "suspended"),
            "currency": ("GBP", "USD", "EUR"),
        },
    ),
    TableRules(TRANSACTIONS, accepted={"status": ("posted", "pending", "reversed")}),
    TableRules(
        FLAGS,
        optional=("resolved_date",),
        accepted={"severity": SEVERITIES, "resolved": (0, 1)},
        not_before={"resolved_date": "flag_date"},
    ),
    TableRules(SUMMARIES, months=("month_year",)),
)


def find_violations(df: DataFrame, rules: TableRules) -> DataFrame:
    """Return one row per key and column that fails validation, with the first violated rule."""
    spec = rules.spec
    violation_cols = [
        _first_violated_rule(name, rules).alias(name) for name in spec.columns
    ]
    return (
        nans_to_nulls(df)
        .select(
            F.col(spec.key).cast("string").alias("record_key"),
            F.array(*violation_cols).alias("all"),
        )
        .select("record_key", F.posexplode("all").alias("position", "rule_name"))
        .filter(F.col("rule_name").isNotNull())
        .select(
            F.lit(spec.name).alias("table_name"),
            "record_key",
            F.get(F.lit(spec.columns), "position").alias("column_name"),
            "rule_name",
        )
    )


def _first_violated_rule(col_name: str, rules: TableRules) -> Column:
    value = F.col(col_name)

    def parse_date_col(date_col: str) -> Column:
        return parse_date(F.col(date_col), rules.spec.date_formats)

    violation = F.when(
        value.isNull(), None if col_name in rules.optional else "missing"
    )
    if col_name in rules.spec.dates:
        violation = violation.when(parse_date_col(col_name).isNull(), "bad_date")
    if col_name in rules.months:
        violation = violation.when(parse_month(value).isNull(), "bad_date")
    if col_name in rules.accepted:
        violation = violation.when(
            ~value.isin(*rules.accepted[col_name]), "not_accepted"
        )
    if col_name in rules.not_before:
        violation = violation.when(
            parse_date_col(col_name) < parse_date_col(rules.not_before[col_name]),
            "out_of_order",
        )
    return violation
