"""Helpers for quoting column names and converting them to snake case."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split words on anything other than ASCII letters and digits, and where an uppercase letter
# follows a lowercase letter or digit. The pattern behaves the same in Python and Java.
_WORD_BOUNDARY_PATTERN = "[^A-Za-z0-9]+|(?<=[a-z0-9])(?=[A-Z])"


def quoted(name: str) -> str:
    """Quote `name` with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column called `name`, treating special characters literally."""
    return F.col(quoted(name))


def snake_case(name: str) -> str:
    """Convert to snake case: `Account ID`, `accountId` and `ACCOUNT_ID` become `account_id`."""
    return "_".join(
        word.lower() for word in re.split(_WORD_BOUNDARY_PATTERN, name) if word
    )


def snake_case_text(name: Column) -> Column:
    """Apply the `snake_case` conversion to a string column containing field names."""
    return F.lower(
        F.btrim(F.regexp_replace(name, _WORD_BOUNDARY_PATTERN, "_"), F.lit("_"))
    )
