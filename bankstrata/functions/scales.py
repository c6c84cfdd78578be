"""Column expressions for scoring, binning and clamping values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag severities in ascending order, scored 1 to 4.
SEVERITIES = ("low", "medium", "high", "critical")


def severity_score(severity_col: str = "severity") -> Column:
    """Return 1 to 4 for an exact match in `SEVERITIES`, otherwise 0."""
    position = F.array_position(F.lit(list(SEVERITIES)), F.col(severity_col))
    return F.coalesce(position, F.lit(0)).cast("int")


def bin_index(value: Column, edges: Iterable[float]) -> Column:
    """Return the bin index of `value`: the number of edges strictly less than it."""
    return sum(((value > edge).cast("int") for edge in edges), F.lit(0))


def clamp(value: Column | str, lower: float, upper: float) -> Column:
    """Clamp `value` to the inclusive range from `lower` to `upper`."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
