"""Helpers for complex per-row array computations in native Spark SQL."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark reuses no subexpressions in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column, term: Callable[[Column], Column]) -> Column:
    """Sum `term` over the elements of an array, as a double."""
    return F.reduce(values, F.lit(0.0), lambda acc, x: acc + term(x))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of a numeric array. `combine(x, 0)` must equal `x`.

    The stride doubles on each pass. Appending one result at a time would copy the array
    once per element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - stride)))
        )

    def scan(numbers: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int"))
        return F.reduce(steps, numbers, scan_step)

    return let(values, scan)
