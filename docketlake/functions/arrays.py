"""Array expressions that run in near-linear time in the array length."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    zeroifnull,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even inside higher-order functions."""
    return transform(array(value), body)[0]


def running_totals(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan (sum by default) of an array of non-negative numbers.

    This takes O(log n) passes, whereas appending to a result array would take one per element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = call_function("shiftleft", lit(1), exponent)
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - offset))))

    def prefix_scan(values: Column) -> Column:
        max_exponent = log2(greatest(size(values), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), values, scan_step)

    return let(numbers, prefix_scan)
