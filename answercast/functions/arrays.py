"""Column expressions for small arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def take_last(values: Column, count: int) -> Column:
    """Return the last `count` elements, or the whole array if it is shorter."""
    return F.reverse(F.slice(F.reverse(values), 1, count))


def array_sum(values: Column) -> Column:
    """Sum the elements, returning 0 for an empty array and null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
