"""Building blocks for operators that stay inside the JVM."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once. A plain column is computed anew wherever a lambda uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_struct(**fields: Column) -> Column:
    """A struct with these fields, in this order."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def nested_literal(value: object, data_type: str) -> Column:
    """Nested lists and dicts as one literal, which is far cheaper to plan than one literal per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def index_range(count: Column) -> Column:
    """The numbers from 0 up to but excluding `count`; none if it is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
