"""Parse raw strings into typed values and format them back. Input is only matched and cast, never evaluated."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted lowercase representations of booleans and nulls.
TRUE_STRINGS = ("true", "1", "1.0")
FALSE_STRINGS = ("false", "0", "0.0")
NULL_STRINGS = ("", "nan")

# Possessive quantifiers let the regex match lists of any length without recursion.
_SPACE = r"[ \t\r\n]*+"
_INTEGER = rf"-?+(?:0|[1-9][0-9]*+){_SPACE}"
_INTEGER_LIST = (
    rf"\A{_SPACE}\[{_SPACE}(?:{_INTEGER}(?:,{_SPACE}{_INTEGER})*+)?+\]{_SPACE}\z"
)


def is_null_string(text: Column) -> Column:
    """Return true if `text` represents a missing value."""
    return F.lower(text).isin(*NULL_STRINGS)


def parse_flag(text: Column) -> Column:
    """Parse a boolean written as a word or number into 1.0 or 0.0, returning null for anything else."""
    lowercase_text = F.lower(text)
    return F.when(lowercase_text.isin(*TRUE_STRINGS), 1.0).when(
        lowercase_text.isin(*FALSE_STRINGS), 0.0
    )


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional minus sign, returning null on invalid input or overflow."""
    return F.when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast(data_type))


def parse_duration(text: Column) -> Column:
    """Parse ASCII digits with an optional fractional part, returning null for anything else."""
    return F.when(text.rlike(r"\A[0-9]++(?:\.[0-9]++)?\z"), text.try_cast("double"))


def integer_list_length(text: Column) -> Column:
    """Count the elements of a JSON array of integers, returning null for anything else."""
    comma_count = F.length(text) - F.length(F.replace(text, F.lit(",")))
    return F.when(
        text.rlike(_INTEGER_LIST), comma_count + text.rlike("[0-9]").cast("bigint")
    )


def split_list_elements(text: Column) -> Column:
    """Split a bracketed, comma-separated list, or a fragment of one, into an array of strings."""
    return F.regexp_extract_all(text, F.lit(r"[^\[\],\s]+"), 0)


def parse_integer_list(text: Column) -> Column:
    """Parse a JSON array of 32-bit integers. Invalid input returns null, never a partial result."""
    return F.when(text.rlike(_INTEGER_LIST), F.from_json(text, "array<int>"))


def parse_number_list(text: Column) -> Column:
    """Parse a list such as `[0.5, nan]` into an array of doubles, mapping `nan` to a null element."""
    return F.transform(
        split_list_elements(text),
        lambda item: F.when(~is_null_string(item), item.cast("double")),
    )


def format_number_list(values: Column) -> Column:
    """Format an array of numbers as a string. Inverse of `parse_number_list`."""
    return F.concat(
        F.lit("["), F.array_join(values.cast("array<string>"), ", ", "nan"), F.lit("]")
    )
