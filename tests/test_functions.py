"""Tests for text parsing, array helpers and gamma functions. The malformed inputs are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from answercast.functions import gamma, text
from answercast.functions.arrays import array_sum, take_last
from tests.tables import table


def check(spark, column_fn, cases, data_type="string"):
    input_df = table(spark, f"value {data_type}", [(value,) for value, _ in cases])
    assert [
        tuple(row)
        for row in input_df.select("value", column_fn(F.col("value"))).collect()
    ] == cases


def test_parse_flag(spark):
    cases = [
        ("TRUE", 1.0),
        ("1.0", 1.0),
        ("False", 0.0),
        ("0", 0.0),
        ("1.00", None),
        ("yes", None),
        (None, None),
    ]
    check(spark, text.parse_flag, cases)


def test_parse_integer_accepts_only_in_range_ascii_integers(spark):
    valid_cases = [("-0", 0), ("007", 7), ("-2147483648", -(2**31))]
    invalid_inputs = ["2147483648", "+1", "1.0", "1\n", "\t1", "４２", "", "-"]
    check(
        spark,
        lambda value: text.parse_integer(value, "int"),
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_parse_duration(spark):
    invalid_inputs = ["1.", ".5", "-1", "1e3"]
    check(
        spark,
        text.parse_duration,
        [("12", 12.0), ("0.50", 0.5), *((value, None) for value in invalid_inputs)],
    )


def test_integer_list_parses_fully_or_returns_null(spark):
    invalid_inputs = [
        "[1,]",
        "[1 2]",
        "[01]",
        "[1.0]",
        "[null]",
        "[1]x",
        "[[1]]",
        "1",
        "[1",
        "",
        "[true]",
        "['1']",
        "[1+1]",
        None,
    ]
    valid_cases = [("[]", []), (" [ ] ", []), ("[1,-1,\n 0 ]\n", [1, -1, 0])]
    check(
        spark,
        text.parse_integer_list,
        [
            *valid_cases,
            ("[1, 2147483648]", None),
            *((value, None) for value in invalid_inputs),
        ],
    )
    length_cases = [(value, len(parsed)) for value, parsed in valid_cases]
    check(
        spark,
        text.integer_list_length,
        [
            *length_cases,
            ("[1, 2147483648]", 2),
            *((value, None) for value in invalid_inputs),
        ],
    )


def test_long_list_does_not_cause_stack_overflow(spark):
    check(spark, text.integer_list_length, [(str([1, 0] * 100_000), 200_000)])


def test_number_list_round_trip(spark):
    check(
        spark,
        text.parse_number_list,
        [("[ 0.5,nan , 1e-05]", [0.5, None, 1e-05]), ("[]", []), ("[NaN]", [None])],
    )
    number_lists = [[0.1 + 0.2, None, 1e-300, 5.1e9], [], [None]]
    round_trip_cases = [(values, values) for values in number_lists]
    check(
        spark,
        lambda values: text.parse_number_list(text.format_number_list(values)),
        round_trip_cases,
        "array<double>",
    )


def test_array_helpers(spark):
    check(
        spark,
        lambda values: take_last(values, 2),
        [([1, None, 3], [None, 3]), ([1], [1]), ([], [])],
        "array<int>",
    )
    check(spark, array_sum, [([1, 2], 3.0), ([], 0.0), ([1, None], None)], "array<int>")


def test_gamma_functions(spark):
    x = F.col("x")
    points_df = table(spark, "x double", zip([0.01, 0.5, 1.0, 7.25, 1e4, 1e12]))
    rows = points_df.select(
        x, gamma.log_gamma(x), gamma.digamma(x), gamma.trigamma(x)
    ).collect()
    for point, log_gamma, digamma, _ in rows:
        step = point * 1e-5
        assert log_gamma == pytest.approx(math.lgamma(point), rel=1e-12, abs=1e-12)
        assert digamma == pytest.approx(
            (math.lgamma(point + step) - math.lgamma(point - step)) / (2 * step),
            rel=1e-7,
        )
    assert [row[3] for row in rows[1:3]] == pytest.approx(
        [math.pi**2 / 2, math.pi**2 / 6], rel=1e-12
    )
