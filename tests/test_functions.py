"""Tests for numeric, geographic, date and custom column functions."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fitloom.functions import numeric
from fitloom.functions.columns import column
from fitloom.functions.custom import map_values
from fitloom.functions.dates import datetime_parts, parse_timestamp
from tests.support import evaluate_expression

NAN, INF = math.nan, math.inf


def test_finite_or_null_converts_nan_and_infinities_to_null(spark):
    assert (
        evaluate_expression(
            spark, numeric.finite_or_null("x"), [1.5, NAN, INF, -INF, None]
        )
        == [1.5] + [None] * 4
    )


def test_binarize_uses_strict_threshold_and_returns_zero_for_missing_values(spark):
    assert evaluate_expression(
        spark, numeric.binarize("x"), [0.0, 0.01, None, NAN, INF]
    ) == [0, 1, 0, 0, 0]


def test_square_root_is_null_for_negative_and_missing_values(spark):
    assert evaluate_expression(
        spark, numeric.square_root("x"), [9.0, 0.0, -1.0, NAN]
    ) == [3.0, 0.0, None, None]


def test_floor_as_double_handles_negative_and_large_values(spark):
    assert evaluate_expression(
        spark, numeric.floor_as_double("x"), [2.7, -0.5, 3.0, 1e30]
    ) == [2.0, -1.0, 3.0, 1e30]


def test_recode_matches_exactly(spark):
    recoded = numeric.recode("x", {"male": 1}, default=0)
    assert evaluate_expression(
        spark, recoded, ["male", "Male", "", None], "string"
    ) == [1, 0, 0, 0]
    recoded = numeric.recode("x", {0: "No", 1: "Yes"})
    assert evaluate_expression(spark, recoded, [1, 0, 2], "int") == ["Yes", "No", None]


def test_speed_returns_sentinel_for_durations_under_one_second(spark):
    speeds = evaluate_expression(
        spark, numeric.speed(F.lit(2.0), "x"), [100, 0, -5, None], "long"
    )
    assert speeds == [0.02, -2, -2, None]


def test_is_complete_vector_checks_length_and_missing_values(spark):
    vectors = [[1.0, 2.0], [1.0], [1.0, None], [1.0, NAN], [], None]
    is_complete = evaluate_expression(
        spark, numeric.is_complete_vector("x", 2), vectors, "array<double>"
    )
    assert is_complete == [True] + [False] * 5


def test_strict_timestamp_parsing_requires_exact_format_and_valid_values(spark):
    dst_gap_timestamp = "2021-03-14 02:30:00"
    invalid = [
        "2021-02-30 10:00:00",
        "2021-01-01 24:00:00",
        "2021-01-01 10:00:60",
        "0000-01-01 00:00:00",
        "2021-1-1 10:00:00",
        "2021-01-01T10:00:00",
        " 2021-01-01 10:00:00",
        "2021-01-01 10:00:00\n",
        "",
        None,
    ]
    parsed = evaluate_expression(
        spark, parse_timestamp("x"), [dst_gap_timestamp, *invalid], "string"
    )
    assert parsed == [datetime(2021, 3, 14, 2, 30)] + [None] * len(invalid)


def test_lenient_timestamp_parsing_accepts_other_iso_formats(spark):
    parsed = evaluate_expression(
        spark, parse_timestamp("x", strict=False), ["2021-1-2T03:04", "soon"], "string"
    )
    assert parsed == [datetime(2021, 1, 2, 3, 4), None]


def test_datetime_parts_use_iso_weeks(spark):
    parts = datetime_parts(parse_timestamp("x"), "start")
    assert list(parts) == ["start_month", "start_day", "start_week", "start_hour"]
    (new_year,) = evaluate_expression(
        spark, F.array(*parts.values()), ["2021-01-01 23:59:59"], "string"
    )
    assert new_year == [1, 1, 53, 23]


def test_custom_functions_return_scalars_or_lists(spark):
    incremented = map_values("x", lambda n: n + 1, "long")
    assert evaluate_expression(spark, incremented, [2**60, None], "long") == [
        2**60 + 1,
        None,
    ]
    words = map_values("x", str.split, "array<string>")
    assert evaluate_expression(spark, words, ["a b", ""], "string") == [["a", "b"], []]
    repr_with_nulls = map_values("x", repr, "string", skip_nulls=False)
    assert evaluate_expression(spark, repr_with_nulls, [None, NAN]) == ["None", "nan"]


def test_column_handles_special_characters_in_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], [" fare", "rate=1.5", "a`b"])
    assert df.select([column(name) for name in df.columns]).first() == (1, 2, 3)
