"""Test frequency tables, column profiles, crosstabs, mosaic plots and density grids."""

import math

import pytest
from pyspark.sql import functions as F

from fitloom.operators import summaries
from fitloom.operators.density import Axis, density_grid, unbounded_cell_index
from tests.support import evaluate_expression, assert_rows_equal, table


def test_value_counts_skip_missing_values_and_break_ties_by_value(spark):
    df = table(spark, [2.0, 1.0, 0.0, -0.0, None, math.nan])
    assert_rows_equal(
        summaries.value_counts(df, "x"), [(0.0, 2, 1), (1.0, 1, 2), (2.0, 1, 3)]
    )


def test_distinct_values_include_empty_strings_but_not_nulls(spark):
    df = table(spark, ["a", "a ", "", None, "a"], "string").withColumn(
        "none", F.lit(None).cast("int")
    )
    assert_rows_equal(
        summaries.distinct_values(df, ["x", "none"]),
        [("x", v, 3) for v in ("a", "a ", "")],
    )
    assert_rows_equal(
        summaries.estimate_distinct_counts(df, ["x", "none"]),
        [("x", 4, 3), ("none", 0, 0)],
    )


def test_distinct_count_estimate_is_within_tolerance(spark):
    estimate = (
        summaries.estimate_distinct_counts(spark.range(300_000), ["id"])
        .first()
        .estimate
    )
    assert estimate == pytest.approx(300_000, rel=0.03)


def test_column_summary(spark):
    df = table(spark, [1.0, -4.0, None, math.nan, math.inf])
    assert_rows_equal(summaries.column_summary(df, ["x"]), [("x", 5, 2, -1.5, 1.0)])
    assert_rows_equal(
        summaries.column_summary(df.limit(0), ["x"]), [("x", 0, 0, None, None)]
    )


@pytest.fixture
def outcomes(spark):
    rows = (
        [("a", 0)] * 1
        + [("a", 1)] * 3
        + [("b", 0)] * 4
        + [(None, 1), ("b", None), ("c", 2)]
    )
    return spark.createDataFrame(rows, "kind string, outcome int")


def test_crosstab_has_zeros_for_empty_cells(outcomes):
    result = summaries.crosstab(outcomes, "kind", "outcome", {0: "no", 1: "yes"})
    assert result.columns == ["kind", "n_no", "n_yes", "share_no", "share_yes"]
    assert_rows_equal(result, [("a", 1, 3, 0.125, 0.375), ("b", 4, 0, 0.5, 0.0)])
    unlabelled_df = summaries.crosstab(outcomes, "kind", "outcome").select(
        "kind", "n_0", "n_2"
    )
    assert_rows_equal(unlabelled_df, [("a", 1, 0), ("b", 4, 0), ("c", 0, 1)])


def test_mosaic_tiles_round_half_to_even(outcomes, many_partitions):
    assert_rows_equal(
        summaries.mosaic_tiles(outcomes, "kind", "outcome", {0: "No", 1: "Yes"}),
        [
            ("a", "No", 1, 0.0, 0.5, 0.0, 0.25, 12),
            ("a", "Yes", 3, 0.0, 0.5, 0.25, 0.75, 38),
            ("b", "No", 4, 0.5, 0.5, 0.0, 1.0, 50),
            ("b", "Yes", 0, 0.5, 0.5, 1.0, 0.0, 0),
        ],
    )


def test_values_on_cell_edges_fall_in_the_upper_cell(spark):
    cell_index = Axis(40.6, 40.9, cells=100, decimals=6).cell("x")
    edges = [round(40.6 + 0.003 * step, 6) for step in range(101)]
    assert evaluate_expression(spark, cell_index, edges) == [*range(100), 99]
    out_of_range = [40.599999, 40.900001, 1e300, -math.inf, math.nan, None]
    assert evaluate_expression(spark, cell_index, out_of_range) == [None] * 6
    assert evaluate_expression(spark, Axis(0, 40).cell("x"), [math.nan, -0.0]) == [
        None,
        0,
    ]


def test_unbounded_grid_supports_negative_values(spark):
    grid = density_grid(
        table(spark, [-0.5, 0.0, 1.9, math.nan]), {"cell": unbounded_cell_index("x", 2)}
    )
    assert_rows_equal(grid, [(-1, 1), (0, 2)])
