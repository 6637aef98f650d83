"""Test regression, classifiers and tuning on synthetic data and against exact solutions."""

import pickle

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fitloom.execution import materialize
from fitloom.functions.matrices import to_matrix
from fitloom.operators.array_sums import sum_over_batches
from fitloom.operators.logistic import fit_logistic_regression
from fitloom.operators.regression import fit_linear_regression, studentized_residuals
from fitloom.operators.splits import ordered_split, get_train_and_test
from tests import brute_force
from tests.support import values

RNG = np.random.default_rng(11)
POINTS = RNG.normal(size=(400, 3))
# Labels depend jointly on the first two features, and the classes are not linearly separable.
LABELS = (
    np.hypot(POINTS[:, 0] - 0.4, POINTS[:, 1]) + RNG.normal(0, 0.1, 400) > 1.2
).astype(int)
TRAIN, TEST = slice(0, 320), slice(320, None)


@pytest.fixture(scope="module")
def rings(spark):
    rows = [
        (i, i % 3, int(label), point)
        for i, (label, point) in enumerate(zip(LABELS, POINTS.tolist()))
    ]
    df = spark.createDataFrame(rows, "id long, fold int, y int, features array<double>")
    return materialize(ordered_split(df, "id").coalesce(2))


def test_linear_regression_matches_least_squares_on_collinear_columns(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"id": range(200), "a": rng.normal(3000, 900, 200), "b": rng.normal(size=200)}
    )
    pdf = pdf.assign(twice=2 * pdf.a, constant=0.1, kind=rng.integers(0, 4, 200))
    pdf["y"] = 0.01 * pdf.a - pdf.b + pdf.kind**2 + rng.normal(size=200)
    design = np.column_stack([pdf.a, pdf.b, np.eye(4)[pdf.kind]])
    df = spark.createDataFrame(pdf)
    model = fit_linear_regression(
        df, ["a", "b", "twice", "constant"], "y", category="kind"
    )
    assert values(model.predict(df), "predicted") == pytest.approx(
        design @ np.linalg.lstsq(design, pdf.y)[0]
    )
    assert set(values(model.predict(df.withColumn("kind", F.lit(9))), "predicted")) == {
        None
    }
    univariate_predictions = fit_linear_regression(df, ["b"], "y").predict(df)
    assert values(univariate_predictions, "predicted") == pytest.approx(
        np.polyval(np.polyfit(pdf.b, pdf.y, 1), pdf.b)
    )


def test_constant_column_has_zero_slope_despite_rounding_error(spark):
    df = spark.range(343, numPartitions=7).selectExpr(
        "id", "1D AS constant", "id * id AS y"
    )
    model = fit_linear_regression(df, ["id", "constant"], "y")
    assert model.slopes == pytest.approx({"id": 342, "constant": 0})


def compute_residuals(spark, xs, ys):
    df = spark.createDataFrame(list(zip(range(99), xs, ys)), "id long, x int, y int")
    return studentized_residuals(df, "x", "y")


def test_studentized_residuals(spark):
    result = compute_residuals(spark, [1, 1, 2, 2, 3, 3, None], [1, 1, 1, 0, 1, 0, 1])
    expected = [0.209657, 0.209657, 0.701646, -1.403293, 1.467599, -1.048285]
    assert values(result, "residual") == pytest.approx(expected, abs=1e-6)
    assert sum(values(result, "leverage")) == pytest.approx(2)


def test_undefined_residuals_are_null(spark):
    assert values(compute_residuals(spark, [1, 2], [0, 1]), "fitted") == [None] * 2
    assert (
        values(compute_residuals(spark, [2, 2, 2], [0, 1, 1]), "leverage") == [None] * 3
    )
    assert (
        values(compute_residuals(spark, [1, 2, 4], [3, 6, 12]), "residual")
        == [None] * 3
    )
    assert (
        values(compute_residuals(spark, [1, 1, 1, 7], [0, 1, 1, 1]), "residual")[3]
        is None
    )


@pytest.mark.parametrize("cost", [1.0, 0.01])
def test_logistic_regression_converges_to_exact_solution(rings, cost):
    train_df, test_df = get_train_and_test(rings)
    predictions = fit_logistic_regression(train_df, "y", cost).predict(test_df)
    expected = brute_force.logistic_probabilities(
        POINTS[TRAIN], LABELS[TRAIN], POINTS[TEST], cost
    )
    assert values(predictions, "probability") == pytest.approx(expected, abs=1e-4)


def make_noisy_rows(spark, num_partitions: int):
    return spark.range(4000, numPartitions=num_partitions).selectExpr(
        "id",
        "id % 2 AS y",
        "transform(sequence(1, 9), axis -> hash(id, axis) / 1) AS features",
    )


def test_sums_arrays_with_tree_aggregation(rings):
    total = sum_over_batches(
        materialize(rings.repartition(7)),
        lambda batch, _: to_matrix(batch["features"]).sum(0),
        (3,),
        fan_in=2,
    )
    assert total == pytest.approx(POINTS.sum(axis=0))


def predict_nearest_labels(holdout_mask: np.ndarray) -> np.ndarray:
    return LABELS[~holdout_mask][
        [
            match[2]
            for match in brute_force.nearest(
                POINTS[holdout_mask], POINTS[~holdout_mask], 1
            )
        ]
    ]
