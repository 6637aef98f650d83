"""L2-regularized logistic regression on dense features, fitted with Newton's method.

MLlib cannot regularize the intercept: it excludes its own from the penalty and ignores a constant
column. Newton's method also needs about 7 passes over the data instead of about 70.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.execution import materialize
from fitloom.functions.columns import column
from fitloom.functions.matrices import to_matrix
from fitloom.functions.numeric import binarize
from fitloom.operators.array_sums import sum_over_batches

# Each task holds a square Hessian matrix of this width in memory.
MAX_FEATURES = 4096
MAX_ITERATIONS = 100
# The fit has converged when a full step would improve the objective by less than this fraction.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model with one weight per feature and an intercept."""

    weights: list[float]
    intercept: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `probability` of class 1 and `predicted`, which is 1 where it exceeds 0.5."""
        terms = F.zip_with(
            "features", F.lit(self.weights), lambda value, weight: value * weight
        )
        log_odds = F.aggregate(
            terms, F.lit(self.intercept), lambda acc, term: acc + term
        )
        scored_df = df.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
        return scored_df.withColumn("predicted", binarize("probability", 0.5))


def _log_loss_with_derivatives(
    batch: pa.RecordBatch, weights: np.ndarray
) -> np.ndarray:
    """Return the batch's Hessian, stacked above a gradient row and a row filled with the loss."""
    design = np.column_stack([to_matrix(batch["features"]), np.ones(batch.num_rows)])
    n = batch["n"].to_numpy()
    positives = batch["positives"].to_numpy()
    log_odds = design @ weights
    softplus = np.logaddexp(0, log_odds)
    probability = np.exp(log_odds - softplus)
    hessian = (design.T * (n * probability * (1 - probability))) @ design
    loss = np.full(len(weights), n @ softplus - positives @ log_odds)
    return np.vstack([hessian, (n * probability - positives) @ design, loss])


def fit_logistic_regression(
    train: DataFrame, label: str, cost: float = 1.0
) -> LogisticModel:
    """Fit by minimizing `cost` times the total log loss plus half the sum of squared weights.

    `features` must be an array without missing values. Features are not rescaled, and the
    intercept is regularized like any other weight. Rows with equal features are aggregated first.
    """
    counts = F.count("*").alias("n"), F.count_if(column(label) == 1).alias("positives")
    grouped_df = materialize(train.groupBy("features").agg(*counts))
    if (first_row := grouped_df.first()) is None:
        raise ValueError("There are no rows to train on.")
    if len(first_row.features) > MAX_FEATURES:
        raise ValueError(
            f"Expected at most {MAX_FEATURES} features, not {len(first_row.features)}."
        )

    n_weights = len(first_row.features) + 1
    weights = np.zeros(n_weights)
    step = np.zeros(n_weights)
    best_objective = np.inf
    for _ in range(MAX_ITERATIONS):
        candidate = weights - step
        sums = cost * sum_over_batches(
            grouped_df,
            _log_loss_with_derivatives,
            (n_weights + 2, n_weights),
            candidate,
        )
        objective = sums[-1, 0] + candidate @ candidate / 2
        gradient = sums[-2] + candidate
        if objective > best_objective:
            step /= 2
            continue
        weights, best_objective = candidate, objective
        step = np.linalg.solve(sums[:n_weights] + np.eye(n_weights), gradient)
        if gradient @ step <= TOLERANCE * objective:
            *coefficients, intercept = (weights - step).tolist()
            return LogisticModel(coefficients, intercept)
    raise ArithmeticError(f"The fit did not converge in {MAX_ITERATIONS} passes.")
