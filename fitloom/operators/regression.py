"""Closed-form least-squares regression from means and covariances computed in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.execution import materialize
from fitloom.functions.columns import column
from fitloom.operators.cleaning import drop_missing
from fitloom.operators.joins import lookup_join

# Relative tolerance below which total or residual variation is treated as rounding error.
ZERO_TOLERANCE = 1e-12


def _weighted_sum(slopes: dict[str, float]) -> Column:
    return sum((column(name) * slope for name, slope in slopes.items()), F.lit(0.0))


@dataclass(frozen=True)
class LinearModel:
    """Fitted linear model with a slope per feature and a table of each category's `intercept`."""

    slopes: dict[str, float]
    intercepts: DataFrame
    category: str | None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `predicted` column, which is null for categories not seen in training."""
        keyed = df.withColumn(
            "_category", column(self.category) if self.category else F.lit(0)
        )
        return (
            lookup_join(keyed, self.intercepts, ["_category"])
            .withColumn("predicted", F.col("intercept") + _weighted_sum(self.slopes))
            .drop("_category", "intercept")
        )


def _solve_slopes(covariances: np.ndarray, magnitudes: np.ndarray) -> list[float]:
    """Regress the last variable on the others by least squares; constant features get slope 0."""
    stddevs = np.sqrt(np.diag(covariances)[:-1])
    stddevs[stddevs <= ZERO_TOLERANCE * magnitudes] = np.inf
    correlations = covariances[:-1, :-1] / np.outer(stddevs, stddevs)
    solution = np.linalg.lstsq(
        correlations, covariances[:-1, -1] / stddevs, rcond=ZERO_TOLERANCE
    )[0]
    return (solution / stddevs).tolist()


def fit_linear_regression(
    train: DataFrame, features: Sequence[str], label: str, category: str | None = None
) -> LinearModel:
    """Fit ordinary least squares with an intercept. The input must have no missing values.

    `category` is modelled as a fixed effect, equivalent to one-hot encoding without building the
    indicator columns: slopes come from within-category covariances, and each category gets its own
    intercept, so any cardinality is supported. Collinear features share their slope.
    """
    names = [*features, label]
    values = [column(name).cast("double") for name in names]
    row_idx, col_idx = np.triu_indices(len(names))
    covariances = F.array(
        [F.covar_pop(values[i], values[j]) for i, j in zip(row_idx, col_idx)]
    )
    category_stats = materialize(
        train.groupBy(
            (column(category) if category else F.lit(0)).alias("_category")
        ).agg(
            *(F.avg(value).alias(name) for value, name in zip(values, names)),
            F.count("*").alias("_n"),
            covariances.alias("_covariances"),
        )
    )
    pooled, magnitudes = category_stats.agg(
        F.array(
            [
                F.expr(f"sum(_covariances[{i}] * _n) / sum(_n)")
                for i in range(len(row_idx))
            ]
        ),
        F.array([F.max(F.abs(column(name))) for name in features]),
    ).first()
    within_cov = np.zeros((len(names), len(names)))
    within_cov[row_idx, col_idx] = within_cov[col_idx, row_idx] = [
        value or 0.0 for value in pooled
    ]
    slopes = dict(
        zip(
            features,
            _solve_slopes(within_cov, np.array([x or 0.0 for x in magnitudes])),
        )
    )
    intercept = (column(label) - _weighted_sum(slopes)).alias("intercept")
    return LinearModel(slopes, category_stats.select("_category", intercept), category)


def studentized_residuals(df: DataFrame, x: str, y: str) -> DataFrame:
    """Regress `y` on `x` and add `fitted`, `leverage` and `residual` to the complete rows.

    The residual is internally studentized: e / (s * sqrt(1 - leverage)). All three columns are
    null with fewer than three rows or a constant `x`. The residual is also null when its
    denominator is zero, i.e. for a perfect fit or a row with leverage 1.
    """
    complete_rows = drop_missing(df, [x, y])
    x_value = column(x).cast("double")
    y_value = column(y).cast("double")
    n, x_varies, x_mean, y_mean, sxx, sxy, syy = complete_rows.agg(
        F.count("*"),
        F.min(x_value) < F.max(x_value),
        F.avg(x_value),
        F.avg(y_value),
        F.regr_sxx(y_value, x_value),
        F.regr_sxy(y_value, x_value),
        F.regr_syy(y_value, x_value),
    ).first()
    fitted = leverage = residual = F.lit(None).cast("double")
    if n >= 3 and x_varies:
        fitted = y_mean + (x_value - x_mean) * (sxy / sxx)
        leverage = 1 / n + (x_value - x_mean) ** 2 / sxx
        sse = syy - sxy * (sxy / sxx)
        if sse > ZERO_TOLERANCE * syy:
            std_error = F.sqrt(sse / (n - 2) * (1 - leverage))
            residual = F.when(
                1 - leverage > ZERO_TOLERANCE, (y_value - fitted) / std_error
            )
    return complete_rows.withColumns(
        {"fitted": fitted, "leverage": leverage, "residual": residual}
    )
