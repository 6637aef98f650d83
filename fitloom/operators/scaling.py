"""Standardisation by mean and population standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fitloom.functions.columns import column
from fitloom.functions.numeric import finite_or_null


@dataclass(frozen=True)
class Scaler:
    """Fitted standard scaler with each column's `mean`, `deviation` and `varies` flag."""

    moments: dict[str, Row]

    def z_score(self, name: str) -> Column:
        """Return the column's z-score, or null for a missing value or a constant column."""
        moments = self.moments[name]
        if not moments.varies:
            return F.lit(None).cast("double")
        return F.try_divide(
            finite_or_null(name) - moments.mean, F.lit(moments.deviation)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its z-score. A constant column becomes 0."""
        return df.withColumns(
            {
                name: F.coalesce(
                    self.z_score(name), F.when(finite_or_null(name).isNotNull(), 0.0)
                )
                for name in self.moments
            }
        )


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a `Scaler` on the given columns in a single pass, ignoring missing values."""
    cleaned = df.select(
        [finite_or_null(name).cast("double").alias(name) for name in columns]
    )
    moments = [
        F.struct(
            F.avg(value).alias("mean"),
            F.stddev_pop(value).alias("deviation"),
            (F.min(value) < F.max(value)).alias("varies"),
        )
        for value in map(column, columns)
    ]
    return Scaler(dict(zip(columns, cleaned.agg(*moments).first())))
