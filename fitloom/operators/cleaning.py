"""Row filtering, column selection, and handling of missing values and outliers.

A number is missing if it is null, NaN or infinite; any other value only if it is null.
"""

import math
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from fitloom.functions.columns import column, to_column_list
from fitloom.functions.numeric import (
    finite_or_null,
    finite_or_default,
    is_finite,
    floor_as_double,
)
from fitloom.operators.scaling import fit_scaler


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def project(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Collection[str] = ()
) -> DataFrame:
    """Keep or drop columns by literal name. Unlike `DataFrame.drop`, raise on an unknown name."""
    if unknown := sorted(set(drop) - set(df.columns)):
        raise ValueError(f"No such columns: {unknown}")
    selected_cols = df.columns if keep is None else keep
    return df.select(
        to_column_list([name for name in selected_cols if name not in drop])
    )


def filter_value(
    df: DataFrame, name: str, value: object, negate: bool = False
) -> DataFrame:
    """Keep rows where the column equals `value`, or all others with `negate`. Null-safe."""
    is_equal = column(name).eqNullSafe(value)
    return df.filter(~is_equal if negate else is_equal)


def filter_binary_labels(df: DataFrame, label: str) -> DataFrame:
    """Keep rows whose label is 0 or 1."""
    return df.filter(column(label).isin(0, 1))


def drop_missing(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of the named columns (default: all columns)."""

    def is_present(name: str) -> Column:
        is_float = isinstance(df.schema[name].dataType, (FloatType, DoubleType))
        return is_finite(name) if is_float else column(name).isNotNull()

    return reduce(
        lambda acc, name: acc.filter(is_present(name)), names or df.columns, df
    )


def fill_missing(
    df: DataFrame, value: float, names: Sequence[str] | None = None
) -> DataFrame:
    """Fill missing values with a constant in the named columns (default: all numeric columns)."""
    return df.withColumns(
        {name: finite_or_default(name, value) for name in names or numeric_columns(df)}
    )


def impute_mean(
    train: DataFrame, name: str, whole: bool = True, fallback: float = -1.0
) -> Column:
    """Return an expression that fills the column's missing values with its mean in `train`.

    With `whole`, the mean and all values are floored. `fallback` replaces the mean if `train`
    has no valid values.
    """
    mean = train.agg(F.avg(finite_or_null(name))).first()[0]
    imputed = finite_or_default(
        name, fallback if mean is None or not math.isfinite(mean) else mean
    )
    return floor_as_double(imputed) if whole else imputed


def split_outliers(
    df: DataFrame, name: str, threshold: float = 2.0
) -> tuple[DataFrame, DataFrame]:
    """Split rows into inliers and outliers, adding the z-score `z` to both.

    An outlier lies more than `threshold` population standard deviations from the mean. Rows with
    a missing value have no score and count as inliers. A constant column has no outliers.
    """
    scored_df = df.withColumn("z", fit_scaler(df, [name]).z_score(name))
    is_outlier = F.abs("z") > threshold
    return scored_df.filter(F.col("z").isNull() | ~is_outlier), scored_df.filter(
        is_outlier
    )


def append_tables(tables: dict[str, DataFrame], name: str = "source") -> DataFrame:
    """Union tables by column name, keeping duplicates; column `name` records each row's source.

    Columns missing from a table are filled with nulls.
    """
    tagged_dfs = (
        table.select(F.lit(tag).alias(name), "*") for tag, table in tables.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs)
