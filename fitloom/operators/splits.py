"""Deterministic train/test splits and cross-validation folds with exact sizes.

Only the key columns are sorted, to find the boundary keys between consecutive blocks.
Full rows are compared against those boundaries and are never shuffled. Keys must be unique
and non-null, and are sorted in ascending order.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fitloom.execution import collect_at_most
from fitloom.functions.columns import (
    Columns,
    column,
    to_column_list,
    typed_literal,
    seeded_hash,
)
from fitloom.functions.numeric import indicator
from fitloom.operators.ordering import get_global_positions, range_partition_and_sort

DEFAULT_SEED = 42
MAX_STRATA = 200


def _block_boundary_conditions(
    df: DataFrame,
    sort_cols: Sequence[Column],
    block_sizes: Callable[[int], Sequence[int]],
) -> list[Column]:
    """Return a predicate for each block after the first, true for rows in or after that block."""
    key_names = [f"key_{i}" for i in range(len(sort_cols))]
    keys = [key.alias(name) for key, name in zip(sort_cols, key_names)]
    sorted_df = range_partition_and_sort(df.select(keys), key_names)
    position, n = get_global_positions(sorted_df)
    offsets = list(accumulate(block_sizes(n)))[:-1]
    boundary_df = sorted_df.select(position.alias("position"), *key_names).filter(
        F.col("position").isin(offsets)
    )
    boundaries = {row.position: row for row in boundary_df.collect()}

    def is_at_or_after(boundary: Row) -> Column:
        bounds = [
            typed_literal(boundary[name], sorted_df.schema[name].dataType)
            for name in key_names
        ]
        if len(sort_cols) == 1:
            return sort_cols[0] >= bounds[0]
        return F.struct(*keys) >= F.struct(
            *(b.alias(name) for b, name in zip(bounds, key_names))
        )

    return [
        is_at_or_after(boundaries[offset]) if offset in boundaries else F.lit(False)
        for offset in offsets
    ]


def _is_test(
    df: DataFrame, sort_cols: Sequence[Column], train_size: Callable[[int], int]
) -> Column:
    return _block_boundary_conditions(
        df, sort_cols, lambda n: [train_size(n), n - train_size(n)]
    )[0]


def _is_ordered_test_row(
    df: DataFrame, order_by: Columns, train_share: float
) -> Column:
    fraction = _to_exact_fraction(train_share)
    return _is_test(df, to_column_list(order_by), lambda n: math.floor(fraction * n))


def _with_split(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert a decimal to an exact Fraction to avoid floating-point error in split sizes."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {fraction}.")
    return Fraction(str(fraction))


def _fold_sizes(n: int, folds: int) -> list[int]:
    return [n // folds + (fold < n % folds) for fold in range(folds)]


def ordered_split(
    df: DataFrame, order_by: Columns, train_share: float = 0.8
) -> DataFrame:
    """Add `split`: 'train' for the first floor(train_share * n) rows and 'test' for the rest."""
    return _with_split(df, _is_ordered_test_row(df, order_by, train_share))


def ordered_train_test_split(
    df: DataFrame, order_by: Columns, train_share: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return the `ordered_split` train and test sets as filters that allow predicate pushdown."""
    is_test = _is_ordered_test_row(df, order_by, train_share)
    return df.filter(~is_test), df.filter(is_test)


def random_split(
    df: DataFrame,
    key: Columns,
    test_share: float = 0.25,
    seed: int = DEFAULT_SEED,
    rounding: Callable[[Fraction], int] = math.ceil,
) -> DataFrame:
    """Add `split`: 'test' for exactly rounding(test_share * n) random rows, otherwise 'train'."""
    fraction = _to_exact_fraction(test_share)
    sort_cols = [seeded_hash(key, seed), *to_column_list(key)]
    return _with_split(
        df, _is_test(df, sort_cols, lambda n: n - rounding(fraction * n))
    )


def get_train_and_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of a DataFrame that has a `split` column."""
    return df.filter(F.col("split") == "train"), df.filter(F.col("split") == "test")


def fit_transform_splits(
    df: DataFrame, fit: Callable[[DataFrame], Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Fit a transformer on the training rows only, then apply it to all splits."""
    train, _ = get_train_and_test(df)
    return df.transform(fit(train))


def contiguous_folds(
    df: DataFrame, order_by: Columns, folds: int = 2, name: str = "fold"
) -> DataFrame:
    """Assign ordered rows to contiguous, 0-based folds. The first n % folds get one extra row."""
    conditions = _block_boundary_conditions(
        df, to_column_list(order_by), lambda n: _fold_sizes(n, folds)
    )
    return df.withColumn(name, sum(map(indicator, conditions), F.lit(0)))


def stratified_folds(
    df: DataFrame, label_col: str, order_by: Columns, folds: int = 4, name: str = "fold"
) -> DataFrame:
    """Split each class into contiguous folds, preserving the class distribution in every fold."""
    strata = collect_at_most(
        df.groupBy(column(label_col)).count().orderBy(column(label_col)),
        MAX_STRATA,
        "classes",
    )
    sizes = [
        size for stratum in strata for size in _fold_sizes(stratum["count"], folds)
    ]
    conditions = _block_boundary_conditions(
        df, [column(label_col), *to_column_list(order_by)], lambda _: sizes
    )
    block_index = F.array_size(
        F.array_remove(F.array(*conditions).cast("array<boolean>"), False)
    )
    return df.withColumn(name, block_index % folds)


def random_folds(
    df: DataFrame,
    key: Columns,
    folds: int = 10,
    seed: int = DEFAULT_SEED,
    name: str = "fold",
) -> DataFrame:
    """Assign each row to a fold by its key hash. Fold sizes vary; no sort or count is needed."""
    return df.withColumn(name, F.pmod(seeded_hash(key, seed), F.lit(folds)).cast("int"))


def random_sample(
    df: DataFrame, key: Columns, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of exactly `size` rows, or all rows if there are fewer.

    Selects the rows with the lowest key hashes. Rows are pre-filtered by a hash threshold;
    otherwise every partition would send `size` rows to the single task that applies the limit.
    """
    key_hash = seeded_hash(key, seed)
    # This oversampling margin keeps the probability of too few candidates below 1e-20.
    n_candidates = size + 10 * math.isqrt(size) + 100
    n = df.count()
    if n_candidates < n:
        df = df.filter(key_hash < 2**64 * n_candidates // n - 2**63)
    return df.orderBy(key_hash, *to_column_list(key)).limit(size)
