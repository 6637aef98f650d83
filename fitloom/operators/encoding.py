"""One-hot encoding of categorical columns and assembly of feature vectors.

Categories are fitted once and sorted, so every table encoded with them has the same layout.
No category is dropped, and a null or unseen value is encoded as all zeros.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

from fitloom.execution import collect_at_most
from fitloom.functions.columns import column, to_column_list
from fitloom.functions.numeric import indicator
from fitloom.operators.joins import lookup_join
from fitloom.operators.ordering import with_row_number

# A dense encoding stores every category in every row; beyond this, use `sparse_indicators`.
MAX_DENSE_CATEGORIES = 20_000


def _distinct_categories(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per column and distinct non-null value, computed in one pass.

    `_column` is the column index. Each value stays in its original column to preserve its type.
    """

    def build_category_struct(index: int) -> Column:
        fields = [
            (column(name) if field_index == index else F.lit(None)).alias(name)
            for field_index, name in enumerate(names)
        ]
        row = F.struct(F.lit(index).alias("_column"), *fields)
        return F.when(column(names[index]).isNotNull(), row)

    exploded_df = df.select(
        F.inline(F.array(*map(build_category_struct, range(len(names)))))
    )
    return exploded_df.filter(F.col("_column").isNotNull()).distinct()


@dataclass(frozen=True)
class Categories:
    """The sorted values of each fitted column."""

    values: dict[str, list]

    def flags(self, name: str) -> Column:
        """Return an array with one 0/1 flag per category of the column."""
        return F.transform(
            F.lit(self.values[name]), lambda value: indicator(column(name) == value)
        )

    def one_hot(self, df: DataFrame, separator: str = "=") -> DataFrame:
        """Add one 0/1 column per category, named like `origin=2`.

        Spark ignores case in column names, so use `flags` for values that differ only in case.
        """
        flags = [
            indicator(column(name) == value).alias(f"{name}{separator}{value}")
            for name, values in self.values.items()
            for value in values
        ]
        return df.select("*", *flags)

    def dummies(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its 0/1 columns, named like `origin_2`."""
        return self.one_hot(df, separator="_").drop(*self.values)


def fit_categories(
    df: DataFrame, names: Sequence[str], limit: int = MAX_DENSE_CATEGORIES
) -> Categories:
    """Learn the categories of the named columns. Raise if their total number exceeds `limit`."""
    sorted_df = _distinct_categories(df, names).orderBy(
        "_column", *to_column_list(names)
    )
    rows = collect_at_most(sorted_df, limit, "categories for a dense encoding")
    return Categories(
        {name: [row[name] for row in rows if row[name] is not None] for name in names}
    )


def sparse_indicators(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One-hot encode columns of any cardinality, storing only the non-zero indicators.

    Indicators are indexed from 0 by column and then by value. Adds their total count `width` and
    the arrays `positions` and `names`. The categories stay distributed and are joined back.
    """
    categories = with_row_number(
        _distinct_categories(df, names), ["_column", *names], "_position"
    )
    position_cols = [f"_position_{index}" for index in range(len(names))]
    for index, name in enumerate(names):
        column_categories = categories.filter(F.col("_column") == index)
        positions = column_categories.select(
            column(name), F.col("_position").alias(position_cols[index])
        )
        df = lookup_join(df, positions, [name])
    feature_names = [
        F.concat(F.lit(f"{name}="), column(name).cast("string")) for name in names
    ]
    return df.withColumns(
        {
            "width": F.lit(categories.count()),
            "positions": F.array_compact(F.array(*position_cols)).cast("array<int>"),
            "names": F.array_compact(F.array(*feature_names)),
        }
    ).drop(*position_cols)


def binarize_labels(
    df: DataFrame, label: str, classes: Sequence | None = None
) -> DataFrame:
    """Explode each row into one row per class, with `class_label` and a one-vs-rest `indicator`.

    The classes default to the distinct values of the label column.
    """
    if classes is None:
        classes = fit_categories(df, [label]).values[label]
    all_classes = F.lit(list(classes)).cast(ArrayType(df.schema[label].dataType))
    return df.withColumn("class_label", F.explode(all_classes)).withColumn(
        "indicator", indicator(column(label) == F.col("class_label"))
    )


def assemble_features(
    df: DataFrame, names: Sequence[str] | None = None, exclude: Collection[str] = ()
) -> DataFrame:
    """Add `features`: numbers and arrays of numbers, put end to end as one `array<double>`.

    By default every such column that is not in `exclude` takes part, in table order.
    """
    dtypes = {field.name: field.dataType for field in df.schema}
    array_cols = {
        name for name, dtype in dtypes.items() if isinstance(dtype, ArrayType)
    }
    if names is None:
        names = [
            name
            for name, dtype in dtypes.items()
            if isinstance(
                dtype.elementType if name in array_cols else dtype, NumericType
            )
        ]
    feature_arrays = [
        (column(name) if name in array_cols else F.array(column(name))).cast(
            "array<double>"
        )
        for name in names
        if name not in exclude
    ]
    return df.withColumn("features", F.concat(*feature_arrays))
