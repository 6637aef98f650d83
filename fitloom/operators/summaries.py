"""Summary statistics: value counts, column profiles, crosstabs and mosaic plots."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.execution import materialize
from fitloom.functions.columns import column
from fitloom.functions.numeric import finite_or_null
from fitloom.operators.cleaning import drop_missing
from fitloom.operators.encoding import fit_categories
from fitloom.operators.ordering import (
    range_partition_and_sort,
    with_row_number,
    with_running_totals,
)

# Sketches with 2**14 registers have a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def value_counts(df: DataFrame, name: str) -> DataFrame:
    """Return each non-missing value's count `n` and 1-based rank `place`, most frequent first."""
    counts = drop_missing(df, [name]).groupBy(column(name)).agg(F.count("*").alias("n"))
    return with_row_number(counts, [F.desc("n"), name], "place", start=1)


def distinct_values(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """List each distinct non-null `value` as a string per `column_name`, with exact `n_distinct`."""
    string_df = df.select(
        [column(name).cast("string").alias(name) for name in col_names]
    )
    unpivoted = string_df.unpivot([], None, "column_name", "value").filter(
        F.col("value").isNotNull()
    )
    values = unpivoted.distinct()
    distinct_counts = values.groupBy("column_name").agg(
        F.count("*").alias("n_distinct")
    )
    return values.join(F.broadcast(distinct_counts), "column_name")


def profile_columns(
    df: DataFrame,
    col_names: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute the `build_aggregates` expressions in one pass, with one row per `column_name`."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(expr.alias(alias) for alias, expr in build_aggregates(name).items()),
        )
        for name in col_names
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def column_summary(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Profile numeric columns: `n_rows`, plus `n_present`, `mean` and `maximum` of finite values."""

    def build_aggregates(name: str) -> dict[str, Column]:
        finite_value = finite_or_null(name).cast("double")
        return {
            "n_rows": F.count("*"),
            "n_present": F.count(finite_value),
            "mean": F.avg(finite_value),
            "maximum": F.max(finite_value),
        }

    return profile_columns(df, col_names, build_aggregates)


def estimate_distinct_counts(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return each column's non-null count `n_present` and HyperLogLog cardinality `estimate`."""

    def build_aggregates(name: str) -> dict[str, Column]:
        # Hash the values first: the sketch supports few types and ignores empty strings.
        hashed = F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        return {
            "n_present": F.count(column(name)),
            "estimate": F.hll_sketch_estimate(
                F.hll_sketch_agg(hashed, HLL_PRECISION_BITS)
            ),
        }

    return profile_columns(df, col_names, build_aggregates)


def _contingency_counts(
    df: DataFrame, group_col: str, pivot_col: str, labels: Mapping[object, str]
) -> DataFrame:
    filtered = df.filter(
        column(group_col).isNotNull() & column(pivot_col).isin(*labels)
    )
    counts = [
        F.count_if(column(pivot_col) == value).alias(f"n_{label}")
        for value, label in labels.items()
    ]
    return filtered.groupBy(column(group_col)).agg(
        *counts, F.count("*").alias("_row_total")
    )


def crosstab(
    df: DataFrame,
    group_col: str,
    pivot_col: str,
    labels: Mapping[object, str] | None = None,
) -> DataFrame:
    """Cross-tabulate `group_col` against the `pivot_col` values in `labels` (all by default).

    Returns counts `n_<label>` (0 for empty cells) and fractions of the grand total `share_<label>`.
    """
    if labels is None:
        labels = {
            value: str(value)
            for value in fit_categories(df, [pivot_col]).values[pivot_col]
        }
    counts = materialize(_contingency_counts(df, group_col, pivot_col, labels))
    total = counts.agg(F.sum("_row_total")).first()[0]
    shares = {
        f"share_{label}": column(f"n_{label}") / (total or 1)
        for label in labels.values()
    }
    return counts.withColumns(shares).drop("_row_total")


def mosaic_tiles(
    df: DataFrame, category_col: str, outcome_col: str, labels: Mapping[object, str]
) -> DataFrame:
    """Compute the tile layout of a mosaic plot that fills the unit square.

    Each `category` in `category_col` is a bar whose width is its fraction of the rows. Bars are
    split by `outcome_col` in the order of `labels`, which also names each `outcome`. `percent`
    is the tile's area as an integer percentage.
    """
    projected = df.select(
        column(category_col).cast("string").alias("category"), column(outcome_col)
    )
    bars = range_partition_and_sort(
        _contingency_counts(projected, "category", outcome_col, labels), "category"
    )
    total = bars.agg(F.sum("_row_total")).first()[0] or 1
    counts = [column(f"n_{label}") for label in labels.values()]
    tiles = [
        F.struct(
            F.lit(label).alias("outcome"),
            counts[i].alias("n"),
            sum(counts[:i], F.lit(0).cast("long")).alias("_below"),
        )
        for i, label in enumerate(labels.values())
    ]
    row_total = F.col("_row_total")
    return (
        with_running_totals(bars, {"_through": "_row_total"})
        .select("*", F.inline(F.array(*tiles)))
        .select(
            "category",
            "outcome",
            "n",
            ((F.col("_through") - row_total) / total).alias("x_offset"),
            (row_total / total).alias("width"),
            (F.col("_below") / row_total).alias("y_offset"),
            (F.col("n") / row_total).alias("height"),
            F.rint(100 * F.col("n") / total).cast("int").alias("percent"),
        )
    )
