"""Global row numbers and running totals without a single-partition window.

The table is sorted into range partitions of roughly equal size. Each partition is processed
independently, using one summary row per partition to account for the rows that precede it.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from fitloom.execution import materialize, run_concurrently
from fitloom.functions.columns import Columns, column, to_column_list, long_array
from fitloom.operators.joins import lookup_join

RANGE_ID_COLUMN = "_range"
RANGE_OFFSET_COLUMN = "_place"
# `monotonically_increasing_id` stores the row offset within its partition in the lower 33 bits.
RANGE_OFFSET_MASK = (1 << 33) - 1
# Up to this rank, Spark applies the per-group limit before the shuffle, so skewed groups are safe.
GROUP_LIMIT_PUSHDOWN = 1000


def range_partition_and_sort(df: DataFrame, order_by: Columns) -> DataFrame:
    """Range-partition and sort the rows, adding `RANGE_ID_COLUMN` and `RANGE_OFFSET_COLUMN`.

    Partition boundaries come from sampling, so the result is materialized to keep them stable.
    """
    sort_cols = to_column_list(order_by)
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    offset = F.monotonically_increasing_id().bitwiseAND(RANGE_OFFSET_MASK)
    return materialize(
        sorted_df.withColumns(
            {RANGE_ID_COLUMN: F.spark_partition_id(), RANGE_OFFSET_COLUMN: offset}
        )
    )


def _range_window() -> WindowSpec:
    return Window.partitionBy(RANGE_ID_COLUMN).orderBy(RANGE_OFFSET_COLUMN)


def _collect_range_summaries(
    sorted_df: DataFrame, aggregates: Mapping[str, Column]
) -> list[Row]:
    """Collect one summary row per non-empty range, in order (at most one per shuffle partition)."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return sorted(
        sorted_df.groupBy(RANGE_ID_COLUMN).agg(*agg_exprs).collect(),
        key=lambda row: row[RANGE_ID_COLUMN],
    )


def _lookup_by_range(summaries: Sequence[Row], values: Sequence[int]) -> Column:
    """Build a column that maps each row's range id to the corresponding entry in `values`."""
    by_range = {row[RANGE_ID_COLUMN]: value for row, value in zip(summaries, values)}
    lookup = [
        by_range.get(range_id, 0) for range_id in range(max(by_range, default=-1) + 1)
    ]
    return F.get(long_array(lookup), F.col(RANGE_ID_COLUMN))


def _total_before_range(summaries: Sequence[Row], name: str) -> Column:
    return _lookup_by_range(
        summaries, list(accumulate((row[name] for row in summaries), initial=0))
    )


def get_global_positions(sorted_df: DataFrame) -> tuple[Column, int]:
    """Return a zero-based global position column and the total row count.

    Expects the output of `range_partition_and_sort`.
    """
    sizes = _collect_range_summaries(sorted_df, {"rows": F.count("*")})
    return _total_before_range(sizes, "rows") + F.col(RANGE_OFFSET_COLUMN), sum(
        size.rows for size in sizes
    )


def with_running_totals(sorted_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add running totals to the output of `range_partition_and_sort`.

    `columns` maps each output column name to a source column of counts.
    """
    sums = _collect_range_summaries(
        sorted_df, {name: F.sum(source) for name, source in columns.items()}
    )
    running_window = _range_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sorted_df.withColumns(
        {
            name: _total_before_range(sums, name) + F.sum(source).over(running_window)
            for name, source in columns.items()
        }
    )


def with_lead_values(sorted_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add the next row's values to the output of `range_partition_and_sort`.

    `columns` maps each output column name to a source column of counts.
    """
    first_rows = _collect_range_summaries(
        sorted_df,
        {
            name: F.min_by(source, RANGE_OFFSET_COLUMN)
            for name, source in columns.items()
        },
    )
    return sorted_df.withColumns(
        {
            name: F.coalesce(
                F.lead(source).over(_range_window()),
                _lookup_by_range(first_rows, [row[name] for row in first_rows[1:]]),
            )
            for name, source in columns.items()
        }
    )


def with_row_number(
    df: DataFrame,
    order_by: Columns,
    name: str = "row_no",
    start: int = 0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers, restarting for each `by` group.

    Large groups span multiple range partitions, so they do not cause task skew.
    """
    sorted_df = range_partition_and_sort(df, [*by, *to_column_list(order_by)])
    position, _ = get_global_positions(sorted_df)
    numbered = sorted_df.withColumn(name, position).drop(
        RANGE_ID_COLUMN, RANGE_OFFSET_COLUMN
    )
    if not by:
        return numbered.withColumn(name, column(name) + start)
    group_starts = materialize(
        numbered.groupBy(*by).agg(F.min(column(name)).alias("_first"))
    )
    group_row_number = column(name) - F.col("_first") + start
    return (
        lookup_join(numbered, group_starts, by)
        .withColumn(name, group_row_number)
        .drop("_first")
    )


def top_n_rows(
    df: DataFrame,
    n: int,
    order_by: Columns,
    by: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Return the first `n` rows overall or per `by` group, numbered from 1."""
    if by and n <= GROUP_LIMIT_PUSHDOWN:
        window = Window.partitionBy(*by).orderBy(*to_column_list(order_by))
        numbered = df.withColumn(name, F.row_number().over(window))
    else:
        numbered = with_row_number(df, order_by, name, start=1, by=by)
    return numbered.filter(column(name) <= n).withColumn(
        name, column(name).cast("long")
    )


def positional_join(
    left: DataFrame,
    right: DataFrame,
    order_by: Columns,
    columns: Collection[str],
    by: Sequence[str] = (),
    name: str = "row_no",
    how: str = "left",
) -> DataFrame:
    """Join `columns` from `right` onto `left` by row number within each `by` group.

    Rows are matched by position rather than value. By default, unmatched left rows get nulls and
    unmatched right rows are dropped. The one-based row number is returned in the `name` column.
    """
    add_row_number = partial(
        with_row_number, order_by=order_by, name=name, start=1, by=by
    )
    left, right = run_concurrently(left.sparkSession, add_row_number, [left, right])
    return left.join(
        right.select(to_column_list([*by, name, *columns])), [*by, name], how
    )
