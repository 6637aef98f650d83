"""Two-dimensional histograms that summarize a scatter plot in a size bounded by the grid."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import ColumnOrName, column
from fitloom.functions.numeric import finite_or_null


@dataclass(frozen=True)
class Axis:
    """An axis of equal-width cells from `low` to `high`, both inclusive.

    Values are rounded to `decimals` places and scaled to integers, so floating-point error never
    assigns a boundary value to the wrong cell.
    """

    low: float
    high: float
    cells: int = 100
    decimals: int = 0

    def cell(self, value: ColumnOrName) -> Column:
        """Return the 0-based cell index, or null if out of range. The last cell includes `high`."""
        scale = 10**self.decimals
        low = round(self.low * scale)
        high = round(self.high * scale)
        scaled = column(value).cast("double") * scale
        rounded = F.signum(scaled) * F.floor(F.abs(scaled) + 0.5)
        index = F.floor((rounded - low) * self.cells / (high - low))
        return F.when(
            rounded.between(low, high),
            F.least(index, F.lit(self.cells - 1)).cast("int"),
        )


def unbounded_cell_index(value: ColumnOrName, width: float) -> Column:
    """Return the cell index on an unbounded axis where cell 0 starts at 0, or null if missing."""
    return F.floor(finite_or_null(value) / width)


def density_grid(
    df: DataFrame, cells: Mapping[str, Column], counts: Sequence[Column] | None = None
) -> DataFrame:
    """Count the rows in each non-empty cell as `n`, or compute the aggregates in `counts`.

    Rows with a null coordinate are dropped. Also supports streaming DataFrames.
    """
    binned_df = df.withColumns(dict(cells)).dropna(subset=list(cells))
    return binned_df.groupBy(*cells).agg(*(counts or [F.count("*").alias("n")]))


def density_grids(
    df: DataFrame,
    name: str,
    grids: Mapping[str, Mapping[str, Column]],
    counts: Sequence[Column] | None = None,
) -> DataFrame:
    """Compute several grids with the same axis names in one pass, identified by column `name`."""
    points = [
        F.struct(
            F.lit(grid_name).alias(name),
            *(cell.alias(axis) for axis, cell in cells.items())
        )
        for grid_name, cells in grids.items()
    ]
    axes = [name, *next(iter(grids.values()))]
    exploded_df = df.withColumn("_point", F.explode(F.array(*points)))
    return density_grid(
        exploded_df, {axis: F.col("_point")[axis] for axis in axes}, counts
    )
