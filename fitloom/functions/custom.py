"""Support for applying user-defined Python functions to column values."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from fitloom.functions.columns import ColumnOrName, column


def map_values(
    value: ColumnOrName,
    func: Callable,
    return_type: DataType | str,
    skip_nulls: bool = True,
) -> Column:
    """Apply `func` to each value using an Arrow-optimized Python UDF.

    `func` may return a scalar or a list, matching `return_type`. Nulls are passed through without
    calling `func` unless `skip_nulls` is False.
    """

    def apply_func(item):
        return None if item is None and skip_nulls else func(item)

    return F.udf(apply_func, return_type, useArrow=True)(column(value))
