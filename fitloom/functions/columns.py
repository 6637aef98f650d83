"""Ways to name columns and to state constants."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

ColumnOrName = Column | str
Columns = ColumnOrName | Sequence[ColumnOrName]


def quote_identifier(name: str) -> str:
    """A verbatim name, which may hold dots, spaces or backticks, as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """A column by its verbatim name."""
    return value if isinstance(value, Column) else F.col(quote_identifier(value))


def to_column_list(values: Columns) -> list[Column]:
    """One column or several, as a list."""
    if isinstance(values, (Column, str)):
        return [column(values)]
    return [column(value) for value in values]


def typed_literal(value: object, kind: DataType) -> Column:
    """A collected value as a constant of the type it came from."""
    # As a datetime, a wall-clock time would be shifted from this machine's zone to the session's.
    as_text = value is not None and isinstance(kind, TimestampNTZType)
    return F.lit(str(value) if as_text else value).cast(kind)


def long_array(values: Iterable[int]) -> Column:
    """A constant `array<bigint>`, handed to the JVM in one call however long it is."""
    items = ", ".join(f"{int(value)}L" for value in values)
    return F.expr(f"cast(array({items}) as array<bigint>)")


def seeded_hash(key: Columns, seed: int) -> Column:
    """A random-looking `bigint` fixed by seed and key, whatever the partitioning or retries."""
    return F.xxhash64(F.lit(seed), *to_column_list(key))
