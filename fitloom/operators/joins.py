"""Joins that keep partitions balanced when join keys are skewed.

All except `anti_join` are null-safe: a null key matches a null key.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from fitloom.execution import materialize
from fitloom.functions.columns import column, to_column_list, quote_identifier

BROADCAST_THRESHOLD_BYTES = 64 << 20
ROWS_PER_TASK = 1_000_000
# In a many-to-many join, a task's output can be quadratic in its input rows.
REPEATS_PER_TASK = 5000
# Only this many of the most skewed keys are salted; adaptive query execution handles the rest.
MAX_SALTED_KEYS = 10_000
SAMPLED_ROWS_PER_TASK = 100
SLOT_BYTES = 8


def _variable_size_exprs(expr: str, dtype: DataType) -> Iterator[str]:
    """Yield SQL expressions for the bytes a value uses beyond its fixed-width slot."""
    if isinstance(dtype, (StringType, BinaryType)):
        yield f"octet_length({expr})"
    elif isinstance(dtype, StructType):
        yield str(SLOT_BYTES * len(dtype))
        for field in dtype:
            yield from _variable_size_exprs(
                f"{expr}.{quote_identifier(field.name)}", field.dataType
            )
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        yield f"{SLOT_BYTES} * array_size({expr})"
    elif isinstance(dtype, (ArrayType, MapType)):
        yield f"octet_length(to_json({expr}))"


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size by scanning the rows instead of using plan statistics."""
    sums = [f"sum({size})" for size in _variable_size_exprs("whole", df.schema)]
    return sum(
        filter(None, df.selectExpr("struct(*) AS whole").selectExpr(*sums).first())
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe inner or left join on shared key columns, which appear once in the result."""
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    conditions = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _find_skewed_keys(df: DataFrame, key_hash: Column, rows_per_task: int) -> DataFrame:
    """Return the hashes of keys with too many rows for one task, and how many tasks each needs."""
    fraction = min(1.0, SAMPLED_ROWS_PER_TASK / rows_per_task)
    return materialize(
        df.sample(fraction, seed=0)
        .groupBy(key_hash.alias("_key_hash"))
        .agg(F.ceil(F.count("*") / (fraction * rows_per_task)).alias("_tasks"))
        .filter(F.col("_tasks") > 1)
        .orderBy(F.desc("_tasks"))
        .limit(MAX_SALTED_KEYS)
    )


def _salt_skewed_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    skewed_keys: DataFrame,
    key_hash: Column,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed keys in `skewed_df` and replicate matching `other_df` rows for every salt."""

    def with_task_counts(df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(skewed_keys), key_hash == F.col("_key_hash"), "left"
        ).drop("_key_hash")

    n_tasks = F.coalesce("_tasks", F.lit(1))
    # Salting by position spreads even identical rows; the checkpoint keeps salts stable on retry.
    salted_df = with_task_counts(materialize(skewed_df)).withColumn(
        salt_col, F.monotonically_increasing_id() % n_tasks
    )
    replicated_df = with_task_counts(other_df).withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_tasks - 1))
    )
    return salted_df.drop("_tasks"), replicated_df.drop("_tasks")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run an inner or left shuffle join, salting skewed keys across several tasks.

    Skewed keys are detected by sampling, which affects only partitioning, never the join result.
    """
    # Hashes depend on the data type, so cast both sides' keys to the common type the join will use.
    key_schema = (
        left.select(to_column_list(keys))
        .union(right.select(to_column_list(keys)))
        .schema
    )
    key_hash = F.xxhash64(*(column(key.name).cast(key.dataType) for key in key_schema))
    salt_cols = []
    left_skewed_keys = _find_skewed_keys(left, key_hash, rows_per_task)
    right_skewed_keys = (
        _find_skewed_keys(right, key_hash, rows_per_task) if how == "inner" else None
    )
    if not left_skewed_keys.isEmpty():
        left, right = _salt_skewed_keys(
            left, right, left_skewed_keys, key_hash, "_left_salt"
        )
        salt_cols.append("_left_salt")
    if right_skewed_keys is not None and not right_skewed_keys.isEmpty():
        right, left = _salt_skewed_keys(
            right, left, right_skewed_keys, key_hash, "_right_salt"
        )
        salt_cols.append("_right_salt")
    # With the hash as the first join key, the sort resolves nearly every comparison on one number.
    left = left.withColumn("_hash", key_hash)
    right = right.withColumn("_hash", key_hash)
    return null_safe_join(left, right, ["_hash", *keys, *salt_cols], how).drop(
        "_hash", *salt_cols
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Enrich `df` with the columns of `lookup_df`, which must have one row per key.

    The lookup table is scanned first to estimate its size, so it should be stored or materialized.
    It is broadcast if small enough; otherwise a shuffle join salts the skewed keys of `df`.
    """
    if estimate_size_bytes(lookup_df) <= broadcast_bytes:
        return null_safe_join(df, F.broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, how)


def natural_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on all shared columns. Duplicate keys produce one row per matching pair."""
    shared_cols = [name for name in left.columns if name in right.columns]
    if not shared_cols:
        raise ValueError("A natural join needs at least one shared column.")
    return salted_join(left, right, shared_cols, rows_per_task=REPEATS_PER_TASK)


def anti_join(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose unique key does not occur in `excluded_df`."""
    return df.join(excluded_df.select(column(key)), key, "left_anti")
