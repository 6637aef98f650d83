"""Test helpers for comparing results. Only floating-point values are compared with a tolerance."""

import csv
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def read_csv_parts(directory: Path) -> list[dict]:
    """Read the records from all CSV files in a directory, in filename order."""
    parts = sorted(directory.glob("*.csv"))
    return [
        row for part in parts for row in csv.DictReader(part.read_text().splitlines())
    ]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if isinstance(value, (str, int)) or hasattr(value, "year")
    ]
    return (
        exact_values,
        [round(value, 6) for value in row if isinstance(value, float)],
        repr(row),
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that `actual` and `expected` contain the same rows, ignoring order."""
    rows = (
        _to_tuples(actual)
        if isinstance(actual, pa.Table)
        else list(map(tuple, actual.collect()))
    )
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(rows, key=_sort_key), sorted(map(tuple, expected), key=_sort_key)
    ):
        assert _is_close(row, expected_row), f"{row} instead of {expected_row}"


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, scalar types and rows."""
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert pa.types.is_nested(field.type) or field.type == expected_field.type, (
            field,
            expected_field,
        )
    assert_rows_equal(actual, _to_tuples(expected))


def values(df: DataFrame, name: str, order_by: str = "id") -> list:
    """Collect one column as a list, sorted by `order_by`."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute the exact ROC AUC by comparing all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(differences).mean() + 1) / 2)


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def table(spark: SparkSession, items: Iterable, data_type: str = "double") -> DataFrame:
    """Create a DataFrame with the items in column `x` and their indices in column `id`."""
    return spark.createDataFrame(list(enumerate(items)), f"id long, x {data_type}")


def evaluate_expression(
    spark: SparkSession, expression: Column, items: Iterable, data_type: str = "double"
) -> list:
    """Evaluate an expression on column `x` for each item and return the results in order."""
    return values(
        table(spark, items, data_type).withColumn("result", expression), "result"
    )
