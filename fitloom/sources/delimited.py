"""Readers for CSV and TSV files with a header row. Empty fields are read as null."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from fitloom.execution import materialize
from fitloom.functions.columns import column, to_column_list
from fitloom.operators.summaries import profile_columns
from fitloom.sources.sinks import write_table

RAW_RECORD_COLUMN = "raw_record"
# The last three options match Python's NaN and infinity literals. Java's are still accepted.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}


def _build_reader(
    spark: SparkSession, schema: StructType | str | None, **options
) -> DataFrameReader:
    reader = spark.read.options(**(CSV_OPTIONS | options))
    if schema is None:
        return reader.option("inferSchema", True)
    return reader.schema(schema).option("enforceSchema", False)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files that escape quotes inside quoted fields by doubling them.

    Without a schema, type inference takes an extra pass over the data. With one, each header is
    validated against it and a malformed field fails the job. `multi_line` allows line breaks in
    quoted fields, but makes files non-splittable, so each is read by a single task.
    """
    return _build_reader(spark, schema, multiLine=multi_line).csv(path)


def read_tsv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    quoted: bool = True,
) -> DataFrame:
    """Read TSV files. If `quoted` is false, quotes and backslashes are read literally."""
    return _build_reader(spark, schema, sep="\t", quote='"' if quoted else "").csv(path)


def read_header(spark: SparkSession, path: str, separator: str = ",") -> list[str]:
    """Return the column names of a delimited file, verbatim."""
    return spark.read.csv(path, header=True, sep=separator).columns


def read_csv_with_quarantine(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    quarantine_dir: str,
    multi_line: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the valid and malformed CSV records, writing the latter to `quarantine_dir`.

    Malformed records keep any fields that parsed, plus their original text in `raw_record`.
    """
    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    permissive_schema = StructType(
        [*declared_schema, StructField(RAW_RECORD_COLUMN, StringType())]
    )
    reader = _build_reader(
        spark,
        permissive_schema,
        multiLine=multi_line,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=RAW_RECORD_COLUMN,
    )
    # Column pruning skips validation of unselected fields, so materialize to parse them all once.
    records = materialize(reader.csv(path))
    is_valid = F.col(RAW_RECORD_COLUMN).isNull()
    return records.filter(is_valid).drop(RAW_RECORD_COLUMN), write_table(
        records.filter(~is_valid), quarantine_dir
    )


def _classify_type(data_type: DataType) -> str:
    is_integral_decimal = isinstance(data_type, DecimalType) and data_type.scale == 0
    if is_integral_decimal or isinstance(data_type, IntegralType):
        return "integer"
    return "float" if isinstance(data_type, NumericType) else "text"


def describe_csv(spark: SparkSession, path: str) -> DataFrame:
    """Profile a CSV file with no declared schema so it can be inspected before loading.

    Returns one row per `column_name`, with its `column_no`, inferred `kind` ('integer', 'float'
    or 'text'), `n_rows` and `n_missing`.
    """
    df = read_csv(spark, path)

    def build_metrics(name: str) -> dict:
        return {
            "column_no": F.lit(df.columns.index(name)),
            "kind": F.lit(_classify_type(df.schema[name].dataType)),
            "n_rows": F.count("*"),
            "n_missing": F.count_if(column(name).isNull()),
        }

    return profile_columns(df, df.columns, build_metrics)


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip whitespace around column names, as left by headers like `a, b, c`."""
    columns = to_column_list(df.columns)
    return df.select(
        [col.alias(name.strip()) for col, name in zip(columns, df.columns)]
    )
