"""Convert raw files to Parquet once, so downstream jobs read only the columns they need."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.execution import run_concurrently, create_small_dataframe
from fitloom.sources.files import exists
from fitloom.sources.sinks import write_table
from fitloom.sources.tables import RAW_FORMATS


def ingest_raw_files(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write each raw input in `data_dir` as a Parquet table and return the row counts.

    `output_dir` can then be used as the `data_dir` of any other job.
    """
    paths = {
        table: f"{data_dir}/{table}{suffix}"
        for table, (suffix, _) in RAW_FORMATS.items()
    }

    def ingest_table(table: str) -> tuple[str, int]:
        _, reader = RAW_FORMATS[table]
        written_df = write_table(
            reader(spark, paths[table]), f"{output_dir}/{table}.parquet"
        )
        return table, written_df.count()

    available_tables = [table for table, path in paths.items() if exists(spark, path)]
    return create_small_dataframe(
        spark,
        run_concurrently(spark, ingest_table, available_tables),
        "name string, n_rows long",
    )
