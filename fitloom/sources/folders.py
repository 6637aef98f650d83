"""Readers for files, and folders of files, in which line order is significant.

Line numbers are computed without sorting the data: lines are counted within each input split,
then offset using a small table of per-split line counts.
"""

import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.execution import materialize, create_small_dataframe
from fitloom.functions.columns import to_column_list
from fitloom.operators.joins import lookup_join
from fitloom.sources.delimited import read_csv, read_header, trim_column_names
from fitloom.sources.files import list_entries
from fitloom.sources.layouts import build_schema

# A 64-bit line_id fits 100 billion lines per file and file numbers as large as 20991231.
MAX_LINES_PER_FILE = 10**11
MAX_FILE_NUMBER = 2**63 // MAX_LINES_PER_FILE - 1


def _parse_file_number(name: str) -> int | None:
    """Concatenate the numbers in a file name: `trip_data_12.csv` -> 12, `2021_1.csv` -> 202101."""
    first, *rest = re.findall(r"(?:^-)?[0-9]+", name) or [None]
    if first is None:
        return None
    file_no = int("".join([first, *(digits.zfill(2) for digits in rest)]))
    return None if rest and abs(file_no) > MAX_FILE_NUMBER else file_no


def list_numbered_files(
    spark: SparkSession, path: str, suffix: str = ".csv", paired: bool = False
) -> dict[int, str]:
    """Map file numbers to paths for a folder's top-level files ending in `suffix`.

    `path` may also be a single file. Numbers are parsed from file names. If any are missing or
    duplicated, files are numbered from 1 in name order. That fallback raises ValueError when
    multiple files are to be `paired` with another folder's, since one missing file would
    misalign all later ones.
    """
    files = [
        entry
        for entry in list_entries(spark, path)
        if entry.is_file
        and entry.name.endswith(suffix)
        and not entry.name.startswith(("_", "."))
    ]
    if not files:
        raise FileNotFoundError(f"No {suffix} files at {path}")
    paths_by_number = {_parse_file_number(entry.name): entry.path for entry in files}
    if len(paths_by_number) == len(files) and None not in paths_by_number:
        return dict(sorted(paths_by_number.items()))
    if paired and len(files) > 1:
        raise ValueError(
            f"To be paired, the files in {path} need distinct numbers in their names."
        )
    return {file_no: entry.path for file_no, entry in enumerate(files, start=1)}


def with_line_numbers(scan: DataFrame, files: Mapping[int, str]) -> DataFrame:
    """Add `file_no` and a 1-based, per-file `line_no` to an unfiltered scan of `files`."""
    numbers_by_name = {
        path.rsplit("/", 1)[-1]: file_no for file_no, path in files.items()
    }
    file_names = [urlsplit(uri).path.rsplit("/", 1)[-1] for uri in scan.inputFiles()]
    file_numbers = create_small_dataframe(
        scan.sparkSession,
        [(name, numbers_by_name[unquote(name)]) for name in file_names],
        "_file string, file_no long",
    )
    # IDs are consecutive within a split; checkpoint them so they stay stable across retries.
    lines = materialize(
        scan.select(
            "*",
            F.col("_metadata.file_name").alias("_file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_counter"),
        )
    )
    cumulative_lines = F.sum("_lines").over(
        Window.partitionBy("_file").orderBy("_split")
    )
    offset = cumulative_lines - F.col("_lines") - F.col("_first") + 1
    split_offsets = materialize(
        lines.groupBy("_file", "_split")
        .agg(F.count("*").alias("_lines"), F.min("_counter").alias("_first"))
        .select("_file", "_split", offset.alias("_shift"))
        .join(file_numbers, "_file")
    )
    return (
        lookup_join(lines, split_offsets, ["_file", "_split"])
        .withColumn("line_no", F.col("_counter") + F.col("_shift"))
        .drop("_file", "_split", "_counter", "_shift")
    )


def with_line_id(lines: DataFrame) -> DataFrame:
    """Replace `line_no` with a `line_id` that is unique across files and increases in file order."""
    line_id = F.col("file_no") * MAX_LINES_PER_FILE + F.col("line_no")
    return lines.select(line_id.alias("line_id"), "*").drop("line_no")


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    column_types: Mapping[str, str],
    max_files: int | None = None,
    max_lines: int | None = None,
    paired: bool = False,
) -> DataFrame:
    """Read a folder's top-level `.csv` files, adding `file_no` and `line_no`.

    Columns are matched to `column_types` by name, ignoring whitespace around header names;
    other columns are not parsed. `max_files` and `max_lines` limit the result to the first files
    and the first lines of each.
    """
    files = dict(
        list(list_numbered_files(spark, folder, paired=paired).items())[:max_files]
    )
    paths = list(files.values())
    header = read_header(spark, paths[0])
    if missing_columns := sorted(set(column_types) - {name.strip() for name in header}):
        raise ValueError(f"{paths[0]} lacks the columns {missing_columns}")
    selected_columns = to_column_list(
        [name for name in header if name.strip() in column_types]
    )
    scan = read_csv(spark, paths, build_schema(column_types, header)).select(
        selected_columns
    )
    lines = trim_column_names(with_line_numbers(scan, files))
    return lines if max_lines is None else lines.filter(F.col("line_no") <= max_lines)


def join_by_line_number(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join `columns` from `right` on `file_no` and `line_no`."""
    join_keys = ["file_no", "line_no"]
    return left.join(right.select(*join_keys, *columns), join_keys, "left")
