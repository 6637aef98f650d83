"""Loaders for the jobs' input tables, from Parquet or raw source files.

A data folder contains each table either as `NAME.parquet` or in its raw format:

    taxi_trips/, taxi_fares/                        folders of numbered CSV files
    passengers.csv, passengers_to_score.csv         quoted CSV
    cars.csv                                        CSV in which ? marks a missing value
    digits.csv, digits_to_score.csv                 CSV with one column per pixel
    reviews.tsv, reviews_unlabelled.tsv,
    reviews_to_score.tsv                            TSV, read with quoting disabled
    word_vectors.txt                                one word and its vector per line
    stop_words.txt                                  one word per line

A `.csv` or `.tsv` path may also be a folder of such files. Parquet and raw inputs yield the same
columns. Two session settings, both false by default, control how all jobs parse raw files:

    spark.fitloom.quotedReviews                     review fields use CSV-style quoting
    spark.fitloom.singleLinePassengers              passenger fields contain no line breaks, so
                                                    a file can be split across tasks
"""

from collections.abc import Callable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.execution import collect_at_most, run_concurrently
from fitloom.functions.columns import to_column_list
from fitloom.functions.text import strip_quotes
from fitloom.operators.cleaning import append_tables
from fitloom.sources import layouts
from fitloom.sources.delimited import (
    read_csv,
    read_csv_with_quarantine,
    read_header,
    read_tsv,
)
from fitloom.sources.files import exists
from fitloom.sources.folders import (
    list_numbered_files,
    join_by_line_number,
    read_csv_folder,
    with_line_id,
    with_line_numbers,
)
from fitloom.sources.word_vectors import parse_word_vectors

MAX_STOP_WORDS = 20_000
QUOTED_REVIEWS_KEY = "spark.fitloom.quotedReviews"
SINGLE_LINE_PASSENGERS_KEY = "spark.fitloom.singleLinePassengers"


def _is_enabled(spark: SparkSession, config_key: str) -> bool:
    return spark.conf.get(config_key, "false").lower() == "true"


def _read_with_line_ids(
    spark: SparkSession,
    path: str,
    suffix: str,
    read_fn: Callable[[list[str], list[str]], DataFrame],
) -> DataFrame:
    """Read files with `read_fn(paths, header)`, deriving `line_id` from row position if missing."""
    files = list_numbered_files(spark, path, suffix)
    paths = list(files.values())
    scan = read_fn(
        paths, read_header(spark, paths[0], "\t" if suffix == ".tsv" else ",")
    )
    if "line_id" in scan.columns:
        return scan
    return with_line_id(with_line_numbers(scan, files)).drop("file_no")


def _normalize_passenger_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*map(str.lower, df.columns)).withColumnRenamed(
        "passengerid", "passenger_id"
    )


def read_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of trip files as the `taxi_trips` table."""
    return with_line_id(
        read_csv_folder(spark, folder, layouts.TRIP_COLUMNS, paired=True)
    )


def read_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of fare files as the `taxi_fares` table; a fare shares its trip's `line_id`."""
    return with_line_id(
        read_csv_folder(spark, folder, layouts.FARE_COLUMNS, paired=True)
    )


def read_paired_taxi_folders(
    spark: SparkSession,
    trip_folder: str,
    fare_folder: str,
    max_files: int | None = None,
    max_lines: int | None = None,
) -> DataFrame:
    """Read trips and left join the fare payment columns on file and line number.

    Omits `medallion` and `hack_license`. Trips with no matching fare get null payment columns.
    """
    trip_columns = {
        name: data_type
        for name, data_type in layouts.TRIP_COLUMNS.items()
        if name not in ("medallion", "hack_license")
    }
    fare_columns = {
        name: layouts.FARE_COLUMNS[name] for name in layouts.PAYMENT_COLUMNS
    }
    trips, fares = run_concurrently(
        spark,
        lambda source: read_csv_folder(
            spark, *source, max_files, max_lines, paired=True
        ),
        [(trip_folder, trip_columns), (fare_folder, fare_columns)],
    )
    return join_by_line_number(trips, fares, layouts.PAYMENT_COLUMNS)


def read_passengers(spark: SparkSession, path: str) -> DataFrame:
    """Read a labelled or unlabelled passenger CSV file. A malformed field fails the job."""
    schema = layouts.build_schema(layouts.PASSENGER_COLUMNS, read_header(spark, path))
    multi_line = not _is_enabled(spark, SINGLE_LINE_PASSENGERS_KEY)
    return _normalize_passenger_columns(read_csv(spark, path, schema, multi_line))


def validate_passengers(
    spark: SparkSession, path: str, quarantine_dir: str
) -> DataFrame:
    """Validate a passenger CSV file against its schema, adding an `accepted` flag to each record.

    Malformed records are written to `quarantine_dir`. In the result they keep only
    `passenger_id`; their other data columns are null.
    """
    schema = layouts.build_schema(layouts.PASSENGER_COLUMNS, read_header(spark, path))
    multi_line = not _is_enabled(spark, SINGLE_LINE_PASSENGERS_KEY)
    accepted_df, rejected_df = map(
        _normalize_passenger_columns,
        read_csv_with_quarantine(spark, path, schema, quarantine_dir, multi_line),
    )
    return rejected_df.select(
        "passenger_id", F.lit(False).alias("accepted")
    ).unionByName(
        accepted_df.withColumn("accepted", F.lit(True)), allowMissingColumns=True
    )


def read_cars(spark: SparkSession, path: str) -> DataFrame:
    """Read a car CSV file, treating `?` as null."""

    def read_as_strings(paths: list[str], header: list[str]) -> DataFrame:
        return read_csv(spark, paths, layouts.build_schema({}, header))

    typed_columns = [
        F.nullif(name, F.lit("?")).cast(data_type).alias(name)
        for name, data_type in layouts.CAR_COLUMNS.items()
    ]
    lines = _read_with_line_ids(spark, path, ".csv", read_as_strings)
    return lines.select(F.col("line_id").cast("long"), *typed_columns)


def read_digits(spark: SparkSession, path: str) -> DataFrame:
    """Read an image CSV file, packing all columns except `line_id` and `label` into `pixels`."""

    def read_as_integers(paths: list[str], header: list[str]) -> DataFrame:
        column_types = dict.fromkeys(header, "int") | layouts.LINE_COLUMNS
        return read_csv(spark, paths, layouts.build_schema(column_types, header))

    lines = _read_with_line_ids(spark, path, ".csv", read_as_integers)
    non_pixel_columns = [name for name in ("line_id", "label") if name in lines.columns]
    pixels = F.array(
        to_column_list(
            [name for name in lines.columns if name not in non_pixel_columns]
        )
    )
    return lines.select(*non_pixel_columns, pixels.alias("pixels"))


def read_reviews(
    spark: SparkSession, path: str, quoted: bool | None = None
) -> DataFrame:
    """Read a labelled or unlabelled review TSV file. If `quoted` is false, quotes are literal.

    `quoted` defaults to the `spark.fitloom.quotedReviews` session setting.
    """
    quoted = _is_enabled(spark, QUOTED_REVIEWS_KEY) if quoted is None else quoted

    def read_files(paths: list[str], header: list[str]) -> DataFrame:
        return read_tsv(
            spark, paths, layouts.build_schema(layouts.REVIEW_COLUMNS, header), quoted
        )

    return _read_with_line_ids(spark, path, ".tsv", read_files)


def read_raw_and_quoted_reviews(
    spark: SparkSession, raw_path: str, quoted_path: str
) -> DataFrame:
    """Union an unquoted and a quoted review file, each with `line_id`, tagged by `read_mode`.

    `clean_id` is the ID with quotes stripped, so it matches across both files.
    """
    schema = layouts.build_schema(layouts.REVIEW_COLUMNS)
    reviews_by_mode = {
        "raw": read_tsv(spark, raw_path, schema, quoted=False),
        "quoted": read_tsv(spark, quoted_path, schema, quoted=True),
    }
    return append_tables(reviews_by_mode, "read_mode").select(
        "read_mode",
        "line_id",
        "id",
        strip_quotes("id").alias("clean_id"),
        "sentiment",
        "review",
    )


def _read_pretrained_vectors(spark: SparkSession, path: str) -> DataFrame:
    lines = parse_word_vectors(spark, path, layouts.PRETRAINED_VECTOR_SIZE)
    return lines.filter(F.col("vector").isNotNull()).select("word", "vector")


def _read_word_list(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).toDF("word")


RAW_FORMATS = {
    "taxi_trips": ("", read_trips),
    "taxi_fares": ("", read_fares),
    "passengers": (".csv", read_passengers),
    "passengers_to_score": (".csv", read_passengers),
    "cars": (".csv", read_cars),
    "digits": (".csv", read_digits),
    "digits_to_score": (".csv", read_digits),
    "reviews": (".tsv", read_reviews),
    "reviews_unlabelled": (".tsv", read_reviews),
    "reviews_to_score": (".tsv", read_reviews),
    "word_vectors": (".txt", _read_pretrained_vectors),
    "stop_words": (".txt", _read_word_list),
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table `name` from `data_dir` as Parquet, falling back to its raw format."""
    base_path = f"{data_dir.rstrip('/')}/{name}"
    if exists(spark, f"{base_path}.parquet"):
        return spark.read.parquet(f"{base_path}.parquet")
    suffix, read_fn = RAW_FORMATS[name]
    if not exists(spark, base_path + suffix):
        raise FileNotFoundError(
            f"{data_dir} holds neither {name}.parquet nor {name}{suffix}"
        )
    return read_fn(spark, base_path + suffix)


def load_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Load stop words from `data_dir`, falling back to Spark's default English list."""
    try:
        words = load_table(spark, data_dir, "stop_words").select("word").dropna()
    except FileNotFoundError:
        return StopWordsRemover.loadDefaultStopWords("english")
    return sorted(
        row.word for row in collect_at_most(words, MAX_STOP_WORDS, "stop words")
    )
