"""Jobs on raw trip and fare records: previews, joins, alignment audits and outlier filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numeric import finite_or_null
from fitloom.operators.cleaning import append_tables, split_outliers
from fitloom.operators.joins import anti_join, natural_join
from fitloom.operators.ordering import top_n_rows, positional_join
from fitloom.sources.layouts import JOURNEY_COLUMNS
from fitloom.sources.tables import load_table


def file_heads(
    df: DataFrame, max_lines: int, max_files: int | None = None
) -> DataFrame:
    """Return the first `max_lines` rows per file, with a 1-based `line_no`.

    If `max_files` is set, only the first `max_files` files are included.
    """
    if max_files is not None:
        first_files = (
            df.select("file_no").distinct().orderBy("file_no").limit(max_files)
        )
        (max_file_no,) = first_files.agg(F.max("file_no")).first()
        df = df.filter(F.col("file_no") <= F.lit(max_file_no))
    return top_n_rows(df, max_lines, "line_id", by=["file_no"], name="line_no")


def trip_file_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first million rows of the first trip file and the first 50 of every file."""
    trips = load_table(spark, data_dir, "taxi_trips")
    trips = trips.select("line_id", "file_no", "medallion", "pickup_datetime")
    extracts = {
        "first_file": file_heads(trips, max_lines=1_000_000, max_files=1),
        "preview": file_heads(trips, max_lines=50),
    }
    return append_tables(extracts, "setting").select(
        "setting", "line_id", "file_no", "line_no", "medallion", "pickup_datetime"
    )


def trip_fare_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per file where the trip and fare journey keys differ.

    A positional join is valid only while both files stay aligned; this shows where they diverge.
    """

    def load_journey_keys(table: str, alias: str) -> DataFrame:
        df = load_table(spark, data_dir, table)
        return df.select("file_no", "line_id", F.struct(*JOURNEY_COLUMNS).alias(alias))

    trips = load_journey_keys("taxi_trips", "trip")
    fares = load_journey_keys("taxi_fares", "fare")
    joined = positional_join(
        trips, fares, "line_id", ["fare"], by=["file_no"], how="full"
    )
    # Null struct fields compare equal; for an unmatched row, the comparison evaluates to null.
    mismatch_row_no = F.when(F.col("trip") != F.col("fare"), F.col("row_no"))
    return joined.groupBy("file_no").agg(
        F.count("trip").alias("n_trips"),
        F.count("fare").alias("n_fares"),
        F.least(F.count("trip"), F.count("fare")).alias("n_pairs"),
        F.count(mismatch_row_no).alias("n_mismatched"),
        F.min(mismatch_row_no).alias("first_mismatch"),
    )


def trip_fare_natural_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trips to fares on cab, licence, vendor and pickup time instead of row position."""

    def load_join_input(table: str, id_alias: str, measure: str) -> DataFrame:
        return load_table(spark, data_dir, table).select(
            *JOURNEY_COLUMNS,
            F.col("line_id").alias(id_alias),
            finite_or_null(measure).alias(measure),
        )

    return natural_join(
        load_join_input("taxi_trips", "trip_line_id", "trip_distance"),
        load_join_input("taxi_fares", "fare_line_id", "total_amount"),
    ).select(
        "trip_line_id", "fare_line_id", "medallion", "trip_distance", "total_amount"
    )


def fare_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fares whose amount is missing or within two standard deviations of the mean."""
    fares = load_table(spark, data_dir, "taxi_fares")
    inliers, _ = split_outliers(fares, "fare_amount")
    return inliers.select(
        "line_id", finite_or_null("fare_amount").alias("fare_amount"), "z"
    )


def trips_without_outlier_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out trips whose fare total is more than two standard deviations from the mean."""
    _, outliers = split_outliers(
        load_table(spark, data_dir, "taxi_fares"), "total_amount"
    )
    trips = load_table(spark, data_dir, "taxi_trips")
    filtered_trips = anti_join(trips, outliers, "line_id")
    return filtered_trips.select("line_id", "medallion", "trip_time_in_secs")
