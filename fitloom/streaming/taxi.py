"""Ride features and pickup counts from streams of trips and fares."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fitloom.execution import materialize
from fitloom.functions.dates import parse_timestamp
from fitloom.operators.density import density_grid
from fitloom.plans.taxi.profiles import map_grid_cells
from fitloom.plans.taxi.rides import (
    FEATURES,
    TRIP_MEASURES,
    select_feature_columns,
    label_rides,
)
from fitloom.sources.sinks import read_upserted, upsert
from fitloom.streaming.batches import append_batch, read_batches, start_batches
from fitloom.streaming.state import JoinBuffer

FARE_MEASURES = ("payment_type", "fare_amount", "tip_amount")
FEATURE_SCHEMA = "line_id long, tipped int, " + ", ".join(
    f"{name} {'int' if name == 'passenger_count' else 'double'}" for name in FEATURES
)
DENSITY_KEY = ("pickup_date", "lat_cell", "lon_cell")
DENSITY_SCHEMA = "pickup_date date, lat_cell int, lon_cell int, n long, month int"


def start_ride_features(
    trips: DataFrame, fares: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends a ride's features once both its trip and fare have arrived.

    Either side may arrive first, with unbounded delay, so a stream-stream join would have to keep
    every row in state indefinitely. Because the join is one-to-one, this query buffers only
    unmatched rows, and each batch reads and rewrites only the buckets covering its join keys.
    """
    events = trips.select(
        "line_id", F.struct(*TRIP_MEASURES).alias("trip")
    ).unionByName(
        fares.select("line_id", F.struct(*FARE_MEASURES).alias("fare")),
        allowMissingColumns=True,
    )

    def join_batch(batch_df: DataFrame, batch_no: int) -> None:
        agg_exprs = [
            F.any_value(side, ignoreNulls=True).alias(side) for side in ("trip", "fare")
        ]
        # The batch is used twice, so persist it to avoid rereading its source files.
        batch_df.persist(StorageLevel.DISK_ONLY)
        try:
            buffer = JoinBuffer(f"{folder}/waiting", batch_df, "line_id", batch_no)
            merged_df = materialize(
                batch_df.union(buffer.rows).groupBy("line_id").agg(*agg_exprs)
            )
        finally:
            batch_df.unpersist()
        is_matched = F.col("trip").isNotNull() & F.col("fare").isNotNull()
        rides = label_rides(
            merged_df.filter(is_matched).select("line_id", "trip.*", "fare.*")
        )
        append_batch(select_feature_columns(rides), f"{folder}/features", batch_no)
        buffer.replace(merged_df.filter(~is_matched))

    return start_batches(events, join_batch, folder, interval)


def read_ride_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feature table written to `folder` by `start_ride_features`."""
    return read_batches(spark, f"{folder}/features", FEATURE_SCHEMA)


def start_pickup_density(
    trips: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains daily pickup counts on a 10x10 grid of the city.

    No watermark is set, so late trips are still counted under their pickup date. The state stays
    small because there are at most 100 counts per day.
    """
    pickup_date = parse_timestamp("pickup_datetime").cast("date")
    cells = {"pickup_date": pickup_date, **map_grid_cells("pickup", cells=10)}
    month = F.year("pickup_date") * 100 + F.month("pickup_date")

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        upsert(
            updates_df.withColumn("month", month),
            f"{folder}/density",
            DENSITY_KEY,
            "month",
        )

    return start_batches(
        density_grid(trips, cells), upsert_batch, folder, interval, "update"
    )


def read_pickup_density(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pickup counts written to `folder` by `start_pickup_density`."""
    return read_upserted(spark, f"{folder}/density", DENSITY_SCHEMA).drop("month")
