"""Test streaming queries across restarts and failures between a batch's write and its commit."""

import math
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fitloom.execution import materialize
from fitloom.plans.reviews.bayes import train_sentiment_model
from fitloom.streaming import batches, reviews, state, taxi
from tests.support import assert_rows_equal

TRIP_SCHEMA = (
    "line_id long, pickup_datetime string, pickup_latitude double, pickup_longitude double, "
    "dropoff_latitude double, dropoff_longitude double, passenger_count int, "
    "trip_distance double, trip_time_in_secs long"
)
FARE_SCHEMA = "line_id long, payment_type string, fare_amount double, tip_amount double"
REVIEW_SCHEMA = "line_id long, id string, sentiment int, review string"


def trip(line_id, time=None, latitude=40.6):
    return line_id, time, latitude, -74.05, None, math.nan, 1, 2.0, 100


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that appends rows to a landing directory and reads it as a stream."""

    def land_rows(source_name: str, schema: str, *rows):
        landing_dir = str(tmp_path / source_name)
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(
            landing_dir, mode="append"
        )
        return batches.read_parquet_stream(spark, landing_dir, schema)

    return land_rows


@pytest.fixture
def crash_then_resume(monkeypatch):
    """Return a helper that fails a query just after it writes a batch, then restarts it."""

    def start_with_failure(stream, process_batch, *args):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("made-up failure")

        return batches.start_batches(stream, process_then_fail, *args)

    def run(module, start):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up"
        ):
            patch.setattr(module, "start_batches", start_with_failure)
            start().awaitTermination()
        start().awaitTermination()

    return run


def test_stream_join_buffers_unmatched_trips_and_fares(
    spark, tmp_path, land, crash_then_resume
):
    job_dir = str(tmp_path / "job")
    assert taxi.read_ride_features(spark, job_dir).isEmpty()
    trips = land("trips", TRIP_SCHEMA, trip(1), trip(2), trip(3), trip(8))
    fares = land(
        "fares",
        FARE_SCHEMA,
        (1, "CRD", 5.0, 1.0),
        (4, None, None, None),
        (9, "CRD", 1.0, 1.0),
    )
    taxi.start_ride_features(trips, fares, job_dir).awaitTermination()
    land("trips", TRIP_SCHEMA, trip(4))
    land("fares", FARE_SCHEMA, (2, "CSH", 6.0, 0.0), (3, "CSH ", 7.0, math.nan))
    crash_then_resume(taxi, lambda: taxi.start_ride_features(trips, fares, job_dir))

    features = taxi.read_ride_features(spark, job_dir)
    expected = [(1, 1, 5.0, 0.02, 0.0), (3, 0, 7.0, 0.02, 0.0), (4, 0, 0.0, 0.02, 0.0)]
    assert_rows_equal(
        features.select("line_id", "tipped", "fare_amount", "speed", "dropoff_metres"),
        expected,
    )
    unmatched_df = (
        spark.read.parquet(f"{job_dir}/waiting")
        .filter("batch_no = 1")
        .select("line_id")
    )
    assert_rows_equal(unmatched_df.dropna(), [(8,), (9,)])


def count_rows_written(start, job_dir: Path) -> int:
    """Run a streaming query and count the rows in the Parquet files it adds to ``job_dir``."""
    existing_files = set(job_dir.rglob("*.parquet"))
    start(str(job_dir)).awaitTermination()
    return sum(
        pq.read_metadata(path).num_rows
        for path in set(job_dir.rglob("*.parquet")) - existing_files
    )


def test_new_fare_rewrites_only_its_state_bucket(spark, tmp_path, land):
    step = state.IDS_PER_BUCKET // 50
    trips = land("trips", TRIP_SCHEMA, *(trip(step * i) for i in range(1000)))
    start = partial(taxi.start_ride_features, trips, land("fares", FARE_SCHEMA))
    assert count_rows_written(start, tmp_path / "job") > 1000
    for line_id in (step, 2 * step, 999 * step):
        land("fares", FARE_SCHEMA, (line_id, "CRD", 5.0, 1.0))
        assert count_rows_written(start, tmp_path / "job") < 60
    assert taxi.read_ride_features(spark, f"{tmp_path}/job").count() == 3


def test_micro_batch_reads_input_once(spark, tmp_path, land):
    trips = land("trips", TRIP_SCHEMA, trip(1), trip(2))
    fares = land("fares", FARE_SCHEMA, (1, "CRD", 5.0, 1.0))
    query = taxi.start_ride_features(trips, fares, str(tmp_path / "job"))
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3


@pytest.mark.parametrize("slots_are_listed", [True, False])
def test_join_buffer_reads_only_current_slots(
    spark, tmp_path, monkeypatch, slots_are_listed
):
    if not slots_are_listed:
        monkeypatch.setattr(state, "is_written", lambda spark, path: False)
    state_dir = str(tmp_path / "waiting")
    next_bucket_key = state.IDS_PER_BUCKET
    for batch_id, keys in enumerate(
        [[1, next_bucket_key], [2], [3, next_bucket_key + 1]]
    ):
        batch_df = spark.createDataFrame([(key,) for key in keys], "id long")
        buffer = state.JoinBuffer(state_dir, batch_df, "id", batch_id)
        buffer.replace(materialize(batch_df.union(buffer.rows)))
    replayed_buffer = state.JoinBuffer(state_dir, batch_df, "id", batch_id)
    assert_rows_equal(replayed_buffer.rows, [(1,), (2,), (next_bucket_key,)])
    scanned_partitions = {
        Path(file).parts[-3:-1] for file in replayed_buffer.rows.inputFiles()
    }
    assert scanned_partitions == {("bucket=0", "slot=1"), ("bucket=1", "slot=0")}


def test_handles_null_duplicate_and_negative_ids_and_empty_batches(
    spark, tmp_path, land
):
    job_dir = str(tmp_path / "job")
    fare_fields = ("CRD", 5.0, 1.0)
    input_batches = [
        ([], []),
        ([None, 1, 1, -2], []),
        ([], [None, 1]),
        ([], [1, -2, -2]),
    ]
    for trip_ids, fare_ids in input_batches:
        trips = land("trips", TRIP_SCHEMA, *map(trip, trip_ids))
        fares = land(
            "fares", FARE_SCHEMA, *((line_id, *fare_fields) for line_id in fare_ids)
        )
        taxi.start_ride_features(trips, fares, job_dir).awaitTermination()
    assert_rows_equal(
        taxi.read_ride_features(spark, job_dir).select("line_id"), [(1,), (-2,)]
    )


def test_term_counts_are_written_incrementally(spark, tmp_path, land, monkeypatch):
    monkeypatch.setattr(state, "MIN_BATCHES_PER_SNAPSHOT", 1)
    long_review = (1, "a", 1, " ".join(f"term{i}" for i in range(3000)))
    start = partial(
        reviews.start_term_counts, land("reviews", REVIEW_SCHEMA, long_review)
    )
    assert count_rows_written(start, tmp_path / "job") == 2 * 3001
    land("reviews", REVIEW_SCHEMA, (2, "b", 1, "term7 term7"))
    assert count_rows_written(start, tmp_path / "job") == 2
    counts = reviews.read_term_counts(spark, f"{tmp_path}/job")
    assert counts.count() == 3000
    assert_rows_equal(counts.filter("occurrences > 1"), [(1, "term7", 3, 2, 2)])


def test_late_pickups_are_counted_once_by_event_date(
    spark, tmp_path, land, crash_then_resume
):
    job_dir = str(tmp_path / "job")
    early_ts = "2021-01-01 23:59:59"
    late_ts = "2021-12-31 00:00:00"
    trips = land(
        "trips",
        TRIP_SCHEMA,
        trip(1, early_ts),
        trip(2, early_ts, 40.9),
        trip(3, late_ts),
    )
    taxi.start_pickup_density(trips, job_dir).awaitTermination()
    land(
        "trips",
        TRIP_SCHEMA,
        trip(4, early_ts),
        trip(5, "yesterday"),
        trip(6, early_ts, 41.0),
        trip(7),
    )
    crash_then_resume(taxi, lambda: taxi.start_pickup_density(trips, job_dir))
    assert_rows_equal(
        taxi.read_pickup_density(spark, job_dir),
        [
            (date(2021, 1, 1), 0, 0, 2),
            (date(2021, 1, 1), 9, 0, 1),
            (date(2021, 12, 31), 0, 0, 1),
        ],
    )


def test_term_counts_include_reviews_without_terms(
    spark, tmp_path, land, crash_then_resume
):
    job_dir = str(tmp_path / "job")
    stream = land(
        "reviews",
        REVIEW_SCHEMA,
        (1, "a", 1, "Fine fine"),
        (2, "b", 0, "dull"),
        (3, "c", 7, "odd"),
    )
    reviews.start_term_counts(stream, job_dir).awaitTermination()
    land("reviews", REVIEW_SCHEMA, (4, "a", 1, "Fine fine"), (5, None, 1, None))
    crash_then_resume(reviews, lambda: reviews.start_term_counts(stream, job_dir))
    assert_rows_equal(
        reviews.read_term_counts(spark, job_dir),
        [(1, "fine", 4, 2, 3), (0, "dull", 1, 1, 1)],
    )


def test_reviews_are_scored_exactly_once(spark, tmp_path, land, crash_then_resume):
    job_dir = str(tmp_path / "job")
    model_dir = str(tmp_path / "model")
    train_sentiment_model(
        spark.createDataFrame([(1, "", 1, "fine"), (2, "", 0, "dull")], REVIEW_SCHEMA),
        model_dir,
    )
    stream = land(
        "reviews", REVIEW_SCHEMA, (1, '"x"', None, "fine"), (2, None, None, None)
    )
    reviews.start_review_scoring(stream, model_dir, job_dir).awaitTermination()
    land("reviews", REVIEW_SCHEMA, (3, '"x"', None, "dull dull unseen"))
    crash_then_resume(
        reviews, lambda: reviews.start_review_scoring(stream, model_dir, job_dir)
    )
    assert_rows_equal(
        reviews.read_review_scores(spark, job_dir),
        [(1, "x", math.log(2), 1), (2, None, 0.0, 0), (3, "x", -2 * math.log(2), 0)],
    )
