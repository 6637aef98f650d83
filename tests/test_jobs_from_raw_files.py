"""Tests that one model job per family returns the same result from raw files and Parquet."""

import csv
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

from fitloom.plans.cars.fuel_economy import car_mpg_regression
from fitloom.plans.digits.recognition import digit_holdout_classification
from fitloom.plans.reviews.bayes import review_bayes_counts
from fitloom.sources.tables import QUOTED_REVIEWS_KEY
from tests.support import assert_tables_equal, run_sql


def write_delimited(path: Path, table: pa.Table, **dialect) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, table.column_names, lineterminator="\n", **dialect
        )
        writer.writeheader()
        writer.writerows(table.to_pylist())


@pytest.fixture(scope="module")
def raw_dir(tiny_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("raw")
    query = partial(run_sql, tiny_dir)
    for name in ("passengers", "cars"):
        write_delimited(data_dir / f"{name}.csv", query(f"FROM {name}"))
    pixel_columns = ", ".join(f"pixels[{i + 1}] AS pixel{i}" for i in range(196))
    write_delimited(
        data_dir / "digits.csv",
        query(f"SELECT line_id, label, {pixel_columns} FROM digits"),
    )
    single_line_reviews_sql = r"SELECT * REPLACE (regexp_replace(review, '\s', ' ', 'g') AS review) FROM reviews"
    write_delimited(
        data_dir / "reviews.tsv", query(single_line_reviews_sql), delimiter="\t"
    )
    for name in ("taxi_trips", "taxi_fares"):
        trip_aligned_sql = (
            f"FROM (SELECT line_id FROM taxi_trips) LEFT JOIN {name} USING (line_id)"
        )
        aligned_table = query(f"{trip_aligned_sql} ORDER BY line_id")
        write_delimited(
            data_dir / name / "1.csv",
            aligned_table.drop_columns(["line_id", "file_no"]),
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        car_mpg_regression,
        digit_holdout_classification,
        review_bayes_counts,
    ],
)
def test_raw_file_results_match_parquet_results(
    spark, tiny_dir, raw_dir, settings, job
):
    settings({QUOTED_REVIEWS_KEY: "true"})
    assert_tables_equal(job(spark, raw_dir).toArrow(), job(spark, tiny_dir).toArrow())
