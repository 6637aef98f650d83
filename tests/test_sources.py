"""Test delimited file readers and output sinks. All file contents are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from fitloom.plans.ingest import ingest_raw_files
from fitloom.sources import delimited, folders, layouts, sinks, tables
from fitloom.sources.word_vectors import import_word_vectors
from tests.support import assert_rows_equal, read_csv_parts, values


def write(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8", newline=""
    )
    return str(path)


def test_malformed_passenger_records_are_quarantined(spark, tmp_path):
    path = write(
        tmp_path / "passengers.csv",
        ",".join(layouts.PASSENGER_COLUMNS),
        '1,1,3,"Öst, Mr. ""Al""\r\nback\\slash ", male ,0.5,0,0,"",7.25,,S',
        "2,0,1,Plain,female,unknown,0,0,X1,8,,C",
    )
    validated_df = tables.validate_passengers(spark, path, str(tmp_path / "quarantine"))
    name = 'Öst, Mr. "Al"\r\nback\\slash '
    assert_rows_equal(
        validated_df,
        [
            (1, True, 1, 3, name, " male ", 0.5, 0, 0, None, 7.25, None, "S"),
            (2, False, *[None] * 11),
        ],
    )
    (rejected_row,) = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert rejected_row.raw_record == "2,0,1,Plain,female,unknown,0,0,X1,8,,C"
    with pytest.raises(Exception, match="unknown"):
        tables.load_table(spark, str(tmp_path), "passengers").collect()


def test_schema_inference_scans_all_rows(spark, tmp_path):
    lines = ["1,2,3,,12345678901234567890123"] * 3000 + ["4,2.5,?,,"]
    path = write(tmp_path / "table.csv", "whole,part.ly,late,empty,huge", *lines)
    assert_rows_equal(
        delimited.describe_csv(spark, path),
        [
            ("whole", 0, "integer", 3001, 0),
            ("part.ly", 1, "float", 3001, 0),
            ("late", 2, "text", 3001, 0),
            ("empty", 3, "text", 3001, 3001),
            ("huge", 4, "integer", 3001, 1),
        ],
    )


def test_read_csv_parses_common_nan_and_infinity_spellings(spark, tmp_path):
    path = write(tmp_path / "table.csv", "x", "nan", "NaN", "inf", "Infinity", "-inf")
    numbers = [
        str(row.x) for row in delimited.read_csv(spark, path, "x double").collect()
    ]
    assert numbers == ["nan", "nan", "inf", "inf", "-inf"]


def test_read_tsv_with_and_without_quoting(spark, tmp_path):
    path = write(
        tmp_path / "reviews.tsv", "id\treview", '"r1"\t" say ""hi"" \\n, "', "r2\t"
    )
    raw_rows = [('"r1"', '" say ""hi"" \\n, "'), ("r2", None)]
    assert_rows_equal(delimited.read_tsv(spark, path, quoted=False), raw_rows)
    assert_rows_equal(
        delimited.read_tsv(spark, path), [("r1", ' say "hi" \\n, '), ("r2", None)]
    )
    reviews = tables.load_table(spark, str(tmp_path), "reviews")
    assert values(reviews, "id", "line_id") == ['"r1"', "r2"]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "100",
        }
    )
    for name, size in (("trip data_2.csv", 1500), ("ten%+_10.csv", 700), ("11.csv", 0)):
        write(
            tmp_path / name, "line, note", *(f"{line},x" for line in range(1, size + 1))
        )
    for ignored_path in ("3.txt", "old/4.csv", "5.csv/6.csv", "year=1/7.csv", "_8.csv"):
        write(tmp_path / ignored_path, "line, note", "1,ignored")

    def read(**limits):
        return folders.read_csv_folder(
            spark, str(tmp_path), {"line": "int", "note": "string"}, **limits
        )

    assert read().columns == ["line", "note", "file_no", "line_no"]
    sizes = {2: 1500, 10: 700}
    assert_rows_equal(
        read(),
        [
            (n, "x", file_no, n)
            for file_no, size in sizes.items()
            for n in range(1, size + 1)
        ],
    )
    assert_rows_equal(read(max_files=1, max_lines=2), [(1, "x", 2, 1), (2, "x", 2, 2)])


def test_unnumbered_files_are_indexed_in_name_order(spark, tmp_path):
    for name in ("b.csv", "a.csv"):
        write(tmp_path / name, "x")
    numbered_files = folders.list_numbered_files(spark, str(tmp_path))
    names = {file_no: Path(path).name for file_no, path in numbered_files.items()}
    assert names == {1: "a.csv", 2: "b.csv"}
    with pytest.raises(ValueError, match="lacks the columns"):
        folders.read_csv_folder(spark, str(tmp_path), {"y": "int"})


def test_trips_and_fares_are_joined_by_position(spark, tmp_path):
    def make_trip(seconds):
        return f"M,H,V,1,,,,1,{seconds},1.5,0,0,0,0"

    write(
        tmp_path / "taxi_trips/1.csv",
        ",".join(layouts.TRIP_COLUMNS),
        make_trip(10),
        make_trip(20),
    )
    write(tmp_path / "taxi_trips/2.csv", ",".join(layouts.TRIP_COLUMNS), make_trip(30))
    fare_header = ", ".join(layouts.FARE_COLUMNS)
    write(tmp_path / "taxi_fares/1.csv", fare_header, "other,,,,CRD,5,0,0,1,0,6")
    write(
        tmp_path / "taxi_fares/2.csv",
        fare_header,
        ",,,,CSH ,7,0,0,0,0,7",
        ",,,,UNK,9,0,0,0,0,9",
    )
    expected = [(10, "CRD"), (20, None), (30, "CSH ")]
    joined_df = tables.read_paired_taxi_folders(
        spark, f"{tmp_path}/taxi_trips", f"{tmp_path}/taxi_fares"
    )
    assert_rows_equal(joined_df.select("trip_time_in_secs", "payment_type"), expected)
    trips, fares = (
        tables.load_table(spark, str(tmp_path), f"taxi_{n}") for n in ("trips", "fares")
    )
    assert_rows_equal(
        trips.join(fares, "line_id", "left").select(
            "trip_time_in_secs", "payment_type"
        ),
        expected,
    )


def test_missing_fare_file_does_not_misalign_other_months(spark, tmp_path):
    for month, name in enumerate(["2020_01", "2020_02", "2021_01", "2021_2"]):
        trip = f"M,H,V,1,,,,1,{month},1.5,0,0,0,0"
        write(tmp_path / f"trips/trip_{name}.csv", ",".join(layouts.TRIP_COLUMNS), trip)
        if month != 1:
            fare = f",,,,CRD,{month},0,0,1,0,6"
            write(
                tmp_path / f"fares/fare_{name}.csv",
                ",".join(layouts.FARE_COLUMNS),
                fare,
            )
    input_dirs = f"{tmp_path}/trips", f"{tmp_path}/fares"
    joined_df = tables.read_paired_taxi_folders(spark, *input_dirs)
    assert_rows_equal(
        joined_df.select("file_no", "trip_time_in_secs", "fare_amount"),
        [(202001, 0, 0.0), (202002, 1, None), (202101, 2, 2.0), (202102, 3, 3.0)],
    )
    write(tmp_path / "fares/extra.csv", ",".join(layouts.FARE_COLUMNS))
    with pytest.raises(ValueError, match="distinct numbers"):
        tables.read_paired_taxi_folders(spark, *input_dirs)


def test_passenger_csv_is_splittable_in_single_line_mode(spark, tmp_path, settings):
    write(
        tmp_path / "passengers.csv",
        "PassengerId,Name",
        *(f'{n},"A, B"' for n in range(900)),
    )
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    assert (
        tables.load_table(spark, str(tmp_path), "passengers").rdd.getNumPartitions()
        == 1
    )
    settings({tables.SINGLE_LINE_PASSENGERS_KEY: "true"})
    passengers = tables.load_table(spark, str(tmp_path), "passengers")
    assert passengers.rdd.getNumPartitions() > 3
    assert_rows_equal(passengers, [(n, "A, B") for n in range(900)])


def test_loads_and_ingests_car_and_digit_files(spark, tmp_path):
    write(
        tmp_path / "cars.csv",
        ",".join(layouts.CAR_COLUMNS),
        "18,8,307,?,3504,12.5,70,1",
    )
    write(tmp_path / "digits.csv", "label,pixel0,pixel1", "7,0,255", ",3,")
    cars, digits = (
        tables.load_table(spark, str(tmp_path), name) for name in ("cars", "digits")
    )
    assert_rows_equal(
        cars.drop("line_id"), [(18.0, 8, 307.0, None, 3504.0, 12.5, 70, 1)]
    )
    assert values(digits, "pixels", "line_id") == [[0, 255], [3, None]]
    assert values(digits, "label", "line_id") == [7, None]
    with pytest.raises(FileNotFoundError, match="reviews.tsv"):
        tables.load_table(spark, str(tmp_path), "reviews")

    assert_rows_equal(
        ingest_raw_files(spark, str(tmp_path), f"{tmp_path}/tables"),
        [("cars", 1), ("digits", 2)],
    )
    assert_rows_equal(
        tables.load_table(spark, f"{tmp_path}/tables", "digits"), digits.collect()
    )


def test_loads_stop_words_from_file_or_spark_defaults(spark, tmp_path):
    assert "the" in tables.load_stop_words(spark, str(tmp_path))
    write(tmp_path / "stop_words.txt", "zig", "and")
    assert tables.load_stop_words(spark, str(tmp_path)) == ["and", "zig"]


def test_malformed_word_vectors_are_quarantined(spark, tmp_path):
    valid_lines = {
        "null 1 -2.5": ("null", [1.0, -2.5]),
        '" 0.5 1e2': ('"', [0.5, 100.0]),
    }
    invalid_lines = [
        "short 1",
        "long 1 2 3",
        "nan 1 NaN",
        "text 1 two",
        "gap 1  2",
        "huge 1 1e99",
        "bare",
    ]
    path = write(tmp_path / "vectors.txt", *valid_lines, *invalid_lines)
    output_paths = f"{tmp_path}/table", f"{tmp_path}/quarantine"
    status_counts = (
        import_word_vectors(spark, path, 2, *output_paths).groupBy("accepted").count()
    )
    assert_rows_equal(
        status_counts, [(True, len(valid_lines)), (False, len(invalid_lines))]
    )
    valid_df, rejected_df = map(spark.read.parquet, output_paths)
    assert_rows_equal(valid_df, list(valid_lines.values()))
    assert_rows_equal(rejected_df, [(line.split()[0], line) for line in invalid_lines])


def test_rerun_overwrites_predictions(spark, tmp_path):
    header = {"Id": "id", "Label": "predicted"}
    path = tmp_path / "predictions"
    for rows in ([("old", 0)], [('b,"c"', 1), ("a", None)]):
        sinks.write_predictions(
            spark.createDataFrame(rows, "id string, predicted int"),
            str(path),
            header,
            "id",
        )
    assert read_csv_parts(path) == [
        {"Id": "a", "Label": ""},
        {"Id": 'b,"c"', "Label": "1"},
    ]


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = write(tmp_path / "notes.txt", "keep me")
    for path in (str(tmp_path), notes_path):
        with pytest.raises(FileExistsError, match="notes.txt"):
            sinks.write_table(spark.range(1), path)
    assert Path(notes_path).read_text() == "keep me\n"


SCHEMA = "id long, part int, x string"


def upsert_and_read(spark, path, *rows):
    sinks.upsert(spark.createDataFrame(list(rows), SCHEMA), str(path), ["id"], "part")
    return sinks.read_upserted(spark, str(path), SCHEMA)


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    assert upsert_and_read(spark, tmp_path).isEmpty()
    upsert_and_read(spark, tmp_path, (1, 0, "a"), (2, 0, "b"), (3, 1, "c"))
    unaffected_files = set((tmp_path / "rows/part=1").iterdir())
    result = upsert_and_read(spark, tmp_path, (2, 0, "new"), (4, 2, "d"))
    assert_rows_equal(result, [(1, 0, "a"), (2, 0, "new"), (3, 1, "c"), (4, 2, "d")])
    assert set((tmp_path / "rows/part=1").iterdir()) == unaffected_files


def test_upsert_recovers_from_partial_write_on_retry(spark, tmp_path, monkeypatch):
    upsert_and_read(spark, tmp_path, (1, 0, "a"), (2, 0, "b"))
    write_parquet = DataFrameWriter.parquet

    def fail_mid_write(writer, path, **options):
        if path.endswith("/rows"):
            for part_file in (tmp_path / "rows/part=0").glob("*.parquet"):
                part_file.write_bytes(b"")
            raise OSError("made-up failure")
        write_parquet(writer, path, **options)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(DataFrameWriter, "parquet", fail_mid_write)
        upsert_and_read(spark, tmp_path, (2, 0, "new"))
    assert_rows_equal(
        upsert_and_read(spark, tmp_path, (2, 0, "new")), [(1, 0, "a"), (2, 0, "new")]
    )
