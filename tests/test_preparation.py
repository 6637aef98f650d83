"""Test column cleaning, scaling and encoding."""

import math

import pytest
from pyspark.sql import functions as F

from fitloom.operators import cleaning, encoding
from fitloom.operators.scaling import fit_scaler
from tests.support import assert_rows_equal, table, values


def test_project_treats_column_names_literally(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a", " tip", "x=1.5"])
    assert cleaning.project(df, drop=[" tip"]).columns == ["a", "x=1.5"]
    assert cleaning.project(df, keep=["x=1.5", "a"]).first() == (3, 1)
    with pytest.raises(ValueError, match="tip"):
        cleaning.project(df, drop=["tip"])


def test_negated_filter_keeps_nulls(spark):
    df = table(spark, ["CSH", "CRD", None, "csh"], "string")
    assert values(cleaning.filter_value(df, "x", "CSH", negate=True), "x") == [
        "CRD",
        None,
        "csh",
    ]
    assert values(cleaning.filter_value(df, "x", "CSH"), "x") == ["CSH"]


def test_missing_values_are_dropped_or_filled(spark):
    df = table(spark, [1.0, None, math.nan, -math.inf])
    df = df.withColumn("note", F.lit(None).cast("string"))
    assert values(cleaning.drop_missing(df, ["x"]), "x") == [1.0]
    assert cleaning.drop_missing(df).isEmpty()
    assert_rows_equal(
        cleaning.fill_missing(df, -1).drop("id"), [(1.0, None)] + [(-1.0, None)] * 3
    )


def test_mean_imputation_floors_after_averaging(spark):
    df = table(spark, [22.5, None, 31.0, math.nan])

    def impute(train_df, **options):
        return values(
            df.withColumn("x", cleaning.impute_mean(train_df, "x", **options)), "x"
        )

    assert impute(df) == [22, 26, 31, 26]
    assert impute(df, whole=False) == [22.5, 26.75, 31, 26.75]
    assert impute(df.limit(0)) == [22, -1, 31, -1]


def test_outlier_detection_uses_population_stddev(spark):
    inliers, outliers = cleaning.split_outliers(
        table(spark, [0.0] * 4 + [4.0, 12.0, None]), "x"
    )
    assert values(inliers, "id") == [0, 1, 2, 3, 4, 6]
    assert values(outliers, "z") == pytest.approx([2.110579])


def test_constant_column_has_no_outliers(spark):
    inliers, outliers = cleaning.split_outliers(table(spark, [0.1] * 7), "x")
    assert values(inliers, "z") == [None] * 7 and outliers.isEmpty()


def test_scaling(spark):
    df = spark.createDataFrame([(1, 5.0), (3, 5.0), (None, None)], "a int, b double")
    assert_rows_equal(
        fit_scaler(df, ["a", "b"]).transform(df),
        [(-1.0, 0.0), (1.0, 0.0), (None, None)],
    )


def test_append_tables_unions_by_name_and_keeps_duplicates(spark):
    union_df = cleaning.append_tables(
        {"a": table(spark, [1.0]), "b": table(spark, [2.0, 2.0]).drop("id")}
    )
    assert_rows_equal(union_df, [("a", 0, 1.0), ("b", None, 2.0), ("b", None, 2.0)])


def test_categories_are_fitted_once_and_sorted(spark):
    categories = encoding.fit_categories(
        table(spark, ["S", "C", None], "string"), ["x"]
    )
    test_df = table(spark, ["C", "Q", None], "string")
    assert values(test_df.withColumn("x", categories.flags("x")), "x") == [
        [1, 0],
        [0, 0],
        [0, 0],
    ]
    assert categories.one_hot(test_df).columns == ["id", "x", "x=C", "x=S"]
    assert categories.dummies(test_df).columns == ["id", "x_C", "x_S"]
    assert_rows_equal(categories.dummies(test_df), [(0, 1, 0), (1, 0, 0), (2, 0, 0)])


def test_all_null_column_has_empty_one_hot_vector(spark):
    df = table(spark, [None], "string")
    assert values(
        df.withColumn("x", encoding.fit_categories(df, ["x"]).flags("x")), "x"
    ) == [[]]


def test_fit_categories_raises_above_cardinality_limit(spark):
    with pytest.raises(ValueError, match="at most 5 categories"):
        encoding.fit_categories(spark.range(6), ["id"], limit=5)


def test_sparse_indicators_sort_numeric_categories_by_value(spark, many_partitions):
    df = spark.createDataFrame(
        [("b", 10), ("", 9), (None, None), ("B", 10)], "kind string, rate int"
    )
    assert_rows_equal(
        encoding.sparse_indicators(df, ["kind", "rate"]).drop("rate"),
        [
            ("b", 5, [2, 4], ["kind=b", "rate=10"]),
            ("", 5, [0, 3], ["kind=", "rate=9"]),
            (None, 5, [], []),
            ("B", 5, [1, 4], ["kind=B", "rate=10"]),
        ],
    )


def test_binarize_labels_returns_one_vs_rest_indicators(spark):
    df = table(spark, [4, None], "int")
    assert_rows_equal(
        encoding.binarize_labels(df, "x").drop("x"), [(0, 4, 1), (1, 4, 0)]
    )
    assert_rows_equal(
        encoding.binarize_labels(df.limit(1), "x", [1, 2]).drop("x"),
        [(0, 1, 0), (0, 2, 0)],
    )
    assert encoding.binarize_labels(df.filter("x is null"), "x").isEmpty()


def test_features_default_to_all_numeric_columns(spark):
    df = spark.createDataFrame(
        [(1, "x", 2.5, [0, 1])], "label int, name string, a double, b array<int>"
    )
    assert encoding.assemble_features(df, exclude=["label"]).first().features == [
        2.5,
        0.0,
        1.0,
    ]
