"""Digit classification using k-nearest neighbours (k-NN) on raw pixels.

An image is valid if it has exactly `n_pixels` values and none is null. Invalid images are
excluded from the neighbour search and get no prediction.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.execution import (
    materialize,
    create_small_dataframe,
    repartition_small_scan,
)
from fitloom.functions.numeric import is_complete_vector
from fitloom.operators.encoding import binarize_labels
from fitloom.operators.metrics import accuracy, multiclass_auc, with_global_aggregates
from fitloom.operators.neighbours import (
    NeighbourClassifier,
    approximate_neighbours,
    leave_one_out_votes,
    nearest_neighbours,
)
from fitloom.operators.ordering import with_row_number
from fitloom.operators.splits import ordered_train_test_split, get_train_and_test
from fitloom.operators.tuning import mark_best
from fitloom.plans.submissions import rows_to_score, submission_rows
from fitloom.sources.sinks import resolve_output_folder, write_predictions
from fitloom.sources.tables import load_table

PIXELS = 14 * 14
NEIGHBOURS = 5
HOLDOUT_NEIGHBOURS = 10


def _load_valid_images(
    spark: SparkSession, data_dir: str, table: str, n_pixels: int
) -> DataFrame:
    return load_table(spark, data_dir, table).filter(
        is_complete_vector("pixels", n_pixels)
    )


def _load_labelled_images(
    spark: SparkSession, data_dir: str, n_pixels: int
) -> DataFrame:
    return _load_valid_images(spark, data_dir, "digits", n_pixels).filter(
        F.col("label").isNotNull()
    )


def _predict_digits(
    train: DataFrame, images: DataFrame, n_pixels: int, search: Callable[..., DataFrame]
) -> DataFrame:
    """Return every image, valid or not, with its `predicted` digit and a 1-based `image_id`."""
    valid_pixels = F.when(is_complete_vector("pixels", n_pixels), F.col("pixels"))
    classifier = NeighbourClassifier(
        train, "label", "line_id", NEIGHBOURS, "pixels", search
    )
    predictions = classifier.predict(
        repartition_small_scan(images).withColumn("pixels", valid_pixels)
    )
    return with_row_number(
        materialize(predictions.drop("pixels")), "line_id", "image_id", start=1
    )


def _holdout_predictions(
    spark: SparkSession, data_dir: str, n_pixels: int
) -> DataFrame:
    train, test = ordered_train_test_split(
        _load_labelled_images(spark, data_dir, n_pixels), "line_id"
    )
    classifier = NeighbourClassifier(
        train, "label", "line_id", HOLDOUT_NEIGHBOURS, "pixels"
    )
    return classifier.predict(repartition_small_scan(test)).select(
        "line_id", "label", "predicted"
    )


def digit_nearest_neighbours(
    spark: SparkSession, data_dir: str, n_pixels: int = PIXELS
) -> DataFrame:
    """Find the five exact nearest neighbours, labelled or not, of each image to score."""
    queries = repartition_small_scan(
        _load_valid_images(spark, data_dir, "digits_to_score", n_pixels)
    )
    reference_df = _load_valid_images(spark, data_dir, "digits", n_pixels)
    return nearest_neighbours(queries, reference_df, NEIGHBOURS, "line_id", "pixels")


def digit_approximate_neighbours(
    spark: SparkSession, data_dir: str, n_pixels: int = PIXELS
) -> DataFrame:
    """Find five approximate neighbours of each image to score. Much cheaper than exact search."""
    queries = repartition_small_scan(
        _load_valid_images(spark, data_dir, "digits_to_score", n_pixels)
    )
    reference_df = _load_valid_images(spark, data_dir, "digits", n_pixels).drop("label")
    return approximate_neighbours(
        queries, reference_df, NEIGHBOURS, "line_id", "pixels"
    )


def digit_approximate_classification(
    spark: SparkSession, data_dir: str, n_pixels: int = PIXELS
) -> DataFrame:
    """Classify the images to score using approximate k-NN with k=5."""
    train = _load_labelled_images(spark, data_dir, n_pixels)
    images = load_table(spark, data_dir, "digits_to_score")
    predictions = _predict_digits(train, images, n_pixels, approximate_neighbours)
    return predictions.select("line_id", "image_id", "predicted")


def digit_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_pixels: int = PIXELS,
) -> DataFrame:
    """Classify the images to score, training on a random 75% of the labelled images.

    Writes CSV to the `predictions` directory. The result includes labelled images and their split.
    """
    to_score = load_table(spark, data_dir, "digits_to_score")
    submission_df = submission_rows(
        _load_labelled_images(spark, data_dir, n_pixels), to_score, "line_id"
    )
    train, _ = get_train_and_test(submission_df)
    predictions = _predict_digits(
        train, rows_to_score(submission_df), n_pixels, nearest_neighbours
    )
    path = f"{resolve_output_folder(spark, output_dir)}/predictions"
    write_predictions(
        predictions, path, {"ImageId": "image_id", "Label": "predicted"}, "image_id"
    )
    labelled = submission_df.filter(F.col("source") == "labelled").drop("pixels")
    return labelled.unionByName(predictions, allowMissingColumns=True).select(
        "source", "line_id", "image_id", "split", "predicted"
    )


def digit_holdout_classification(
    spark: SparkSession, data_dir: str, n_pixels: int = PIXELS
) -> DataFrame:
    """Classify the last 20% of labelled images using k-NN (k=10) trained on the first 80%."""
    return with_global_aggregates(
        _holdout_predictions(spark, data_dir, n_pixels), accuracy("label")
    )


def digit_multiclass_auc(
    spark: SparkSession, data_dir: str, n_pixels: int = PIXELS
) -> DataFrame:
    """Compute one-vs-rest ROC AUC for the holdout predictions, per digit and averaged."""
    return multiclass_auc(_holdout_predictions(spark, data_dir, n_pixels), "label")


def digit_neighbour_count_search(
    spark: SparkSession, data_dir: str, max_k: int = 10, n_pixels: int = PIXELS
) -> DataFrame:
    """Tune the number of neighbours k by leave-one-out accuracy on all labelled images.

    An image without neighbours counts as misclassified. On ties, the smallest k is marked `best`.
    """
    images = repartition_small_scan(_load_labelled_images(spark, data_dir, n_pixels))
    predictions = leave_one_out_votes(images, "label", "line_id", max_k, "pixels")
    is_correct = F.col("predicted") == F.col("label")
    correct_by_k = dict(predictions.groupBy("k").agg(F.count_if(is_correct)).collect())
    n = images.count()
    rows = [(k, n, correct_by_k.get(k, 0)) for k in range(1, max_k + 1)]
    results = create_small_dataframe(
        spark, rows, "param_id int, n long, n_correct long"
    )
    metrics = results.withColumn("accuracy", F.try_divide("n_correct", "n"))
    return mark_best(metrics, "accuracy").withColumnRenamed("param_id", "k")


def digit_label_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binarize the labels, returning one indicator row per image and observed digit class."""
    labels = load_table(spark, data_dir, "digits").select("line_id", "label")
    return binarize_labels(labels, "label").drop("label")
