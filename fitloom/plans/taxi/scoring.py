"""Train and save the tip model, then batch score rides in separate runs.

Training and scoring share one directory for the versioned `model` and the `predictions` table.
The model uses only row-level features, so scoring does not require clustering.
"""

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.encoding import assemble_features
from fitloom.operators.splits import ordered_train_test_split
from fitloom.operators.trees import TreeEnsemble
from fitloom.plans.taxi.rides import FEATURES, with_features
from fitloom.plans.taxi.tips import fit_tip_model, load_model_inputs
from fitloom.sources.sinks import resolve_output_folder, read_upserted, upsert


def train_tip_model(rides: DataFrame, output_dir: str) -> TreeEnsemble:
    """Fit the boosted model on labelled rides and save it."""
    model = fit_tip_model(assemble_features(with_features(rides), FEATURES))
    model.save(rides.sparkSession, f"{output_dir}/model")
    return model


def score_rides(rides: DataFrame, output_dir: str) -> DataFrame:
    """Score rides with the latest saved model and return the full predictions table.

    Predictions are upserted, so rescoring a ride replaces its row. The label is passed through
    for later evaluation and is not used in scoring.
    """
    spark = rides.sparkSession
    table_dir = f"{output_dir}/predictions"
    model = TreeEnsemble.load(spark, f"{output_dir}/model")
    scored = model.predict(assemble_features(with_features(rides), FEATURES))
    predictions = scored.select(
        "line_id", "file_no", "tipped", "probability", "predicted"
    )
    upsert(predictions, table_dir, keys=["line_id"], partition="file_no")
    return read_upserted(spark, table_dir, predictions.schema)


def taxi_tip_training(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Train the tip model on all rides, save it and return its feature importances."""
    model = train_tip_model(load_model_inputs(spark, data_dir), output_dir)
    return model.feature_importances(spark, FEATURES)


def taxi_tip_scoring(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Score all rides with the model saved in `output_dir` by `taxi_tip_training`."""
    return score_rides(load_model_inputs(spark, data_dir, ["file_no"]), output_dir)


def taxi_tip_batch_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: train on the first 80% of rides and score the rest twice.

    Scoring is idempotent, so the predictions table still has one row per test ride.
    """
    resolved_dir = resolve_output_folder(spark, output_dir)
    train, test = ordered_train_test_split(
        load_model_inputs(spark, data_dir, ["file_no"]), "line_id"
    )
    train_tip_model(train, resolved_dir)
    score_rides(test, resolved_dir)
    return score_rides(test, resolved_dir)
