"""Train and save both TF-IDF classifiers, then batch score reviews with the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.execution import run_concurrently, create_small_dataframe
from fitloom.functions.text import extract_terms, strip_quotes
from fitloom.operators.cleaning import append_tables
from fitloom.operators.splits import get_train_and_test
from fitloom.operators.terms import count_terms
from fitloom.operators.tfidf import TfidfBayes, TfidfForest, fit_tfidf_bayes
from fitloom.plans.reviews.corpus import REVIEW_KEY, load_holdout_reviews, load_reviews
from fitloom.plans.reviews.forests import fit_sentiment_forest, forest_terms
from fitloom.sources.sinks import resolve_output_folder, write_table
from fitloom.sources.tables import load_stop_words

SCORES = (
    "source string, line_id long, id string, sentiment int, bayes_log_odds double, "
    "bayes_predicted int, forest_terms int, forest_probability double, forest_predicted int"
)


def review_tfidf_training(
    spark: SparkSession, data_dir: str, output_dir: str, **forest
) -> DataFrame:
    """Fit naive Bayes and a forest on the first 80% of reviews and save both under `models`.

    Each model is saved with its own vocabulary and document counts. Returns the number of reviews
    and terms per model. If the train split is missing a class, nothing is saved and the result
    is empty.
    """
    train, _ = get_train_and_test(load_holdout_reviews(spark, data_dir))
    trainers = {
        "bayes": lambda: fit_tfidf_bayes(
            train, extract_terms("review"), "sentiment", "line_id"
        ),
        "forest": lambda: fit_sentiment_forest(
            train, load_stop_words(spark, data_dir), **forest
        ),
    }

    def fit_and_save(name: str) -> tuple[str, int, int]:
        model = trainers[name]()
        model.save(f"{output_dir}/models/{name}")
        return name, model.tfidf.n_documents, model.tfidf.vocabulary.table.count()

    has_both_classes = train.select("sentiment").distinct().count() == 2
    model_stats = run_concurrently(
        spark, fit_and_save, trainers if has_both_classes else ()
    )
    return create_small_dataframe(
        spark, model_stats, "model string, n_reviews long, n_terms long"
    )


def score_reviews(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Score reviews, keyed by `source` and `line_id`, with the `models` saved in `output_dir`.

    Out-of-vocabulary terms are ignored; `forest_terms` counts each review's distinct terms that
    are in the forest's vocabulary.
    """
    bayes = TfidfBayes.load(reviews.sparkSession, f"{output_dir}/models/bayes")
    forest = TfidfForest.load(reviews.sparkSession, f"{output_dir}/models/forest")
    join_keys = list(REVIEW_KEY)
    in_vocab_terms = forest.tfidf.vocabulary.restrict(
        count_terms(reviews, forest_terms(), join_keys)
    )
    scores = (
        forest.predict(reviews, forest_terms(), [*join_keys, "id", "sentiment"])
        .withColumnsRenamed(
            {"probability": "forest_probability", "predicted": "forest_predicted"}
        )
        .join(bayes.predict(reviews, extract_terms("review"), join_keys), join_keys)
        .join(in_vocab_terms.groupBy(join_keys).count(), join_keys, "left")
        .select(
            *join_keys,
            strip_quotes("id").alias("id"),
            "sentiment",
            F.col("log_odds").alias("bayes_log_odds"),
            F.col("predicted").alias("bayes_predicted"),
            F.coalesce("count", F.lit(0)).cast("int").alias("forest_terms"),
            "forest_probability",
            "forest_predicted",
        )
    )
    return write_table(scores, f"{output_dir}/scores")


def _load_reviews_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = load_reviews(spark, data_dir, "reviews_to_score")
    return reviews.withColumn("sentiment", F.lit(None).cast("int"))


def review_tfidf_scoring(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Score `reviews_to_score` with the models from `review_tfidf_training` and write `scores`.

    Does not read the training reviews or the stop word list.
    """
    return score_reviews(
        append_tables({"score": _load_reviews_to_score(spark, data_dir)}), output_dir
    )


def review_tfidf_batch_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **forest
) -> DataFrame:
    """Train and save both TF-IDF classifiers, then reload them to score holdout and new reviews.

    Writes `models` and `scores`. The result is empty if the train split is missing a class.
    """
    resolved_dir = resolve_output_folder(spark, output_dir)
    if review_tfidf_training(spark, data_dir, resolved_dir, **forest).isEmpty():
        return create_small_dataframe(spark, [], SCORES)
    _, test = get_train_and_test(load_holdout_reviews(spark, data_dir))
    return score_reviews(
        append_tables({"test": test, "score": _load_reviews_to_score(spark, data_dir)}),
        resolved_dir,
    )
