"""TF-IDF classifiers that store their fitted vocabulary so they can score new text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fitloom.execution import (
    materialize,
    create_small_dataframe,
    repartition_small_scan,
)
from fitloom.functions.columns import ColumnOrName
from fitloom.operators.bayes import NaiveBayes, fit_naive_bayes
from fitloom.operators.joins import lookup_join
from fitloom.operators.ordering import with_row_number
from fitloom.operators.splits import DEFAULT_SEED, random_sample
from fitloom.operators.terms import (
    Vocabulary,
    count_terms,
    fit_vocabulary,
    inverse_document_frequency,
)
from fitloom.operators.trees import TreeEnsemble, fit_random_forest
from fitloom.sources.sinks import write_table

# MLlib stores a value per training row and term, so the row limit is lower than for dense features.
MAX_TERM_FOREST_ROWS = 20_000


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector with a zero-copy Arrow UDF, as Spark SQL has no built-in."""
    arrow_type = to_arrow_type(VectorUDT())

    @F.arrow_udf(VectorUDT())
    def to_sparse_vectors(index_batch: pa.Array, value_batch: pa.Array) -> pa.Array:
        type_tags = np.zeros(len(index_batch), np.int8)
        sizes = np.full(len(index_batch), size, np.int32)
        fields = [type_tags, sizes, index_batch, value_batch]
        return pa.StructArray.from_arrays(fields, arrow_type.names).cast(arrow_type)

    return to_sparse_vectors(indices, values)


@dataclass(frozen=True)
class Tfidf:
    """A fitted TF-IDF model: a vocabulary with document frequencies, and the corpus size."""

    vocabulary: Vocabulary
    n_documents: int

    def weights(
        self, documents: DataFrame, terms: ColumnOrName, keys: Sequence[str]
    ) -> DataFrame:
        """Return the TF-IDF `weight` per document (identified by `keys`) and vocabulary `term`."""
        return self.vocabulary.tfidf(
            count_terms(documents, terms, keys), keys, self.n_documents
        )

    def vectors(
        self, documents: DataFrame, terms: ColumnOrName, keys: Sequence[str]
    ) -> DataFrame:
        """Return each document's `keys` and its TF-IDF weights as a sparse `features` vector.

        The vocabulary must have a `term_index`. All its terms contribute to the L2 norm, but only
        those with a non-null index appear in the vector. Identical texts yield identical vectors.
        """
        vocabulary_df = self.vocabulary.table.select("term", "documents", "term_index")
        n_features = max(
            1, vocabulary_df.where(F.col("term_index").isNotNull()).count()
        )
        weight = F.col("n") * inverse_document_frequency(
            self.n_documents, F.col("documents")
        )
        entry = F.struct(
            F.col("term_index").cast("int").alias("index"), weight.alias("weight")
        )
        counts = count_terms(documents, terms, keys, keep_empty=True)
        grouped = (
            lookup_join(counts, vocabulary_df, ["term"])
            .groupBy(*keys)
            .agg(
                F.sort_array(F.collect_list(F.when(weight.isNotNull(), entry))).alias(
                    "_entries"
                )
            )
        )
        indexed_entries = F.filter("_entries", lambda item: item["index"].isNotNull())
        values = F.aggregate(
            "_entries.weight",
            F.lit(0.0),
            lambda acc, x: acc + x * x,
            lambda sum_squares: F.transform(
                indexed_entries["weight"], lambda x: x / F.sqrt(sum_squares)
            ),
        )
        arrays = grouped.select(
            *keys, indexed_entries["index"].alias("_indices"), values.alias("_values")
        )
        features = _sparse_vector(n_features, F.col("_indices"), F.col("_values"))
        return repartition_small_scan(materialize(arrays)).select(
            *keys, features.alias("features")
        )

    def save(self, path: str) -> None:
        """Write the `vocabulary` and `corpus` tables, overwriting any existing ones."""
        vocabulary_df = self.vocabulary.table
        write_table(vocabulary_df, f"{path}/vocabulary")
        corpus_stats = create_small_dataframe(
            vocabulary_df.sparkSession, [(self.n_documents,)], "n_documents long"
        )
        write_table(corpus_stats, f"{path}/corpus")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Tfidf":
        """Load a saved model."""
        n_documents = spark.read.parquet(f"{path}/corpus").first().n_documents
        return Tfidf(Vocabulary(spark.read.parquet(f"{path}/vocabulary")), n_documents)


def fit_tfidf(
    corpus: DataFrame,
    terms: ColumnOrName,
    min_df: int = 1,
    max_features: int | None = None,
) -> Tfidf:
    """Fit a TF-IDF model by computing document frequencies over the whole corpus."""
    vocabulary = fit_vocabulary(
        count_terms(corpus, terms, keep=[]), min_df, max_features
    )
    return Tfidf(vocabulary, corpus.count())


@dataclass(frozen=True)
class TfidfBayes:
    """A naive Bayes classifier and the TF-IDF model used to train it."""

    tfidf: Tfidf
    bayes: NaiveBayes

    def predict(
        self, documents: DataFrame, terms: ColumnOrName, keys: Sequence[str]
    ) -> DataFrame:
        """Return each document's `keys` with the output columns of `NaiveBayes.predict`."""
        term_weights = self.tfidf.weights(documents, terms, keys)
        return self.bayes.predict(documents.select(*keys), term_weights, keys, "weight")

    def save(self, path: str) -> None:
        """Save the model and its vocabulary, overwriting any existing model."""
        self.tfidf.save(path)
        self.bayes.save(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TfidfBayes":
        """Load a saved model."""
        return TfidfBayes(Tfidf.load(spark, path), NaiveBayes.load(spark, path))


def fit_tfidf_bayes(
    train: DataFrame, terms: ColumnOrName, label_col: str, key: str
) -> TfidfBayes:
    """Fit a TF-IDF model and a naive Bayes classifier on all of `train`."""
    tfidf = fit_tfidf(train, terms)
    term_weights = tfidf.weights(train, terms, [key, label_col])
    return TfidfBayes(tfidf, fit_naive_bayes(train, term_weights, label_col, "weight"))


@dataclass(frozen=True)
class TfidfForest:
    """A random forest with the TF-IDF model and term indices used to train it."""

    tfidf: Tfidf
    forest: TreeEnsemble

    def predict(
        self, documents: DataFrame, terms: ColumnOrName, keys: Sequence[str]
    ) -> DataFrame:
        """Return each document's `keys` with `probability` and `predicted`."""
        return self.forest.predict(self.tfidf.vectors(documents, terms, keys)).drop(
            "features"
        )

    def save(self, path: str) -> None:
        """Save the model and its vocabulary, overwriting any existing model."""
        self.tfidf.save(path)
        self.forest.save(self.tfidf.vocabulary.table.sparkSession, f"{path}/trees")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TfidfForest":
        """Load a saved model."""
        return TfidfForest(
            Tfidf.load(spark, path), TreeEnsemble.load(spark, f"{path}/trees")
        )


def fit_tfidf_forest(
    train: DataFrame,
    terms: ColumnOrName,
    label_col: str,
    key: str,
    tfidf: Tfidf,
    max_training_rows: int = MAX_TERM_FOREST_ROWS,
    **forest_params,
) -> TfidfForest:
    """Fit a random forest on at most `max_training_rows` documents, sampled by seeded key hash.

    Only vocabulary terms in the sample become features. The rest would be zero in every training
    row, so no tree could split on them. `forest_params` are passed to `fit_random_forest`.
    """
    sample = repartition_small_scan(
        materialize(random_sample(train, key, max_training_rows, DEFAULT_SEED + 1))
    )
    vocabulary_df = tfidf.vocabulary.table
    sample_terms = vocabulary_df.join(
        count_terms(sample, terms, []).select("term").distinct(), "term", "left_semi"
    )
    term_indices = with_row_number(
        materialize(sample_terms.select("term")), "term", "term_index"
    )
    indexed_tfidf = Tfidf(
        Vocabulary(materialize(vocabulary_df.join(term_indices, "term", "left"))),
        tfidf.n_documents,
    )
    features_df = indexed_tfidf.vectors(sample, terms, [key, label_col])
    return TfidfForest(
        indexed_tfidf,
        fit_random_forest(
            features_df,
            label_col,
            key,
            max_training_rows=max_training_rows,
            **forest_params,
        ),
    )
