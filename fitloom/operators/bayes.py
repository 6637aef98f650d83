"""Multinomial naive Bayes using joins and aggregations over term counts, stored as DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.execution import collect_at_most, materialize
from fitloom.functions.columns import column
from fitloom.operators.joins import lookup_join
from fitloom.sources.sinks import write_table

MAX_CLASSES = 1000
RANKING_DECIMALS = 6


def ranking_score(log_odds: str = "log_odds") -> Column:
    """Round log-odds to remove floating-point noise, so that identical documents tie.

    Probability is unsuitable for ranking because it saturates at 0 and 1 on long documents.
    """
    return F.round(log_odds, RANKING_DECIMALS)


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted multinomial naive Bayes model.

    `priors` has a `log_prior` per class. `likelihoods` has one row per class and vocabulary
    term, with the term's summed `weight` in the class and its smoothed `log_likelihood`.
    """

    label: str
    priors: DataFrame
    likelihoods: DataFrame

    def _difference(self, value_col: str) -> Column:
        """Build an aggregate expression for `value_col` in class 1 minus its value in class 0."""
        positive, negative = (
            F.max(F.when(column(self.label) == label, F.col(value_col)))
            for label in (1, 0)
        )
        return positive - negative

    @cached_property
    def prior_log_odds(self) -> float | None:
        """The prior log-odds of class 1, or None if class 0 or 1 is missing."""
        return self.priors.agg(self._difference("log_prior")).first()[0]

    @cached_property
    def _evidence(self) -> DataFrame:
        by_term = self.likelihoods.groupBy("term")
        return materialize(
            by_term.agg(self._difference("log_likelihood").alias("_evidence"))
        )

    def predict(
        self,
        documents: DataFrame,
        term_counts: DataFrame,
        keys: Sequence[str],
        weight: str = "n",
    ) -> DataFrame:
        """Add the `log_odds` and `probability` of class 1 versus 0, and the `predicted` label.

        `term_counts` holds each document's terms. Out-of-vocabulary terms are ignored, so a
        document with no known terms is scored by the priors alone. All three columns are null if
        either class is missing from the model.
        """
        evidence_df = (
            lookup_join(
                term_counts.select(*keys, "term", weight),
                self._evidence,
                ["term"],
                "inner",
            )
            .groupBy(*keys)
            .agg(F.sum(F.col(weight) * F.col("_evidence")).alias("_evidence"))
        )
        prior = F.lit(self.prior_log_odds).cast("double")
        return (
            documents.join(evidence_df, list(keys), "left")
            .withColumn("log_odds", prior + F.coalesce("_evidence", F.lit(0.0)))
            .withColumn("probability", 1 / (1 + F.exp(-F.col("log_odds"))))
            .withColumn("predicted", (ranking_score() > 0).cast("int"))
            .drop("_evidence")
        )

    def save(self, path: str) -> None:
        """Save the model as two Parquet tables, overwriting any existing model at `path`."""
        write_table(self.likelihoods, f"{path}/likelihoods")
        write_table(self.priors, f"{path}/priors")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "NaiveBayes":
        """Load a saved model from `path`."""
        priors = spark.read.parquet(f"{path}/priors")
        return NaiveBayes(
            priors.columns[0], priors, spark.read.parquet(f"{path}/likelihoods")
        )


def fit_naive_bayes(
    documents: DataFrame,
    term_counts: DataFrame,
    label: str,
    weight: str = "n",
    alpha: float = 1.0,
) -> NaiveBayes:
    """Fit on labelled documents and their term counts, which must also have the label column.

    A term's likelihood in a class is (term weight + alpha) / (total class weight + alpha * V),
    where V is the vocabulary size. Priors are unsmoothed class frequencies, counting empty
    documents too.
    """
    class_counts_df = documents.filter(column(label).isNotNull()).groupBy(label).count()
    class_counts = dict(
        collect_at_most(class_counts_df.orderBy(label), MAX_CLASSES, "classes")
    )
    labels = F.lit(list(class_counts)).cast(
        f"array<{documents.schema[label].dataType.simpleString()}>"
    )
    weight_sums = [
        F.sum(F.when(column(label) == c, F.col(weight)).otherwise(0))
        for c in class_counts
    ]
    term_weights_df = materialize(
        term_counts.groupBy("term").agg(
            F.array(weight_sums or [F.sum(weight)]).alias("weights")
        )
    )
    vocab_size, *class_totals = term_weights_df.agg(
        F.count("*"), *(F.sum(F.col("weights")[i]) for i in range(len(class_counts)))
    ).first()
    denominators = F.lit(
        [(total or 0) + alpha * vocab_size for total in class_totals]
    ).cast("array<double>")
    prior_probs = F.lit(
        [n / sum(class_counts.values()) for n in class_counts.values()]
    ).cast("array<double>")

    class_index = F.col("_place")
    term_weight = F.col("weights")[F.col("_place")]
    exploded_labels = F.posexplode(labels).alias("_place", label)
    likelihoods = term_weights_df.select("*", exploded_labels).select(
        label,
        "term",
        term_weight.alias("weight"),
        F.log((term_weight + alpha) / denominators[class_index]).alias(
            "log_likelihood"
        ),
    )
    single_row_df = documents.sparkSession.range(1, numPartitions=1)
    priors = single_row_df.select(exploded_labels).select(
        label, F.log(prior_probs[class_index]).alias("log_prior")
    )
    return NaiveBayes(label, priors, likelihoods)
