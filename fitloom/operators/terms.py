"""Bag-of-words features: term counts, vocabularies and TF-IDF weights.

Term counts are in long format, with one row per document and term. The vocabulary is also a
DataFrame, so neither has to fit in memory. It is broadcast if its measured size is small;
otherwise the join salts the most frequent terms to handle skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.execution import materialize
from fitloom.functions.columns import ColumnOrName, column
from fitloom.operators.joins import lookup_join
from fitloom.operators.ordering import top_n_rows, with_row_number

# Use a per-partition top-k for up to this many terms, and a global ranking above that.
TOP_TERMS_IN_MEMORY = 1000


def count_terms(
    documents: DataFrame,
    terms: ColumnOrName,
    keep: Sequence[str],
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per document and distinct `term`, with its count `n` and the `keep` columns.

    Run-length encodes each document's sorted terms to avoid a shuffle. With `keep_empty`, a
    document without terms produces a single row with a null term.
    """
    inline_fn = F.inline_outer if keep_empty else F.inline
    sorted_terms = F.col("_terms")
    run_ends = F.col("_run_ends")

    def mark_run_end(term: Column, index: Column) -> Column:
        return F.when(term.eqNullSafe(F.get(sorted_terms, index + 1)), 0).otherwise(
            index + 1
        )

    def encode_run(end: Column, run_index: Column) -> Column:
        start = F.coalesce(F.get(run_ends, run_index - 1), F.lit(0))
        return F.struct(
            sorted_terms[end - 1].alias("term"), (end - start).cast("long").alias("n")
        )

    return (
        documents.select(*keep, F.sort_array(column(terms)).alias("_terms"))
        .withColumn(
            "_run_ends", F.array_remove(F.transform(sorted_terms, mark_run_end), 0)
        )
        .select(*keep, inline_fn(F.transform(run_ends, encode_run)))
    )


def inverse_document_frequency(n_documents: Column | int, containing: Column) -> Column:
    """Compute smoothed IDF, ln((1 + N) / (1 + df)) + 1, which is 1 for a term in every document."""
    return F.log((1 + n_documents) / (1 + containing)) + 1


@dataclass(frozen=True)
class Vocabulary:
    """A table of each `term`, its total count `occurrences` and document frequency `documents`."""

    table: DataFrame

    def indexed(self) -> "Vocabulary":
        """Return the vocabulary with a 0-based `term_index` assigned in code-point order."""
        return Vocabulary(with_row_number(self.table, "term", "term_index"))

    def restrict(self, counts: DataFrame) -> DataFrame:
        """Inner join term counts to the vocabulary, dropping out-of-vocabulary terms."""
        return lookup_join(counts, self.table, ["term"], "inner")

    def tfidf(
        self, counts: DataFrame, keys: Sequence[str], n_documents: int
    ) -> DataFrame:
        """Apply `restrict` and add the TF-IDF `weight`, L2-normalised per document.

        `keys` identify a document. `n_documents` is the number of documents the vocabulary was
        fitted on, including any without terms.
        """
        raw_weight = F.col("n") * inverse_document_frequency(
            n_documents, F.col("documents")
        )
        l2_norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy(*keys)))
        weighted = self.restrict(counts).withColumn("weight", raw_weight)
        return weighted.withColumn("weight", F.col("weight") / l2_norm)


def fit_vocabulary(
    counts: DataFrame, min_df: int = 1, max_features: int | None = None
) -> Vocabulary:
    """Fit a vocabulary on `count_terms` output, keeping terms in at least `min_df` documents.

    `max_features` limits it to the most frequent terms, breaking ties by ascending term.
    """
    terms = (
        counts.groupBy("term")
        .agg(F.sum("n").alias("occurrences"), F.count("*").alias("documents"))
        .filter(F.col("documents") >= min_df)
    )
    if max_features is not None:
        sort_cols = [F.desc("occurrences"), "term"]
        if max_features <= TOP_TERMS_IN_MEMORY:
            terms = terms.orderBy(sort_cols).limit(max_features)
        else:
            terms = top_n_rows(terms, max_features, sort_cols).drop("row_no")
    return Vocabulary(materialize(terms))
