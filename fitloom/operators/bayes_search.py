"""Out-of-fold naive Bayes scores for a whole parameter grid from one set of term counts.

Fitting each setting and fold separately would repeat the same joins dozens of times. Instead,
each term has one wide row with its statistics for all of them, so the term counts are scanned a
fixed number of times and never replicated. A held-out fold never leaks into its own model: it is
excluded from the vocabulary, the document frequencies and the class priors.

Columns are named by vectorizer `v`, held-out fold `f` and class `c`. `factor_v_f` is the
multiplier for a term's count, or null if it is out of vocabulary. `sum_v_c_f` is the term's total
training weight in the class. TF-IDF weights are divided by the document's L2 norm, `length_v_f`.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fitloom.execution import materialize
from fitloom.functions.columns import column
from fitloom.operators.bayes import ranking_score
from fitloom.operators.joins import (
    BROADCAST_THRESHOLD_BYTES,
    lookup_join,
    estimate_size_bytes,
    null_safe_join,
)
from fitloom.operators.metrics import roc_auc
from fitloom.operators.ordering import with_row_number
from fitloom.operators.terms import inverse_document_frequency
from fitloom.operators.tuning import grid_table, mark_best

# A lookup entry is common if it matches at least 1/N of the term count rows, so at most N qualify.
MAX_COMMON_ENTRIES = 200_000


@dataclass(frozen=True)
class _VectorizerConfig:
    """The parameters that determine term weights, shared by settings that differ only in alpha."""

    min_df: int = 1
    weighting: str = "count"
    max_features: int | None = None

    def __post_init__(self):
        if self.weighting not in ("count", "tfidf"):
            raise ValueError(
                f"The weighting must be 'count' or 'tfidf', not {self.weighting!r}."
            )

    @property
    def has_unit_length(self) -> bool:
        return self.weighting == "tfidf"


def _get_vectorizer_config(setting: dict) -> _VectorizerConfig:
    return _VectorizerConfig(
        **{name: value for name, value in setting.items() if name != "alpha"}
    )


def _select_by_fold_sql(fold_exprs: Iterable[str]) -> str:
    """Build a SQL CASE expression that selects the expression for each row's fold."""
    cases = (f"WHEN {fold} THEN {value}" for fold, value in enumerate(fold_exprs))
    return f"CASE fold {' '.join(cases)} END"


def _log_ratio_sql(numerator: float | None, denominator: float | None) -> str:
    return (
        f"{math.log(numerator / denominator)!r}D"
        if numerator and denominator
        else "NULL"
    )


def _norm_sql(factor_col: str) -> str:
    """Build a SQL aggregate for the L2 norm of a document's counts weighted by `factor_col`."""
    return f"sqrt(sum((n * {factor_col}) * (n * {factor_col})))"


def _join_lookup_table(
    term_counts: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join term counts to a materialized lookup table whose `matches` counts each key's rows.

    Partial aggregation by document only reduces the shuffle while a document's rows are
    co-located. So if the lookup table is too large to broadcast, its common entries are joined
    separately, and only the rows of rare terms are shuffled.
    """
    if estimate_size_bytes(lookup_df) <= BROADCAST_THRESHOLD_BYTES:
        return lookup_join(term_counts, lookup_df, keys, "inner")
    is_common = (
        F.col("matches")
        >= lookup_df.agg(F.sum("matches")).first()[0] / MAX_COMMON_ENTRIES
    )
    common_df = lookup_df.filter(is_common)
    rare_df = lookup_df.filter(~is_common)
    remaining_df = null_safe_join(
        term_counts, F.broadcast(common_df.select(*keys)), keys, "left_anti"
    )
    return lookup_join(term_counts, common_df, keys, "inner").unionByName(
        lookup_join(remaining_df, rare_df, keys, "inner", BROADCAST_THRESHOLD_BYTES)
    )


def _compute_term_factors(
    term_counts: DataFrame,
    vectorizers: Sequence[_VectorizerConfig],
    training_sizes: Sequence[int],
) -> DataFrame:
    folds = range(len(training_sizes))
    term_stats = term_counts.groupBy("term").agg(
        F.count("*").alias("matches"),
        *(F.expr(f"count_if(fold <> {f}) AS documents_{f}") for f in folds),
        *(F.expr(f"sum(if(fold <> {f}, n, 0)) AS occurrences_{f}") for f in folds),
    )
    factors = []
    for f, size in enumerate(training_sizes):
        doc_freq = F.col(f"documents_{f}")
        multipliers = {
            "count": 1.0,
            "tfidf": inverse_document_frequency(size, doc_freq),
        }
        for v, vectorizer in enumerate(vectorizers):
            in_vocabulary = doc_freq >= max(1, vectorizer.min_df)
            if vectorizer.max_features is not None:
                frequency_order = [~in_vocabulary, F.desc(f"occurrences_{f}"), "term"]
                term_stats = with_row_number(
                    term_stats, frequency_order, f"rank_{v}_{f}"
                )
                in_vocabulary &= F.col(f"rank_{v}_{f}") < vectorizer.max_features
            factor = F.when(in_vocabulary, multipliers[vectorizer.weighting])
            factors.append(factor.alias(f"factor_{v}_{f}"))
    held_out_matches = [
        F.expr(f"matches - documents_{f} AS matches_{f}") for f in folds
    ]
    return materialize(
        term_stats.select("term", "matches", *held_out_matches, *factors)
    )


def _with_document_norms(
    term_counts: DataFrame, factors: DataFrame, fits: Sequence[str]
) -> DataFrame:
    """Add each document's L2 norm to the term counts for every fit, identified as `v_f`."""
    fit_factors = factors.select("term", "matches", *(f"factor_{fit}" for fit in fits))
    norms = (
        _join_lookup_table(term_counts, fit_factors, ["term"])
        .groupBy("document")
        .agg(
            *(F.expr(_norm_sql(f"factor_{fit}")).alias(f"length_{fit}") for fit in fits)
        )
    )
    # Every row has a match. A left join keeps Spark from broadcasting the term counts if it
    # underestimates their size.
    return null_safe_join(term_counts, norms, ["document"], "left")


def _compute_term_statistics(
    term_counts: DataFrame,
    vectorizers: Sequence[_VectorizerConfig],
    training_sizes: Sequence[int],
) -> DataFrame:
    """Compute each term's factors and per-class weight sums for every vectorizer and fold."""
    factors = _compute_term_factors(term_counts, vectorizers, training_sizes)
    fits = [(v, f) for v in range(len(vectorizers)) for f in range(len(training_sizes))]
    normalized_fits = [f"{v}_{f}" for v, f in fits if vectorizers[v].has_unit_length]
    if normalized_fits:
        term_counts = _with_document_norms(term_counts, factors, normalized_fits)
    sums, weighted_sums = [], {}
    for (v, f), c in product(fits, (0, 1)):
        name = f"sum_{v}_{c}_{f}"
        term_freq = f"n / length_{v}_{f}" if vectorizers[v].has_unit_length else "n"
        sums.append(
            F.expr(f"sum(if(fold <> {f} AND label = {c}, {term_freq}, 0)) AS {name}")
        )
        weighted_sums[name] = F.col(name) * F.col(f"factor_{v}_{f}")
    # A factor is constant across documents, so apply it after aggregating instead of joining it
    # to every row.
    return materialize(
        term_counts.groupBy("term")
        .agg(*sums)
        .join(factors, "term")
        .withColumns(weighted_sums)
    )


def _evidence(v: int, alpha: float, totals: Row, folds: range) -> str:
    """Build SQL for a term's factor times its log-likelihood ratio of class 1 to class 0."""

    def denominator(c: int, f: int) -> float:
        return (totals[f"sum_{v}_{c}_{f}"] or 0) + alpha * totals[f"factor_{v}_{f}"]

    log_normalizer = _select_by_fold_sql(
        _log_ratio_sql(denominator(0, f), denominator(1, f)) for f in folds
    )
    ratio = f"(sum_{v}_1 + {alpha!r}D) / (sum_{v}_0 + {alpha!r}D)"
    return f"factor_{v} * (ln({ratio}) + {log_normalizer})"


def _held_out_terms(
    term_stats: DataFrame, vectorizers: Sequence[_VectorizerConfig], folds: range
) -> DataFrame:
    """Return `factor_v` and `sum_v_c` per term and `fold`, fitted with that fold held out.

    A term has a row for a fold only if it occurs in that fold and in one of its fitted vocabularies.
    """
    factors = [f"factor_{v}" for v in range(len(vectorizers))]
    sums = [f"sum_{v}_{c}" for v in range(len(vectorizers)) for c in (0, 1)]
    fold_exprs = [
        _select_by_fold_sql(f"{name}_{f}" for f in folds) + f" AS {name}"
        for name in ["matches", *factors, *sums]
    ]
    return (
        term_stats.withColumn("fold", F.explode(F.lit(list(folds))))
        .selectExpr("term", "fold", *fold_exprs)
        .filter((F.col("matches") > 0) & F.coalesce(*factors).isNotNull())
    )


def _compute_document_evidence(
    term_counts: DataFrame,
    term_stats: DataFrame,
    totals: Row,
    vectorizers: Sequence[_VectorizerConfig],
    settings: Sequence[tuple[int, float]],
    folds: range,
) -> DataFrame:
    """Sum each held-out document's weighted log-likelihood ratios into `_sums`, one per setting."""
    evidence, sums = [], []
    for s, (v, alpha) in enumerate(settings):
        evidence.append(f"{_evidence(v, alpha, totals, folds)} AS evidence_{s}")
        norm = _norm_sql(f"factor_{v}") if vectorizers[v].has_unit_length else "1"
        sums.append(F.expr(f"sum(n * evidence_{s}) / {norm}"))
    factors = [
        f"factor_{v}"
        for v, vectorizer in enumerate(vectorizers)
        if vectorizer.has_unit_length
    ]
    term_lookup = _held_out_terms(term_stats, vectorizers, folds)
    term_lookup = materialize(
        term_lookup.selectExpr("term", "fold", "matches", *factors, *evidence)
    )
    return (
        _join_lookup_table(
            term_counts.filter(F.col("fold").isin(*folds)),
            term_lookup,
            ["term", "fold"],
        )
        .groupBy("document")
        .agg(F.array(sums).alias("_sums"))
    )


def held_out_log_odds(
    documents: DataFrame,
    counts: DataFrame,
    key: str,
    label: str,
    folds: int,
    grid: Sequence[dict] = ({},),
) -> DataFrame:
    """Score each document under each setting with the model fitted on the other folds.

    `documents` and `counts` must both contain the key, the 0/1 label and `fold`. Folds 0 to
    `folds` - 1 are held out in turn; documents in any other fold are used only for training. A
    setting may specify `min_df`, `max_features`, a positive `alpha` and `weighting` ('count' or
    'tfidf').

    Adds `param_id`, `log_odds` and the model's `vocabulary_size`. The log-odds are null where the
    training folds are missing a class.
    """
    held_out = range(folds)
    vectorizers = list(dict.fromkeys(map(_get_vectorizer_config, grid)))
    settings = [
        (vectorizers.index(_get_vectorizer_config(s)), float(s.get("alpha", 1)))
        for s in grid
    ]
    class_sizes = documents.agg(
        *(
            F.array(
                [
                    F.count_if((F.col("fold") != f) & (column(label) == c))
                    for c in (0, 1)
                ]
            )
            for f in held_out
        )
    ).first()
    term_counts = counts.withColumnsRenamed({key: "document", label: "label"})
    term_stats = _compute_term_statistics(
        term_counts, vectorizers, list(map(sum, class_sizes))
    )
    totals = term_stats.selectExpr(
        *(
            f"count({name}) AS {name}"
            for name in term_stats.columns
            if name.startswith("factor")
        ),
        *(
            f"sum({name}) AS {name}"
            for name in term_stats.columns
            if name.startswith("sum")
        ),
    ).first()

    evidence = _compute_document_evidence(
        term_counts, term_stats, totals, vectorizers, settings, held_out
    )
    prior = F.expr(
        _select_by_fold_sql(
            _log_ratio_sql(n_pos, n_neg) for n_neg, n_pos in class_sizes
        )
    )
    vocab_sizes = [
        _select_by_fold_sql(f"{totals[f'factor_{v}_{f}']}L" for f in held_out)
        for v, _ in settings
    ]
    return (
        documents.filter(F.col("fold").isin(*held_out))
        .join(evidence.withColumnRenamed("document", key), key, "left")
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(vocab_sizes)})) AS (param_id, vocabulary_size)",
        )
        .withColumn(
            "log_odds", prior + F.coalesce(F.get("_sums", "param_id"), F.lit(0.0))
        )
        .drop("_sums")
    )


def bayes_grid_search(
    documents: DataFrame,
    counts: DataFrame,
    key: str,
    label: str,
    folds: int,
    grid: Sequence[dict],
) -> DataFrame:
    """Compute one ROC AUC per setting over the pooled scores from `held_out_log_odds`.

    Returns the setting, the number of scored documents `n`, the largest `vocabulary_size` across
    folds, `auc` and `best`. The AUC is null if any training split is missing a class.
    """
    scores = held_out_log_odds(documents, counts, key, label, folds, grid)
    scores = materialize(
        scores.select("param_id", "vocabulary_size", label, "log_odds")
    )
    sizes = scores.groupBy("param_id").agg(
        F.count("*").alias("n"), F.max("vocabulary_size").alias("vocabulary_size")
    )
    all_scored = F.col("positives") + F.col("negatives") == F.col("n")
    return mark_best(
        grid_table(documents.sparkSession, grid)
        .join(sizes, "param_id", "left")
        .join(
            roc_auc(scores, label, ranking_score(), by=["param_id"]), "param_id", "left"
        )
        .withColumn("auc", F.when(all_scored, F.col("auc")))
        .fillna(0, ["n", "vocabulary_size"])
        .drop("positives", "negatives")
    )
