"""Detect toxic passages as maximal-scoring segments of per-word log-odds.

Each word is scored by its toxic-to-clean log-odds under a Dirichlet prior, and words below the
threshold incur a small gap penalty. The Ruzzo-Tompa algorithm (1999) finds all maximal-scoring
segments in linear time. In clean text the top segment score follows a Gumbel distribution
(Karlin and Altschul, 1990), which gives each segment a p-value adjusted for text length. A text's
toxicity evidence is the sum of its segments' negative log p-values.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import compress, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.execution import collect_at_most, materialize
from fitloom.llm.calibration import fit_logistic, sigmoid
from fitloom.llm.examples import FOLDS, MAX_EXAMPLES, sample_labelled_examples
from fitloom.llm.texts import make_batch_udf, make_text_udf, with_struct_fields

WORD = re.compile(r"\w+")
# Prefix lengths used as stems, so that unseen inflections of a word are still scored.
STEM_LENGTHS = (4, 5)
# Dirichlet prior: the pseudocount per term, split in proportion to class size.
PRIOR_COUNT = 4.0
# Terms below this threshold are neutral. Each neutral word lowers a segment's score by `GAP_COST`.
MIN_LOG_ODDS = 1.7
GAP_COST = 0.02
SIGNIFICANCE = 0.05
MAX_LEXICON_TERMS = 1_000_000

TOXICITY_SCHEMA = (
    "score double, evidence double, "
    "passages array<struct<start: long, end: long, score: double, p_value: double>>"
)


class Segment(NamedTuple):
    """A half-open index range `[start, end)` and its total score."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores before and after it.

    `lower` is the index of the nearest earlier candidate with a smaller `before`, or -1.
    """

    start: int
    end: int
    before: float
    after: float
    lower: int


def maximal_segments(
    scores: Iterable[tuple[int, float]], gap_cost: float
) -> list[Segment]:
    """Find all maximal-scoring segments of a sequence, in order and in linear time.

    `scores` holds `(index, score)` pairs for the positive items; all others score `-gap_cost`.
    """
    candidates: list[_Candidate] = []
    total, end = 0.0, 0
    for start, score in scores:
        before = total - gap_cost * (start - end)
        total, end = before + score, start + 1
        lower = len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].before >= before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].after >= total:
                break
            merged = candidates[lower]
            del candidates[lower:]
            start = merged.start
            before = merged.before
            lower = merged.lower
        candidates.append(_Candidate(start, end, before, total, lower))
    return [
        Segment(item.start, item.end, item.after - item.before) for item in candidates
    ]


def _get_word_and_stems(word: str) -> list[str]:
    word = word.lower()
    return [
        word,
        *(f"{word[:length]}-" for length in STEM_LENGTHS if len(word) > length),
    ]


def counted_terms(text: str) -> list[str]:
    """Return a text's distinct words and their stems. A stem appears once per distinct word."""
    return [
        term
        for word in set(map(str.lower, WORD.findall(text)))
        for term in _get_word_and_stems(word)
    ]


def _scan(
    lexicon: Mapping[str, float], texts: list[str]
) -> Iterator[tuple[int, list[Segment]]]:
    """Yield the word count and maximal-scoring segments of each text."""

    @cache
    def score_word(word: str) -> float:
        return max([lexicon.get(term, 0.0) for term in _get_word_and_stems(word)])

    for text in texts:
        scores = list(map(score_word, WORD.findall(text)))
        positive_scores = zip(compress(count(), scores), filter(None, scores))
        yield len(scores), maximal_segments(positive_scores, GAP_COST)


@dataclass(frozen=True)
class GumbelLaw:
    """The null distribution of segment scores in clean text.

    Per word, `rate * exp(-decay * x)` segments are expected to score at least `MIN_LOG_ODDS + x`.
    """

    rate: float
    decay: float

    @classmethod
    def of_clean_text(cls, word_count: int, scores: list[float]) -> "GumbelLaw":
        """Fit by the island method (Altschul et al., 2001), with one pseudo-segment as a prior."""
        excess = sum(scores) - MIN_LOG_ODDS * len(scores)
        return cls(
            (len(scores) + 1) / (word_count + 1), (len(scores) + 1) / (excess + 1)
        )

    def surprise(self, word_count: int, score: float) -> float:
        """Return the negative log p-value of a segment score in a text of `word_count` words."""
        log_expected = math.log(self.rate * word_count) - self.decay * (
            score - MIN_LOG_ODDS
        )
        p_value = -math.expm1(-math.exp(log_expected))
        return -math.log(p_value) if p_value else -log_expected

    def evidence(self, word_count: int, scores: Iterable[float]) -> float:
        """Sum the negative log p-values of all segments in a text."""
        return math.fsum(self.surprise(word_count, score) for score in scores)


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted model: toxic term log-odds, a null distribution and a logistic calibration."""

    lexicon: dict[str, float]
    law: GumbelLaw
    intercept: float
    slope: float

    def _assess(self, text: str, word_count: int, segments: list[Segment]) -> tuple:
        evidence = self.law.evidence(
            word_count, (segment.score for segment in segments)
        )
        significant = [
            (segment, p_value)
            for segment in segments
            if (p_value := math.exp(-self.law.surprise(word_count, segment.score)))
            <= SIGNIFICANCE
        ]
        spans = [word.span() for word in WORD.finditer(text)] if significant else []
        passages = [
            (spans[segment.start][0], spans[segment.end - 1][1], segment.score, p_value)
            for segment, p_value in significant
        ]
        log_odds = self.intercept + self.slope * math.log1p(evidence)
        return float(sigmoid(log_odds)), evidence, passages

    def _assess_all(self, texts: pa.Array) -> list[tuple]:
        text_list = texts.to_pylist()
        scan_results = _scan(self.lexicon, text_list)
        return [
            self._assess(text, *result) for text, result in zip(text_list, scan_results)
        ]

    def predict(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add `score` (toxicity probability), `evidence` and `passages` for each full text.

        `passages` holds all segments significant at the 5% level, as code point ranges. Null and
        empty texts have zero evidence and get the lowest score. Ties resolve to the shortest
        segments. Duplicate rows are preserved, and existing columns with the output names are
        overwritten. No shuffle is required.
        """
        predict_udf = make_batch_udf(
            documents.sparkSession, self._assess_all, TOXICITY_SCHEMA
        )
        return with_struct_fields(documents, predict_udf(text))


def _fit_lexicons(examples: DataFrame) -> list[dict[str, float]]:
    """Fit one toxic term lexicon per held-out fold, followed by one on all folds."""
    terms_udf = make_text_udf(examples.sparkSession, counted_terms, "array<string>")
    conditions = {
        f"n_{fold}_{label}": (F.col("fold") == fold) & (F.col("label") == label)
        for fold in range(FOLDS)
        for label in (0, 1)
    }
    counts_df = materialize(
        examples.select("fold", "label", F.explode(terms_udf("text")).alias("term"))
        .groupBy("term")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    totals = counts_df.agg(*(F.sum(name).alias(name) for name in conditions)).first()

    def log_odds(held_out_fold: int) -> Column:
        train_folds = [fold for fold in range(FOLDS) if fold != held_out_fold]
        class_columns = [
            [f"n_{fold}_{label}" for fold in train_folds] for label in (0, 1)
        ]
        class_sizes = [
            1 + sum(totals[name] or 0 for name in names) for names in class_columns
        ]
        clean_rate, toxic_rate = (
            (sum(map(F.col, names)) + PRIOR_COUNT * size / sum(class_sizes)) / size
            for names, size in zip(class_columns, class_sizes)
        )
        return F.log(toxic_rate / clean_rate)

    scored_df = counts_df.select(
        "term", F.array(*map(log_odds, range(FOLDS + 1))).alias("log_odds")
    )
    toxic_terms_df = scored_df.filter(F.array_max("log_odds") >= MIN_LOG_ODDS)
    rows = collect_at_most(toxic_terms_df, MAX_LEXICON_TERMS, "toxic terms")
    return [
        {
            term: scores[model_index]
            for term, scores in rows
            if scores[model_index] >= MIN_LOG_ODDS
        }
        for model_index in range(FOLDS + 1)
    ]


def fit_toxicity_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityClassifier:
    """Fit on at most `max_examples` documents that `labels` marks as toxic (1) or clean (0).

    Each word is counted once per text. The Gumbel distribution and the calibration are fitted on
    out-of-fold scores. Null keys and labels are ignored, and duplicates are counted once. With a
    single class, all texts get the same score favouring that class; with no examples, 0.5.
    """
    examples = sample_labelled_examples(
        documents, labels, label, key, text, max_examples
    )
    *fold_lexicons, lexicon = _fit_lexicons(examples)

    def scan_held_out(example: str, fold: int) -> tuple[int, list[float]]:
        ((word_count, segments),) = _scan(fold_lexicons[fold], [example])
        return word_count, [segment.score for segment in segments]

    scan_udf = make_text_udf(
        documents.sparkSession, scan_held_out, "words long, scores array<double>"
    )
    scored_df = materialize(
        with_struct_fields(examples, scan_udf("text", F.col("fold"))).drop("text")
    )
    rows = scored_df.orderBy("draw", "label").limit(max_examples).collect()

    clean_rows = [row for row in rows if not row.label]
    null_distribution = GumbelLaw.of_clean_text(
        sum(row.words for row in clean_rows),
        [score for row in clean_rows for score in row.scores],
    )
    log_evidence = np.log1p(
        [null_distribution.evidence(row.words, row.scores) for row in rows]
    )
    design_matrix = np.column_stack([np.ones(len(rows)), log_evidence])
    intercept, slope = fit_logistic(
        design_matrix, np.array([row.label for row in rows]), ridge=0.1
    )
    return ToxicityClassifier(lexicon, null_distribution, intercept, max(slope, 0.0))
