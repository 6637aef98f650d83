"""Personal data (PII) detection and redaction using weak supervision, with no labelled spans.

Regex, gazetteer and context labelers vote on candidate spans. Expectation-maximisation estimates
each labeler's reliability from their agreement across the corpus (Dawid and Skene, 1979). The
resulting soft labels train a span classifier that also uses each span's kind, size and context.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import column
from fitloom.llm.calibration import fit_logistic, sigmoid
from fitloom.llm.span_labelers import (
    KINDS,
    SIZE_CLASSES,
    YES,
    Traits,
    Votes,
    find_candidates,
)
from fitloom.llm.texts import make_batch_udf, make_text_udf

# Prior probability that a candidate span is PII.
PRIOR = 0.3
# A labeler's prior reliability is weighted by a pseudo-count plus a fraction of its votes. The
# fraction stops labelers that always agree, and may be correlated, from reaching 100% reliability.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 20
PRIOR_SHARE = 0.25
MAX_ITERATIONS = 10_000
TOLERANCE = 1e-9
# Strength of the L2 penalty added to the classifier's mean log loss.
RIDGE = 0.01

TRAITS_SCHEMA = (
    "array<struct<kind: int, votes: array<int>, size_class: int, is_assigned: boolean>>"
)
SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, probability: double>>"
)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _vote_log_odds(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return _logit(PRIOR) + votes @ _logit(reliabilities)


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote patterns and their counts.

    Estimates are floored at 0.5 (chance), which also prevents label switching.
    """
    vote_counts = counts @ np.abs(votes)
    prior_votes = PRIOR_VOTES + PRIOR_SHARE * vote_counts
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(MAX_ITERATIONS):
        posteriors = sigmoid(_vote_log_odds(votes, reliabilities))
        correct = (counts * posteriors) @ (votes > 0) + (counts * (1 - posteriors)) @ (
            votes < 0
        )
        updated = np.maximum(
            (correct + PRIOR_RELIABILITY * prior_votes) / (vote_counts + prior_votes),
            0.5,
        )
        if np.abs(updated - reliabilities).max() < TOLERANCE:
            return updated
        reliabilities = updated
    raise ArithmeticError(
        f"The reliabilities did not converge in {MAX_ITERATIONS} iterations."
    )


def _build_features(traits: Sequence[Traits], reliabilities: np.ndarray) -> np.ndarray:
    """Build each candidate's features: weighted vote log-odds and indicators for other traits."""
    votes = np.reshape([item.votes for item in traits], (-1, len(Votes._fields)))
    return np.column_stack(
        [
            _vote_log_odds(votes, reliabilities),
            np.eye(len(KINDS))[[item.kind for item in traits]],
            np.eye(SIZE_CLASSES)[[item.size_class for item in traits]],
            [item.is_assigned for item in traits],
        ]
    )


def _remove_overlapping_spans(spans: list[tuple], text_length: int) -> list[tuple]:
    """Keep all base spans, then greedily add non-overlapping spans by descending probability."""
    covered = bytearray(text_length)
    selected_spans = []
    for span in sorted(
        spans, key=lambda span: (not KINDS[span[0]].base, -span[3], span[1])
    ):
        kind, start, end, _ = span
        if KINDS[kind].base or covered.find(1, start, end) < 0:
            covered[start:end] = b"\1" * (end - start)
            selected_spans.append(span)
    return sorted(selected_spans)


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


@dataclass(frozen=True)
class PersonalDataFinder:
    """A fitted PII detector holding labeler reliabilities and span classifier coefficients."""

    reliabilities: np.ndarray
    coefficients: np.ndarray

    def probability(self, traits: Traits) -> float:
        """Return the predicted probability that a candidate is PII."""
        return float(
            sigmoid(
                _build_features([traits], self.reliabilities)[0] @ self.coefficients
            )
        )

    def _spans(self, texts: pa.Array) -> list[list[tuple]]:
        get_probability = cache(self.probability)

        def should_report(traits: Traits) -> bool:
            if KINDS[traits.kind].base:
                return traits.votes.checksum == YES
            return get_probability(traits) > 0.5

        def detect_spans(text: str) -> list[tuple]:
            detected_spans = [
                (traits.kind, start, end, get_probability(traits))
                for start, end, traits in find_candidates(text)
                if should_report(traits)
            ]
            selected_spans = _remove_overlapping_spans(detected_spans, len(text))
            return [(KINDS[kind].name, *fields) for kind, *fields in selected_spans]

        return list(map(detect_spans, texts.to_pylist()))

    def _redact(self, texts: pa.Array) -> list[str | None]:
        return [
            _redact_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, self._spans(texts))
        ]

    def find(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add the PII `spans` in each full text as code point ranges, sorted by kind and start.

        Well-formed email and IP addresses, card numbers and international phone numbers are
        always reported, and may overlap across kinds. The classifier adds spans of other kinds,
        resolving overlaps by highest probability, then earliest start. Null and empty texts have
        no spans. Preserves duplicate rows, overwrites any `spans` column, and does not shuffle.
        """
        spans_udf = make_batch_udf(documents.sparkSession, self._spans, SPANS_SCHEMA)
        return documents.withColumn("spans", spans_udf(text))

    def redact(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Replace each span from `find` with a placeholder such as `<EMAIL>`, merging overlaps.

        Texts without spans (including nulls) and all other columns are unchanged.
        """
        redact_udf = make_batch_udf(documents.sparkSession, self._redact, "string")
        return documents.withColumn(text, F.coalesce(redact_udf(text), column(text)))


def _candidate_traits(text: str) -> list[Traits]:
    return [traits for *_, traits in find_candidates(text)]


def fit_personal_data_finder(
    documents: DataFrame, text: str = "text"
) -> PersonalDataFinder:
    """Fit the label model and the span classifier on all candidates in all `documents`.

    Spark counts candidates grouped by their traits. Traits have low cardinality, so the aggregate
    is bounded in size, and fitting on it is equivalent to fitting on every candidate. If there are
    no candidates, the model falls back to a weighted vote using the prior reliabilities.
    """
    traits_udf = make_text_udf(documents.sparkSession, _candidate_traits, TRAITS_SCHEMA)
    trait_counts_df = (
        documents.select(F.inline(traits_udf(text))).groupBy(*Traits._fields).count()
    )
    rows = sorted(trait_counts_df.collect())
    traits = [
        Traits(kind, Votes(*votes), *other_traits)
        for kind, votes, *other_traits, _ in rows
    ]
    counts = np.array([row["count"] for row in rows], np.float64)

    votes = np.reshape([item.votes for item in traits], (-1, len(Votes._fields)))
    reliabilities = estimate_reliabilities(votes, counts)
    features = _build_features(traits, reliabilities)
    if not rows:
        return PersonalDataFinder(reliabilities, np.eye(features.shape[1])[0])
    soft_labels = sigmoid(_vote_log_odds(votes, reliabilities))
    coefficients = fit_logistic(features, soft_labels, counts / counts.sum(), RIDGE)
    return PersonalDataFinder(reliabilities, coefficients)
