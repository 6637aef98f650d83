"""Tests for maximal scoring segments, and for the toxicity classifier on synthetic insults."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fitloom.execution import create_small_dataframe
from fitloom.llm import toxicity
from tests.llm.support import collect_sorted, make_documents, prose

# Invented words that stand in for insults.
INSULTS = ["blorgz", "blorgzed", "snurp", "wugwump"]
LABEL_SCHEMA = "doc_id long, toxic int"


def find_best_segments_recursively(
    scores: list[int], low: int, high: int
) -> list[tuple]:
    """Find the shortest maximum-sum segment, then recurse on the ranges to its left and right."""
    ranges = [
        (start, end) for start in range(low, high) for end in range(start + 1, high + 1)
    ]
    candidates = [
        (sum(scores[start:end]), start - end, start, end) for start, end in ranges
    ]
    total, _, start, end = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left, right = (
        find_best_segments_recursively(scores, *bounds)
        for bounds in [(low, start), (end, high)]
    )
    return [*left, (start, end, total), *right]


@given(st.lists(st.sampled_from([-1, -1, -1, 1, 2, 3]), max_size=25))
@settings(max_examples=300, deadline=None, database=None)
def test_maximal_segments_match_brute_force(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert toxicity.maximal_segments(hits, 1) == find_best_segments_recursively(
        scores, 0, len(scores)
    )


def test_maximal_segments_scales_to_many_disjoint_segments():
    assert (
        len(toxicity.maximal_segments(((5 * n, 1) for n in range(200_000)), 1))
        == 200_000
    )


def test_gumbel_p_values_are_calibrated_on_random_text():
    rng = random.Random(0)

    def sample_segment_scores() -> list[float]:
        positions = [position for position in range(1000) if rng.random() < 0.001]
        hits = [
            (position, toxicity.MIN_LOG_ODDS + rng.expovariate(2))
            for position in positions
        ]
        return [
            segment.score
            for segment in toxicity.maximal_segments(hits, toxicity.GAP_COST)
        ]

    samples = [sample_segment_scores() for _ in range(2000)]
    gumbel = toxicity.GumbelLaw.of_clean_text(1000 * 1000, sum(samples[:1000], []))
    false_positives = [
        gumbel.surprise(1000, max(scores)) > -math.log(0.05)
        for scores in samples[1000:]
        if scores
    ]
    assert 25 <= sum(false_positives) <= 85
    assert (
        gumbel.surprise(10, 5.0) > gumbel.surprise(10_000, 5.0)
        and gumbel.surprise(9, 1e6) < math.inf
    )


def test_words_count_once_and_stems_once_per_word_form():
    terms = toxicity.counted_terms("Snurp snurp SNURP snurps ka")
    assert sorted(terms) == ["ka", "snur-", "snur-", "snurp", "snurp-", "snurps"]


def insulting(seed: int, words: int) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(3):
        tokens.insert(rng.randrange(words), rng.choice(INSULTS))
    return " ".join(tokens)


def test_classifier_on_held_out_and_edge_case_texts(spark):
    texts = [(prose if seed % 8 else insulting)(seed, 60) for seed in range(400)]
    label_rows = [(seed, int(seed % 8 == 0)) for seed in range(400)]
    labels = create_small_dataframe(
        spark,
        [*label_rows, *label_rows, (None, 1), (400, 0), (401, None)],
        LABEL_SCHEMA,
    )
    classifier = toxicity.fit_toxicity_classifier(
        make_documents(spark, [*texts, None, ""]), labels
    )

    toxic_passages = [
        "SNURP, wugwump blorgzing snurp",
        "blorgz ka Snurp wugwump blorgz",
    ]
    long_text = f"🎬 {prose(1, 100_000)} {toxic_passages[0]} {prose(2, 100_000)} {toxic_passages[1]}."
    toxic, clean = (
        [make_text(seed, 60) for seed in range(500, 530)]
        for make_text in (insulting, prose)
    )
    test_df = make_documents(spark, [long_text, *toxic, *clean, clean[0], None, ""])
    rows = collect_sorted(
        classifier.predict(test_df.withColumn("passages", F.lit("old")))
    )
    assert [row.score >= 0.5 for row in rows] == [True] * 31 + [False] * 33
    assert [
        long_text[passage.start : passage.end] for passage in rows[0].passages
    ] == toxic_passages
    assert rows[-1].score == rows[-2].score == min(row.score for row in rows)
    assert classifier.predict(test_df.limit(0)).collect() == []


@pytest.mark.parametrize("label", [0, None])
def test_score_is_constant_with_fewer_than_two_classes(spark, label):
    df = make_documents(spark, [prose(0, 50), insulting(1, 50)])
    classifier = toxicity.fit_toxicity_classifier(
        df, create_small_dataframe(spark, [(0, label)], LABEL_SCHEMA)
    )
    (score,) = {row.score for row in classifier.predict(df).collect()}
    assert score == 0.5 if label is None else score < 0.5
