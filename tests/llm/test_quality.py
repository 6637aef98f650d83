"""Tests for the compression-based quality classifier on synthetic prose and spam."""

import pytest
from pyspark.sql import functions as F

from fitloom.execution import create_small_dataframe
from fitloom.llm.examples import sample_labelled_examples
from fitloom.llm.quality import DictionaryPair, fit_quality_classifier
from tests.llm.support import collect_sorted, make_documents, prose

LABEL_SCHEMA = "doc_id long, quality int"


def spam(seed: int, words: int) -> str:
    return "!!! ".join(prose(seed, words).upper().split())


def test_scores_held_out_and_edge_case_texts(spark):
    texts = [(spam, prose)[seed % 2](seed, 200) for seed in range(120)]
    edge_case_labels = [(None, 1), (120, None), (121, 7), (0, 0), (999, 1)]
    labels = create_small_dataframe(
        spark,
        [(seed, seed % 2) for seed in range(120)] + edge_case_labels,
        LABEL_SCHEMA,
    )
    train_df = make_documents(spark, [*texts, None, ""]).withColumn(
        "label", F.lit("clash")
    )
    classifier = fit_quality_classifier(train_df, labels, max_class_bytes=60_000)

    good, bad = (
        [generate(seed, 80) for seed in range(200, 220)] for generate in (prose, spam)
    )
    good.append(f"{spam(1, 2000)} {prose(1, 300_000)}")
    test_df = make_documents(spark, [*good, *bad, None, "", good[0]]).withColumn(
        "score", F.lit("old")
    )
    *scores, null_score, empty_score, duplicate_score = (
        row.score for row in collect_sorted(classifier.predict(test_df))
    )
    assert min(scores[:21]) > 0.7 and max(scores[21:]) < 0.3
    assert 0 < null_score == empty_score < 1 and duplicate_score == scores[0]
    assert classifier.predict(test_df.limit(0)).collect() == []


@pytest.mark.parametrize(("marks", "score"), [([(0, 1), (1, 1)], 0.75), ([], 0.5)])
def test_single_class_or_no_labels_gives_constant_score(spark, marks, score):
    docs = make_documents(spark, [prose(0, 50), prose(1, 50), spam(2, 50)])
    predictions = fit_quality_classifier(
        docs, create_small_dataframe(spark, marks, LABEL_SCHEMA)
    ).predict(docs)
    assert [row.score for row in predictions.collect()] == pytest.approx([score] * 3)


def test_swapping_dictionaries_negates_compression_saving():
    bad = spam(0, 500).encode()
    good = prose(0, 500).encode()
    text = prose(1, 500)
    (saving,) = DictionaryPair(bad, good).savings([text])
    assert saving > 0 and DictionaryPair(good, bad).savings([text]) == [-saving]


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    texts = [prose(seed, 30) for seed in range(40)] + [prose(99, 30)] * 60
    labels = create_small_dataframe(
        spark, [(doc_id, 1) for doc_id in range(100)], LABEL_SCHEMA
    )
    baseline, repartitioned = (
        sorted(
            sample_labelled_examples(
                docs, labels, "quality", "doc_id", "text", 50
            ).collect()
        )
        for docs in (
            make_documents(spark, texts, 1),
            make_documents(spark, texts).repartition(5),
        )
    )
    assert baseline == repartitioned and 10 < len(baseline) < 35
    assert [row.text for row in baseline].count(texts[-1]) == 1
