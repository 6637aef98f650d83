"""Tests for language identification on synthetic text, and for lattice sums against brute force."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fitloom.execution import create_small_dataframe
from fitloom.llm.language import fit_language_identifier
from fitloom.llm.segmentation import PieceTrie
from fitloom.llm.vocabularies import read_pieces, tokenizer_file
from tests.llm.support import SYLLABLES, collect_sorted, make_documents, prose

TRIE = PieceTrie([b"ab", b"ba", b"aba", b" a", b"abab", b"bbbb", "é".encode()])
WORDS = [" ababa", "b", "éab", "bbbbb", "zq"]
LOG_PROBABILITIES = np.log(
    np.random.default_rng(0).dirichlet(np.ones(len(TRIE.pieces)), 2).T
)
EXAMPLE_SCHEMA = "text string, lang string"


def segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    return [
        [piece_id, *rest]
        for piece_id, piece in enumerate(TRIE.pieces)
        if word.startswith(piece)
        for rest in segmentations(word.removeprefix(piece))
    ]


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [
        sum(
            np.exp(LOG_PROBABILITIES[path].sum(axis=0))
            for path in segmentations(word.encode())
        )
        for word in WORDS
    ]
    actual = TRIE.lattice(pa.array(WORDS)).log_likelihoods(LOG_PROBABILITIES)
    assert actual == pytest.approx(np.log(expected))


def test_expected_counts_weight_segmentations_by_posterior():
    models = np.array([0, 1, 1, 0, 1])
    occurrences = np.array([2, 1, 5, 1, 3])
    expected = np.zeros(LOG_PROBABILITIES.shape)
    for word, model, count in zip(WORDS, models, occurrences):
        paths = segmentations(word.encode())
        weights = np.exp([LOG_PROBABILITIES[path, model].sum() for path in paths])
        for path, posterior in zip(paths, weights / weights.sum()):
            for piece_id, piece_count in Counter(path).items():
                expected[piece_id, model] += count * piece_count * posterior
    actual = TRIE.lattice(pa.array(WORDS)).expected_counts(
        LOG_PROBABILITIES, models, occurrences
    )
    assert actual == pytest.approx(expected)


def test_identifies_language_of_held_out_and_edge_case_texts(spark):
    rows = [(prose(seed, 40, lang), lang) for lang in SYLLABLES for seed in range(10)]
    rows += [(None, "north"), ("", "south"), (prose(0, 999, "south"), None), rows[0]]
    pieces = read_pieces(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    identifier = fit_language_identifier(
        create_small_dataframe(spark, rows, EXAMPLE_SCHEMA), pieces, iterations=2
    )

    expected = {
        prose(seed, 6, lang): lang for lang in SYLLABLES for seed in range(50, 70)
    }
    expected |= dict.fromkeys([None, "", " 12 ?! ", "٣ — 🎬"], "und")
    expected[prose(1, 20, "east").upper().replace(" ", "!!")] = "east"
    expected[f"{prose(2, 50_000, 'north')} {prose(3, 150_000, 'south')}"] = "south"
    expected[prose(4, 200_000, "north").replace(" ", "")] = "north"
    test_df = make_documents(spark, [*expected] * 2).withColumn("score", F.lit("old"))
    predictions = collect_sorted(identifier.predict(test_df))
    assert [row.lang_pred for row in predictions] == [*expected.values()] * 2
    for row in predictions:
        assert row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
    assert identifier.predict(test_df.limit(0)).collect() == []


def test_unseen_languages_score_near_zero(spark):
    rows = [
        (prose(seed, 40, lang), lang)
        for lang in ("north", "south")
        for seed in range(10)
    ]
    pieces = read_pieces(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    identifier = fit_language_identifier(
        create_small_dataframe(spark, rows, EXAMPLE_SCHEMA), pieces, iterations=2
    )

    unseen_texts = [
        prose(50, 10, "east"),
        "Which of these three witches would switch watches?",
    ]
    known, *unseen = collect_sorted(
        identifier.predict(make_documents(spark, [prose(50, 10), *unseen_texts]))
    )
    assert (known.lang_pred, known.score) == ("north", pytest.approx(1))
    assert all(
        row.lang_pred in ("north", "south") and row.score < 0.01 for row in unseen
    )


def test_ties_break_alphabetically_and_empty_training_set_predicts_und(spark):
    ambiguous_df = create_small_dataframe(
        spark, [("ab", "y"), ("ab", "x")], EXAMPLE_SCHEMA
    )
    tied = (
        fit_language_identifier(ambiguous_df, [b"ab"], iterations=1)
        .predict(ambiguous_df)
        .first()
    )
    assert (tied.lang_pred, tied.score) == ("x", pytest.approx(0.5))
    unknown = (
        fit_language_identifier(ambiguous_df.limit(0), [b"ab"])
        .predict(ambiguous_df)
        .first()
    )
    assert (unknown.lang_pred, unknown.score) == ("und", 0.0)
