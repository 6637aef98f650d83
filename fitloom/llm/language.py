"""Language identification using unigram models over a fixed, public subword vocabulary.

Each language has its own distribution over subword pieces. The likelihood of a text is summed over
all segmentations, so no language is tied to another's tokenization. Pieces never cross word
boundaries, so both training and scoring can operate on distinct words instead of the full text.

An additional uniform background model represents all languages not seen in training. Without it,
text in an unknown language would be assigned to the closest known one with full confidence.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.execution import collect_at_most, materialize, get_partition_count
from fitloom.functions.columns import column
from fitloom.llm.segmentation import BYTE_VALUES, PieceTrie
from fitloom.llm.texts import (
    as_bytes,
    as_texts,
    make_batch_udf,
    release_memory,
    iter_text_slices,
    whole_text,
    with_struct_fields,
)
from fitloom.operators.array_sums import sum_over_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 500
EM_ITERATIONS = 4
# Fraction of each language's probability mass spread uniformly to avoid zero probabilities.
SMOOTHING = 0.01
# Prior probability that a text is in a language not seen in training.
UNKNOWN_SHARE = 0.001
# Limits for one lattice pass: total word bytes, and cells (bytes times languages).
SWEEP_BYTES, SWEEP_CELLS = 1 << 16, 1 << 20
WORDS_PER_TASK = 20_000
# Longer words are split so that every lattice fits in a single pass.
MAX_WORD_LETTERS = 250

_ASCII_LETTERS_ONLY = np.array(
    [
        byte if byte > 0x7F or chr(byte).isalpha() else ord(" ")
        for byte in range(BYTE_VALUES)
    ],
    np.uint8,
)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words of all texts and the index of each word's source text."""
    content, offsets = as_bytes(texts)
    word_lists = pc.utf8_split_whitespace(
        pc.utf8_lower(as_texts(_ASCII_LETTERS_ONLY[content], offsets))
    )
    words = word_lists.flatten()
    text_indices = pc.list_parent_indices(word_lists)
    if pc.any(pc.greater(pc.binary_length(words), MAX_WORD_LETTERS)).as_py():
        chunked_words = pc.replace_substring_regex(
            words, f".{{{MAX_WORD_LETTERS}}}", r"\0 "
        )
        word_lists = pc.split_pattern(chunked_words, " ")
        words = word_lists.flatten()
        text_indices = text_indices.take(pc.list_parent_indices(word_lists))
    is_nonempty = pc.not_equal(words, "")
    return words.filter(is_nonempty), text_indices.filter(is_nonempty).to_numpy()


def _add_word_start_marker(words: pa.Array) -> pa.Array:
    """Prefix each word with the space that vocabularies use as a word-start marker."""
    return pc.utf8_replace_slice(words, 0, 0, " ")


@dataclass(frozen=True)
class LanguageIdentifier:
    """A log prior and a column of piece log probabilities per language, background model last."""

    languages: list[str]
    log_priors: np.ndarray
    vocabulary: PieceTrie
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-likelihood under each model, marginalized over segmentations."""
        words, text_indices = _words(texts)
        encoded = words.dictionary_encode()
        num_models = len(self.log_priors)
        unique_words = _add_word_start_marker(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        word_scores = np.zeros((num_models, len(unique_words)))
        for chunk in iter_text_slices(
            unique_words, min(SWEEP_BYTES, SWEEP_CELLS // num_models)
        ):
            lattice = self.vocabulary.lattice(unique_words[chunk])
            word_scores[:, chunk] = lattice.log_likelihoods(self.log_probabilities).T
        return np.column_stack(
            [
                np.bincount(text_indices, scores[codes], len(texts))
                for scores in word_scores
            ]
        )

    def _identify(self, texts: pa.Array) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        log_joint = self.log_likelihoods(texts) + self.log_priors
        weights = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        best_indices = log_joint[:, :-1].argmax(axis=1)
        posteriors = weights[:, :-1].max(axis=1) / weights.sum(axis=1)
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        return [
            (self.languages[index], posterior) if has_letter else (UNDETERMINED, 0.0)
            for index, posterior, has_letter in zip(
                best_indices, posteriors, letter_mask
            )
        ]

    def predict(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add the most likely language (`lang_pred`) of each full text and its posterior (`score`).

        Text unlike any trained language gets the closest one, with a score near 0. Null text and
        text without letters get `und` with score 0, as does all text if the model has no languages.
        Ties are broken alphabetically. Duplicate rows are preserved, and existing columns with the
        output names are overwritten. Does not trigger a shuffle.
        """
        schema = "lang_pred string, score double"
        identify_udf = make_batch_udf(documents.sparkSession, self._identify, schema)
        return with_struct_fields(documents, identify_udf(text))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            words, text_indices = _words(batch["text"][chunk])
            languages = batch["language"][chunk].take(text_indices)
            pairs = pa.table({"language": languages, "word": words.cast(pa.string())})
            grouped = pairs.group_by(pairs.column_names, use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).to_batches()
        release_memory()


def _expected_counts(
    batch: pa.RecordBatch, model: tuple[PieceTrie, np.ndarray]
) -> np.ndarray:
    vocabulary, log_probabilities = model
    words = _add_word_start_marker(batch["word"])
    languages = batch["language"].to_numpy()
    occurrences = batch["occurrences"].to_numpy()
    counts = np.zeros(log_probabilities.shape)
    for chunk in iter_text_slices(words, SWEEP_BYTES):
        lattice = vocabulary.lattice(words[chunk])
        counts += lattice.expected_counts(
            log_probabilities, languages[chunk], occurrences[chunk]
        )
    return counts


def fit_language_identifier(
    examples: DataFrame,
    pieces: Iterable[bytes],
    text: str = "text",
    language: str = "lang",
    iterations: int = EM_ITERATIONS,
) -> LanguageIdentifier:
    """Fit per-language piece probabilities on all `examples` using expectation-maximisation (EM).

    Texts are scanned once to count words, splitting on whitespace and ASCII non-letters. Each of
    the `iterations` then runs forward-backward over the distinct words on the executors. Rows with
    a null language are ignored, null texts contribute no words, and rows are not deduplicated.
    If there are no examples, the returned model has no languages.
    """
    labelled_df = examples.select(
        column(language).cast("string").alias("language"),
        whole_text(text).alias("text"),
    ).dropna()
    doc_counts = dict(
        collect_at_most(
            labelled_df.groupBy("language").count(), MAX_LANGUAGES, "languages"
        )
    )
    languages = sorted(doc_counts)
    vocabulary = PieceTrie(pieces)
    prior_per_doc = (1 - UNKNOWN_SHARE) / max(1, sum(doc_counts.values()))
    log_priors = np.log(
        [*(doc_counts[name] * prior_per_doc for name in languages), UNKNOWN_SHARE]
    )
    uniform = np.full(
        (len(vocabulary.pieces), len(languages)), 1 / len(vocabulary.pieces)
    )
    log_probabilities = np.log(uniform)
    background = np.full((len(uniform), 1), -np.log(len(uniform)))
    if not languages:
        return LanguageIdentifier(languages, log_priors, vocabulary, background)

    language_index = F.array_position(F.lit(languages), F.col("language")) - 1
    words_df = materialize(
        labelled_df.withColumn("language", language_index)
        .mapInArrow(_count_words, "language long, word string, count_all long")
        .groupBy("language", "word")
        .agg(F.sum("count_all").alias("occurrences"))
    )
    words_df = words_df.coalesce(
        get_partition_count(words_df, words_df.count(), WORDS_PER_TASK)
    )
    for _ in range(iterations):
        model = vocabulary, log_probabilities
        counts = sum_over_batches(words_df, _expected_counts, uniform.shape, model)
        probabilities = counts / np.maximum(counts.sum(axis=0), 1)
        log_probabilities = np.log(
            (1 - SMOOTHING) * probabilities + SMOOTHING * uniform
        )
    models = np.hstack([log_probabilities, background])
    return LanguageIdentifier(languages, log_priors, vocabulary, models)
