"""A compression-based document quality classifier.

Two zstandard dictionaries are trained, one on good and one on bad examples. The raw score is the
number of bytes the good dictionary saves over the bad one, per byte of text. It is calibrated to a
probability on held-out examples.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fitloom.execution import materialize, create_small_dataframe
from fitloom.llm.calibration import IsotonicCurve, fit_isotonic_curve
from fitloom.llm.examples import FOLDS, MAX_EXAMPLES, sample_labelled_examples
from fitloom.llm.texts import make_batch_udf, with_struct_fields

DICTIONARY_BYTES = 256 << 10
# Compress blocks independently so back-references in a long text don't outweigh the dictionary.
BLOCK_BYTES = 1024
LEVEL = 3
# Dictionary segment size (k) and the match size (d) used to score segments during training.
SEGMENT_BYTES, MATCH_BYTES = 200, 8
MAX_CLASS_BYTES = 8 << 20


def _split_into_blocks(text: str) -> list[bytes]:
    """Split the UTF-8 encoded text into blocks of nearly equal size."""
    content = text.encode()
    size = len(content)
    num_blocks = math.ceil(len(content) / BLOCK_BYTES)
    return [
        content[size * i // num_blocks : size * (i + 1) // num_blocks]
        for i in range(num_blocks)
    ]


def _train_dictionary(texts: Sequence[str]) -> bytes:
    blocks = [block for text in texts for block in _split_into_blocks(text)]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, blocks, k=SEGMENT_BYTES, d=MATCH_BYTES, level=LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few blocks, so fall back to a raw content dictionary.
        return b"".join(blocks)


@dataclass(frozen=True)
class DictionaryPair:
    """Compression dictionaries trained on bad and good examples."""

    bad: bytes
    good: bytes

    @classmethod
    def of(cls, examples: Sequence[Row]) -> "DictionaryPair":
        """Train both dictionaries from rows with `text` and `label` fields."""
        texts_by_label = (
            [row.text for row in examples if row.label == label] for label in (0, 1)
        )
        return cls(*map(_train_dictionary, texts_by_label))

    def savings(self, texts: Sequence[str]) -> list[float]:
        """Return each text's compressed size difference (bad minus good) per input byte."""
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                LEVEL, zstandard.ZstdCompressionDict(content), write_dict_id=False
            ).compress
            for content in (self.bad, self.good)
        )

        def compute_saving(blocks: list[bytes]) -> float:
            bytes_saved = sum(
                len(compress_bad(block)) - len(compress_good(block)) for block in blocks
            )
            return bytes_saved / max(1, sum(map(len, blocks)))

        return [compute_saving(_split_into_blocks(text)) for text in texts]


@dataclass(frozen=True)
class QualityClassifier:
    """A dictionary pair and a calibration curve mapping compression savings to probabilities."""

    dictionaries: DictionaryPair
    curve: IsotonicCurve

    def _score(self, texts: pa.Array) -> list[tuple[float, float]]:
        savings = self.dictionaries.savings(texts.to_pylist())
        return [(saving, self.curve(saving)) for saving in savings]

    def predict(self, documents_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `saving` and `score` (the probability of good quality), computed on the full text.

        Null or empty texts have a saving of 0 and are scored accordingly. Identical texts get
        identical scores, duplicate rows are preserved, and existing `saving` and `score` columns
        are replaced. No shuffle is required.
        """
        score_udf = make_batch_udf(
            documents_df.sparkSession, self._score, "saving double, score double"
        )
        return with_struct_fields(documents_df, score_udf(text_col))


def _select_within_byte_budget(
    sizes: Sequence[Row], max_class_bytes: int
) -> list[tuple[int, int]]:
    """Greedily select `(draw, label)` keys in draw order, within each class's byte budget."""
    remaining_bytes = [max_class_bytes] * 2
    selected_keys = []
    for draw, label, size in sizes:
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_keys.append((draw, label))
    return selected_keys


def fit_quality_classifier(
    documents_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    key_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
    max_class_bytes: int = MAX_CLASS_BYTES,
) -> QualityClassifier:
    """Fit a classifier on the documents that `labels_df` marks as good (1) or bad (0).

    Samples at most `max_examples` labelled documents. Dictionaries are trained on untruncated
    texts, up to `max_class_bytes` in total per class. Calibration uses the out-of-fold savings of
    all sampled examples. Null keys and labels are ignored, and duplicates count once. With a
    single class, the score is a constant favoring that class; with no examples, it is 0.5.
    """
    spark = documents_df.sparkSession
    examples_df = sample_labelled_examples(
        documents_df, labels_df, label_col, key_col, text_col, max_examples
    )
    sizes = examples_df.select("draw", "label", F.octet_length("text"))
    sizes = sizes.orderBy("draw", "label").limit(max_examples).collect()
    selected_keys_df = create_small_dataframe(
        spark,
        _select_within_byte_budget(sizes, max_class_bytes),
        "draw long, label int",
    )
    sample = sorted(
        examples_df.join(F.broadcast(selected_keys_df), ["draw", "label"]).collect()
    )
    fold_dictionaries = [
        DictionaryPair.of([row for row in sample if row.fold != n])
        for n in range(FOLDS)
    ]

    def compute_out_of_fold_savings(texts: pa.Array, folds: pa.Array) -> np.ndarray:
        savings = np.zeros(len(texts))
        for fold, dictionaries in enumerate(fold_dictionaries):
            fold_mask = folds.to_numpy() == fold
            savings[fold_mask] = dictionaries.savings(
                texts.filter(fold_mask).to_pylist()
            )
        return savings

    saving = make_batch_udf(spark, compute_out_of_fold_savings, "double")(
        "text", F.col("fold")
    )
    scored = examples_df.select("draw", "label", saving.alias("saving"))
    scored = materialize(scored).orderBy("draw", "label").limit(max_examples).toArrow()
    curve = fit_isotonic_curve(scored["saving"].to_numpy(), scored["label"].to_numpy())
    return QualityClassifier(DictionaryPair.of(sample), curve)
