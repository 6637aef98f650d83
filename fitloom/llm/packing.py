"""Training sequence construction using power-of-two decomposition (Pouransari et al., 2024).

A 2,500-token document is split into pieces of 2048, 256, 128, 64 and 4 tokens. Each piece becomes
its own sequence, and sequences are bucketed by length. As a result, no sequence crosses a document
boundary, no token is dropped, and batches sampled from one bucket need no padding.
"""

import json
import string
import zlib
from collections.abc import Iterator
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fitloom.execution import broadcast_model, create_small_dataframe
from fitloom.functions.columns import column, seeded_hash
from fitloom.llm.texts import (
    as_bytes,
    as_texts,
    release_memory,
    iter_text_slices,
    whole_text,
)
from fitloom.sources.sinks import stage_table

MAX_LENGTH = 2048
END_OF_DOCUMENT = 1
TOKENS_PER_BATCH = 1 << 19
# Each Python worker caches token IDs for up to this many bytes of distinct words.
MEMO_BYTES = 4 << 20
ENCODE_BYTES = 64 << 10
SLICE_BYTES = 2 << 20
# Each bucket is numbered in roughly this many hash ranges (`stretch`) per shuffle partition.
STRETCHES_PER_PARTITION = 16

PIECE = "start long, length long, doc_tokens long, ids_crc32 long, token_ids array<int>"

# UTF-8 bytes that cannot start a whitespace character.
_STARTS_NO_SPACE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_LETTER = np.isin(range(256), list(string.ascii_letters.encode()))
_IS_MARK = np.isin(range(256), list(string.punctuation.encode()))
# A run of Latin letters, which a byte-level tokenizer passes to its model without splitting.
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# The representation of a line feed in the byte-level tokenizer alphabet.
SPELT_NEWLINE = "Ċ"


def _encodes_words_independently(config: dict) -> bool:
    """Check if a tokenizer splits at the last space before a word and at punctuation after it."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
    )


class Encoder:
    """A tokenizer that caches token IDs per word, with the same output as encoding full texts."""

    def __init__(self, tokenizer_path: Path | str) -> None:
        config_json = Path(tokenizer_path).read_text(encoding="utf-8")
        self._by_word = _encodes_words_independently(json.loads(config_json))
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.int32()))

    def _cuts(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._by_word:
            is_separator = (content == ord(" ")) | (content == ord("\n"))
            is_boundary[:-2] = is_separator[:-1] & _STARTS_NO_SPACE[content[1:]]
            is_boundary[offsets[1:] - 1] = False
            is_boundary[1:-1] |= _IS_LETTER[content[:-1]] & _IS_MARK[content[1:]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode each word. Plain words skip the pre-tokenizer, which is slower than the model."""
        self._tokenizer.encode_special_tokens = True
        plain_mask = pc.and_(pc.match_substring_regex(words, PLAIN_WORD), self._by_word)
        lines = "\n".join([*np.asarray(words.filter(plain_mask)), "."])
        ((byte_text, _),) = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str(lines)
        plain_tokens = map(
            self._tokenizer.model.tokenize, byte_text.split(SPELT_NEWLINE)
        )
        ids = [
            (
                [token.id for token in next(plain_tokens)]
                if is_plain
                else self._tokenizer.encode(word, add_special_tokens=False).ids
            )
            for word, is_plain in zip(np.asarray(words), np.asarray(plain_mask))
        ]
        return pa.array(ids, self._ids.type)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        content, offsets = as_bytes(texts)
        word_offsets = self._cuts(content, offsets)
        encoded = pa.concat_arrays(
            [self._words, as_texts(content, word_offsets)]
        ).dictionary_encode()
        num_cached = len(self._words)
        new_words = encoded.dictionary[num_cached:]
        new_ids = (
            self._encode_new(new_words[chunk])
            for chunk in iter_text_slices(new_words, ENCODE_BYTES)
        )
        ids = pa.concat_arrays([self._ids, *new_ids])
        # Cache the words seen first, since those include all the frequent ones.
        cache_size = (
            np.searchsorted(as_bytes(encoded.dictionary)[1], MEMO_BYTES, side="right")
            - 1
        )
        self._words, self._ids = encoded.dictionary[:cache_size], ids[:cache_size]

        ids_by_word = ids.take(encoded.indices[num_cached:])
        token_offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ]
        return ids_by_word.flatten().to_numpy(), token_offsets


def compute_piece_lengths(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each piece, given `doc_lengths` in tokens.

    Each document yields as many `max_length` pieces as fit, then one per set bit of the remainder.
    """
    sizes = max_length >> np.arange(max_length.bit_length())
    piece_counts = (doc_lengths[:, None] & sizes) // sizes
    piece_counts[:, 0] = doc_lengths // max_length
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts.sum(axis=1))
    return doc_indices, np.repeat(
        np.tile(sizes, len(doc_lengths)), piece_counts.ravel()
    )


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: Path | str,
    key: str = "doc_id",
    text: str = "text",
    max_length: int = MAX_LENGTH,
    end_of_document: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each full text, append `end_of_document`, and split it into power-of-two pieces.

    Each piece has its document's `key` and `doc_tokens`, its `start` and `length` in tokens, its
    `token_ids`, and their checksum `ids_crc32` over little-endian 32-bit words. No other column is
    read. Null or empty text yields only the end-of-document token, and special token strings are
    encoded as ordinary text. Rows with null or duplicate keys are processed like any others.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}.")
    encoder = broadcast_model(documents.sparkSession, Encoder(tokenizer_path))

    def build_pieces(keys: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        ids, offsets = encoder.value.encode(texts)
        ids = np.insert(ids, offsets[1:], end_of_document).astype("<i4", copy=False)
        doc_lengths = np.diff(offsets) + 1
        doc_indices, piece_lengths = compute_piece_lengths(doc_lengths, max_length)
        bounds = np.concatenate([[0], piece_lengths.cumsum()])
        return pa.record_batch(
            {
                "key": keys.take(doc_indices),
                "start": bounds[:-1]
                - (doc_lengths.cumsum() - doc_lengths)[doc_indices],
                "length": piece_lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids_crc32": [
                    zlib.crc32(ids[start:end])
                    for start, end in pairwise(bounds.tolist())
                ],
                "token_ids": pa.ListArray.from_arrays(bounds.astype(np.int32), ids),
            }
        )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_slices(batch["text"], SLICE_BYTES):
                yield build_pieces(batch["key"][chunk], batch["text"][chunk])
            release_memory()

    input_df = documents.select(
        column(key).alias("key"), whole_text(text).alias("text")
    )
    schema = f"key {input_df.schema['key'].dataType.simpleString()}, {PIECE}"
    return input_df.mapInArrow(split_batches, schema).withColumnRenamed("key", key)


def bucket_by_length(
    pieces: DataFrame,
    key: str = "doc_id",
    tokens_per_batch: int = TOKENS_PER_BATCH,
    seed: int = 0,
) -> DataFrame:
    """Bucket pieces by length and assign each a sequence ID, starting with the longest.

    Adds a contiguous `sequence_id`, the piece's `offset` in the sequence (always 0) and its `batch`
    within the bucket. Every batch except a bucket's last holds `tokens_per_batch` tokens. Order in
    a bucket is randomized by `seed`, independent of partitioning; duplicate pieces are adjacent.

    Each bucket is split into hash ranges whose starting IDs are precomputed from row counts. This
    shuffles the rows only once and avoids loading a whole bucket into a single task.
    """
    spark = pieces.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (STRETCHES_PER_PARTITION * num_partitions).bit_length()
    sort_hash = seeded_hash([key, "start"], seed)
    hashed_df = stage_table(pieces, "pieces").select(
        F.struct("*").alias("piece"),
        "length",
        sort_hash.alias("draw"),
        F.shiftright(sort_hash, 64 - range_bits).alias("stretch"),
    )

    range_counts = (
        hashed_df.groupBy("length", "stretch").agg(F.count("*").alias("n")).collect()
    )
    range_counts.sort(key=lambda row: (-row.length, row.stretch))
    range_starts, bucket_starts = [], {}
    for row, start_id in zip(
        range_counts, accumulate((row.n for row in range_counts), initial=0)
    ):
        range_starts.append(
            (
                row.length,
                row.stretch,
                start_id,
                bucket_starts.setdefault(row.length, start_id),
            )
        )
    starts_df = create_small_dataframe(
        spark, range_starts, "length long, stretch long, first long, bucket_first long"
    )

    piece = F.col("piece")
    window_spec = Window.partitionBy("length", "stretch").orderBy(
        "draw", piece[key], piece["start"], piece["ids_crc32"], piece["doc_tokens"]
    )
    sequence_id = F.col("first") + F.col("place")
    batch_size = F.greatest(F.floor(tokens_per_batch / F.col("length")), F.lit(1))
    numbered_piece = (
        piece.withField("sequence_id", sequence_id)
        .withField("offset", F.lit(0).cast("long"))
        .withField("batch", F.floor((sequence_id - F.col("bucket_first")) / batch_size))
    )
    return (
        hashed_df.withColumn("place", F.row_number().over(window_spec) - 1)
        .join(F.broadcast(starts_df), ["length", "stretch"])
        .select(numbered_piece.alias("piece"))
        .select("piece.*")
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: Path | str,
    key: str = "doc_id",
    text: str = "text",
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Build numbered token sequences by running `tokenize_and_split`, then `bucket_by_length`."""
    return bucket_by_length(
        tokenize_and_split(documents, tokenizer_path, key, text, max_length), key
    )
