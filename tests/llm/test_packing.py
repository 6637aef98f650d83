"""Tests that power-of-two sequence packing round-trips to the reference tokenizer's ids."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fitloom.execution import create_small_dataframe
from fitloom.llm import packing
from fitloom.llm.vocabularies import tokenizer_file
from tests.llm.support import make_documents, lose_shuffle_output, prose

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0 　.'9éあ—🎬", " ", "'s", "the", "<|endoftext|>"]


def make_reference_encoder(name: str):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_all(encoder: packing.Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return packing.Encoder(tokenizer_file(request.param)), make_reference_encoder(
        request.param
    )


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1)
)
@example(["a\n\n", "b  ", "c"])
@settings(max_examples=200, deadline=None, database=None)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_encode = encoders
    assert encode_all(encoder, texts) == list(map(reference_encode, texts))


def test_full_cache_does_not_affect_encoding(encoders, monkeypatch):
    monkeypatch.setattr(packing, "MEMO_BYTES", 100)
    encoder, reference_encode = encoders
    for seed in range(3):
        assert encode_all(encoder, [prose(seed, 200)]) == [
            reference_encode(prose(seed, 200))
        ]


def test_piece_lengths_are_binary_decomposition_of_token_count():
    doc_indices, lengths = packing.compute_piece_lengths(
        np.array([2500, 1, 4096]), 2048
    )
    assert lengths.tolist() == [2048, 256, 128, 64, 4, 1, 2048, 2048]
    assert doc_indices.tolist() == [0, 0, 0, 0, 0, 1, 2, 2]


def test_each_token_is_packed_into_exactly_one_single_document_sequence(spark):
    texts = [prose(seed, seed) for seed in range(80)] + [
        prose(0, 60_000),
        None,
        "",
        "a",
        "a",
    ]
    docs = make_documents(spark, texts).withColumns(
        {"length": F.lit("x"), "key": F.lit("y")}
    )
    sequences = packing.pack_documents(
        docs, tokenizer_file("byte_bpe_50k.json")
    ).collect()
    sequences.sort(key=lambda row: row.sequence_id)
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    lengths = [row.length for row in sequences]
    assert lengths == sorted(lengths, reverse=True) and set(lengths) <= {
        2**n for n in range(12)
    }

    reference_encode = make_reference_encoder("byte_bpe_50k.json")
    restored = [[] for _ in texts]
    for row in sorted(sequences, key=lambda row: row.start):
        assert row.start == len(restored[row.doc_id])
        assert (row.length, row.offset) == (len(row.token_ids), 0)
        assert row.ids_crc32 == zlib.crc32(np.array(row.token_ids, "<u4"))
        restored[row.doc_id] += row.token_ids
    assert restored == [[*reference_encode(text), 1] for text in texts]
    assert all(row.doc_tokens == len(restored[row.doc_id]) for row in sequences)


def test_sequence_ids_are_independent_of_partitioning_and_batches_are_full(
    spark, settings
):
    rows = [(doc_id, 0, 4, 4, 7) for doc_id in [*range(300), None, None, 5]] + [
        (1, 4, 1, 5, 7)
    ]
    schema = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long"
    pieces = create_small_dataframe(spark, rows, schema).withColumn(
        "offset", F.lit("old")
    )
    sequences = packing.bucket_by_length(pieces, tokens_per_batch=400)
    baseline = sequences.collect()
    lose_shuffle_output(spark)
    assert set(sequences.collect()) == set(baseline)
    settings({"spark.sql.shuffle.partitions": "1"})
    repartitioned = packing.bucket_by_length(
        pieces.repartition(3), tokens_per_batch=400
    ).collect()
    assert set(baseline) == set(repartitioned) and len(set(baseline)) == 304
    batch_sizes = Counter((row.length, row.batch) for row in baseline)
    assert batch_sizes == {(4, 0): 100, (4, 1): 100, (4, 2): 100, (4, 3): 3, (1, 0): 1}


def test_handles_empty_input_and_rejects_non_power_of_two_length(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    assert packing.pack_documents(make_documents(spark, []), path).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        packing.pack_documents(make_documents(spark, []), path, max_length=1000)
