"""Tests for the corpus jobs and pipeline on sample tables with injected edge cases."""

import hashlib
import html
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fitloom.execution import create_small_dataframe
from fitloom.llm import jobs, sql
from fitloom.llm.simhash import simhash
from fitloom.llm.vocabularies import tokenizer_file
from tests.llm.support import collect_sorted, prose
from tests.support import assert_tables_equal, pairwise_auc, run_sql

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(sample_dir) -> dict[str, pd.DataFrame]:
    """Load the sample tables and inject nulls, empty strings and duplicate pages."""
    names = ("documents", "labels", "benchmark", "pages", "embeddings")
    dfs = {
        name: pd.read_parquet(Path(sample_dir) / f"{name}.parquet") for name in names
    }
    for table, name in [
        ("documents", "text"),
        ("benchmark", "text"),
        ("pages", "html"),
    ]:
        dfs[table].loc[[1, 2, 4], name] = [None, "", "the of"]
    dfs["documents"].loc[5:9, "lang"] = None
    dfs["pages"].loc[::3, "html"] = dfs["pages"].html[0]
    return dfs


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        table.to_parquet(folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture
def run(spark, data_dir):
    return lambda job: job(spark, data_dir).toArrow().to_pandas()


def hash_buckets(ids: pd.Series, num_buckets: int) -> pd.Series:
    return ids.map(lambda key: zlib.crc32(str(key).encode()) % num_buckets)


@pytest.mark.parametrize("job", [jobs.benchmark_contamination, jobs.warc_round_trip])
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_sql(data_dir, getattr(sql, job.__name__.upper()))
    assert_tables_equal(job(spark, data_dir).toArrow(), expected)


def test_document_languages(run, tables):
    result = run(jobs.document_languages).merge(tables["documents"], validate="1:1")
    assert result.held_out.equals(hash_buckets(result.doc_id, 3) == 1)
    held_out = result[result.held_out].dropna()
    assert len(result) == 1000 and (held_out.lang_pred == held_out.lang).mean() >= 0.98


@pytest.mark.parametrize(
    ("job", "label", "threshold", "least_auc"),
    [
        (jobs.document_quality, "quality", 0.3, 0.9),
        (jobs.document_toxicity, "toxic", 0.5, 0.95),
    ],
)
def test_classifiers_on_held_out_labels(run, tables, job, label, threshold, least_auc):
    result = run(job)
    assert len(result) == 1000 and result.held_out.equals(
        hash_buckets(result.doc_id, 5) == 0
    )
    assert (result.predicted == (result.score >= threshold)).all()
    held_out = result[result.held_out].merge(tables["labels"])
    assert pairwise_auc(held_out[label], held_out.score) >= least_auc
    assert (held_out.predicted == held_out[label]).mean() >= 0.9


def test_embedding_neighbours(run, tables):
    ids, matrix = tables["embeddings"].vec_id, np.stack(
        tables["embeddings"].embedding, dtype=float
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = {
        (ids[query_idx], ids[neighbour_idx])
        for query_idx in np.flatnonzero(ids % 50 == 0)
        for neighbour_idx in np.argsort(-matrix @ matrix[query_idx])[1:6]
    }
    result = run(jobs.embedding_neighbours)
    assert len(result) == len(expected)
    assert len(expected & set(zip(result.query_id, result.vec_id))) >= 0.9 * len(
        expected
    )


def test_personal_data_spans(run):
    result = run(jobs.personal_data_spans)
    for row in result.itertuples():
        base_spans = [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in jobs.BASE_KINDS
        ]
        assert len(base_spans) == row.n_email + row.n_ip + row.n_card + row.n_phone
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
    assert len(result) == 1000 and 0.02 < (result.spans != "").mean() < 0.15


def test_packed_sequences(run):
    result = run(jobs.packed_sequences)
    assert result.sequence_id.is_unique and result.doc_id.nunique() == 1000
    assert result.groupby("doc_id").length.transform("sum").equals(result.doc_tokens)


def test_simhash_groups(run, tables):
    result = run(jobs.simhash_groups).merge(
        tables["documents"].fillna(""), validate="1:1"
    )
    assert result.fingerprint.tolist() == [
        f"{simhash(text) % 2**64:016x}" for text in result.text
    ]
    assert (
        result.groupby("component_id")
        .doc_id.transform("min")
        .equals(result.component_id)
    )
    assert (
        len(result) == 1000 and result.groupby("text").component_id.nunique().max() == 1
    )


def test_page_main_text(run, tables):
    result = run(jobs.page_main_text).merge(tables["pages"], validate="1:1")
    pages = result.html.fillna("")
    articles = pages.str.extract(r"(?s)<article>(.*)</article>")[0].fillna(pages)
    words = (
        articles.str.replace("<[^>]*>", " ", regex=True).map(html.unescape).str.split()
    )
    assert len(result) == 250 and result.text.tolist() == words.str.join(" ").tolist()
    assert result.n_chars.equals(result.text.str.len())


def test_pipeline_applies_every_stage(spark, tmp_path):
    languages = ["north", "south"] * 10
    texts = [prose(seed, 400, language) for seed, language in enumerate(languages)]
    question = prose(50, 40)
    # The email address below is fictitious.
    texts += [
        None,
        "1234 !!",
        texts[0],
        texts[1].replace(" ", "\n"),
        f"{prose(51, 90)} {question}",
    ]
    texts += [f"{prose(52, 30_000)} jo@mail.example.org"]
    rows = [
        (doc_id, text, (languages + [None] * 6)[doc_id], None, 0)
        for doc_id, text in enumerate(texts)
    ]
    conflicting_cols = {
        "score": F.lit(0),
        "contaminated": F.lit(True),
        "document": F.lit("mine"),
    }
    docs = create_small_dataframe(spark, [*rows, rows[3]], DOCUMENT_SCHEMA).withColumns(
        conflicting_cols
    )
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    pd.DataFrame({"item_id": [1], "text": [question]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )

    sequences = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [df.columns for df in stage_outputs[:-1]] == [docs.columns] * 4
    retained_ids = [
        [row.doc_id for row in collect_sorted(df) if row.doc_id >= 20]
        for df in stage_outputs[:-1]
    ]
    assert retained_ids == [[22, 23, 24, 25], [24, 25], [25], [25]]

    tokens_by_doc = {}
    for sequence in sorted(sequences, key=lambda row: (row.doc_id, row.start)):
        tokens_by_doc.setdefault(sequence.doc_id, []).extend(sequence.token_ids)
    decode = Tokenizer.from_file(str(tokenizer_file(jobs.PACKING_TOKENIZER))).decode
    expected = [*texts[:20], texts[25].replace("jo@mail.example.org", "<EMAIL>")]
    assert [decode(token_ids[:-1]) for token_ids in tokens_by_doc.values()] == expected
    assert [row.n_chars for row in collect_sorted(stage_outputs[3])] == list(
        map(len, expected)
    )


def test_language_stage_drops_only_unknown_languages(spark):
    rows = [(seed, prose(seed, 200), "north", None, 0) for seed in range(5)]
    rows += [(5, prose(5, 20), None, None, 0), (6, prose(6, 20, "east"), None, None, 0)]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_small_dataframe(spark, rows, DOCUMENT_SCHEMA), ""
    )
    assert [row.doc_id for row in collect_sorted(filtered_df)] == [0, 1, 2, 3, 4, 5]


def test_every_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(
                spark, create_small_dataframe(spark, [], DOCUMENT_SCHEMA), data_dir
            ).collect()
            == []
        )
