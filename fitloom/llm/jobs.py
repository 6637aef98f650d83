"""Jobs that run each corpus operator on the Parquet tables in a data directory.

    documents     doc_id, text, lang
    labels        doc_id, quality, toxic: 0 or 1, for a subset of the documents
    benchmark     item_id, text
    pages         page_id, url, html
    embeddings    vec_id, embedding

Supervised jobs exclude a holdout set from training and flag it in the output, so that their
accuracy can be evaluated from the result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.execution import materialize, repartition_small_scan
from fitloom.llm.curve_search import search_curves
from fitloom.llm.decontamination import mark_contamination
from fitloom.llm.html_extraction import extract_main_text
from fitloom.llm.language import fit_language_identifier
from fitloom.llm.packing import bucket_by_length, tokenize_and_split
from fitloom.llm.personal_data import fit_personal_data_finder
from fitloom.llm.quality import fit_quality_classifier
from fitloom.llm.simhash import near_duplicate_groups
from fitloom.llm.span_labelers import BASE_KINDS
from fitloom.llm.toxicity import fit_toxicity_classifier
from fitloom.llm.vocabularies import read_pieces, tokenizer_file
from fitloom.llm.warc import read_warc, write_warc
from fitloom.operators.joins import salted_join
from fitloom.sources.files import get_size_bytes
from fitloom.sources.sinks import resolve_output_folder

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
# Tables up to this size may be a single row group, so repartitioning to use all cores pays off.
SMALL_TABLE_BYTES = 24 << 20


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name`, repartitioning it if small to parallelize expensive per-row work."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    return (
        repartition_small_scan(df)
        if get_size_bytes(spark, path) <= SMALL_TABLE_BYTES
        else df
    )


def _in_fold(fold: int, folds: int) -> Column:
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold)


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    other_cols = [
        name for name in scored_df.columns if name not in ("doc_id", "text", "score")
    ]
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *other_cols
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from benchmark items."""
    documents = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination_df = mark_contamination(
        documents, load_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict on all of them."""
    documents = load_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    pieces = read_pieces(tokenizer_file(LANGUAGE_VOCABULARY, tokenizer_dir))
    identifier = fit_language_identifier(documents.filter(~held_out), pieces)
    predictions_df = identifier.predict(documents.select("doc_id", "text"))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose ID is divisible by `query_step`."""
    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_step == 0)
    result = search_curves(embeddings, queries, k)
    return result.neighbours.withColumns(
        {
            "window": F.lit(result.window).cast("long"),
            "sample_recall": F.lit(result.sample_recall),
        }
    )


def document_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Train a quality classifier with a 20% holdout and score all documents."""
    documents = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = load_corpus_table(spark, data_dir, "labels")
    held_out = _in_fold(0, 5)
    classifier = fit_quality_classifier(documents, labels.filter(~held_out))
    return _select_predictions(classifier.predict(documents), held_out, threshold)


def document_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Train a toxicity classifier with a 20% holdout and score all documents."""
    documents = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = load_corpus_table(spark, data_dir, "labels")
    held_out = _in_fold(0, 5)
    scored_df = fit_toxicity_classifier(documents, labels.filter(~held_out)).predict(
        documents
    )
    summary_df = scored_df.withColumn(
        "n_passages", F.size("passages").cast("long")
    ).drop("passages")
    return _select_predictions(summary_df, held_out, threshold)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest for the base kinds."""
    documents = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    spans_df = fit_personal_data_finder(documents).find(documents)
    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of up to 2,048 tokens, each with a checksum."""
    documents = load_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        documents, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    )
    return bucket_by_length(
        pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose SimHash fingerprints are within Hamming distance 3."""
    groups = near_duplicate_groups(load_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = load_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to the `warc` directory, read them back and return per-record metadata."""
    path = f"{resolve_output_folder(spark, output_dir)}/warc"
    write_warc(load_corpus_table(spark, data_dir, "pages"), path)
    records = materialize(
        read_warc(spark, path).select(
            "page_id",
            F.length("payload").cast("long").alias("payload_bytes"),
            F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
            "record_type",
            F.coalesce("refers_to", "record_id").alias("response_id"),
        )
    )
    is_response = F.col("record_type") == "response"
    responses = records.filter(is_response)
    revisits = records.filter(~is_response)
    targets = responses.select(
        "response_id", "payload_bytes", F.col("page_id").alias("refers_to")
    )
    resolved_df = salted_join(
        revisits.drop("payload_bytes"), targets, ["response_id"], "left"
    )
    return responses.unionByName(resolved_df, allowMissingColumns=True).drop(
        "response_id"
    )
