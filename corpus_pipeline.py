"""Convert raw documents into training sequences in five stages.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

The data directory contains the Parquet tables `documents` and `benchmark`. Each stage takes the
Spark session, the previous stage's output and the data directory. All stages except the last
preserve the columns of `documents`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.decontamination import mark_contamination
from fitloom.llm.jobs import LANGUAGE_VOCABULARY, PACKING_TOKENIZER, load_corpus_table
from fitloom.llm.language import fit_language_identifier
from fitloom.llm.packing import pack_documents
from fitloom.llm.personal_data import fit_personal_data_finder
from fitloom.llm.simhash import drop_near_duplicates
from fitloom.llm.vocabularies import read_pieces, tokenizer_file
from fitloom.session import get_session
from fitloom.sources.sinks import resolve_output_folder, write_table

MIN_LANGUAGE_SCORE = 0.5


def _nest_row_with_text(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside `text` so operators cannot overwrite its columns."""
    return docs.select(F.struct("*").alias("document"), "text")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose top language probability is below `MIN_LANGUAGE_SCORE`.

    The identifier is trained on documents with a `lang` label and applied to all documents. Texts
    that match no known language, are null or contain no letters are dropped. If no document is
    labeled, the result is empty.
    """
    identifier = fit_language_identifier(
        docs, read_pieces(tokenizer_file(LANGUAGE_VOCABULARY))
    )
    predictions_df = identifier.predict(_nest_row_with_text(docs))
    return predictions_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        "document.*"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Identical rows are also deduplicated. Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps with benchmark passages.

    Null and empty texts count as clean. Duplicate rows are either all kept or all dropped.
    """
    flagged_df = mark_contamination(
        _nest_row_with_text(docs), load_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("document.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`.

    No rows are dropped, and null texts remain null.
    """
    redacted_df = fit_personal_data_finder(docs).redact(docs)
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into numbered sequences of token ids, bucketed by length.

    A null or empty text yields only the end-of-document token. Duplicate rows are all packed.
    """
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the sequences (empty if the input is empty).

    Each stage writes a Parquet table named after it, which the next stage reads. If `output_dir`
    is omitted, tables are written to a new subdirectory of the session's shared directory.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


def main() -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="the folder for the table of each stage")
    args = parser.parse_args()
    run(get_session(), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
