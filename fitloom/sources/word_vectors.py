"""Readers for pretrained word vectors in text format, with one word and its vector per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.execution import materialize, repartition_small_scan
from fitloom.functions.numeric import is_complete_vector
from fitloom.sources.sinks import write_table


def parse_word_vectors(spark: SparkSession, path: str, size: int) -> DataFrame:
    """Parse each line into its verbatim `word` and a `vector`, or a `raw_record` if malformed.

    A valid line has a word followed by exactly `size` finite numbers, separated by single spaces.
    """
    fields = F.split("value", " ")
    components = F.slice(fields, 2, size + 1).try_cast("array<float>")
    lines = repartition_small_scan(spark.read.text(path)).select(
        "value", fields[0].alias("word"), components.alias("numbers")
    )
    return lines.withColumn("fits", is_complete_vector("numbers", size)).select(
        "word",
        F.when(F.col("fits"), F.col("numbers")).alias("vector"),
        F.when(~F.col("fits"), F.col("value")).alias("raw_record"),
    )


def import_word_vectors(
    spark: SparkSession, path: str, size: int, table_dir: str, quarantine_dir: str
) -> DataFrame:
    """Write valid lines to a `(word, vector)` table and quarantine malformed ones.

    Returns one row per line with its `word`, an `accepted` flag and the stored `vector`.
    """
    lines = materialize(parse_word_vectors(spark, path, size))
    is_valid = F.col("vector").isNotNull()
    accepted_df = write_table(
        lines.filter(is_valid).select("word", "vector"), table_dir
    )
    rejected_df = write_table(
        lines.filter(~is_valid).select("word", "raw_record"), quarantine_dir
    )
    combined_df = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
    return combined_df.select("word", is_valid.alias("accepted"), "vector")
