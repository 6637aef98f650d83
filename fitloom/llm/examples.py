"""Sample a bounded set of labelled texts for training a classifier."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.execution import materialize
from fitloom.functions.columns import column, seeded_hash
from fitloom.llm.texts import whole_text

MAX_EXAMPLES = 20_000
FOLDS = 4
# Texts that share this many of their smallest shingle hashes are treated as near-duplicates.
FAMILY_HASHES = 3


def sample_labelled_examples(
    documents_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    id_col: str,
    text_col: str,
    max_examples: int,
) -> DataFrame:
    """Return up to `max_examples` materialized rows of `text`, `label` (0 or 1), `draw` and `fold`.

    The ids with the lowest hashes are sampled from `labels_df` first, so the corpus is scanned once
    and never shuffled. Null ids and labels other than 0 and 1 are ignored. Exact duplicates and
    most near-duplicates are reduced to one text per label, since their incidental features would
    otherwise be learned as class signal. `draw` gives a random order independent of partitioning.
    """
    sampled_labels_df = (
        labels_df.select(
            column(id_col).alias("key"),
            column(label_col).try_cast("double").alias("label"),
        )
        .filter(F.col("key").isNotNull() & F.col("label").isin(0, 1))
        .orderBy(seeded_hash("key", 0), "label")
        .limit(max_examples)
    )
    examples_df = (
        documents_df.select(column(id_col).alias("key"), column(text_col).alias("text"))
        .join(F.broadcast(sampled_labels_df), "key")
        .select(whole_text("text").alias("text"), F.col("label").cast("int"))
        .withColumn("words", F.split("text", r"\s+"))
    )
    shingles = F.transform(
        "words",
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
    )
    signature = F.xxhash64(
        F.slice(F.sort_array(F.array_distinct(shingles)), 1, FAMILY_HASHES)
    )
    dedup_window = Window.partitionBy("draw", "label").orderBy(F.xxhash64("text"))
    return materialize(
        examples_df.select("text", "label", signature.alias("draw"))
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter(F.col("copy") == 1)
        .select(
            "text",
            "label",
            "draw",
            F.pmod("draw", F.lit(FOLDS)).cast("int").alias("fold"),
        )
    )
