"""Synthetic documents and helpers for testing the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession

from fitloom.execution import create_small_dataframe

SYLLABLES = {
    "north": "ka ko rk sk ja ll tt vi ö".split(),
    "south": "ma mi lo na ra que ción el a".split(),
    "east": "ша ко ли да но ст ер я".split(),
}


def prose(seed: int, words: int, language: str = "north") -> str:
    """Generate deterministic text made of synthetic words."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    lengths = (rng.randint(1, 4) for _ in range(words))
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def make_documents(
    spark: SparkSession, texts: list[str | None], num_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame with a sequential `doc_id` and a `text` column."""
    return create_small_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(num_partitions)


def lose_shuffle_output(spark: SparkSession) -> None:
    """Unregister all shuffle output to simulate executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    """Collect the rows sorted by `key`, with nulls last."""
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key] or 0))
