"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled: later stages use only ids and fingerprints. Fingerprints
are deduplicated first, so any number of exact duplicates requires only one search.
"""

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.execution import materialize
from fitloom.functions.columns import column
from fitloom.llm.components import connected_components
from fitloom.llm.hamming import link_fingerprints
from fitloom.llm.pigeonhole import BITS, bit_matrix
from fitloom.llm.texts import make_text_udf
from fitloom.operators.joins import salted_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Maximum shingles per batch, so the uint16 vote counts cannot overflow.
VOTE_BATCH_SIZE = np.iinfo(np.uint16).max


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash as the strict bitwise majority of XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        votes += bit_matrix(hashes[start : start + VOTE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    majority = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int.from_bytes(majority.tobytes(), "little", signed=True)


def near_duplicate_groups(
    documents_df: DataFrame,
    key_col: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's key, `fingerprint` and `component_id` (its group's minimum key).

    Groups are connected components, with an edge between every pair of documents whose
    fingerprints differ in at most `max_distance` bits. The full text is hashed, tied votes give a
    0 bit, and null and empty texts have fingerprint 0. Duplicate rows are preserved.
    `component_id` is null only if all keys in the group are null. Only the key and text columns
    are read.
    """
    simhash_udf = make_text_udf(
        documents_df.sparkSession, partial(simhash, shingle_words=shingle_words), "long"
    )
    fingerprints_df = materialize(
        documents_df.select(
            column(key_col).alias("key"), simhash_udf(text).alias("fingerprint")
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("least_key"))
    )
    roots_df = connected_components(link_fingerprints(distinct_df, max_distance))

    members_df = materialize(
        distinct_df.join(
            roots_df, F.col("fingerprint") == F.col("node"), "left"
        ).select(
            "fingerprint", "least_key", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    component_ids_df = materialize(
        members_df.groupBy("root").agg(F.min("least_key").alias("component_id"))
    )
    assignments_df = salted_join(members_df, component_ids_df, ["root"], "left").select(
        "fingerprint", "component_id"
    )
    return salted_join(fingerprints_df, assignments_df, ["fingerprint"], "left").select(
        F.col("key").alias(key_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    key_col: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per group from `near_duplicate_groups`, preserving all columns.

    Keeps the row with the smallest key, ordering nulls last and breaking ties by text hash. If
    that row has exact duplicates, only one is kept.
    """
    identity = F.struct(
        column(key_col).isNull().alias("unnamed"),
        column(key_col).alias("key"),
        F.xxhash64(column(text)).alias("text_hash"),
    )
    keyed_df = documents_df.select(
        identity.alias("identity"), F.struct("*").alias("row")
    )
    texts_df = keyed_df.select("identity", F.col("row")[text].alias("text"))
    groups_df = near_duplicate_groups(
        texts_df, "identity", "text", shingle_words, max_distance
    )
    canonical_ids_df = groups_df.filter(
        F.col("identity") == F.col("component_id")
    ).select("identity")
    dedup_window = Window.partitionBy("identity").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    deduplicated_df = keyed_df.withColumn(
        "repeat", F.row_number().over(dedup_window)
    ).filter(F.col("repeat") == 1)
    return deduplicated_df.join(canonical_ids_df, "identity", "left_semi").select(
        "row.*"
    )
