"""Link all 64-bit fingerprints within a small Hamming distance: probe, verify and contract.

Every fingerprint is indexed by its value in each part, and probes the values within its
thresholds. Each task verifies the candidates in its buckets and returns a spanning forest of the
matches, so a cluster of similar fingerprints costs one edge per fingerprint instead of per pair.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.execution import (
    materialize,
    broadcast_model,
    create_small_dataframe,
    get_partition_count,
)
from fitloom.functions.columns import long_array, seeded_hash
from fitloom.functions.matrices import to_list_array
from fitloom.llm.components import STAR_EDGES_SCHEMA, contract_edges
from fitloom.llm.pigeonhole import (
    BITS,
    SearchPlan,
    part_count,
    plan_search,
    signed_mask,
)
from fitloom.llm.texts import slice_by_size
from fitloom.operators.joins import lookup_join

FINGERPRINTS_PER_TASK = 20_000
ROWS_PER_GROUP = 500_000
# Larger buckets have their entries and probes distributed over a square grid of tiles.
ROWS_PER_TILE = 4096
# One in this many fingerprints is sampled to estimate bucket sizes. This only affects partitioning.
SIZING_STEP = 32
CANDIDATES_AT_ONCE = 1 << 20


def _build_entries_and_probes(
    fingerprints_df: DataFrame, plan: SearchPlan
) -> DataFrame:
    """Build rows of `bucket`, `fingerprint`, `is_entry` and `is_probe`; both flags may be true."""
    spark = fingerprints_df.sparkSession
    broadcast_plan = broadcast_model(spark, plan)

    @F.arrow_udf("array<int>")
    def compute_thresholds(fingerprints: pa.Array) -> pa.Array:
        return to_list_array(broadcast_plan.value.thresholds(fingerprints.to_numpy()))

    flip_masks = [(part_index, -1, 0) for part_index in range(len(plan.parts))] + [
        (part_index, threshold, flip_mask)
        for part_index, part in enumerate(plan.parts)
        for threshold, num_probes in enumerate(part.probe_counts)
        if num_probes < math.inf
        for flip_mask in part.flips(threshold)
    ]
    flip_masks = create_small_dataframe(
        spark, flip_masks, "part int, threshold int, flip long"
    )
    part_mask = F.get(
        long_array(signed_mask(part.bits) for part in plan.parts), F.col("part")
    )
    part_value = F.col("fingerprint").bitwiseAND(part_mask).bitwiseXOR(F.col("flip"))
    part_thresholds = F.posexplode(compute_thresholds("fingerprint")).alias(
        "part", "threshold"
    )
    return (
        fingerprints_df.select("fingerprint", part_thresholds)
        .join(F.broadcast(flip_masks), ["part", "threshold"])
        .select(
            F.xxhash64("part", part_value).alias("bucket"),
            "fingerprint",
            (F.col("flip") == 0).alias("is_entry"),
            (F.col("threshold") >= 0).alias("is_probe"),
        )
    )


def _split_skewed_buckets(rows: DataFrame, skewed_buckets_df: DataFrame) -> DataFrame:
    """Split each skewed bucket into tiles so that every probe-entry pair is compared exactly once.

    Each entry is replicated across one row of the tile grid, and each probe across one column.
    """
    grid_size = F.coalesce("side", F.lit(1))
    salt = F.pmod(seeded_hash("fingerprint", 1), grid_size)
    indices = F.sequence(F.lit(0), grid_size - 1)
    row_tiles = F.transform(indices, lambda i: salt * grid_size + i)
    col_tiles = F.transform(indices, lambda i: i * grid_size + salt)
    tile = F.col("tile")
    tiles = F.when(grid_size > 1, F.array_union(row_tiles, col_tiles)).otherwise(
        indices
    )
    return (
        lookup_join(rows, skewed_buckets_df, ["bucket"])
        .withColumn("tile", F.explode(tiles))
        .select(
            F.xxhash64("bucket", tile).alias("bucket"),
            "fingerprint",
            (F.col("is_entry") & (F.floor(tile / grid_size) == salt)).alias("is_entry"),
            (F.col("is_probe") & (tile % grid_size == salt)).alias("is_probe"),
        )
        .filter(F.col("is_entry") | F.col("is_probe"))
    )


def _build_verified_forest(rows: pa.Table, distance: int) -> pa.Table:
    entries = rows.filter(rows["is_entry"]).sort_by("bucket")
    probes = rows.filter(rows["is_probe"])
    entry_fingerprints = entries["fingerprint"].to_numpy()
    probe_fingerprints = probes["fingerprint"].to_numpy()
    entry_buckets = entries["bucket"].to_numpy()
    probe_buckets = probes["bucket"].to_numpy()
    starts = np.searchsorted(entry_buckets, probe_buckets)
    bucket_sizes = np.searchsorted(entry_buckets, probe_buckets, side="right") - starts

    forest = np.zeros((2, 0), np.int64)
    for batch in slice_by_size(bucket_sizes, CANDIDATES_AT_ONCE):
        counts = bucket_sizes[batch]
        entry_indices = np.arange(counts.sum()) + np.repeat(
            starts[batch] - counts.cumsum() + counts, counts
        )
        left = np.repeat(probe_fingerprints[batch], counts)
        right = entry_fingerprints[entry_indices]
        # Matching is symmetric, so one direction per pair is enough.
        is_match = (np.bitwise_count((left ^ right).view(np.uint64)) <= distance) & (
            left > right
        )
        if is_match.any():
            forest = np.stack(
                contract_edges(*np.hstack([forest, [left[is_match], right[is_match]]]))
            )
    return pa.table(list(forest), names=["node", "root"])


def link_fingerprints(fingerprints_df: DataFrame, distance: int) -> DataFrame:
    """Return edges connecting fingerprints that differ in at most `distance` bits.

    The input must be materialized and have distinct `fingerprint` values. The edges form the same
    connected components as the full set of matching pairs, but are far fewer.
    """
    if not 0 <= distance < BITS:
        raise ValueError(
            f"The distance must be from 0 to {BITS - 1} bits, not {distance}."
        )
    count = fingerprints_df.count()
    fingerprints_df = fingerprints_df.select("fingerprint").coalesce(
        get_partition_count(fingerprints_df, count, FINGERPRINTS_PER_TASK)
    )
    plan = plan_search(fingerprints_df, count, distance, part_count(count, distance))

    sample_df = fingerprints_df.filter(
        F.pmod(seeded_hash("fingerprint", 0), F.lit(SIZING_STEP)) == 0
    )
    bucket_sizes_df = materialize(
        _build_entries_and_probes(sample_df, plan)
        .groupBy("bucket")
        .agg((F.count("*") * SIZING_STEP).alias("rows"))
        .withColumn("side", F.ceil(F.col("rows") / ROWS_PER_TILE))
    )
    estimated_rows = (
        bucket_sizes_df.agg(F.sum(F.col("rows") * F.col("side"))).first()[0] or 0
    )
    skewed_buckets_df = bucket_sizes_df.filter(F.col("side") > 1).select(
        "bucket", "side"
    )

    parallelism = fingerprints_df.sparkSession.sparkContext.defaultParallelism
    num_groups = max(parallelism, math.ceil(estimated_rows / ROWS_PER_GROUP))
    return (
        _split_skewed_buckets(
            _build_entries_and_probes(fingerprints_df, plan), skewed_buckets_df
        )
        .withColumn("group", F.pmod("bucket", F.lit(num_groups)).cast("int"))
        .repartitionById(num_groups, "group")
        .groupBy("group")
        .applyInArrow(
            lambda rows: _build_verified_forest(rows, distance), STAR_EDGES_SCHEMA
        )
    )
