"""Distributed connected components using star contraction.

Following Kiveris et al. (2014), two steps alternate: contract each group of edges into stars
rooted at their minimum nodes, then redirect each edge to the minimum neighbor of its smaller
endpoint. Neither step adds edges or collects all edges of a large star in a single task.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.execution import materialize
from fitloom.sources.sinks import stage_table

EDGES_PER_GROUP = 1_000_000
STAR_EDGES_SCHEMA = "node long, root long"


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract edges into stars that link each non-root node to its component's minimum node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[leaves], nodes[roots[leaves]]


def _contract_group(edges: pa.Table) -> pa.Table:
    star_edges = contract_edges(edges["node"].to_numpy(), edges["root"].to_numpy())
    return pa.table(list(star_edges), names=["node", "root"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column `bigint` edge list to `root`, its component's minimum node.

    Root nodes have no output row. The iteration count is logarithmic in the longest path length.
    """
    endpoint_cols = edges.columns
    edges_df = materialize(
        edges.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("root"),
        )
    )
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_groups = max(parallelism, math.ceil(edges_df.count() / EDGES_PER_GROUP))
    group_id = F.pmod(F.xxhash64("node"), F.lit(num_groups)).cast("int")
    while True:
        partitioned_df = edges_df.withColumn("group", group_id).repartitionById(
            num_groups, "group"
        )
        # Stage as a table: a checkpoint would inherit the size estimate, which each join squares.
        stars_df = stage_table(
            partitioned_df.groupBy("group").applyInArrow(
                _contract_group, STAR_EDGES_SCHEMA
            ),
            "stars",
        )
        parents_df = stars_df.groupBy(F.col("node").alias("child")).agg(
            F.min("root").alias("parent"), F.count("*").alias("parents")
        )
        joined_df = materialize(
            stars_df.join(parents_df, F.col("root") == F.col("child"), "left")
        )
        unconverged_df = joined_df.filter(F.col("child").isNotNull()).select("child")
        if (
            unconverged_df.union(
                parents_df.filter(F.col("parents") > 1).select("child")
            ).count()
            == 0
        ):
            return stars_df
        edges_df = joined_df.select("node", F.coalesce("parent", "root").alias("root"))
