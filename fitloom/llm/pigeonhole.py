"""Hamming distance search planning using the general pigeonhole principle (Qin et al., 2018).

The bits are split into m partitions with thresholds, each at least -1, that sum to d - m + 1. For
any two fingerprints within distance d, at least one partition is then within its threshold. Every
such allocation finds all matches, so each fingerprint uses the one with the lowest estimated cost.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.operators.array_sums import sum_over_batches

BITS = 64
# Maximum bits per histogram chunk. Chunks are assumed to be statistically independent.
HISTOGRAM_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50
# Probe limit per bit partition. Other partitions compensate with higher thresholds.
MAX_PROBES = 4096


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit integer into a row of bits, least significant bit first."""
    octets = fingerprints.astype("<u8").view(np.uint8)
    return np.unpackbits(octets, bitorder="little").reshape(-1, BITS)


def _hamming_ball_size(bits: int, threshold: int) -> int:
    return sum(math.comb(bits, num_flips) for num_flips in range(threshold + 1))


def _split_evenly(total: int, parts: int) -> list[int]:
    return [(total + part) // parts for part in range(parts)]


def part_count(num_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost bit partition count. Larger inputs favor fewer, wider partitions."""

    def estimate_cost(parts: int) -> float:
        widths = _split_evenly(BITS, parts)
        thresholds = _split_evenly(distance - parts + 1, parts)
        probes = list(map(_hamming_ball_size, widths, thresholds))
        if max(probes) > MAX_PROBES:
            return math.inf
        return sum(
            n * (PROBE_COST + num_fingerprints / 2**width)
            for n, width in zip(probes, widths)
        )

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrences: np.ndarray, num_fingerprints: int, parts: int
) -> list[list[int]]:
    """Greedily fill each partition with the bits that covary most with its current bits.

    `cooccurrences[i, j]` counts the fingerprints with both bits set. Grouping confines the skew
    from similar fingerprints to a few partitions, which threshold allocation can then avoid.
    """
    joint_probs = cooccurrences / max(1, num_fingerprints)
    abs_covariance = np.abs(
        joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    )
    np.fill_diagonal(abs_covariance, 0)
    unassigned, groups = list(range(BITS)), []
    for width in _split_evenly(BITS, parts):
        group = []
        for _ in range(width):
            scores = abs_covariance[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(scores.argmax()))
        groups.append(group)
    return groups


def _split_bit_chunks(bits: list[int]) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS))


def _pack_bits(matrix: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    return matrix[:, chunk] @ (1 << np.arange(len(chunk)))


def _distance_distribution(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Return the fraction of values at exactly Hamming distance `d` from `v`, indexed `[d, v]`."""
    distribution = np.zeros((distance + 1, len(histogram)), np.float32)
    distribution[0] = histogram / max(1, histogram.sum())
    for bit in range(len(histogram).bit_length() - 1):
        distribution[1:] += distribution[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return distribution


def _convolve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.stack(
        [(left[: n + 1] * right[n::-1]).sum(axis=0) for n in range(len(left))]
    )


def find_min_cost_allocation(costs: np.ndarray) -> np.ndarray:
    """Find each row's minimum-cost allocation of units using vectorized dynamic programming.

    `costs[part, units, row]` is the cost of allocating that many units to a partition. Each row
    allocates `costs.shape[1] - 1` units in total. Returns the units per row and partition.
    """
    parts, num_choices, num_rows = costs.shape
    min_costs, backpointers = costs[0], []
    for part_costs in costs[1:]:
        options = [
            part_costs[: total + 1] + min_costs[total::-1]
            for total in range(num_choices)
        ]
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    units = np.zeros((num_rows, parts), np.int32)
    remaining = np.full(num_rows, num_choices - 1)
    for part in range(parts - 1, 0, -1):
        units[:, part] = backpointers[part - 1][remaining, np.arange(num_rows)]
        remaining -= units[:, part]
    units[:, 0] = remaining
    return units


@dataclass(frozen=True)
class BitPartition:
    """A subset of fingerprint bits, with a Hamming distance distribution for each bit chunk."""

    bits: list[int]
    shares: list[np.ndarray]

    @property
    def probe_counts(self) -> list[float]:
        """The probe count for each threshold from 0, or infinity if it exceeds `MAX_PROBES`."""
        sizes = (
            _hamming_ball_size(len(self.bits), threshold)
            for threshold in range(len(self.shares[0]))
        )
        return [size if size <= MAX_PROBES else math.inf for size in sizes]

    def flips(self, threshold: int) -> list[int]:
        """Return all bitmasks with at most `threshold` of this partition's bits set."""
        subsets = (
            bits for n in range(threshold + 1) for bits in combinations(self.bits, n)
        )
        return [signed_mask(bits) for bits in subsets]

    def costs(self, matrix: np.ndarray, num_fingerprints: int) -> np.ndarray:
        """Estimate the candidate count plus probe cost for each threshold (from -1) and row."""
        chunks = zip(self.shares, _split_bit_chunks(self.bits))
        distribution = reduce(
            _convolve, (probs[:, _pack_bits(matrix, chunk)] for probs, chunk in chunks)
        )
        probe_costs = PROBE_COST * np.array(self.probe_counts)[:, None]
        return np.pad(
            num_fingerprints * distribution.cumsum(axis=0) + probe_costs,
            ((1, 0), (0, 0)),
        )


def signed_mask(bits: list[int] | tuple[int, ...]) -> int:
    """Return a signed `bigint` mask with only the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitions and total fingerprint count for a Hamming distance search."""

    parts: list[BitPartition]
    fingerprints: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's threshold per partition, where -1 skips the partition."""
        matrix = bit_matrix(fingerprints)
        costs = np.stack([part.costs(matrix, self.fingerprints) for part in self.parts])
        return find_min_cost_allocation(costs) - 1


def _count_bit_cooccurrences(batch: pa.RecordBatch, _: None) -> np.ndarray:
    matrix = bit_matrix(batch["fingerprint"].to_numpy()).astype(np.float64)
    return matrix.T @ matrix


def _compute_histograms(batch: pa.RecordBatch, runs: list[np.ndarray]) -> np.ndarray:
    matrix = bit_matrix(batch["fingerprint"].to_numpy())
    num_bins = 1 << max(map(len, runs))
    return np.stack(
        [np.bincount(_pack_bits(matrix, chunk), minlength=num_bins) for chunk in runs]
    )


def plan_search(
    fingerprints_df: DataFrame, num_fingerprints: int, distance: int, parts: int
) -> SearchPlan:
    """Build a search plan by grouping correlated bits and computing their value histograms.

    `fingerprints_df` must be materialized, with a `fingerprint` column and `num_fingerprints` rows.
    """
    cooccurrences = sum_over_batches(
        fingerprints_df, _count_bit_cooccurrences, (BITS, BITS)
    )
    groups = group_correlated_bits(cooccurrences, num_fingerprints, parts)
    chunks = [chunk for bits in groups for chunk in _split_bit_chunks(bits)]
    shape = len(chunks), 1 << max(map(len, chunks))
    histograms = zip(
        chunks, sum_over_batches(fingerprints_df, _compute_histograms, shape, chunks)
    )
    distributions = (
        _distance_distribution(counts[: 1 << len(chunk)], distance)
        for chunk, counts in histograms
    )
    return SearchPlan(
        [
            BitPartition(bits, [next(distributions) for _ in _split_bit_chunks(bits)])
            for bits in groups
        ],
        num_fingerprints,
    )
