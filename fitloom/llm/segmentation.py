"""Subword segmentation lattices and the forward-backward algorithm.

A word's lattice has a node at each byte boundary and an edge for each matching vocabulary piece.
Lattices are traversed one byte position at a time, vectorized across words.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fitloom.llm.texts import as_bytes

BYTE_VALUES = 256


@dataclass(frozen=True)
class Lattice:
    """Lattice edges for a batch of words. Word `w` spans nodes `first[w]` through `last[w]`."""

    first: np.ndarray
    last: np.ndarray
    word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray

    def _path_sums(
        self, log_weights: np.ndarray, weight_ids: np.ndarray, forward: bool
    ) -> np.ndarray:
        """Compute the log of the total forward or backward path weight at each node.

        Edge `e` has log weights `log_weights[weight_ids[e]]`, with one column per model.
        """
        source, target = (self.start, self.end) if forward else (self.end, self.start)
        depth = np.abs(target - (self.first if forward else self.last)[self.word])
        num_nodes = self.last[-1] + 1
        order = np.argsort(depth * num_nodes + target, kind="stable")
        source = source[order]
        target = target[order]
        depth = depth[order]
        weight_ids = weight_ids[order]

        edge_offsets = np.flatnonzero(np.diff(target, prepend=-1, append=-1))
        level_offsets = np.flatnonzero(
            np.diff(depth[edge_offsets[:-1]], prepend=-1, append=-1)
        )
        log_sums = np.zeros((num_nodes, log_weights.shape[1]))
        for low, high in pairwise(level_offsets.tolist()):
            edges = slice(edge_offsets[low], edge_offsets[high])
            group_starts = edge_offsets[low:high]
            path_scores = log_sums[source[edges]] + log_weights[weight_ids[edges]]
            log_sums[target[group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts - edges.start
            )
        return log_sums

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute the marginal log-likelihood per word and model using the forward algorithm."""
        return self._path_sums(log_probabilities, self.piece, forward=True)[self.last]

    def expected_counts(
        self,
        log_probabilities: np.ndarray,
        model_ids: np.ndarray,
        word_counts: np.ndarray,
    ) -> np.ndarray:
        """Compute expected counts per piece and model, where word `w` uses model `model_ids[w]`."""
        weight_ids = self.piece * log_probabilities.shape[1] + model_ids[self.word]
        log_weights = log_probabilities.reshape(-1, 1)
        log_alpha = self._path_sums(log_weights, weight_ids, forward=True)[:, 0]
        log_beta = self._path_sums(log_weights, weight_ids, forward=False)[:, 0]
        edge_log_probs = (
            log_alpha[self.start] + log_weights[weight_ids, 0] + log_beta[self.end]
        )
        edge_counts = (
            np.exp(edge_log_probs - log_alpha[self.last][self.word])
            * word_counts[self.word]
        )
        return np.bincount(weight_ids, edge_counts, log_weights.size).reshape(
            log_probabilities.shape
        )


class PieceTrie:
    """A vocabulary trie that includes all single bytes so that every word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.pieces = sorted(
            {*pieces, *(bytes([byte]) for byte in range(BYTE_VALUES))} - {b""}
        )
        prefixes = {
            piece[: end + 1] for piece in self.pieces for end in range(len(piece))
        }
        # Breadth-first numbering keeps transition keys sorted: transition i leads to node i + 1.
        nodes = [b"", *sorted(sorted(prefixes), key=len)]
        node_ids = {prefix: node for node, prefix in enumerate(nodes)}
        self._steps = np.array(
            [node_ids[path[:-1]] * BYTE_VALUES + path[-1] for path in nodes[1:]]
        )
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the segmentation lattices for one or more non-empty words."""
        content, offsets = as_bytes(words)
        word_ids = np.arange(len(words))
        byte_to_word = np.repeat(word_ids, np.diff(offsets))
        remaining_bytes = offsets[1:][byte_to_word] - np.arange(len(content))

        edges, length = [], 1
        starts = np.arange(len(content))
        nodes = content.astype(np.int64) + 1
        while len(starts):
            piece_ids = self._piece_at[nodes]
            match_starts = starts[piece_ids >= 0]
            edges.append(
                (match_starts, match_starts + length, piece_ids[piece_ids >= 0])
            )
            can_extend = remaining_bytes[starts] > length
            starts = starts[can_extend]
            transitions = nodes[can_extend] * BYTE_VALUES + content[starts + length]
            indices = np.searchsorted(self._steps[:-1], transitions)
            is_match = self._steps[indices] == transitions
            starts = starts[is_match]
            nodes = indices[is_match] + 1
            length = length + 1

        start, end, piece = map(np.concatenate, zip(*edges))
        word = byte_to_word[start]
        first = offsets[:-1] + word_ids
        last = offsets[1:] + word_ids
        return Lattice(first, last, word, start + word, end + word, piece)
