"""Low-dimensional sketches for pruning distant pairs without computing exact distances.

A sketch holds a vector's projection onto a few principal components, plus the residual norm. The
distance between two sketches is a lower bound on the distance between their vectors, regardless of
which components are used.

Nearby queries are searched together. For each cluster of corpus rows, a hyperplane normal to the
direction from the queries to the cluster prunes rows that are too far from every query, with no
pairwise comparisons. The remaining pairs are filtered by a coarse sketch, then by a fine one.
"""

import numpy as np

from fitloom.functions.matrices import split_into_chunks

COARSE_COMPONENTS = 21
FINE_COMPONENTS = 93
PROJECTION_SAMPLE_ROWS = 512
VALUES_PER_BATCH = 200_000
QUERIES_PER_GROUP = 128
ROWS_PER_GROUP = 256
KMEANS_ITERATIONS = 3
# Above this fraction of surviving pairs, comparing all pairs is cheaper than gathering candidates.
MAX_CANDIDATE_FRACTION = 0.03
# Both tolerances are well above the rounding error of a float32 dot product.
RELATIVE_TOLERANCE = 1e-4
ABSOLUTE_TOLERANCE = 1e-30


def _compute_sketches(
    centred: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute coarse and fine sketches, appending 1 and just under half the squared norm."""
    projected = centred @ axes.T
    sq_norms = np.einsum("ij,ij->i", centred, centred)

    def build_sketch(coords: np.ndarray) -> np.ndarray:
        residual_norms = np.sqrt(
            np.maximum(sq_norms - np.einsum("ij,ij->i", coords, coords), 0)
        )
        columns = [
            coords,
            residual_norms,
            np.ones(len(coords)),
            sq_norms * (1 - RELATIVE_TOLERANCE) / 2,
        ]
        return np.column_stack(columns).astype(np.float32)

    return build_sketch(projected[:, :COARSE_COMPONENTS]), build_sketch(projected)


def _cluster_points(points: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return k-means labels and centroids for clusters of about `size` points."""
    centroids = points[::size]
    for _ in range(KMEANS_ITERATIONS):
        half_sq_norms = np.einsum("ij,ij->i", centroids, centroids) / 2
        chunks = split_into_chunks(points, VALUES_PER_BATCH // len(centroids))
        nearest = np.concatenate(
            [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
        )
        _, labels, sizes = np.unique(nearest, return_inverse=True, return_counts=True)
        means = [np.bincount(labels, values) / sizes for values in points.T]
        centroids = np.column_stack(means).astype(np.float32)
    return labels, centroids


class Sketches:
    """Sketches for a query block and a corpus block, scaled to fit in float32."""

    def __init__(self, queries: np.ndarray, corpus: np.ndarray):
        sample = corpus[:: max(1, len(corpus) // PROJECTION_SAMPLE_ROWS)].astype(
            np.float64
        )
        self.centre = sample.mean(axis=0)
        self.axes = np.linalg.svd(sample - self.centre, full_matrices=False).Vh[
            :FINE_COMPONENTS
        ]
        extrema = [
            agg(block, axis=0)
            for block in (queries, corpus)
            for agg in (np.min, np.max)
        ]
        self.scale = np.linalg.norm(np.abs(extrema - self.centre).max(axis=0)) or 1.0
        self.coarse, self.fine = self._of(corpus)
        self.of_queries = self._of(queries)
        self.groups, self.centres = _cluster_points(self.coarse[:, :-2], ROWS_PER_GROUP)
        self.along_centre = np.einsum(
            "ij,ij->i", self.coarse[:, :-2], self.centres[self.groups]
        )

    def _of(self, vectors: np.ndarray) -> list[np.ndarray]:
        chunks = split_into_chunks(vectors, VALUES_PER_BATCH // len(self.centre))
        sketches = (
            _compute_sketches((chunk - self.centre) / self.scale, self.axes)
            for chunk in chunks
        )
        return [np.vstack(parts) for parts in zip(*sketches)]

    def _scaled(self, thresholds: np.ndarray) -> np.ndarray:
        # Scaled sketches are at most 2 apart, so a squared threshold of 4 is effectively unbounded.
        return np.minimum(thresholds / self.scale**2, 4)

    def query_chunks(self, size: int) -> list[np.ndarray]:
        """Cluster the queries and split each cluster's indices into chunks of at most `size`."""
        labels, _ = _cluster_points(self.of_queries[0][:, :-2], QUERIES_PER_GROUP)
        clusters = np.split(labels.argsort(), np.bincount(labels).cumsum()[:-1])
        return [
            chunk for cluster in clusters for chunk in split_into_chunks(cluster, size)
        ]

    def nearest_rows(self, query_indices: np.ndarray, fraction: float) -> np.ndarray:
        """Return the top `fraction` of row indices, sorted by sketch distance to the query mean."""
        mean = self.of_queries[0][query_indices, :-2].mean(axis=0)
        scores = self.coarse[:, -1] - self.coarse[:, :-2] @ mean
        kth = int(fraction * len(self.coarse))
        nearest = scores.argpartition(kth)[: kth + 1]
        return nearest[scores[nearest].argsort()]

    def reachable(
        self, query_indices: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the rows that may be within any query's squared distance threshold.

        Projecting a row's offset from a query onto any direction gives a lower bound on their
        distance. The direction used is from the query mean to the centroid of the row's cluster.
        """
        points = self.of_queries[0][query_indices, :-2]
        mean = points.mean(axis=0)
        radii = np.sqrt(self._scaled(thresholds)).astype(np.float32)
        directions = self.centres - mean
        augmented = np.column_stack([directions, np.linalg.norm(directions, axis=1)])
        cutoffs = (np.column_stack([points, radii]) @ augmented.T).max(
            axis=0
        ) + RELATIVE_TOLERANCE
        return self.along_centre - self.coarse[:, :-2] @ mean <= cutoffs.take(
            self.groups
        )

    def probes(
        self, query_indices: np.ndarray, thresholds: np.ndarray
    ) -> list[np.ndarray]:
        """Build coarse and fine probe vectors for each query.

        A probe has a positive dot product with sketches beyond the squared distance threshold.
        """
        cutoffs = (
            self._scaled(thresholds) * (1 + RELATIVE_TOLERANCE) / 2 + ABSOLUTE_TOLERANCE
        )
        return [
            np.column_stack(
                [-chunk[:, :-2], chunk[:, -1] - cutoffs, chunk[:, -2]]
            ).astype(np.float32)
            for chunk in (sketches[query_indices] for sketches in self.of_queries)
        ]

    def in_reach(
        self, probes: list[np.ndarray], rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return probe indices and offsets into `rows` for pairs the sketches cannot prune."""
        coarse_probes, fine_probes = probes
        candidates = np.flatnonzero(
            coarse_probes @ self.coarse.take(rows, axis=0).T <= 0
        )
        if len(candidates) > MAX_CANDIDATE_FRACTION * len(coarse_probes) * len(rows):
            fine_matches = np.flatnonzero(
                fine_probes @ self.fine.take(rows, axis=0).T <= 0
            )
            return np.divmod(fine_matches, len(rows))
        probe_idx, row_offset = np.divmod(candidates, len(rows))
        pairs = fine_probes.take(probe_idx, axis=0), self.fine.take(
            rows[row_offset], axis=0
        )
        fine_matches = np.einsum("ij,ij->i", *pairs) <= 0
        return probe_idx[fine_matches], row_offset[fine_matches]
