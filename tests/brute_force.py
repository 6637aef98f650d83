"""Brute-force NumPy reference implementations for validating the distributed algorithms."""

import numpy as np


def mean_shift_modes(
    points: np.ndarray, bandwidth: float, max_iterations: int = 300
) -> list[tuple]:
    """Return the mean shift modes as (cluster_id, x, y, support) tuples."""
    candidates = set()
    for center in np.unique(np.rint(points / bandwidth), axis=0) * bandwidth:
        for _ in range(max_iterations):
            neighbours = points[np.hypot(*(points - center).T) <= bandwidth]
            previous, center = center, neighbours.mean(axis=0)
            if np.hypot(*(center - previous)) <= bandwidth / 1000:
                break
        candidates.add((len(neighbours), *center.tolist()))
    modes = []
    for support, x, y in sorted(candidates, reverse=True):
        if all(np.hypot(x - mode[1], y - mode[2]) > bandwidth for mode in modes):
            modes.append((len(modes), x, y, support))
    return modes


def nearest(queries: np.ndarray, corpus: np.ndarray, k: int) -> list[tuple]:
    """Return the k nearest neighbours as (query index, rank, corpus index, distance) tuples."""
    neighbours = []
    for query_idx, query in enumerate(queries):
        distances = np.sqrt(((corpus - query) ** 2).sum(axis=1))
        top_k = np.argsort(distances, kind="stable")[:k].tolist()
        neighbours += [
            (query_idx, rank, idx, float(distances[idx]))
            for rank, idx in enumerate(top_k, 1)
        ]
    return neighbours


def logistic_probabilities(
    features: np.ndarray,
    labels: np.ndarray,
    test_features: np.ndarray,
    cost: float = 1.0,
) -> np.ndarray:
    """Fit L2-regularised logistic regression and return probabilities for `test_features`.

    Uses Newton's method. The intercept is regularised along with the other weights.
    """
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = (
            np.eye(len(weights)) + cost * (design.T * probs * (1 - probs)) @ design
        )
        weights -= np.linalg.solve(
            hessian, weights + cost * design.T @ (probs - labels)
        )
    return 1 / (1 + np.exp(-test_features @ weights[:-1] - weights[-1]))


def svm_margins(
    features: np.ndarray,
    labels: np.ndarray,
    test_features: np.ndarray,
    gamma: float,
    cost: float,
) -> np.ndarray:
    """Return the decision values of an exact RBF-kernel SVM, solving its dual with SMO."""

    def rbf_kernel(samples: np.ndarray) -> np.ndarray:
        return np.exp(-gamma * ((samples[:, None] - features) ** 2).sum(axis=2))

    gram = rbf_kernel(features)
    signs = 2.0 * labels - 1
    lower = np.minimum(0, signs * cost)
    upper = np.maximum(0, signs * cost)
    weights = np.zeros(len(signs))
    gradient = signs.copy()
    while True:
        i = np.where(weights < upper - 1e-12, gradient, -np.inf).argmax()
        j = np.where(weights > lower + 1e-12, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-4:
            return rbf_kernel(test_features) @ weights + (gradient[i] + gradient[j]) / 2
        unclipped_step = (gradient[i] - gradient[j]) / max(2 - 2 * gram[i, j], 1e-12)
        step = min(unclipped_step, upper[i] - weights[i], weights[j] - lower[j])
        weights[[i, j]] += step, -step
        gradient -= step * (gram[i] - gram[j])
