"""Naive numerical reference implementations for validating model fits and sketch estimates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np


def assert_within_rank_error(
    values: Sequence[float], estimates: Mapping[float, float], rank_error: float
) -> None:
    assert list(estimates.values()) == sorted(estimates.values())
    for p, estimate in estimates.items():
        assert min(values) <= estimate <= max(values)
        assert (
            sum(value < estimate for value in values)
            <= (p + rank_error) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (p - rank_error) * len(values) - 1
        )


def huber_loss(residuals: np.ndarray, delta: float) -> float:
    abs_residuals = np.abs(residuals)
    return float(
        np.where(
            abs_residuals <= delta,
            abs_residuals**2 / 2,
            delta * (abs_residuals - delta / 2),
        ).sum()
    )


def min_huber_loss(x: np.ndarray, y: np.ndarray, delta: float) -> float:
    """Return the minimum Huber loss of a linear fit, using iteratively reweighted least squares (IRLS)."""
    design = np.column_stack([np.ones(len(x)), x - x.mean()])
    weights = np.ones(len(x))
    for _ in range(2000):
        residuals = y - design @ np.linalg.solve(
            design.T * weights @ design, design.T * weights @ y
        )
        weights = delta / np.maximum(np.abs(residuals), delta)
    return huber_loss(residuals, delta)


def best_kmeans_cost(points: np.ndarray, k: int, n_runs: int = 30) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_runs):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(100):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)
