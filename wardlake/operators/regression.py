"""Ordinary least squares from a covariance matrix computed in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

# Standardized features are treated as collinear if their smallest-to-largest eigenvalue ratio is below this.
_SINGULARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model.

    ``std_errors`` (intercept first) is set only if the solution is unique and has residual degrees of freedom.
    """

    features: Sequence[str]
    intercept: float
    coefficients: Sequence[float]
    n_rows: int = 0
    std_errors: Sequence[float] | None = None

    def predict(self) -> Column:
        """Return a column expression for the predicted value."""
        terms = (
            col(name) * weight
            for name, weight in zip(self.features, self.coefficients, strict=True)
        )
        return sum(terms, lit(self.intercept))


def fit_least_squares(df: DataFrame, label: str, features: Sequence[str]) -> LinearFit:
    """Regress ``label`` on ``features`` with an intercept, skipping rows where any of them is missing.

    Constant or collinear features don't cause a failure, as they can in MLlib. In that case the
    minimum-norm solution is returned, without standard errors.
    """
    columns = [*features, label]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    summary = (
        df.dropna(subset=columns)
        .selectExpr(
            "count(*) AS n",
            f"array({', '.join(f'avg({name})' for name in columns)}) AS means",
            f"array({', '.join(f'min({name}) < max({name})' for name in features)}) AS varies",
            f"array({', '.join(f'covar_pop({columns[i]}, {columns[j]})' for i, j in index_pairs)}) AS covariances",
        )
        .first()
    )
    if summary.n == 0:
        return LinearFit(features, 0.0, [0.0] * len(features))
    covariance = np.empty((len(columns), len(columns)))
    for (i, j), value in zip(index_pairs, summary.covariances, strict=True):
        covariance[i, j] = covariance[j, i] = value
    return _solve_normal_equations(
        features,
        summary.n,
        np.array(summary.means),
        covariance,
        np.array(summary.varies),
    )


def _solve_normal_equations(
    features: Sequence[str],
    n: int,
    means: np.ndarray,
    covariance: np.ndarray,
    has_variance: np.ndarray,
) -> LinearFit:
    sxx = covariance[:-1, :-1]
    sxy = covariance[:-1, -1]
    syy = covariance[-1, -1]
    inverse_stddev = np.divide(
        1.0,
        np.sqrt(np.abs(np.diag(sxx))),
        out=np.zeros(len(features)),
        where=has_variance,
    )
    scale = np.outer(inverse_stddev, inverse_stddev)
    inverse = (
        np.linalg.pinv(sxx * scale, _SINGULARITY_TOLERANCE, hermitian=True) * scale
    )
    coefficients = inverse @ sxy
    intercept = means[-1] - means[:-1] @ coefficients

    degrees_of_freedom = n - len(features) - 1
    std_errors = None
    eigenvalues = np.linalg.eigvalsh(sxx * scale)
    if (
        degrees_of_freedom > 0
        and eigenvalues[0] > _SINGULARITY_TOLERANCE * eigenvalues[-1]
    ):
        residual_variance_over_n = (
            max(syy - sxy @ coefficients, 0.0) / degrees_of_freedom
        )
        std_errors = np.sqrt(
            residual_variance_over_n
            * np.append(1 + means[:-1] @ inverse @ means[:-1], np.diag(inverse))
        ).tolist()
    return LinearFit(features, float(intercept), coefficients.tolist(), n, std_errors)
