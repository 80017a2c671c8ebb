"""Locality-sensitive hashing (LSH) with the E8 lattice.

E8 is the best known quantiser in eight dimensions, so its cells separate distant points from nearby ones better
than cubic cells (Jégou, Amsaleg, Schmid and Gros, "Query-adaptative locality sensitive hashing", ICASSP 2008).
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

from wardlake.llm.arrays import mix64

# The 240 shortest vectors of E8: the offsets from a lattice point to the cells that share a face with its own.
NEIGHBOURS = np.array(
    [
        offset
        for offset in itertools.product((-1, 0, 1), repeat=8)
        if np.count_nonzero(offset) == 2
    ]
    + [
        offset
        for offset in itertools.product((-0.5, 0.5), repeat=8)
        if sum(offset) % 2 == 0
    ]
)


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each point along the last axis (Conway and Sloane, IEEE Trans. IT 28, 1982)."""
    integer = _nearest_d8(points)
    half_integer = _nearest_d8(points - 0.5) + 0.5
    integer_error, half_error = (
        np.square(points - candidate).sum(axis=-1, keepdims=True)
        for candidate in (integer, half_integer)
    )
    return np.where(integer_error <= half_error, integer, half_integer)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Round to the nearest D8 point. If the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(axis=-1, keepdims=True)
    return rounded + is_max_error * (
        rounded.sum(axis=-1, keepdims=True) % 2
    ) * np.copysign(1, error)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH over E8 lattices.

    Each of ``n_tables`` projects a vector into ``n_lattices`` copies of E8 and probes ``n_probes`` extra cells.
    ``spread`` is the projected separation, per lattice coordinate, of two vectors at the distance threshold.

    With the defaults, recall for such pairs is 60% per table and 99.9% overall, while about one in a million
    unrelated pairs collides. A fourth lattice makes those collisions 250 times rarer but needs 50% more tables.
    """

    n_tables: int = 8
    n_lattices: int = 3
    n_probes: int = 3
    spread: float = 0.1
    seed: int = 0

    def cells(
        self, unit_vectors: np.ndarray, max_distance: float, salts: np.ndarray
    ) -> np.ndarray:
        """Return hash keys indexed by (vector, table, cell): the home cell first, then its nearest neighbours.

        Vectors with different ``salts`` or dimensions have no key in common.
        """
        n_vectors, dimension = unit_vectors.shape
        shape = (self.n_tables, self.n_lattices, 8)
        rng = np.random.default_rng([self.seed, dimension])
        projection = rng.standard_normal((dimension, np.prod(shape))) * (
            self.spread / max_distance
        )
        points = (unit_vectors @ projection).reshape(n_vectors, *shape)
        nearest = nearest_e8(points)

        # Before mixing, a key is linear in the doubled coordinates, so a neighbour's key differs by a constant.
        coefficients = rng.integers(-(2**63), 2**63, shape, np.int64)
        home_keys = (
            ((2 * nearest).astype(np.int64) * coefficients).sum(axis=(2, 3))
            + salts[:, None]
            + np.arange(self.n_tables)
        )
        key_deltas = (coefficients @ (2 * NEIGHBOURS.T).astype(np.int64)).reshape(
            1, self.n_tables, -1
        )
        distance_scores = ((nearest - points).reshape(-1, 8) @ NEIGHBOURS.T).reshape(
            n_vectors, self.n_tables, -1
        )
        probe_indices = np.argpartition(distance_scores, self.n_probes, axis=-1)[
            ..., : self.n_probes
        ]
        probe_deltas = np.insert(
            np.take_along_axis(key_deltas, probe_indices, axis=-1), 0, 0, axis=-1
        )
        return mix64((home_keys[..., None] + probe_deltas).view(np.uint64)).view(
            np.int64
        )


def is_first_collision(
    cells: np.ndarray, left: np.ndarray, right: np.ndarray, cell: int
) -> np.ndarray:
    """Return a mask of the vector pairs whose first collision is in ``cell``, to deduplicate candidate pairs.

    Two vectors collide in one's home cell if the other shares or probes that cell. Collisions are ordered by
    table, then by key.
    """
    is_first = np.zeros(len(left), bool)
    pending = np.arange(len(left))
    no_collision = np.iinfo(np.int64).max
    for table in cells.transpose(1, 0, 2):
        left_cells = table[left[pending]]
        right_cells = table[right[pending]]
        collision_keys = np.minimum(
            np.where(
                (right_cells == left_cells[:, :1]).any(axis=1),
                left_cells[:, 0],
                no_collision,
            ),
            np.where(
                (left_cells == right_cells[:, :1]).any(axis=1),
                right_cells[:, 0],
                no_collision,
            ),
        )
        is_first[pending] = collision_keys == cell
        pending = pending[collision_keys == no_collision]
        if not len(pending):
            break
    return is_first
