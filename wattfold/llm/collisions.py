"""Collision counting over sorted random projections for query-aware locality-sensitive hashing (LSH).

For unit vectors at distance d, the difference between their Gaussian projections is N(0, d). A near
neighbour therefore falls in the window centred on the query for almost every projection, while
distant vectors rarely do (Huang et al., "Query-Aware Locality-Sensitive Hashing", VLDB 2015).
A vector's sketch holds its projections, quantized to one byte each.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np

NUM_PROJECTIONS = 48
# One byte covers four standard deviations on either side. Clipping outliers can only add collisions.
LEVELS, LEVELS_PER_UNIT = 256, 32
# Window half-width, as a multiple of the maximum distance between linked vectors.
WINDOW_RADII = 2.0


@dataclass(frozen=True)
class SearchParams:
    """LSH parameters calibrated for a target recall. ``cuttings`` is the number of random partitionings."""

    hyperplanes: int
    cuttings: int
    window: int
    min_collisions: int
    seed: int

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the quantized random projections of the unit vectors."""
        projected = unit_vectors @ np.random.default_rng([self.seed, 1]).normal(
            size=(unit_vectors.shape[1], NUM_PROJECTIONS)
        )
        return np.clip(projected * LEVELS_PER_UNIT + LEVELS // 2, 0, LEVELS - 1).astype(
            np.uint8
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell (LSH bucket) per partitioning. Vectors of different dimensions never share one."""
        num_vectors, dim = unit_vectors.shape
        normals = np.random.default_rng([self.seed, 0]).normal(
            size=(dim, self.cuttings * self.hyperplanes)
        )
        sign_bits = (unit_vectors @ normals > 0).reshape(
            num_vectors, self.cuttings, self.hyperplanes
        )
        return sign_bits @ (1 << np.arange(self.hyperplanes)) + (
            dim << self.hyperplanes
        )


def calibrate_search(
    num_vectors: int, min_cosine: float, recall: float, cell_rows: int, seed: int
) -> SearchParams:
    """Choose search parameters that achieve ``recall`` on ``num_vectors`` vectors.

    The false negative budget, 1 - recall, is split evenly between partitioning and collision counting.
    """
    max_miss_rate = (1 - recall) / 2
    num_hyperplanes = ceil(log2(max(num_vectors / cell_rows, 2)))
    num_partitionings = ceil(
        log(max_miss_rate) / log(1 - (1 - acos(min_cosine) / pi) ** num_hyperplanes)
    )
    p_collision = erf(WINDOW_RADII / sqrt(2))
    binomial_pmf = (
        comb(NUM_PROJECTIONS, k)
        * p_collision**k
        * (1 - p_collision) ** (NUM_PROJECTIONS - k)
        for k in range(NUM_PROJECTIONS)
    )
    min_collisions = sum(cdf <= max_miss_rate for cdf in accumulate(binomial_pmf))
    window = ceil(WINDOW_RADII * sqrt(2 - 2 * min_cosine) * LEVELS_PER_UNIT)
    return SearchParams(
        num_hyperplanes, num_partitionings, window, min_collisions, seed
    )


def meets_collision_threshold(
    queries: np.ndarray, targets: np.ndarray, window: int, min_collisions: int
) -> np.ndarray:
    """Return a bitmap per query sketch, marking the targets in at least ``min_collisions`` of its windows.

    Misses are tracked in bit-sliced counters (one array per bit), so each machine word covers 64 targets.
    The counters are initialized to overflow as soon as the allowed number of misses is exceeded.
    """
    max_misses = queries.shape[1] - min_collisions
    shape = (len(queries), len(targets) // 64 + 1)
    bit_planes = [
        np.full(shape, (max_misses >> bit & 1) - 1, "<i8")
        for bit in range(max_misses.bit_length())
    ]
    overflowed = np.zeros(shape, "<i8")
    for centres, miss_bitmaps in zip(queries.T, _build_miss_bitmaps(targets, window)):
        carry = miss_bitmaps.take(centres, axis=0)
        for plane in bit_planes:
            addend, carry = carry, carry & plane
            plane ^= addend
        overflowed |= carry
    return (~overflowed).view(np.uint8)


def _build_miss_bitmaps(targets: np.ndarray, window: int) -> np.ndarray:
    """Build a bitmap of the targets outside the window, for each projection and window centre.

    Targets are ordered by counting sort, so each window is the difference of two prefix bitmaps.
    """
    target_indices = np.arange(len(targets))[:, None]
    levels = np.arange(LEVELS)
    prefixes = np.zeros((targets.shape[1], LEVELS + 1, len(targets) // 64 + 1), "<i8")
    word_indices = np.ravel_multi_index(
        (np.arange(targets.shape[1]), targets.astype(int) + 1, target_indices >> 6),
        prefixes.shape,
    )
    np.add.at(
        prefixes.ravel(),
        word_indices.ravel(),
        np.repeat(1 << (target_indices & 63), targets.shape[1]),
    )
    prefixes = prefixes.cumsum(axis=1)
    return ~(
        prefixes[:, np.maximum(levels - window, 0)]
        ^ prefixes[:, np.minimum(levels + window + 1, LEVELS)]
    )
