"""Gibbs sampling of Chinese restaurant process seating arrangements under a Pitman-Yor prior.

Predictions depend on a seating only through the table count of each dish. For a restaurant with T tables,
an auxiliary rate is sampled from Gamma(strength / discount + T). Given the rate, its dishes are
independent, and the c customers of a dish occupy t tables with probability proportional to

    S(c, t) * (discount * rate * the parent's probability of the dish) ** t,

where the generalized Stirling number S sums over all such seatings (Teh, "A Bayesian
Interpretation of Interpolated Kneser-Ney", 2006). A single sample therefore reseats all customers of a dish,
and follows this distribution exactly for any customer count.
"""

from dataclasses import dataclass

import numpy as np

from wattfold.llm.arrays import hash_rows
from wattfold.llm.stirling import (
    NEWTON_STEPS,
    log_scaled_stirling,
    log_stirling_table,
    table_sizes,
)

# Up to this customer count, tabulating a dish's full distribution is faster than rejection sampling.
MAX_TABULATED_CUSTOMERS = 256
# Proposals per dish in each round of rejection sampling. The acceptance rate is about 50%.
NUM_PROPOSALS = 4
# Decay rate of an envelope tail that starts at the minimum or maximum possible table count.
STEEP_SLOPE = 1e3


@dataclass(frozen=True)
class Prior:
    """Pitman-Yor discount and strength parameters shared by all restaurants of one context length."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "a discount must lie between 0 and 1, and a strength must be positive"
            )

    def predict(
        self,
        dish_counts: np.ndarray,
        total_counts: np.ndarray,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return a dish's predictive probability from the (customers, tables) counts of the dish and its restaurant."""
        backoff_mass = (self.strength + self.discount * total_counts[1]) * parent_prob
        return (dish_counts[0] - self.discount * dish_counts[1] + backoff_mass) / (
            self.strength + total_counts[0]
        )

    def draw_pace(self, tables: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Sample each restaurant's Gamma-distributed auxiliary rate given its table count.

        Sampling is deterministic per seed, so all tasks that share a restaurant get the same rate. Uses the
        method of Marsaglia and Tsang (ACM TOMS 2000).
        """
        shape = self.strength / self.discount + np.maximum(tables, 1) - 1 / 3
        samples = np.empty(len(seeds))
        pending = np.arange(len(seeds))
        while len(pending):
            *hashes, seeds = (
                hash_rows([seeds, np.full_like(seeds, stream)]) for stream in range(4)
            )
            u_radius, u_angle, u_accept = (
                (bits.view(np.uint64) + 0.5) / 2.0**64 for bits in hashes
            )
            normal = np.sqrt(-2 * np.log(u_radius)) * np.cos(2 * np.pi * u_angle)
            pending_shape = shape[pending]
            cube = np.maximum(1 + normal / np.sqrt(9 * pending_shape), 1e-100) ** 3
            samples[pending] = pending_shape * cube
            rejected = np.log(u_accept) > normal**2 / 2 + pending_shape * (
                1 - cube + np.log(cube)
            )
            pending, seeds = pending[rejected], seeds[rejected]
        return samples

    def draw_tables(
        self, customers: np.ndarray, dish_rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count. A dish's rate is its restaurant's rate times its parent probability."""
        tables = np.minimum(customers, 1)
        to_sample = np.flatnonzero(customers > 1)
        widths = 1 << np.ceil(
            np.log2(np.minimum(customers[to_sample], MAX_TABULATED_CUSTOMERS + 1))
        ).astype(np.int64)
        for width in np.flatnonzero(np.bincount(widths)):
            dishes = to_sample[widths == width]
            sampler = (
                self._draw_crowded
                if width > MAX_TABULATED_CUSTOMERS
                else self._draw_tabulated
            )
            tables[dishes] = sampler(customers[dishes], dish_rates[dishes], rng)
        return tables

    def _draw_tabulated(
        self, customers: np.ndarray, dish_rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        max_customers = customers.max()
        log_weights = log_stirling_table(self.discount, MAX_TABULATED_CUSTOMERS)[
            customers, 1 : max_customers + 1
        ]
        log_weights += np.log(self.discount * dish_rates)[:, None] * np.arange(
            max_customers
        )
        cum_weights = np.cumsum(
            np.exp(log_weights - log_weights.max(axis=1, keepdims=True)), axis=1
        )
        return 1 + (
            cum_weights < rng.random((len(cum_weights), 1)) * cum_weights[:, -1:]
        ).sum(axis=1)

    def _draw_crowded(
        self, customers: np.ndarray, dish_rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts by rejection sampling, in time independent of the customer count.

        The distribution is log-concave (Kurtz, 1972), so the chords through three points around its mode give an
        envelope: flat between the outer two points, with a geometric tail beyond each.
        """
        points, log_weights = self._around_mode(customers, dish_rates)
        gaps, bounds = np.diff(points), points[:, ::2]
        slopes = (log_weights[:, 1:2] - log_weights[:, ::2]) / gaps
        log_weights[:, 1] += np.maximum(slopes * (gaps[:, ::-1] - 1), 0).max(axis=1)
        decay_rates = np.where(
            (bounds == 1) | (bounds == customers[:, None]), STEEP_SLOPE, slopes
        )
        lengths = np.insert(
            -1 / np.expm1(-decay_rates), 1, gaps.sum(axis=1) - 1, axis=1
        )
        cum_masses = np.cumsum(
            lengths * np.exp(log_weights - log_weights.max(axis=1, keepdims=True)),
            axis=1,
        )

        tables = np.zeros(len(customers), np.int64)
        while len(dishes := np.repeat(np.flatnonzero(tables == 0), NUM_PROPOSALS)):
            segment = (
                cum_masses[dishes, :2]
                < rng.random((len(dishes), 1)) * cum_masses[dishes, 2:]
            ).sum(axis=1)
            decay_rate = decay_rates[dishes, segment // 2]
            in_center = segment == 1
            tail_offset = np.where(
                in_center, 0, rng.exponential(1 / decay_rate)
            ).astype(np.int64)
            center_sample = rng.integers(bounds[dishes, 0] + 1, bounds[dishes, 1])
            proposed = np.where(
                in_center,
                center_sample,
                points[dishes, segment] + (segment - 1) * tail_offset,
            )
            clipped = np.clip(proposed, 1, customers[dishes])
            threshold = (
                log_weights[dishes, segment]
                - decay_rate * tail_offset
                - rng.exponential(size=len(dishes))
            )
            accepted = (proposed == clipped) & (
                self._log_weights(customers[dishes], clipped, dish_rates[dishes])
                >= threshold
            )
            tables[dishes[accepted]] = proposed[accepted]
        return tables

    def _around_mode(
        self, customers: np.ndarray, dish_rates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return three table counts per dish that bracket the mode of its distribution, and their log weights.

        The initial guess uses a normal approximation. A poor guess costs time but does not change the distribution.
        """
        target = logit = np.log(customers / (self.discount * dish_rates))
        for _ in range(NEWTON_STEPS):
            z, complement, mean_size = table_sizes(self.discount, logit)
            logit = logit - (
                np.log(z) - (1 - self.discount) * np.log(complement) - target
            ) / (1 - self.discount * z)
            logit = np.minimum(logit, 100)
        mean = np.minimum(customers / mean_size, dish_rates)
        stddev = np.sqrt(
            np.maximum(mean - customers * complement / (1 - self.discount * z), 1)
        )
        center = np.clip(np.ceil(mean), 2, customers - 1).astype(np.int64)
        radius = np.ceil(stddev).astype(np.int64)
        points = np.empty((len(customers), 3), np.int64)
        log_weights = np.empty((len(customers), 3))
        dishes = np.arange(len(customers))
        while len(dishes):
            counts = customers[dishes, None]
            points[dishes] = np.clip(
                center[dishes, None] + radius[dishes, None] * [-1, 0, 1], 1, counts
            )
            log_weights[dishes] = self._log_weights(
                counts, points[dishes], dish_rates[dishes, None]
            )
            bounds = points[dishes, ::2]
            bracketed = (
                (bounds == 1)
                | (bounds == counts)
                | (log_weights[dishes, ::2] < log_weights[dishes, 1:2] - 0.1)
            )
            dishes = dishes[~bracketed.all(axis=1)]
            radius = 2 * radius
        return points, log_weights

    def _log_weights(
        self, customers: np.ndarray, tables: np.ndarray, dish_rates: np.ndarray
    ) -> np.ndarray:
        return log_scaled_stirling(self.discount, customers, tables) + tables * np.log(
            self.discount * dish_rates
        )
