"""One shard of a hierarchical Chinese restaurant process (Chinese restaurant franchise).

In the standard terminology, each n-gram context is a restaurant and each word that follows it is a
dish. Each table adds one customer to the parent restaurant, whose context drops the oldest word. The
root has an empty context and a uniform base distribution.

N-grams are sharded by their last two words, so a shard holds only part of each restaurant. It receives
the remaining state as counters: the (customers, tables) totals of every restaurant it shares, followed
by those of every root dish.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from wattfold.llm.arrays import distinct_rows, hash_rows, sum_by_group
from wattfold.llm.seating import Prior

# Table counts per dish, with one array per level, longest contexts first.
Seating = list[np.ndarray]


@dataclass(frozen=True)
class RootState:
    """Root restaurant state shared by all shards."""

    prior: Prior
    # The root's (customers, tables) totals, and the uniform base probability of a dish.
    totals: tuple[int, int]
    uniform: float


@dataclass(frozen=True)
class _Level:
    prior: Prior
    # Per dish: the index of its restaurant's counter, and the index of the same dish in the parent level.
    counter: np.ndarray
    parent: np.ndarray


def is_root_dish(keys: np.ndarray) -> np.ndarray:
    """Return whether each counter key belongs to a root dish (even) rather than a restaurant (odd)."""
    return keys % 2 == 0


def build_restaurant_layout(ngrams: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Group sorted, distinct n-grams into restaurants. ``ngrams`` holds columns of word ids, oldest first.

    Returns three arrays per level (restaurant keys, each dish's restaurant index and each dish's parent
    index), followed by the root dish keys.
    """
    layout = []
    while len(ngrams) > 1:
        contexts, restaurant_indices = distinct_rows(ngrams[:-1])
        ngrams, parent_indices = distinct_rows(ngrams[1:])
        layout += [
            2 * (contexts[0] if len(contexts) == 1 else hash_rows(contexts)) + 1,
            restaurant_indices,
            parent_indices,
        ]
    return [*layout, 2 * ngrams[0]]


class Franchise:
    """A shard's n-grams, arranged by :func:`build_restaurant_layout`, and their training counts."""

    def __init__(
        self, layout: Sequence[np.ndarray], counts: np.ndarray, priors: Sequence[Prior]
    ):
        self._counts = counts
        self.keys = np.concatenate(layout[::3])
        *starts, root_start, _ = accumulate(map(len, layout[::3]), initial=0)
        levels = zip(reversed(priors), starts, layout[1::3], layout[2::3])
        self._levels = [
            _Level(prior, start + restaurant_indices, parent_indices)
            for prior, start, restaurant_indices, parent_indices in levels
        ]
        self._root_dishes = slice(root_start, None)

    def first_seating(self) -> Seating:
        """Return initial table counts of ``customers ** discount``, approximating their growth under the prior."""
        seating, customers = [], self._counts
        for level in self._levels:
            seating.append(np.floor(customers**level.prior.discount).astype(np.int64))
            customers = sum_by_group(level.parent, seating[-1])
        return seating

    def counters(self, seating: Seating) -> np.ndarray:
        """Return this shard's contribution to each counter, excluding the root's table counts."""
        counters = np.zeros((2, len(self.keys)), np.int64)
        *customers, counters[0, self._root_dishes] = self._customers(seating)
        for level, *dish_counts in zip(self._levels, customers, seating):
            counters += [
                sum_by_group(level.counter, values, len(self.keys))
                for values in dish_counts
            ]
        return counters

    def sweep(
        self,
        seating: Seating,
        totals: np.ndarray,
        root: RootState,
        rng: np.random.Generator,
        shared_seed: int,
    ) -> Seating:
        """Resample each dish's table count once, using the parent probabilities from before the sweep.

        All shards must use the same ``shared_seed``. Only dishes with multiple customers are sampled,
        so query-only n-grams do not affect the random draws.
        """
        new_seating, customers = [], self._counts
        for level, parent_probs in zip(
            self._levels, self.probabilities(seating, totals, root, skip=1)
        ):
            tables = np.minimum(customers, 1)
            dishes_to_sample = np.flatnonzero(customers > 1)
            counter_indices = level.counter[dishes_to_sample]
            restaurant_seeds = hash_rows(
                [self.keys[counter_indices], np.full_like(counter_indices, shared_seed)]
            )
            table_weights = (
                level.prior.draw_pace(totals[1, counter_indices], restaurant_seeds)
                * parent_probs[level.parent[dishes_to_sample]]
            )
            tables[dishes_to_sample] = level.prior.draw_tables(
                customers[dishes_to_sample], table_weights, rng
            )
            new_seating.append(tables)
            customers = sum_by_group(level.parent, new_seating[-1])
        return new_seating

    def probabilities(
        self, seating: Seating, totals: np.ndarray, root: RootState, skip: int = 0
    ) -> list[np.ndarray]:
        """Return each dish's predictive probability by level, root last, omitting the first ``skip`` levels."""
        customers, tables = totals[:, self._root_dishes]
        probs = [
            root.prior.predict(
                (customers, np.minimum(tables, customers)), root.totals, root.uniform
            )
        ]
        for level, *dish_counts in reversed(
            list(zip(self._levels, self._customers(seating), seating))[skip:]
        ):
            probs.insert(
                0,
                level.prior.predict(
                    dish_counts, totals[:, level.counter], probs[0][level.parent]
                ),
            )
        return probs

    def _customers(self, seating: Seating) -> list[np.ndarray]:
        return [
            self._counts,
            *(
                sum_by_group(level.parent, tables)
                for level, tables in zip(self._levels, seating)
            ),
        ]
