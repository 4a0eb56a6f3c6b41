"""A sorted set of positions based on Roaring bitmaps (Lemire et al., Software: Practice and Experience 2016).

Positions are divided into chunks of 2**16, and each chunk uses the smallest of three containers:
a sorted array, a bitmap or a run-length encoding. The set also stores the cumulative cardinality
before each container, so selecting by rank takes one binary search and one lookup within a container.
"""

from bisect import bisect_right
from collections.abc import Iterable

import numpy as np

CHUNK_SIZE = 1 << 16


class ArrayContainer:
    """Sparse positions stored in a sorted array, using two bytes each."""

    def __init__(self, mask: np.ndarray):
        self._positions = mask.nonzero()[0].astype(np.uint16)

    def select(self, rank: int) -> int:
        """Return the position with the given zero-based rank."""
        return int(self._positions[rank])


class BitmapContainer:
    """Dense, scattered positions stored as a bitmap of 64-bit words."""

    def __init__(self, mask: np.ndarray):
        bits = np.packbits(mask, bitorder="little").tobytes()
        self._words = np.frombuffer(bits + bytes(-len(bits) % 8), "<u8")

    def select(self, rank: int) -> int:
        """Return the position with the given zero-based rank."""
        word_index, rank = _locate_rank(np.bitwise_count(self._words), rank)
        word = int(self._words[word_index])
        for _ in range(rank):
            word &= word - 1
        return 64 * word_index + (word & -word).bit_length() - 1


class RunContainer:
    """Runs of consecutive positions stored as first and last positions, using four bytes per run."""

    def __init__(self, mask: np.ndarray):
        edges = np.diff(mask, prepend=False, append=False).nonzero()[0]
        self._firsts = edges[::2].astype(np.uint16)
        self._lasts = (edges[1::2] - 1).astype(np.uint16)

    def select(self, rank: int) -> int:
        """Return the position with the given zero-based rank."""
        run_index, rank = _locate_rank(
            self._lasts.astype(np.int64) - self._firsts + 1, rank
        )
        return int(self._firsts[run_index]) + rank


Container = ArrayContainer | BitmapContainer | RunContainer


class BoundarySet:
    """Positions set in consecutive boolean mask chunks. Only the last chunk may be shorter than ``CHUNK_SIZE``."""

    def __init__(self, chunks: Iterable[np.ndarray]):
        self.containers: list[Container] = []
        # Each container's base offset and the cumulative cardinality before it. The last count is the set's size.
        self._bases, self._before = [], [0]
        for chunk_index, mask in enumerate(chunks):
            if cardinality := int(np.count_nonzero(mask)):
                self.containers.append(_build_smallest_container(mask, cardinality))
                self._bases.append(chunk_index * CHUNK_SIZE)
                self._before.append(self._before[-1] + cardinality)

    def __len__(self) -> int:
        return self._before[-1]

    def select(self, rank: int) -> int:
        """Return the position with the given zero-based rank."""
        if not 0 <= rank < len(self):
            raise IndexError(f"a set of {len(self)} positions has no rank {rank}")
        index = bisect_right(self._before, rank) - 1
        return self._bases[index] + self.containers[index].select(
            rank - self._before[index]
        )


def _build_smallest_container(mask: np.ndarray, cardinality: int) -> Container:
    num_runs = int(mask[0]) + np.count_nonzero(mask[1:] > mask[:-1])
    sizes = {
        ArrayContainer: 2 * cardinality,
        RunContainer: 4 * num_runs,
        BitmapContainer: (len(mask) + 63) // 64 * 8,
    }
    return min(sizes, key=sizes.get)(mask)


def _locate_rank(sizes: np.ndarray, rank: int) -> tuple[int, int]:
    """Given consecutive segment sizes, return the index of the segment containing ``rank`` and the rank within it."""
    cumulative_sizes = sizes.cumsum(dtype=np.int64)
    index = int(cumulative_sizes.searchsorted(rank, "right"))
    return index, rank - int(cumulative_sizes[index]) + int(sizes[index])
