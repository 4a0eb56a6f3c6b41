"""Sparse document-shingle incidence matrix construction and tile-by-tile multiplication."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from wattfold.llm.arrays import factorize, hash_rows, concat_ranges
from wattfold.llm.blocks import Block

# Dense multiplication is cheaper for columns that contribute to more than 1/N of the product's entries.
DENSE_THRESHOLD_DIVISOR = 256
DENSE_COLUMNS_PER_STEP = 2048
SPARSE_PRODUCTS_PER_STEP = 1_000_000


def build_shingle_matrix(
    block: Block, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingle hashes, and the row and column indices of the non-zero entries.

    Entries are in row-major order. A text with fewer than ``shingle_words`` words produces one shingle,
    and a text with no words produces none.
    """
    padded_lengths = np.where(
        block.lengths > 0, np.maximum(block.lengths, shingle_words), 0
    )
    starts = np.cumsum(padded_lengths) - padded_lengths
    words = np.zeros(padded_lengths.sum() + shingle_words, np.int64)
    words[concat_ranges(starts, block.lengths)] = block.vocabulary[block.stream]
    shingle_counts = np.maximum(padded_lengths - shingle_words + 1, 0)
    hashes = hash_rows(
        [words[offset : offset - shingle_words] for offset in range(shingle_words)]
    )[concat_ranges(starts, shingle_counts)]
    first_indices, columns = factorize(hashes)
    entries = np.sort(
        np.repeat(np.arange(len(shingle_counts)) << 32, shingle_counts) | columns
    )
    entries = entries[np.diff(entries, prepend=-1) > 0]
    return hashes[first_indices], entries >> 32, entries & 0xFFFFFFFF


@dataclass
class Tile:
    """A group of sparse rows. Each stores its shingles rarest first, omitting those unique to one document."""

    nodes: np.ndarray
    copies: np.ndarray
    # Per row: the full set size, the number of stored shingles, and how many of those are in the prefix.
    sizes: np.ndarray
    lengths: np.ndarray
    prefixes: np.ndarray
    shingles: np.ndarray

    def select(self, rows: np.ndarray) -> "Tile":
        """Return a tile containing only the given rows."""
        columns = (self.nodes, self.copies, self.sizes, self.lengths, self.prefixes)
        shingle_indices = concat_ranges(self._starts()[rows], self.lengths[rows])
        return Tile(
            *(column[rows] for column in columns), self.shingles[shingle_indices]
        )

    def cells(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingles and row indices of each row's first ``lengths`` entries, sorted by shingle."""
        shingles = self.shingles[concat_ranges(self._starts(), lengths)]
        order = np.argsort(shingles)
        return shingles[order], np.repeat(np.arange(len(lengths)), lengths)[order]

    def _starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths


def count_shared_shingles(left: Tile, right: Tile) -> np.ndarray:
    """Count the shingles shared by each pair of rows, by computing ``left @ right.T``."""
    shape = len(left.nodes), len(right.nodes)
    (left_shingles, left_rows), (right_shingles, right_rows) = left.cells(
        left.lengths
    ), right.cells(right.lengths)
    match_starts, match_counts = find_equal_ranges(right_shingles, left_shingles)
    is_dense = (
        find_equal_ranges(left_shingles, left_shingles)[1]
        * match_counts
        * DENSE_THRESHOLD_DIVISOR
        > shape[0] * shape[1]
    )

    product = np.zeros(shape, np.int64)
    match_counts[is_dense] = 0
    batch_offsets = np.arange(0, match_counts.sum(), SPARSE_PRODUCTS_PER_STEP)
    for start, end in pairwise(
        [*np.searchsorted(np.cumsum(match_counts), batch_offsets), len(left_rows)]
    ):
        batch = slice(start, end)
        flat_indices = (
            np.repeat(left_rows[batch] * shape[1], match_counts[batch])
            + right_rows[concat_ranges(match_starts[batch], match_counts[batch])]
        )
        product += np.bincount(flat_indices, minlength=product.size).reshape(shape)

    dense_shingles = np.unique(left_shingles[is_dense])
    for start in range(0, len(dense_shingles), DENSE_COLUMNS_PER_STEP):
        columns = dense_shingles[start : start + DENSE_COLUMNS_PER_STEP]
        block = (
            _to_dense_matrix(left_shingles, left_rows, columns, shape[0])
            @ _to_dense_matrix(right_shingles, right_rows, columns, shape[1]).T
        )
        product += block.astype(np.int64)
    return product


def find_equal_ranges(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and occurrence count of each query value in a sorted array."""
    starts = np.searchsorted(sorted_values, queries)
    return starts, np.searchsorted(sorted_values, queries, side="right") - starts


def _to_dense_matrix(
    shingles: np.ndarray, rows: np.ndarray, columns: np.ndarray, num_rows: int
) -> np.ndarray:
    starts, counts = find_equal_ranges(shingles, columns)
    matrix = np.zeros((num_rows, len(columns)), np.float32)
    matrix[
        rows[concat_ranges(starts, counts)], np.repeat(np.arange(len(columns)), counts)
    ] = 1
    return matrix
