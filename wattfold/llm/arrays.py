"""Vectorized NumPy helpers shared by tasks. Hashes, IDs and counts are all 64-bit integers."""

from collections.abc import Sequence
from struct import Struct

import numpy as np
import zstandard

# The finalizer of the SplitMix64 generator, as (shift, multiplier) steps.
MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
# An odd constant close to 2**64 divided by the golden ratio, as a signed 64-bit integer.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15 - 2**64
# Packed column header: length, minimum value, delta-encoding flag and compressed sizes of the eight byte planes.
COLUMN_HEADER = Struct("<qq?8I")


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a well-distributed hash for each row of equal-length columns."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += (column + GOLDEN_GAMMA).view(np.uint64)
        for shift, multiplier in MIX_STEPS:
            hashes ^= hashes >> shift
            hashes *= np.uint64(multiplier)
    return hashes.view(np.int64)


def is_sorted(values: np.ndarray) -> bool:
    """Check whether the values are in non-decreasing order."""
    return bool((values[1:] >= values[:-1]).all())


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the keys in ascending order, preserving the order of ties.

    NumPy's sort is several times faster than its argsort, so each key's index is packed into the low
    bits of the value to sort. Keys too wide for that use a two-pass radix sort, low bits first.
    """
    order = np.arange(len(keys))
    if is_sorted(keys):
        return order
    offset_keys, indices = (keys - keys.min()).view(np.uint64), order.view(np.uint64)
    key_bits, index_bits = int(offset_keys.max()).bit_length(), len(keys).bit_length()
    if key_bits <= 16:
        return np.argsort(offset_keys.astype(np.uint16), kind="stable")
    for shift in range(0, key_bits, 64 - index_bits):
        packed_keys = np.sort(offset_keys[order] >> shift << index_bits | indices)
        order = order[packed_keys.view(np.int64) & ((1 << index_bits) - 1)]
    return order


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, in key order, and the inverse indices as in ``np.unique``."""
    order = stable_argsort(keys)
    sorted_keys, is_first = keys[order], np.ones(len(keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return order[is_first], inverse


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows of non-negative columns and each input row's index among them."""
    keys = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = factorize(keys)[1]
        keys = keys * radix + column
    first_indices, inverse = factorize(keys)
    return [column[first_indices] for column in columns], inverse


def sum_by_group(group_ids: np.ndarray, values: np.ndarray, min_length: int = 0) -> np.ndarray:
    """Sum values by zero-based group ID. Sums are exact below 2**53."""
    return np.bincount(group_ids, values, min_length).astype(np.int64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def pack(*columns: np.ndarray) -> bytes:
    """Serialize integer columns, delta-encoding sorted ones and compressing each significant byte plane separately."""
    compressor = zstandard.ZstdCompressor(level=1)
    buffers = []
    for column in columns:
        column = np.asarray(column, np.int64)
        base = int(column.min()) if len(column) else 0
        is_delta_encoded = is_sorted(column)
        encoded = (np.diff(column, prepend=base) if is_delta_encoded else column - base).view("<u8")
        width = (int(encoded.max(initial=0)).bit_length() + 7) // 8
        planes = [compressor.compress(np.ascontiguousarray(encoded.view(np.uint8)[byte::8])) for byte in range(width)]
        buffers += COLUMN_HEADER.pack(len(column), base, is_delta_encoded, *map(len, planes), *[0] * (8 - width)), *planes
    return b"".join(buffers)


def unpack(payload: bytes) -> list[np.ndarray]:
    """Deserialize the columns written by :func:`pack`."""
    decompressor = zstandard.ZstdDecompressor()
    columns, offset = [], 0
    while offset < len(payload):
        length, base, is_delta_encoded, *plane_sizes = COLUMN_HEADER.unpack_from(payload, offset)
        encoded, offset = np.zeros(length, "<i8"), offset + COLUMN_HEADER.size
        for byte, size in enumerate(filter(None, plane_sizes)):
            encoded.view(np.uint8)[byte::8] = np.frombuffer(decompressor.decompress(payload[offset : offset + size]), np.uint8)
            offset += size
        columns.append(base + (np.cumsum(encoded) if is_delta_encoded else encoded))
    return columns
