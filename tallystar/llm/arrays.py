"""NumPy utilities for sorted and ragged arrays."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the end of the last run."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def offsets_of(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative integers and return them with their original indices.

    If a key and its index fit in one machine word, sorting the packed words is several times faster
    than an argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = np.left_shift(keys, index_bits, dtype=np.int64)
    packed |= np.arange(len(keys))
    packed.sort()
    order = packed & ((1 << index_bits) - 1)
    packed >>= index_bits
    return packed, order


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique non-negative integer keys and each key's zero-based dense rank."""
    sorted_keys, order = sort_with_order(keys)
    is_run_start = run_starts(sorted_keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(is_run_start, dtype=np.int32)
    ranks -= 1
    return sorted_keys[is_run_start], ranks


def lexicographic_argsort(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that sort rows of non-negative integers by column, left to right.

    Uses an LSD radix sort: each row is treated as one long integer and split into the widest digits
    that a single packed sort can handle.
    """
    digit_bits = 63 - len(columns[0]).bit_length()
    digits = [np.zeros(len(columns[0]), np.int64)]
    used_bits = 0
    for column in reversed(columns):
        column, column_bits = (
            column.astype(np.int64),
            int(column.max(initial=0)).bit_length(),
        )
        while used_bits + column_bits > digit_bits:
            free_bits = digit_bits - used_bits
            digits[-1] |= (column & ((1 << free_bits) - 1)) << used_bits
            digits.append(np.zeros_like(column))
            column = column >> free_bits
            column_bits = column_bits - free_bits
            used_bits = 0
        digits[-1] |= column << used_bits
        used_bits += column_bits
    order = sort_with_order(digits[0])[1]
    for digit in digits[1:]:
        order = order[sort_with_order(digit[order])[1]]
    return order


def hash_rows(first_column: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Hash each row of integers to a non-negative 63-bit value. Only high bits are well mixed."""
    golden_ratio = np.uint64(0x9E3779B97F4A7C15)
    state = np.multiply(first_column, golden_ratio, dtype=np.uint64, casting="unsafe")
    for column in other_columns:
        np.add(state, column, out=state, dtype=np.uint64, casting="unsafe")
        state *= golden_ratio
    state >>= 1
    return state.view(np.int64)
