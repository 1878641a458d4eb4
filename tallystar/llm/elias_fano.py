"""Elias-Fano encoding of non-decreasing integers (Vigna, "Quasi-succinct indices", 2013).

For n values below u, roughly the lowest log2(u / n) bits of each value are stored verbatim and the
remaining bits as unary-coded gaps. The low part is rounded to a native integer width, which costs
a few bits per value but lets NumPy read it in place.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

_HEADER_BYTES = 24
_LOW_BYTES = (0, 1, 2, 4)
# Maximum mean number of zeros per value in the unary part before a wider low part is used.
_MAX_MEAN_GAP = 8


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, sorted array of non-negative integers.

    The output contains the header, low parts and upper bits, padded to a multiple of 8 bytes.
    """
    count, max_value = len(values), int(values[-1])
    candidate_sizes = (
        size for size in _LOW_BYTES if max_value >> 8 * size <= _MAX_MEAN_GAP * count
    )
    low_bytes = next(candidate_sizes, _LOW_BYTES[-1])
    uppers = np.zeros(count + (max_value >> 8 * low_bytes), bool)
    uppers[(values >> 8 * low_bytes) + np.arange(count)] = True
    header = np.array([count, low_bytes, len(uppers)], "<i8")
    lows = values.astype(f"<u{low_bytes}") if low_bytes else b""
    encoded = b"".join([header, lows, np.packbits(uppers)])
    return encoded + bytes(-len(encoded) % 8)


class EliasFano:
    """An encoded sequence at `offset` in a buffer, supporting vectorized in-place search.

    The low parts make up most of the data and are never copied. The select directories over the
    upper bits are built lazily.
    """

    def __init__(self, buffer, offset: int = 0):
        self.count, low_bytes, upper_bits = np.frombuffer(
            buffer, "<i8", 3, offset
        ).tolist()
        self._low_bits = 8 * low_bytes
        self._lows = np.broadcast_to(np.uint8(0), self.count)
        if low_bytes:
            self._lows = np.frombuffer(
                buffer, f"<u{low_bytes}", self.count, offset + _HEADER_BYTES
            )
        size = _HEADER_BYTES + low_bytes * self.count
        self._uppers = np.frombuffer(
            buffer, np.uint8, -(-upper_bits // 8), offset + size
        )
        size += len(self._uppers)
        self.end = offset + size + -size % 8

    @cached_property
    def _highs(self) -> np.ndarray:
        """The high part of each value, decoded as the number of zeros before its set bit."""
        set_bit_indices = np.flatnonzero(np.unpackbits(self._uppers).view(bool))
        return np.subtract(
            set_bit_indices, np.arange(self.count), dtype=np.int32, casting="unsafe"
        )

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        """For each high part, the index of the first value with an equal or greater high part."""
        gaps = np.diff(self._highs, prepend=-1, append=self._highs[-1] + 2)
        return np.repeat(np.arange(self.count + 1, dtype=np.int32), gaps)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        values = np.left_shift(self._highs[indices], self._low_bits, dtype=np.int64)
        if self._low_bits:
            values |= self._lows[indices]
        return values

    def successors(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or `count` if there is none.

        The upper bits directly locate the bucket of values that share the target's high part, so
        the binary search only covers the low parts in that bucket.
        """
        buckets = np.minimum(targets >> self._low_bits, len(self._bucket_starts) - 2)
        indices = self._bucket_starts[buckets].astype(np.int64)
        if not self._low_bits:
            return indices
        sizes = self._bucket_starts[1:][buckets] - indices
        target_lows = targets.astype(self._lows.dtype)
        self._narrow(indices, sizes, target_lows)
        return indices + (
            (self._lows.take(indices, mode="clip") < target_lows) & (sizes > 0)
        )

    def _narrow(
        self, starts: np.ndarray, sizes: np.ndarray, target_lows: np.ndarray
    ) -> None:
        """Bisect each range, advancing its start in place to the last low part below the target."""
        active_ranges = np.flatnonzero(sizes > 1)
        if len(active_ranges):
            active_starts = starts[active_ranges]
            sizes = sizes[active_ranges]
            target_lows = target_lows[active_ranges]
            for _ in range(3):
                half = sizes >> 1
                active_starts += half * (self._lows[active_starts + half] < target_lows)
                sizes -= half
            self._narrow(active_starts, sizes, target_lows)
            starts[active_ranges] = active_starts
