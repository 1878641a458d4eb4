"""Bit-plane and byte-plane integer compression: bits of equal significance are stored together.

The high bits of small integers are nearly constant, so they compress very well once separated from
the noisy low bits.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from itertools import accumulate, batched, islice, pairwise

import numpy as np
import zstandard

from tallystar.llm.arrays import offsets_of


class PlaneCodec:
    """Codec that stores non-negative integers as one zstandard frame per 1-bit or 8-bit plane."""

    def __init__(self, plane_bits: int = 8, level: int = 1):
        if plane_bits not in (1, 8):
            raise ValueError("A plane has 1 or 8 bits")
        self.plane_bits = plane_bits
        self._compress = zstandard.ZstdCompressor(
            level=level, write_checksum=True
        ).compress
        self._decompress = zstandard.ZstdDecompressor().decompress

    def compress(self, values: np.ndarray) -> list[bytes]:
        """Return one frame per plane, from the lowest to the highest in use (at least one)."""
        bit_width = max(int(values.max(initial=0)).bit_length(), 1)
        planes = (
            (values >> shift).astype(np.uint8)
            for shift in range(0, bit_width, self.plane_bits)
        )
        if self.plane_bits == 1:
            planes = (np.packbits(plane & 1) for plane in planes)
        return [self._compress(plane) for plane in planes]

    def decompress(self, frames: Sequence[bytes], count: int) -> np.ndarray:
        """Decode `count` values as int32 if they are guaranteed to fit, otherwise as int64."""
        values = np.zeros(
            count, np.int32 if len(frames) * self.plane_bits < 32 else np.int64
        )
        for frame in reversed(frames):
            plane = np.frombuffer(self._decompress(frame), np.uint8)
            values <<= self.plane_bits
            values |= (
                np.unpackbits(plane, count=count) if self.plane_bits == 1 else plane
            )
        return values

    def pack(self, columns: Sequence[np.ndarray]) -> bytes:
        """Serialize equal-length columns into a single payload.

        Non-decreasing columns are delta-encoded. If all deltas are equal, as in a constant column
        or a counter, no planes are stored.
        """
        header, frames = [len(columns[0]), len(columns)], []
        for column in columns:
            first, min_delta, planes = -1, 0, []
            deltas = np.subtract(
                column[1:], column[:-1], dtype=np.promote_types(column.dtype, "i4")
            )
            if len(deltas) and (smallest := int(deltas.min())) >= 0:
                first, min_delta = column[0], smallest
                if int(column[-1]) - int(first) > min_delta * len(deltas):
                    planes = self.compress(deltas - min_delta)
            else:
                planes = self.compress(column)
            header += [first, min_delta, len(planes)]
            frames += planes
        frame_sizes = np.array([len(frame) for frame in frames], "<u4")
        return b"".join([np.array(header, "<i8"), frame_sizes, *frames])

    def unpack(self, payload: bytes) -> list[np.ndarray]:
        """Deserialize the columns written by `pack`."""
        num_rows, num_columns = struct.unpack_from("<2q", payload)
        header = struct.unpack_from(f"<{3 * num_columns}q", payload, 16)
        start = 16 + 24 * num_columns
        frame_sizes = struct.unpack_from(f"<{sum(header[2::3])}I", payload, start)
        offsets = accumulate(frame_sizes, initial=start + 4 * len(frame_sizes))
        frames = (payload[start:end] for start, end in pairwise(offsets))
        columns = []
        for first, min_delta, num_planes in batched(header, 3):
            if first < 0:
                columns.append(
                    self.decompress(list(islice(frames, num_planes)), num_rows)
                )
            elif num_planes:
                deltas = self.decompress(list(islice(frames, num_planes)), num_rows - 1)
                columns.append(first + offsets_of(deltas + np.int64(min_delta)))
            else:
                columns.append(
                    first + min_delta * np.arange(num_rows)
                    if min_delta
                    else np.full(num_rows, first)
                )
        return columns

    def unpack_all(self, payloads: Sequence[bytes]) -> list[np.ndarray]:
        """Deserialize several packed tables and concatenate their rows."""
        return [np.concatenate(chunks) for chunks in zip(*map(self.unpack, payloads))]
