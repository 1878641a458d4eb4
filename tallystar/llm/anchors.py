"""Suffix sampling that covers every repeat (winnowing: Schleimer, Wilkerson and Aiken, 2003).

The anchor of each window of `length` bytes is the start of its lowest-ranked seed (a short
substring). Selection depends only on the window's contents, so identical windows select the same
relative position and adjacent windows usually share an anchor. A stretch is the span of text
covered by all windows that share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from tallystar.llm.arrays import run_bounds

_WINDOWS_PER_BATCH = 2**16
_MAX_SEED_BYTES = 32
_MULTIPLIER = np.uint32(0x9E3779B1)


def choose_seed_length(length: int) -> int:
    """Return a power-of-two seed length that gives each window several candidate seeds."""
    return min(1 << max(length // 4, 1).bit_length() - 1, _MAX_SEED_BYTES)


def _seed_hashes(data: np.ndarray, seed_length: int) -> np.ndarray:
    """Hash the `seed_length` bytes at each position, doubling the hashed width on each pass."""
    hashes = data.astype(np.uint32)
    for step in (1 << power for power in range(seed_length.bit_length() - 1)):
        left = hashes[:-step] * _MULTIPLIER
        left ^= left >> 15
        hashes = np.add(left, hashes[step:], out=left)
    return hashes * _MULTIPLIER


class AnchorSelector:
    """Ranks seeds by hash, placing `frequent_seeds` last in order of their `seed_counts`.

    This avoids data skew. Otherwise, a line shared by a third of all documents would anchor all
    their distinct stretches at the same seed and send them to a single task.
    """

    def __init__(
        self,
        length: int,
        frequent_seeds: Sequence[bytes] = (),
        seed_counts: Sequence[int] = (),
    ):
        self.length = length
        self.seed = choose_seed_length(length)
        table_bits = (16 * len(frequent_seeds)).bit_length()
        self._shift = 32 - table_bits
        self._penalties = np.zeros(1 << table_bits, np.uint8)
        if frequent_seeds:
            hashes = _seed_hashes(
                np.frombuffer(b"".join(frequent_seeds), np.uint8), self.seed
            )
            penalties = 1 + np.log2(seed_counts).astype(np.uint8)
            np.maximum.at(
                self._penalties, hashes[:: self.seed] >> self._shift, penalties
            )

    def _elect(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor position for each sliding window."""
        hashes = _seed_hashes(data, self.seed)
        ranks = np.left_shift(hashes, 24, dtype=np.int64)
        ranks |= np.arange(len(ranks))
        if len(self._penalties) > 1:
            ranks |= np.left_shift(
                self._penalties[hashes >> self._shift], 56, dtype=np.int64
            )
        seeds_covered = 1
        seeds_per_window = self.length - self.seed + 1
        while seeds_covered < seeds_per_window:
            step = min(seeds_covered, seeds_per_window - seeds_covered)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            seeds_covered += step
        return ranks & ((1 << 24) - 1)

    def stretches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (text index, start, anchor, end) for stretches in concatenated texts."""
        for batch_start in range(0, len(data) - self.length + 1, _WINDOWS_PER_BATCH):
            anchors = batch_start + self._elect(
                data[batch_start : batch_start + _WINDOWS_PER_BATCH + self.length - 1]
            )
            bounds = run_bounds(anchors)
            anchors = anchors[bounds[:-1]]
            text_indices = np.searchsorted(offsets, anchors, side="right") - 1
            # Exclude windows that extend beyond their anchor's text, as they cross documents.
            starts = np.maximum(batch_start + bounds[:-1], offsets[text_indices])
            ends = np.minimum(
                batch_start + bounds[1:] - 1 + self.length, offsets[text_indices + 1]
            )
            is_valid = ends - starts >= self.length
            yield text_indices[is_valid], starts[is_valid], anchors[is_valid], ends[
                is_valid
            ]
