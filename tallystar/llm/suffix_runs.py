"""Front coding, merging and duplicate detection for sorted runs of anchored suffixes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

from tallystar.llm.arrays import offsets_of, run_starts, sort_with_order
from tallystar.llm.loser_tree import merge_runs
from tallystar.llm.planes import PlaneCodec


@dataclass(frozen=True)
class AnchoredSegments:
    """Text segments, each split at its anchor into a lead (the left context) and a suffix.

    A suffix is truncated at the end of its segment's last window. Each row of `places` locates an
    anchor with non-negative integers: the document key, followed by an offset in that document.
    """

    leads: list[bytes]
    suffixes: list[bytes]
    places: np.ndarray

    def __len__(self) -> int:
        return len(self.leads)

    def take(self, rows: Sequence[int]) -> AnchoredSegments:
        return AnchoredSegments(
            [self.leads[row] for row in rows],
            [self.suffixes[row] for row in rows],
            self.places[np.array(rows, np.int64)],
        )

    @classmethod
    def joined(cls, parts: Sequence[AnchoredSegments]) -> AnchoredSegments:
        return cls(
            [lead for part in parts for lead in part.leads],
            [suffix for part in parts for suffix in part.suffixes],
            np.concatenate([part.places for part in parts]),
        )

    def spans(self, bytes_before: np.ndarray, bytes_after: np.ndarray) -> np.ndarray:
        """Return a (document key, start, end) row for the given byte range around each anchor."""
        anchors = self.places[:, -1]
        return np.column_stack(
            [self.places[:, :-1], anchors - bytes_before, anchors + bytes_after]
        )


def _lengths(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(len, strings), np.int64, len(strings))


def compute_lcp_array(strings: Sequence[bytes]) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each string and its predecessor."""
    lengths = _lengths(strings)
    width = int(lengths.max()) + 1
    padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    mismatch = padded[1:] != padded[:-1]
    mismatch[:, -1] = True
    return np.append(
        0, np.minimum(mismatch.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    )


def sort_distinct(segments: AnchoredSegments) -> tuple[AnchoredSegments, np.ndarray]:
    """Return the distinct segments sorted by suffix, and the spans of all duplicated segments."""
    first_row_by_key: dict[tuple[bytes, bytes], int] = {}
    keys = zip(segments.suffixes, segments.leads)
    first_rows = np.array(
        [first_row_by_key.setdefault(key, row) for row, key in enumerate(keys)],
        np.int64,
    )
    duplicates = segments.take(
        np.flatnonzero(np.bincount(first_rows)[first_rows] > 1).tolist()
    )
    distinct = segments.take(
        sorted(first_row_by_key.values(), key=segments.suffixes.__getitem__)
    )
    return distinct, duplicates.spans(
        _lengths(duplicates.leads), _lengths(duplicates.suffixes)
    )


def pack_run(run: AnchoredSegments, codec: PlaneCodec) -> bytes:
    """Front-code a sorted run, omitting the prefix each suffix shares with its predecessor."""
    lcps = compute_lcp_array(run.suffixes)
    tails = [suffix[lcp:] for suffix, lcp in zip(run.suffixes, lcps.tolist())]
    header = codec.pack([lcps, _lengths(run.leads), _lengths(tails), *run.places.T])
    text = b"".join(map(bytes.__add__, run.leads, tails))
    return b"".join([len(header).to_bytes(4), header, zstandard.compress(text, 3)])


def unpack_run(payload: bytes, codec: PlaneCodec) -> tuple[AnchoredSegments, list[int]]:
    """Decode a front-coded run and return it with its LCP array."""
    header_end = 4 + int.from_bytes(payload[:4])
    lcps, lead_lengths, tail_lengths, *locations = codec.unpack(payload[4:header_end])
    text = zstandard.decompress(payload[header_end:])
    offsets = offsets_of(np.column_stack([lead_lengths, tail_lengths]).ravel()).tolist()
    lcps, suffix = lcps.tolist(), b""
    leads = [text[start:end] for start, end in zip(offsets[::2], offsets[1::2])]
    suffixes = [
        suffix := suffix[:lcp] + text[start:end]
        for lcp, start, end in zip(lcps, offsets[1::2], offsets[2::2])
    ]
    return (
        AnchoredSegments(leads, suffixes, np.column_stack(locations).astype(np.int64)),
        lcps,
    )


def merge_packed(payloads: Iterable[bytes]) -> tuple[AnchoredSegments, np.ndarray]:
    """Merge front-coded runs into one partition of the sparse suffix array and its LCP array."""
    codec = PlaneCodec()
    runs, run_lcps = zip(*(unpack_run(payload, codec) for payload in payloads))
    segments = AnchoredSegments.joined(runs)
    order, lcps = merge_runs(
        segments.suffixes,
        [lcp for lcps in run_lcps for lcp in lcps],
        offsets_of([len(run) for run in runs]).tolist(),
    )
    return segments.take(order), np.array(lcps)


def find_duplicate_spans(
    merged: AnchoredSegments, lcps: np.ndarray, length: int, seed_length: int
) -> np.ndarray:
    """Return the span covered by each segment's duplicate windows.

    A window that starts k bytes before its anchor is a duplicate if another segment matches it on
    `length - k` bytes of the suffix and on k bytes of the lead. Suffix matches form a run in the
    suffix array, and lead matches form a run in the sorted reversed leads. All windows of a segment
    contain its anchor, so their union is a single span.
    """
    shares_seed = lcps >= seed_length
    rows = np.flatnonzero(shares_seed | np.append(shares_seed[1:], False))
    segments = merged.take(rows.tolist())
    right_lcps = lcps[rows]
    bytes_before, bytes_after = np.full((2, len(rows)), -1)
    if not len(rows):
        return segments.spans(bytes_before, bytes_after)
    reversed_leads = [lead[::-1] for lead in segments.leads]
    left_order = sorted(range(len(rows)), key=reversed_leads.__getitem__)
    left_lcps = compute_lcp_array([reversed_leads[row] for row in left_order])
    left_rank = np.argsort(left_order)
    max_k = _lengths(reversed_leads)
    min_k = length - _lengths(segments.suffixes)
    for k in range(length - seed_length + 1):
        candidates = np.flatnonzero((min_k <= k) & (k <= max_k))
        right_run = np.cumsum(right_lcps < length - k)[candidates]
        left_run = np.cumsum(left_lcps < k)[left_rank[candidates]]
        window_keys, order = sort_with_order(right_run * (len(rows) + 1) + left_run)
        is_first = run_starts(window_keys)
        duplicates = candidates[order[~(is_first & np.roll(is_first, -1))]]
        bytes_before[duplicates] = k
        bytes_after[duplicates] = np.maximum(bytes_after[duplicates], length - k)
    return segments.spans(bytes_before, bytes_after)[bytes_before >= 0]
