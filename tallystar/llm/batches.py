"""Utilities for rebatching a Spark task's Arrow input to keep memory usage bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallystar.llm.arrays import offsets_of, run_bounds

Batches = Iterator[pa.RecordBatch]

# Per-row overhead added to the text size, so blocks of empty texts are also bounded.
_ROW_BYTES = 64


def batch_by_weight(
    items: Iterable, weight_fn: Callable[[Any], int], target_weight: int
) -> Iterator[list]:
    """Group consecutive items into lists, yielding each once its weight reaches `target_weight`."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_fn(item)
        if batch_weight >= target_weight:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def iter_text_blocks(batches: Batches, block_bytes: int) -> Batches:
    """Rebatch rows into blocks of about `block_bytes` of `text`, without splitting any row."""

    def iter_block_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        base_offset = 0
        for batch in batches:
            offsets = base_offset + offsets_of(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
            )
            yield from _slice_by_key(batch, offsets[:-1] // block_bytes)
            base_offset = offsets[-1]

    for _, slices in _group_slices(iter_block_slices()):
        yield pa.concat_batches(list(slices))


def iter_sorted_groups(
    batches: Batches, key_column: str
) -> Iterator[tuple[int, Batches]]:
    """Group rows by a sorted integer column, yielding each key with an iterator of its batches."""
    return _group_slices(
        item
        for batch in batches
        for item in _slice_by_key(batch, batch[key_column].to_numpy())
    )


def _slice_by_key(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for start, end in pairwise(run_bounds(keys).tolist()):
        yield int(keys[start]), batch[start:end]


def _group_slices(
    slices: Iterator[tuple[int, pa.RecordBatch]],
) -> Iterator[tuple[int, Batches]]:
    for key, group in groupby(slices, itemgetter(0)):
        yield key, map(itemgetter(1), group)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_utf8(encoded_texts: pa.Array) -> pa.Array:
    """Decode bytes to strings, replacing invalid UTF-8 with U+FFFD."""
    try:
        return encoded_texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in encoded_texts.to_pylist()]
        )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def single_row_batch(**values: Any) -> pa.RecordBatch:
    """Build a single-row batch, converting array values to list columns."""
    return pa.record_batch(
        {
            name: (
                list_array(value, np.array([0, len(value)]))
                if isinstance(value, np.ndarray | pa.Array)
                else pa.array([value])
            )
            for name, value in values.items()
        }
    )
