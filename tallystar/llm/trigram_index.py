"""An inverted index from trigrams to documents, partitioned by document.

Each segment is one row containing a few megabytes of texts and their posting lists. Building and
searching the index therefore need no shuffle, and common trigrams do not become hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallystar.llm.arrays import run_bounds, run_starts
from tallystar.llm.batches import (
    Batches,
    get_bytes_and_offsets,
    single_row_batch,
    iter_text_blocks,
)
from tallystar.llm.documents import sanitize_texts
from tallystar.llm.trigram_query import AllOf, Query

SEGMENT_BYTES = 2**22

_SEGMENT_SCHEMA = (
    "doc_ids array<long>, texts array<string>,"
    " trigrams array<int>, bounds array<int>, postings array<int>"
)
_POSITIONS_PER_BATCH = 2**17


def build_index(docs: DataFrame) -> DataFrame:
    """Build an index with one row per segment. Save it to query patterns without a full scan."""
    return sanitize_texts(docs).mapInArrow(index_batches, _SEGMENT_SCHEMA)


def index_batches(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches, SEGMENT_BYTES):
        entries = _entries(*get_bytes_and_offsets(pc.ascii_lower(block["text"])))
        trigrams = (entries >> 32).astype(np.int32)
        bounds = run_bounds(trigrams).astype(np.int32)
        yield single_row_batch(
            doc_ids=block["doc_id"],
            texts=block["text"],
            trigrams=trigrams[bounds[:-1]],
            bounds=bounds,
            postings=entries.astype(np.int32),
        )


def _dedup_sorted(entries: np.ndarray) -> np.ndarray:
    entries.sort()
    return entries[run_starts(entries)]


def _entries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return sorted, distinct (trigram, row) pairs, packed with the trigram in the high 32 bits."""
    entry_batches = [np.empty(0, np.int64)]
    for start in range(0, len(data) - 2, _POSITIONS_PER_BATCH):
        chunk = data[start : start + _POSITIONS_PER_BATCH + 2].astype(np.int32)
        lengths = np.diff(offsets.clip(start, start + len(chunk)))
        rows = np.repeat(np.arange(len(lengths)), lengths)
        trigrams = chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:]
        entries = np.left_shift(trigrams, 32, dtype=np.int64) | rows[:-2]
        entry_batches.append(_dedup_sorted(entries[rows[:-2] == rows[2:]]))
    return _dedup_sorted(np.concatenate(entry_batches))


@dataclass(frozen=True)
class Segment:
    doc_ids: pa.Array
    texts: pa.Array
    trigrams: np.ndarray
    bounds: np.ndarray
    postings: np.ndarray

    def candidates(self, query: Query) -> np.ndarray:
        """Return the sorted indices of the texts that satisfy a trigram query."""
        if isinstance(query, bytes):
            trigram = int.from_bytes(query)
            start, end = np.searchsorted(
                self.trigrams, np.int32([trigram, trigram + 1])
            )
            return self.postings[self.bounds[start] : self.bounds[end]]
        posting_lists = sorted(map(self.candidates, query.terms), key=len)
        if not isinstance(query, AllOf):
            return _dedup_sorted(np.concatenate([self.postings[:0], *posting_lists]))
        matches = (
            posting_lists[0]
            if posting_lists
            else np.arange(len(self.texts), dtype=np.int32)
        )
        for postings in posting_lists[1:]:
            matches = np.intersect1d(matches, postings, assume_unique=True)
        return matches


def iter_segments(batches: Batches) -> Iterator[Segment]:
    for batch in batches:
        for row in zip(*batch.columns):
            doc_ids, texts, *index_columns = (field.values for field in row)
            yield Segment(
                doc_ids, texts, *(column.to_numpy() for column in index_columns)
            )
