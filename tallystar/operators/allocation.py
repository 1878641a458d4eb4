"""The sequential step of credit matching: allocate credits, in order, to a block of invoice lines.

This module is pickled by value and runs in Python workers, so it imports nothing from the package.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_right
from collections.abc import Iterator
from decimal import Decimal
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import cloudpickle

BLOCK_KEY = ["card_code", "item_code", "doc_cur", "price_group", "block"]

OUTCOME_COLUMN_TYPES = {
    "doc_entry": "bigint",
    "line_num": "int",
    "step": "int",
    "block": "bigint",
    "saw_earlier": "boolean",
    "base_entry": "bigint",
    "base_line": "int",
    "remaining": "decimal(21,6)",
    "empties_block": "boolean",
}

_ATTEMPT_KEY = ["doc_entry", "line_num", "step", "block"]
_CREDIT_REQUEST_COLUMNS = [
    "day",
    "looks_back",
    "looks_ahead",
    "quantity",
    "price",
    "band",
    "seller",
]
_INVOICE_LINE_COLUMNS = ["doc_entry", "line_num", "day", "quantity", "price", "seller"]
_NO_MATCH = (None, None, None, False)
_ROWS_PER_BATCH = 10_000
_LINES_PER_CHUNK = 1024


class _CapacityIndex:
    """Line indices in scan order, with a per-chunk upper bound on any line's remaining capacity."""

    def __init__(self, lines: np.ndarray):
        self.lines = lines
        self.most_room = [math.inf] * math.ceil(len(lines) / _LINES_PER_CHUNK)


class _InvoiceBlock:
    """Invoice lines, sorted newest first, with their remaining quantities."""

    def __init__(self, columns: list[np.ndarray], slack: Decimal):
        self.entries, self.numbers, days, quantities, self.prices, self.sellers = (
            columns
        )
        self.slack = slack
        self.left = quantities.tolist()
        self.open_lines = len(self.left)
        # Each line's remaining capacity, or -1 once it is exhausted. Float rounding is monotonic,
        # so prefiltering on this never excludes a line with enough capacity.
        self.room = np.array([float(remaining + slack) for remaining in self.left])
        self.days_ascending = days[::-1].tolist()
        self.newest_first = _CapacityIndex(np.arange(len(days)))
        self.oldest_first = _CapacityIndex(days.argsort(kind="stable"))

    def serve(
        self,
        day: int,
        looks_back: bool,
        looks_ahead: bool,
        quantity: Decimal,
        *criteria,
    ):
        """Try to allocate a credit's full quantity to a single invoice line.

        Returns whether an open candidate was found on or before `day`, then the allocation result.
        """
        num_earlier = bisect_right(self.days_ascending, day)
        if looks_back and num_earlier:
            backward_scan = self.newest_first, len(self.left) - num_earlier
            if allocation := self._take(
                self._candidates(*backward_scan, float(quantity), *criteria), quantity
            ):
                return True, *allocation
            if next(self._candidates(*backward_scan, 0.0, *criteria), None) is not None:
                return True, *_NO_MATCH
        later_candidates = self._candidates(
            self.oldest_first, num_earlier, float(quantity), *criteria
        )
        return False, *(
            looks_ahead and self._take(later_candidates, quantity) or _NO_MATCH
        )

    def _candidates(
        self,
        order: _CapacityIndex,
        start: int,
        min_capacity: float,
        price: float,
        band: float,
        seller: str,
    ) -> Iterator[int]:
        """Yield matching line indices chunk by chunk, skipping chunks known to lack capacity."""
        for chunk_idx in range(start // _LINES_PER_CHUNK, len(order.most_room)):
            if order.most_room[chunk_idx] < min_capacity:
                continue
            chunk_start = chunk_idx * _LINES_PER_CHUNK
            chunk = order.lines[chunk_start : chunk_start + _LINES_PER_CHUNK]
            lines = chunk[max(start - chunk_start, 0) :]
            lines = lines[
                (self.room[lines] >= min_capacity)
                & (abs(self.prices[lines] - price) <= band)
            ]
            yield from lines[self.sellers[lines] == seller] if seller else lines
            order.most_room[chunk_idx] = self.room[chunk].max()

    def _take(self, candidates: Iterator[int], quantity: Decimal) -> tuple | None:
        for line in candidates:
            if self.left[line] + self.slack >= quantity:
                remaining = self.left[line] = max(
                    self.left[line] - quantity, Decimal(0)
                )
                self.room[line] = (
                    remaining + self.slack if remaining > self.slack else -1
                )
                self.open_lines -= remaining <= self.slack
                return (
                    int(self.entries[line]),
                    int(self.numbers[line]),
                    remaining,
                    not self.open_lines,
                )
        return None


def _iter_block_runs(
    batches: Iterator[pd.DataFrame],
) -> Iterator[tuple[list, bool, list[np.ndarray]]]:
    """Yield (block key, is_credit, columns) for each run of a block's invoice or credit lines."""
    for batch in batches:
        columns = {name: batch[name].to_numpy() for name in batch.columns}
        keys = [columns[name] for name in (*BLOCK_KEY, "is_credit")]
        boundaries = (
            np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            *block_key, is_credit = (key[start] for key in keys)
            names = (
                _ATTEMPT_KEY + _CREDIT_REQUEST_COLUMNS
                if is_credit
                else _INVOICE_LINE_COLUMNS
            )
            yield block_key, is_credit, [columns[name][start:end] for name in names]


def _iter_outcomes(batches: Iterator[pd.DataFrame], slack: Decimal) -> Iterator[tuple]:
    for _, runs in groupby(_iter_block_runs(batches), itemgetter(0)):
        invoice_runs, block = [], None
        for _, is_credit, columns in runs:
            if not is_credit:
                invoice_runs.append(columns)
                continue
            if invoice_runs and not block:
                block = _InvoiceBlock(
                    [np.concatenate(parts) for parts in zip(*invoice_runs)], slack
                )
            for credit in zip(*(column.tolist() for column in columns)):
                attempt_key = credit[: len(_ATTEMPT_KEY)]
                request = credit[len(_ATTEMPT_KEY) :]
                yield *attempt_key, *(
                    block.serve(*request) if block else (False, *_NO_MATCH)
                )


def serve_blocks(
    batches: Iterator[pd.DataFrame], slack: Decimal
) -> Iterator[pd.DataFrame]:
    """Allocate credits and yield batches with one `OUTCOME_COLUMN_TYPES` row per credit.

    Input must be sorted by block, with each block's invoice lines before its credits. Only the
    current block's invoice lines are held in memory; credits are streamed.
    """
    outcomes = _iter_outcomes(batches, slack)
    while rows := list(islice(outcomes, _ROWS_PER_BATCH)):
        yield pd.DataFrame(rows, columns=list(OUTCOME_COLUMN_TYPES), dtype=object)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
