"""An n-gram trie with Elias-Fano encoded levels (Pibiri and Venturini, 2017).

Level k has one node per distinct k-word prefix, in sorted order, stored as two non-decreasing
sequences. The pointers give the offset of each parent node's first child. The keys hold the nodes'
word ids, with each sibling group offset by the preceding key (its base). A child lookup is
therefore a single successor search for its word id plus the base of its context.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tallystar.llm import elias_fano
from tallystar.llm.arrays import offsets_of, run_starts

MISSING = -1

# Probabilities are quantized to one byte, with the finest resolution near 1. The last code means 0.
_QUANTIZATION_SCALE = 72
PROBABILITIES = np.append(10.0 ** -((np.arange(255) / _QUANTIZATION_SCALE) ** 2), 0.0)
CERTAIN, IMPOSSIBLE = 0, 255


def quantize(probabilities: np.ndarray) -> np.ndarray:
    """Quantize positive probabilities to indices into `PROBABILITIES`."""
    codes = np.rint(np.sqrt(np.abs(np.log10(probabilities))) * _QUANTIZATION_SCALE)
    return np.minimum(codes, IMPOSSIBLE - 1).astype(np.uint8)


def encode_trie(ngrams: Sequence[np.ndarray]) -> bytes:
    """Serialize columns of word ids as trie levels. Rows must be distinct and sorted."""
    sections = []
    is_new_parent = np.arange(len(ngrams[0])) == 0
    for column in ngrams:
        is_new_node = is_new_parent | run_starts(column)
        keys = column[is_new_node].astype(np.int64) + 1
        pointers = np.append(np.flatnonzero(is_new_parent[is_new_node]), len(keys))
        keys += np.repeat(offsets_of(keys[pointers[1:] - 1])[:-1], np.diff(pointers))
        sections += [elias_fano.encode(pointers), elias_fano.encode(np.append(0, keys))]
        is_new_parent = is_new_node
    return b"".join(sections)


class NgramTrie:
    """A read-only trie backed by a buffer, such as a memory-mapped file."""

    def __init__(self, buffer):
        self._levels, offset = [], 0
        while offset < len(buffer):
            pointers = elias_fano.EliasFano(buffer, offset)
            keys = elias_fano.EliasFano(buffer, pointers.end)
            self._levels.append((pointers, keys))
            offset = keys.end

    def find(self, ngrams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the node indices of each row's context and full n-gram, or `MISSING` if absent.

        A prefix shared by adjacent rows is looked up only once.
        """
        is_new_node = np.arange(len(ngrams[0])) == 0
        nodes = np.zeros(1, np.int64)
        for (pointers, keys), column in zip(self._levels, ngrams, strict=True):
            is_new_parent = is_new_node
            is_new_node = is_new_node | run_starts(column)
            first_rows = np.flatnonzero(is_new_node)
            parents = nodes[np.cumsum(is_new_parent[first_rows]) - 1]
            # Keys have a leading 0, so node i has key i + 1 and a pointer indexes its group's base.
            # The end pointer of a `MISSING` parent is pointers[0], which is 0, so no child matches.
            targets = keys[pointers[parents]] + column[first_rows] + 1
            nodes = np.minimum(keys.successors(targets), pointers[parents + 1])
            nodes *= keys[nodes] == targets
            nodes -= 1
        if len(first_rows) == len(is_new_node):
            return parents, nodes
        inverse = np.cumsum(is_new_node) - 1
        return parents[inverse], nodes[inverse]
