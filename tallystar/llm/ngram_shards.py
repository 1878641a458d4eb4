"""N-gram extraction from blocks of word ids, and range partitioning of n-grams into shards.

N-grams of order 2 and above share one table, with lower orders left-padded with `ANY`.
A shard is a range of keys whose high bits hash the context and whose low bits hash the last word.
Each context therefore maps to one shard, unless it is frequent enough to span a range boundary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from tallystar.llm.arrays import (
    dense_ranks,
    hash_rows,
    lexicographic_argsort,
    offsets_of,
    run_bounds,
    run_starts,
)
from tallystar.llm.parcels import find_range_index
from tallystar.llm.vocabulary import ANY

_KEY_BITS = 63
_WORD_BITS = 16
_PREFIX_BITS = 16

Ngrams = Sequence[np.ndarray]


def context_hashes(contexts: Ngrams) -> np.ndarray:
    return hash_rows(*contexts) >> _WORD_BITS


def _ngram_keys(ngrams: Ngrams) -> np.ndarray:
    word_hashes = hash_rows(ngrams[-1]) >> (_KEY_BITS - _WORD_BITS)
    return context_hashes(ngrams[:-1]) << _WORD_BITS | word_hashes


class ShardPartitioner:
    """Range partitioner over n-gram keys. A prefix lookup table resolves most keys.

    The first boundary within a context is aligned to the start of that context. This ensures that
    any shard queried for a known context holds one of its n-grams, and hence its backoff weight.
    """

    def __init__(self, boundary_keys: np.ndarray):
        contexts = boundary_keys >> _WORD_BITS
        self.starts = starts = np.where(
            run_starts(contexts), contexts << _WORD_BITS, boundary_keys
        )
        keys_per_prefix = 1 << (_KEY_BITS - _PREFIX_BITS)
        min_keys = np.arange(1 << _PREFIX_BITS) * keys_per_prefix
        first = find_range_index(starts, min_keys)
        last = find_range_index(starts, min_keys + (keys_per_prefix - 1))
        self._by_prefix = np.where(first == last, first, -1).astype(np.int32)

    def of(self, ngrams: Ngrams) -> np.ndarray:
        shards = self._by_prefix[hash_rows(*ngrams[:-1]) >> (_KEY_BITS - _PREFIX_BITS)]
        unresolved = np.flatnonzero(shards < 0)
        shards[unresolved] = find_range_index(
            self.starts, _ngram_keys([column[unresolved] for column in ngrams])
        )
        return shards


def _iter_lagged_tokens(
    tokens: np.ndarray, doc_lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the tokens lagged by 1, 2, and so on, padded with 0 at the start of each document."""
    doc_starts = offsets_of(doc_lengths)[:-1]
    while True:
        tokens = np.roll(tokens, 1)
        tokens[doc_starts] = 0
        yield tokens


def sampled_keys(
    word_ids: np.ndarray,
    tokens: np.ndarray,
    doc_lengths: np.ndarray,
    order: int,
    positions: np.ndarray,
) -> np.ndarray:
    """Return the keys of the n-grams ending at the given token positions."""
    ngrams, keys = [word_ids[tokens[positions]]], []
    for n, lagged in zip(range(2, order + 1), _iter_lagged_tokens(tokens, doc_lengths)):
        ngrams.insert(0, word_ids[lagged[positions]])
        keys.append(_ngram_keys([np.full(len(positions), ANY)] * (order - n) + ngrams))
    return np.concatenate(keys)


def distinct_ngrams(
    word_ids: np.ndarray, tokens: np.ndarray, doc_lengths: np.ndarray, order: int
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """For each order from 2 up, yield the sorted distinct n-grams and their inverse index.

    The inverse index maps each token to the n-gram ending at it.
    """
    word_ids = word_ids.astype(np.min_scalar_type(-word_ids[-1] - 1))
    ngrams, inverse = [word_ids], tokens
    for n, lagged in zip(range(2, order + 1), _iter_lagged_tokens(tokens, doc_lengths)):
        suffix_bits = len(ngrams[0]).bit_length()
        pairs = np.left_shift(lagged, suffix_bits, dtype=np.int64)
        pairs |= inverse
        pairs, inverse = dense_ranks(pairs)
        suffix_indices = pairs & ((1 << suffix_bits) - 1)
        pairs >>= suffix_bits
        ngrams = [word_ids[pairs], *(column[suffix_indices] for column in ngrams)]
        yield [np.full(len(pairs), ANY, word_ids.dtype)] * (order - n) + ngrams, inverse


def sum_ngram_counts(
    ngrams: Ngrams, counts: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Sort n-grams and sum the counts of duplicates."""
    order = lexicographic_argsort(ngrams)
    ngrams = [column[order] for column in ngrams]
    bounds = run_bounds(*ngrams)
    return [column[bounds[:-1]] for column in ngrams], np.diff(
        offsets_of(counts[order])[bounds]
    )
