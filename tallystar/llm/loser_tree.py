"""K-way merge of sorted strings that avoids re-comparing known common prefixes.

Implements the longest common prefix (LCP) loser tree from Bingmann, Eberle and Sanders,
"Engineering Parallel String Sorting" (2017). Each node stores the LCP length of its loser and the
string that beat it. When that winner is emitted, its successor and all losers on its path have LCPs
relative to the same string, so the longer LCP sorts first and only ties need a byte comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

_EXHAUSTED = -1


def merge_runs(
    strings: Sequence[bytes], lcps: Sequence[int], bounds: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Merge the sorted runs delimited by `bounds`, returning sorted indices and their LCP array.

    `lcps` holds the length of the prefix each string shares with its predecessor in the same run,
    or 0 for the first. The returned LCP array holds the same for the merged order.
    """
    num_leaves = 1 << max(len(bounds) - 2, 0).bit_length()
    ends = [*bounds[1:], *[0] * num_leaves]
    heads = [*bounds[:-1], *[0] * num_leaves]
    losers = [None] * num_leaves
    loser_lcps = [0] * num_leaves
    order, merged_lcps = [], []

    inserted_runs = 0
    while True:
        # Insert each run in turn, stopping at the first empty node; then replay the winner's path.
        if inserted_runs < num_leaves:
            run = inserted_runs
            inserted_runs = inserted_runs + 1
        lcp = lcps[heads[run]] if heads[run] < ends[run] else _EXHAUSTED
        node = (num_leaves + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp != _EXHAUSTED:
                loser_lcps[node], is_greater = _compare(
                    strings[heads[run]], strings[heads[other_run]], lcp
                )
                if is_greater:
                    losers[node], run = run, other_run
            node >>= 1
        else:
            if lcp == _EXHAUSTED:
                return order, merged_lcps
            order.append(heads[run])
            merged_lcps.append(lcp)
            heads[run] += 1


def _compare(left: bytes, right: bytes, known: int) -> tuple[int, bool]:
    """Return the LCP length and whether `left > right`, given the first `known` bytes match."""
    end = min(len(left), len(right))
    if known < end and left[known] == right[known]:
        difference = int.from_bytes(left[known:end]) ^ int.from_bytes(right[known:end])
        known = end - (difference.bit_length() + 7) // 8
    return known, left[known] > right[known] if known < end else len(left) > len(right)
