"""Exact substring deduplication using a distributed suffix array.

This is the LCP-aware merge sort of Bingmann, Sanders and Schimek (2020). Each task sorts its
suffixes, range-partitions them on shared splitters and shuffles the runs front-coded. Each range
then merges its runs in a loser tree, which yields its part of the suffix array and of the LCP array
without comparing a known prefix again.

Sorting every suffix to a depth of 200 bytes would shuffle 200 times the input size. Only anchored
suffixes are sorted, each with its left context, which is about three times the input size before
compression. Because equal windows have equal anchors and comparisons use bytes rather than hashes,
the result is identical to that of the full suffix array.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallystar.llm.anchors import AnchorSelector, choose_seed_length
from tallystar.llm.arrays import lexicographic_argsort, run_starts
from tallystar.llm.batches import (
    Batches,
    batch_by_weight,
    get_bytes_and_offsets,
    iter_text_blocks,
)
from tallystar.llm.documents import doc_id, text_bytes
from tallystar.llm.memory import configure_allocator, limit_arrow_batch_size
from tallystar.llm.parcels import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    SAMPLES_PER_RANGE,
    ShuffleRoute,
    partition_round_robin,
    route_to_destinations,
    map_buckets,
    find_range_index,
    compute_range_starts,
)
from tallystar.llm.planes import PlaneCodec
from tallystar.llm.shipping import broadcast
from tallystar.llm.suffix_runs import (
    AnchoredSegments,
    merge_packed,
    pack_run,
    find_duplicate_spans,
    sort_distinct,
)
from tallystar.operators.frames import join_null_safe, materialize, workspace

RANGE_BYTES = 8 * 2**20
# Maximum number of frequent seeds that anchor selection avoids. Affects skew only, not results.
MAX_FREQUENT_SEEDS = 2**20

_PROBES_PER_SAMPLE = 32
_MIN_FREQUENT_SEED_COUNT = 8
_SEGMENTS_PER_SORT = 2**17
_RELAY_BYTES = 2**24
_BLOCK_BYTES = 2**21
# The first byte of a payload is its type tag.
_RUN, _COPIES = b"R", b"C"
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 200,
    range_bytes: int = RANGE_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `length`-byte substring that occurs more than once.

    All occurrences are removed, even if they overlap or share a text; matches never span two texts.
    Each output row has `doc_id`, `n_bytes`, the maximal removed `spans` as byte offsets, and the
    `kept` bytes, which may contain partial characters. Null texts are treated as empty, and texts
    shorter than `length` are unchanged. Rows are compared regardless of id, so duplicate rows match
    each other. Other columns are ignored, and an empty table produces no rows.

    Each merge task covers `range_bytes` of text; neither it nor `fan_out` changes the result.
    """
    texts = docs.select(doc_id(), text_bytes().alias("text"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    with workspace(docs.sparkSession) as work_dir, limit_arrow_batch_size(
        docs.sparkSession
    ):
        layout = _plan_layout(texts, length, range_bytes, work_dir)
        route = ShuffleRoute(len(layout.starts), fan_out)
        broadcast_layout = broadcast(docs.sparkSession, layout)
        runs = texts.mapInArrow(
            partial(_sort_runs, layout=broadcast_layout, route=route), MESSAGE_SCHEMA
        )
        spans = map_buckets(
            partition_round_robin(
                route_to_destinations(
                    runs, route, partial(_relay_runs, layout=broadcast_layout)
                ),
                route,
            ),
            partial(_find_duplicates_in_range, length=length),
            "doc_id long, text_hash long, start long, end long",
        )
        # The set is bounded: a text has fewer distinct spans than bytes, however often it occurs.
        sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
        spans = materialize(spans.groupBy(*_DOCUMENT_KEY).agg(sorted_spans))
    return join_null_safe(texts, spans, _DOCUMENT_KEY, "left").mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


@dataclass(frozen=True)
class _PartitionLayout:
    anchors: AnchorSelector
    starts: np.ndarray


def _plan_layout(
    texts: DataFrame, length: int, range_bytes: int, work_dir: str
) -> _PartitionLayout:
    """Sample all texts at a fixed stride to find frequent seeds and range partition boundaries."""
    seed_length = choose_seed_length(length)
    stride = max(range_bytes // (SAMPLES_PER_RANGE * _PROBES_PER_SAMPLE), 1) | 1
    first = f"int(pmod(xxhash64(doc_id, length(text)), {stride})) + 1"
    last = f"length(text) - {seed_length}"
    positions_sql = f"IF({first} <= {last}, sequence({first}, {last}, {stride}), NULL)"
    probes = texts.selectExpr("text", f"explode({positions_sql}) AS place").selectExpr(
        f"substring(text, place, {seed_length}) AS key"
    )
    seed_counts = materialize(probes.groupBy("key").count(), work_dir)
    frequent_seeds = (
        seed_counts.filter(col("count") >= _frequent_seed_threshold(seed_counts))
        .toArrow()
        .to_pydict()
    )
    range_starts = compute_range_starts(
        seed_counts.filter(pmod(xxhash64("key"), lit(_PROBES_PER_SAMPLE)) == 0)
    )
    anchors = AnchorSelector(length, frequent_seeds["key"], frequent_seeds["count"])
    return _PartitionLayout(anchors, np.array(range_starts, f"S{seed_length}"))


def _frequent_seed_threshold(seed_counts: DataFrame) -> int:
    """Return a count threshold that selects at most `MAX_FREQUENT_SEEDS` seeds."""
    histogram = seed_counts.groupBy(F.length(F.bin("count"))).count().collect()
    n_seeds = 0
    for bit_length, bucket_size in sorted(histogram, reverse=True):
        if (n_seeds := n_seeds + bucket_size) > MAX_FREQUENT_SEEDS:
            return max(1 << bit_length, _MIN_FREQUENT_SEED_COUNT)
    return _MIN_FREQUENT_SEED_COUNT


def _iter_segments(
    batches: Batches, anchors: AnchorSelector
) -> Iterator[AnchoredSegments]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        data, offsets = get_bytes_and_offsets(block["text"])
        text, doc_keys = data.tobytes(), _encode_document_keys(block)
        for row, starts, anchor_offsets, ends in anchors.stretches(data, offsets):
            yield AnchoredSegments(
                [
                    text[start:anchor]
                    for start, anchor in zip(starts.tolist(), anchor_offsets.tolist())
                ],
                [
                    text[anchor:end]
                    for anchor, end in zip(anchor_offsets.tolist(), ends.tolist())
                ],
                np.column_stack([doc_keys[row], anchor_offsets - offsets[row]]),
            )


def _encode_document_keys(block: pa.RecordBatch) -> np.ndarray:
    """Encode each key as a has-id flag and the unsigned 32-bit halves of its id and text hash."""
    keys = np.column_stack(
        [block[name].fill_null(0).to_numpy() for name in _DOCUMENT_KEY]
    )
    has_id = block["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    return np.column_stack([has_id, keys.view(np.uint32)]).astype(np.int64)


def _spans_to_batch(spans: np.ndarray) -> pa.RecordBatch:
    doc_ids, text_hashes = (
        np.ascontiguousarray(spans[:, 1:5], np.uint32).view(np.int64).T
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, mask=spans[:, 0] == 0),
            "text_hash": text_hashes,
            "start": spans[:, -2],
            "end": spans[:, -1],
        }
    )


def _sort_runs(batches: Batches, layout: Broadcast, route: ShuffleRoute) -> Batches:
    configure_allocator()
    for parts in batch_by_weight(
        _iter_segments(batches, layout.value.anchors), len, _SEGMENTS_PER_SORT
    ):
        yield from _dedup_and_route(
            AnchoredSegments.joined(parts), layout.value.starts, route
        )


def _relay_runs(
    _: int, payloads: Iterator[bytes], route: ShuffleRoute, layout: Broadcast
) -> Batches:
    for payload_batch in batch_by_weight(payloads, len, _RELAY_BYTES):
        runs, span_payloads = _split_payloads_by_kind(payload_batch)
        yield from (
            _route_duplicate_spans(packed_spans, route)
            for packed_spans in span_payloads
        )
        if runs:
            yield from _dedup_and_route(
                merge_packed(runs)[0], layout.value.starts, route
            )


def _dedup_and_route(
    segments: AnchoredSegments, range_starts: np.ndarray, route: ShuffleRoute
) -> Batches:
    """Deduplicate segments before routing them to their ranges, so duplicates cannot cause skew."""
    codec = PlaneCodec()
    run, duplicate_spans = sort_distinct(segments)
    range_ids = find_range_index(
        range_starts, np.array(run.suffixes, range_starts.dtype)
    )
    yield route.parcels(
        range_ids, lambda rows: _RUN + pack_run(run.take(rows.tolist()), codec)
    )
    if len(duplicate_spans):
        yield _route_duplicate_spans(codec.pack(_merge_spans(duplicate_spans).T), route)


def _route_duplicate_spans(packed_spans: bytes, route: ShuffleRoute) -> pa.RecordBatch:
    """Route known duplicate spans to an arbitrary range, since they need no further comparison."""
    range_id = zlib.crc32(packed_spans) % max(route.destinations, 1)
    return route.parcels(np.array([range_id]), lambda _: _COPIES + packed_spans)


def _split_payloads_by_kind(
    payloads: Iterable[bytes],
) -> tuple[list[bytes], list[bytes]]:
    by_kind = {_RUN: [], _COPIES: []}
    for payload in payloads:
        by_kind[payload[:1]].append(payload[1:])
    return by_kind[_RUN], by_kind[_COPIES]


def _find_duplicates_in_range(
    _: int, payloads: Iterator[bytes], length: int
) -> Batches:
    runs, span_payloads = _split_payloads_by_kind(payloads)
    for packed_spans in span_payloads:
        yield _spans_to_batch(
            np.column_stack(PlaneCodec().unpack(packed_spans)).astype(np.int64)
        )
    if runs:
        yield _spans_to_batch(
            find_duplicate_spans(
                *merge_packed(runs), length, choose_seed_length(length)
            )
        )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document."""
    spans = spans[lexicographic_argsort(spans.T[:-1])]
    doc_offsets = np.cumsum(run_starts(*spans.T[:-2])) * (spans[:, -1].max() + 1)
    running_max_end = np.maximum.accumulate(spans[:, -1] + doc_offsets)
    group_starts = np.flatnonzero(
        spans[:, -2] + doc_offsets > np.append(-1, running_max_end[:-1])
    )
    return np.column_stack(
        [spans[group_starts, :-1], np.maximum.reduceat(spans[:, -1], group_starts)]
    )


def _remove_spans(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        texts = block["text"].to_pylist()
        removed_spans = []
        deduped_texts = []
        for text, spans in zip(texts, block["spans"].to_pylist()):
            bounds = []
            for span in spans or []:
                if bounds and span["start"] <= bounds[-1]:
                    bounds[-1] = max(bounds[-1], span["end"])
                else:
                    bounds += [span["start"], span["end"]]
            starts, ends = bounds[::2], bounds[1::2]
            removed_spans.append(list(zip(starts, ends)))
            deduped_texts.append(
                b"".join(
                    text[lo:hi] for lo, hi in zip([0, *ends], [*starts, len(text)])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(removed_spans, _SPANS_TYPE),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )
