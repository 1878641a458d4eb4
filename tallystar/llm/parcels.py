"""Shuffle large numbers of small records as compressed messages instead of individual rows.

The overhead of a Spark row exceeds the size of an n-gram or suffix, so each task packs its records
for a destination into one message: a row of `bucket` and `payload`. With many destinations these
messages would also be tiny, so they are first routed to fewer buckets and repacked at each hop.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallystar.llm.arrays import hash_rows, run_bounds, sort_with_order
from tallystar.llm.batches import Batches, batch_by_weight, iter_sorted_groups
from tallystar.llm.memory import configure_allocator
from tallystar.llm.planes import PlaneCodec
from tallystar.operators.frames import materialize_with_count, workspace
from tallystar.operators.ordering import with_row_number

MESSAGE_SCHEMA = "bucket long, payload binary"
FAN_OUT = 1024
RELAY_BYTES = 2**22
SAMPLES_PER_RANGE = 64
# Caps the list of range boundaries held by each task. Past this limit, ranges get larger instead.
MAX_RANGES = 2**20

# Payload bytes per batch, sized so that the unpacked tables fit in the CPU cache.
_CACHED_BYTES = 2**17


@dataclass(frozen=True)
class ShuffleRoute:
    """One hop of a shuffle to `destinations` buckets; a task writes to at most `fan_out` per hop."""

    destinations: int
    fan_out: int = FAN_OUT
    hop: int = 1

    @property
    def is_last_hop(self) -> bool:
        return self.fan_out**self.hop >= self.destinations

    def _buckets(self, destination_ids: np.ndarray) -> np.ndarray:
        if self.is_last_hop:
            return destination_ids
        return (hash_rows(destination_ids) >> 32) * self.fan_out**self.hop >> 31

    def parcels(
        self, destination_ids: np.ndarray, serialize: Callable[[np.ndarray], bytes]
    ) -> pa.RecordBatch:
        """Build one message per bucket. `serialize` receives record indices in ascending order."""
        buckets, order = sort_with_order(self._buckets(destination_ids))
        bounds = run_bounds(buckets)
        payloads = [serialize(order[start:end]) for start, end in pairwise(bounds)]
        return _build_message_batch(buckets[bounds[:-1]], payloads)

    def tables(self, columns: list[np.ndarray]) -> pa.RecordBatch:
        """Pack non-negative integer columns into messages. The first column is the destination."""
        codec = PlaneCodec()
        buckets = self._buckets(columns[0])
        if np.count_nonzero(buckets[1:] != buckets[:-1]) >= self.fan_out:
            buckets, order = sort_with_order(buckets)
            columns = [column[order] for column in columns]
        bounds = run_bounds(buckets)
        payloads = [
            codec.pack([column[a:b] for column in columns]) for a, b in pairwise(bounds)
        ]
        return _build_message_batch(buckets[bounds[:-1]], payloads)


Repack = Callable[[int, Iterator[bytes], ShuffleRoute], Batches]


def _build_message_batch(
    buckets: np.ndarray | list[int], payloads: list[bytes]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": pa.array(buckets, pa.int64()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def unpack_tables(
    payloads: Iterable[bytes], batch_bytes: int = _CACHED_BYTES
) -> Iterator[list[np.ndarray]]:
    """Unpack payloads written by `ShuffleRoute.tables`, about `batch_bytes` of input at a time."""
    return map(PlaneCodec().unpack_all, batch_by_weight(payloads, len, batch_bytes))


def _repack_tables(_: int, payloads: Iterator[bytes], route: ShuffleRoute) -> Batches:
    return map(route.tables, unpack_tables(payloads, RELAY_BYTES))


def route_to_destinations(
    messages_df: DataFrame, route: ShuffleRoute, repack: Repack = _repack_tables
) -> DataFrame:
    """Run the remaining shuffle hops so that each message's bucket is its final destination."""
    while not route.is_last_hop:
        route = replace(route, hop=route.hop + 1)
        messages_df = map_buckets(
            rebalance_by_bucket(messages_df),
            partial(repack, route=route),
            MESSAGE_SCHEMA,
        )
    return messages_df


def rebalance_by_bucket(messages_df: DataFrame) -> DataFrame:
    """Shuffle messages by bucket, allowing Spark to split skewed buckets across tasks."""
    return messages_df.hint("rebalance", "bucket")


def partition_round_robin(messages_df: DataFrame, route: ShuffleRoute) -> DataFrame:
    """Assign whole buckets, numbered from 0, to partitions round-robin to avoid hash skew."""
    shuffle_partitions = int(
        messages_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(min(route.destinations, shuffle_partitions), 1)
    return messages_df.repartitionById(
        num_partitions, messages_df["bucket"].cast("int")
    )


def map_buckets(
    shuffled_df: DataFrame,
    handler: Callable[[int, Iterator[bytes]], Batches],
    schema: str,
) -> DataFrame:
    """Call `handler(bucket, payloads)` for each bucket within each partition."""

    def process_partition(batches: Batches) -> Batches:
        configure_allocator()
        for bucket, slices in iter_sorted_groups(batches, "bucket"):
            yield from handler(
                bucket,
                (payload.as_py() for batch in slices for payload in batch["payload"]),
            )

    return shuffled_df.sortWithinPartitions("bucket").mapInArrow(
        process_partition, schema
    )


def compute_range_starts(samples_df: DataFrame) -> list:
    """Return sorted `key` boundaries that split a sample into ranges of `SAMPLES_PER_RANGE` rows."""
    with workspace(samples_df.sparkSession) as scratch:
        samples_df, num_rows = materialize_with_count(
            samples_df.select("key"), within=scratch
        )
        step = max(SAMPLES_PER_RANGE, math.ceil(num_rows / MAX_RANGES))
        starts_df = with_row_number(samples_df, ["key"], "place", num_rows).filter(
            f"place % {step} = 1"
        )
        return sorted(set(starts_df.toArrow()["key"].to_pylist()))


def find_range_index(starts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the range index of each key. Keys below the first boundary map to range 0."""
    return np.searchsorted(starts[1:], keys, side="right")
