"""Near-duplicate detection using SimHash fingerprints and exact vantage-point tree search.

Fingerprints are deduplicated first, so exact duplicates become a single point. The top levels of a
tree, fitted on a sample, partition the points into shards, and points near a boundary are also sent
to the neighboring shard as queries. Each shard builds its own subtree and finds all matching pairs.
Tasks emit only a spanning forest of those pairs, which Spark merges into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallystar.llm.batches import Batches, iter_sorted_groups
from tallystar.llm.documents import ROW_KEY, join_documents, row_key, text_bytes
from tallystar.llm.shipping import broadcast
from tallystar.llm.vantage_tree import HammingIndex, VantageTree
from tallystar.operators.frames import (
    materialize,
    materialize_with_count,
    prepare_skew_join,
)
from tallystar.operators.graph import connected_components

SEED = 42
SHARD_POINTS = 32_768
# Maximum sample size for fitting the top-level tree. The sample only affects shard boundaries.
MAX_SAMPLE = 2**21

_SAMPLE_PER_SHARD = 64
_SHINGLES_PER_BATCH = 2**15
_QUERIES_PER_BATCH = 1024


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate groups. `members` maps each row of `docs` to its `root` fingerprint."""

    docs: DataFrame
    members: DataFrame

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `fingerprint` and `component_id` (its group's minimum id)."""
        component_ids = self.members.groupBy("root").agg(
            F.min("doc_id").alias("component_id")
        )
        return self.members.join(prepare_skew_join(component_ids), "root").select(
            "doc_id", "fingerprint", "component_id"
        )

    def kept_documents(self) -> DataFrame:
        """Return the row with the smallest id (nulls last) in each group, with all its columns."""
        min_key = F.min(struct(isnull("doc_id"), *ROW_KEY)).alias("first")
        kept_keys = (
            self.members.groupBy("root")
            .agg(min_key)
            .select("first.doc_id", "first.row_hash")
        )
        return join_documents(self.docs, kept_keys).select("document.*")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_points: int = SHARD_POINTS,
) -> NearDuplicates:
    """Transitively group rows whose fingerprints are within Hamming distance `max_distance`.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Long texts are
    not truncated. Duplicate rows remain separate members of one group. A group with only null ids
    has a null `component_id`. Other columns are ignored, and an empty table produces no groups.
    """
    fingerprints = materialize(
        docs.select(
            *row_key(docs),
            fingerprint(text_bytes(), shingle_words).alias("fingerprint"),
        )
    )
    roots = connected_components(
        find_spanning_edges(fingerprints, max_distance, shard_points)
    )
    members = fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    return NearDuplicates(
        docs, materialize(members.withColumn("root", coalesce("root", "fingerprint")))
    )


def fingerprint(utf8_text: Column, shingle_words: int) -> Column:
    """Compute a text's SimHash: the bitwise majority of its lowercased shingles' XXH64 hashes."""

    def simhash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return arrow_udf(simhash_batch, "long")(utf8_text)


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_points: int
) -> DataFrame:
    """Return `fingerprint` edges that give the same connected components as all matching pairs."""
    points, n_points = materialize_with_count(
        fingerprints.select("fingerprint").distinct()
    )
    sample_size = min(n_points * _SAMPLE_PER_SHARD // shard_points, MAX_SAMPLE)
    sample = points.filter(
        pmod(xxhash64("fingerprint"), lit(max(n_points, 1))) < sample_size
    )
    sample = np.sort(sample.limit(MAX_SAMPLE).toArrow()["fingerprint"].to_numpy())
    top_tree, _ = VantageTree.fit(sample, _SAMPLE_PER_SHARD)
    broadcast_tree = broadcast(points.sparkSession, top_tree)
    return (
        points.mapInArrow(
            partial(_route_to_shards, top=broadcast_tree, reach=max_distance),
            "queue long, fingerprint long",
        )
        .repartition(expr("queue DIV 2"))
        .sortWithinPartitions("queue", "fingerprint")
        .mapInArrow(partial(_find_shard_edges, reach=max_distance), "a long, b long")
    )


def _route_to_shards(batches: Batches, top: Broadcast, reach: int) -> Batches:
    """Route the members of shard n to queue 2n, and queries from other shards to queue 2n + 1."""
    for points in _iter_query_batches(batches):
        points, shard_ids, is_member = top.value.visits(points, reach, members=True)
        yield pa.record_batch(
            {"queue": 2 * shard_ids + ~is_member, "fingerprint": points}
        )


def _find_shard_edges(batches: Batches, reach: int) -> Batches:
    for queue, slices in iter_sorted_groups(batches, "queue"):
        # Every shard has members, because its boundaries were fitted around sampled points.
        is_member_queue = queue % 2 == 0
        if is_member_queue:
            slices = list(slices)
            index = HammingIndex(pa.concat_batches(slices)["fingerprint"].to_numpy())
        edges, forest_size = np.empty((0, 2), np.int64), 0
        matches = (
            index.pairs(queries, reach, is_member_queue)
            for queries in _iter_query_batches(slices)
        )
        for pairs in filter(len, chain.from_iterable(matches)):
            edges = np.concatenate([edges, pairs])
            if len(edges) > 2 * forest_size:
                edges = _spanning_forest(edges)
                forest_size = len(edges)
        edges = _spanning_forest(edges)
        yield pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})


def _iter_query_batches(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_BATCH):
            yield batch["fingerprint"].slice(start, _QUERIES_PER_BATCH).to_numpy()


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return one edge from each non-root vertex to the smallest vertex in its component."""
    vertices, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(vertices))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    return np.column_stack([vertices, vertices[parent]])[vertices != vertices[parent]]
