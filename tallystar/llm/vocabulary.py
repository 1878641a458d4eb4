"""Assign word ids for a vocabulary that may be too large for a single machine.

Each block stores its distinct words, so a frequent word is shuffled once per block rather than once
per occurrence. Words are identified by a 63-bit hash and range-partitioned into shards by that
hash. Each shard ranks its words by descending count, and ids are interleaved across shards so that
frequent words get small ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from tallystar.llm import shared_files
from tallystar.llm.arrays import dense_ranks, offsets_of, run_bounds
from tallystar.llm.batches import Batches, single_row_batch
from tallystar.llm.blocks import MANIFEST_SCHEMA, Block, Corpus, write_block
from tallystar.llm.parcels import (
    MESSAGE_SCHEMA,
    ShuffleRoute,
    partition_round_robin,
    route_to_destinations,
    map_buckets,
    rebalance_by_bucket,
    unpack_tables,
)
from tallystar.llm.planes import PlaneCodec
from tallystar.session import new_scratch_path

# Reserved ids: n-gram wildcard, start-of-text padding and out-of-vocabulary word.
ANY, START, UNKNOWN = 0, 1, 2
FIRST_WORD_ID = 3


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary stored as one file per shard, with its word and training token counts."""

    folder: str
    shards: int
    words: int
    tokens: int

    @classmethod
    def count(
        cls, corpus: Corpus, folder: str, entries_per_shard: int, fan_out: int
    ) -> Vocabulary:
        """Count the words in a corpus's training documents and write the vocabulary to `folder`."""
        route = ShuffleRoute(
            max(math.ceil(corpus.entries / entries_per_shard), 1), fan_out
        )
        counts = route_to_destinations(
            corpus.map(partial(_emit_word_counts, route=route), MESSAGE_SCHEMA), route
        )
        # Send every shard an empty payload so that it writes a file even if it receives no words.
        empty_payload = lit(PlaneCodec().pack([np.empty(0, np.int64)] * 3))
        counts = counts.union(
            counts.sparkSession.range(route.destinations).select("id", empty_payload)
        )
        assign_ids = partial(_assign_word_ids, folder=folder, shards=route.destinations)
        totals = map_buckets(
            partition_round_robin(counts, route), assign_ids, "words long, tokens long"
        )
        totals.write.parquet(f"{folder}/vocabulary")
        return cls.load(counts.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Vocabulary:
        totals = spark.read.parquet(f"{folder}/vocabulary")
        return cls(
            folder, *totals.selectExpr("count(*)", "sum(words)", "sum(tokens)").first()
        )

    def encode(self, corpus: Corpus, fan_out: int) -> Corpus:
        """Map each block's words to their vocabulary ids and counts.

        Out-of-vocabulary words get `UNKNOWN` and a count of 0. The word list of every encoded block
        begins with `START`.
        """
        spark = corpus.listing.sparkSession
        folder = shared_files.make_folder(spark, new_scratch_path(spark, "blocks"))
        request_route = ShuffleRoute(self.shards, fan_out)
        response_route = ShuffleRoute(corpus.block_count, fan_out)
        requests = route_to_destinations(
            corpus.map(
                partial(_emit_word_lookups, route=request_route), MESSAGE_SCHEMA
            ),
            request_route,
        )
        look_up_ids = partial(
            _look_up_word_ids, folder=self.folder, route=response_route
        )
        responses = route_to_destinations(
            map_buckets(rebalance_by_bucket(requests), look_up_ids, MESSAGE_SCHEMA),
            response_route,
        )
        manifest = corpus.meet(
            responses, partial(_remap_token_ids, folder=folder), MANIFEST_SCHEMA
        )
        return Corpus.written_by(manifest, folder)


def _shard_of(hashes: np.ndarray, route: ShuffleRoute) -> np.ndarray:
    return (hashes >> 31) * route.destinations >> 32


def _emit_word_counts(block: Block, route: ShuffleRoute) -> Batches:
    hashes = block.words[block.uses > 0]
    counts = block.uses[block.uses > 0]
    yield route.tables([_shard_of(hashes, route), hashes, counts])


def _assign_word_ids(
    shard: int, payloads: Iterator[bytes], folder: str, shards: int
) -> Batches:
    """Assign ids by descending count and write the shard file: sorted hashes, ids, then counts."""
    _, hashes, counts = PlaneCodec().unpack_all(list(payloads))
    order = np.argsort(hashes)
    bounds = run_bounds(hashes[order])
    hashes = hashes[order[bounds[:-1]]]
    counts = np.diff(offsets_of(counts[order])[bounds])
    ids = np.empty(len(hashes), np.int64)
    ids[np.argsort(-counts, kind="stable")] = (
        FIRST_WORD_ID + shard + shards * np.arange(len(ids))
    )
    with shared_files.create(f"{folder}/{shard}.words") as stream:
        # The first entry is a sentinel for out-of-vocabulary words.
        for sentinel, column in ((-1, hashes), (UNKNOWN, ids), (0, counts)):
            stream.write(np.append(sentinel, column).astype("<i8"))
    yield single_row_batch(words=len(hashes), tokens=int(counts.sum()))


def _emit_word_lookups(block: Block, route: ShuffleRoute) -> Batches:
    block_ids = np.full(len(block.words), block.number)
    word_indices = np.arange(len(block.words))
    yield route.tables(
        [_shard_of(block.words, route), block_ids, word_indices, block.words]
    )


def _look_up_word_ids(
    shard: int, payloads: Iterator[bytes], folder: str, route: ShuffleRoute
) -> Batches:
    shard_buffer = shared_files.memory_map(f"{folder}/{shard}.words")
    vocab_hashes, ids, counts = np.frombuffer(shard_buffer, "<i8").reshape(3, -1)
    for _, block_ids, word_indices, hashes in unpack_tables(payloads):
        positions = np.searchsorted(vocab_hashes, hashes, side="right") - 1
        positions *= vocab_hashes[positions] == hashes
        yield route.tables([block_ids, word_indices, ids[positions], counts[positions]])


def _remap_token_ids(block: Block, payloads: Iterator[bytes], folder: str) -> Batches:
    _, word_indices, ids, vocab_counts = PlaneCodec().unpack_all(list(payloads))
    words, ranks = dense_ranks(np.append(ids, START))
    counts = np.zeros(len(words), np.int64)
    new_indices = np.empty(len(ids), np.int32)
    counts[ranks[:-1]], new_indices[word_indices] = vocab_counts, ranks[:-1]
    documents = {
        "doc_ids": block.doc_ids,
        "trains": block.trains,
        "lengths": block.lengths,
    }
    yield write_block(
        folder, block.number, new_indices[block.tokens], words, counts, **documents
    )
