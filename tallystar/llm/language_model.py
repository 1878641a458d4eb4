"""An n-gram language model stored in sharded Elias-Fano tries, for scoring documents.

The model keeps every n-gram in the training text and is smoothed with interpolated absolute
discounting, backing off to add-one unigram frequencies:

    P(w | context) = (count - D) / total + D * distinct / total * P(w | shorter context)

Each weight is quantized to one byte. Each order's D is n1 / (n1 + 2 n2), where n1 and n2 count the
n-grams seen once and twice (Ney et al., 1994). The model grows with the corpus, so it is never
broadcast: each text block looks up its distinct n-grams in the shards and combines the responses.

A model folder contains the Parquet tables `vocabulary` and `shards`, plus the per-shard files.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from tallystar.llm import ngram_shards, shared_files
from tallystar.llm.arrays import offsets_of, run_bounds, sort_with_order
from tallystar.llm.batches import Batches, list_array, single_row_batch
from tallystar.llm.blocks import Block, Corpus, split_corpus
from tallystar.llm.memory import limit_arrow_batch_size
from tallystar.llm.ngram_shards import ShardPartitioner, distinct_ngrams
from tallystar.llm.ngram_trie import (
    CERTAIN,
    IMPOSSIBLE,
    MISSING,
    PROBABILITIES,
    NgramTrie,
    encode_trie,
    quantize,
)
from tallystar.llm.parcels import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    RELAY_BYTES,
    SAMPLES_PER_RANGE,
    ShuffleRoute,
    partition_round_robin,
    route_to_destinations,
    map_buckets,
    compute_range_starts,
    rebalance_by_bucket,
    unpack_tables,
)
from tallystar.llm.planes import PlaneCodec
from tallystar.llm.shipping import broadcast
from tallystar.llm.vocabulary import ANY, Vocabulary
from tallystar.operators.frames import materialize, union_all, workspace
from tallystar.sources.files import FileSystem

# Lookup requests use more disk than the model, so they are generated one wave of blocks at a time.
_TASK_WAVES = 2
_BOUNDARY_CONTEXT_SCHEMA = (
    "struct<context: array<long>, node: long, total: long, successors: long>"
)
_SHARD_COUNTS_SCHEMA = (
    "shard long, counts binary, contexts binary, once array<long>, twice array<long>,"
    f" edges array<{_BOUNDARY_CONTEXT_SCHEMA}>"
)
_SCORES_SCHEMA = "doc_id long, trains boolean, n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class SizeLimits:
    """Limits on text bytes per block, entries per shard and shuffle fan-out per task.

    These bound task memory usage and do not affect scores.
    """

    block_bytes: int = 6 * 2**20
    shard_entries: int = 2**20
    fan_out: int = FAN_OUT


def fit_language_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    trains: Column | bool = True,
    sizes: SizeLimits = SizeLimits(),
) -> tuple[LanguageModel, Corpus]:
    """Fit a model on the rows where `trains` is true and write it to a new folder.

    Also returns all rows, encoded for scoring. Duplicate rows are counted each time. With no
    training documents, every token maps to the unknown word, which then has probability 1.
    """
    if order < 2:
        raise ValueError("The order is 2 or more")
    spark = docs.sparkSession
    folder = shared_files.make_folder(spark, folder)
    with workspace(spark) as scratch, limit_arrow_batch_size(spark):
        blocks = split_corpus(docs, trains, scratch, sizes.block_bytes)
        vocabulary = Vocabulary.count(
            blocks, folder, sizes.shard_entries, sizes.fan_out
        )
        corpus = vocabulary.encode(blocks, sizes.fan_out)
    sample_keys = partial(
        _sample_keys, order=order, share=SAMPLES_PER_RANGE / sizes.shard_entries
    )
    starts = np.array(
        compute_range_starts(corpus.map(sample_keys, "key long")), np.int64
    )
    shards = broadcast(spark, ShardPartitioner(starts))
    route = ShuffleRoute(len(starts), sizes.fan_out)
    with workspace(spark) as scratch, limit_arrow_batch_size(spark):
        emit_counts = partial(
            _emit_ngram_counts, order=order, shards=shards, route=route
        )
        counts = route_to_destinations(
            corpus.map(emit_counts, MESSAGE_SCHEMA), route, _repack_counts
        )
        build_trie = partial(_build_trie, folder=folder)
        shard_counts = materialize(
            map_buckets(
                partition_round_robin(counts, route), build_trie, _SHARD_COUNTS_SCHEMA
            ),
            scratch,
        )
        smooth = partial(
            _write_smoothed_probabilities,
            folder=folder,
            discounts=_compute_discounts(shard_counts),
            shards=shards,
        )
        smoothed = shard_counts.join(
            _aggregate_boundary_contexts(shard_counts), "shard"
        ).mapInArrow(smooth, "shard long, first_key long, ngrams long")
        smoothed.withColumn("order", lit(order)).write.parquet(f"{folder}/shards")
    return LanguageModel(spark, folder, sizes), corpus


class LanguageModel:
    """A fitted n-gram model loaded from a folder."""

    def __init__(
        self, spark: SparkSession, folder: str, sizes: SizeLimits = SizeLimits()
    ):
        self._folder = FileSystem(spark, folder).absolute(folder)
        self._sizes = sizes
        self.vocabulary = Vocabulary.load(spark, self._folder)
        shards = (
            spark.read.parquet(f"{folder}/shards")
            .select("first_key", "order")
            .toArrow()
        )
        self.order = max(shards["order"].to_pylist(), default=2)
        self._starts = np.sort(shards["first_key"].to_numpy())

    def encode(self, docs: DataFrame) -> Corpus:
        """Encode new documents for scoring, using the fitted vocabulary."""
        with workspace(docs.sparkSession) as scratch, limit_arrow_batch_size(
            docs.sparkSession
        ):
            blocks = split_corpus(docs, False, scratch, self._sizes.block_bytes)
            return self.vocabulary.encode(blocks, self._sizes.fan_out)

    def score(self, corpus: Corpus) -> DataFrame:
        """Return the log10 probabilities of the text in each corpus row, regardless of its id.

        `score` uses the full model and `unigram_score` uses only word frequencies. `n_tokens`
        includes the end token, which is the only token in a null or blank text, and `n_known`
        counts in-vocabulary tokens. Texts are scored in full regardless of length, other columns
        are ignored, and empty input returns no rows.
        """
        spark = corpus.listing.sparkSession
        fan_out = self._sizes.fan_out
        model_kwargs = {
            "order": self.order,
            "shards": broadcast(spark, ShardPartitioner(self._starts)),
        }
        request_route = ShuffleRoute(len(self._starts), fan_out)
        response_route = ShuffleRoute(corpus.block_count, fan_out)
        outcomes = self.vocabulary.tokens + self.vocabulary.words + 1
        emit_lookups = partial(_emit_ngram_lookups, route=request_route, **model_kwargs)
        look_up = partial(_look_up_ngrams, folder=self._folder, route=response_route)
        score_block = partial(_score_block, outcomes=outcomes, **model_kwargs)

        def run_lookups(wave: int) -> DataFrame:
            in_wave = pmod(xxhash64("block"), lit(_TASK_WAVES)) == wave
            requests = corpus.map(
                emit_lookups, MESSAGE_SCHEMA, only=len(self._starts) > 0 and in_wave
            )
            return map_buckets(
                rebalance_by_bucket(route_to_destinations(requests, request_route)),
                look_up,
                MESSAGE_SCHEMA,
            )

        with workspace(spark) as scratch, limit_arrow_batch_size(spark):
            responses = union_all(
                materialize(run_lookups(wave), scratch) for wave in range(_TASK_WAVES)
            )
            return materialize(
                corpus.meet(
                    route_to_destinations(responses, response_route),
                    score_block,
                    _SCORES_SCHEMA,
                )
            )


def _compute_discounts(shards: DataFrame) -> np.ndarray:
    """Compute each order's discount. Adding one to both counts keeps it strictly between 0 and 1."""
    rare_counts = shards.select(posexplode(arrays_zip("once", "twice")))
    discount = expr("(sum(col.once) + 1) / (sum(col.once) + 2 * sum(col.twice) + 3)")
    return np.array(
        [
            value
            for _, value in sorted(rare_counts.groupBy("pos").agg(discount).collect())
        ]
    )


def _aggregate_boundary_contexts(shards: DataFrame) -> DataFrame:
    """Sum the counts of each shard's first and last contexts across all shards."""
    global_totals = shards.select("shard", inline("edges")).selectExpr(
        "shard",
        "node",
        "sum(total) OVER (PARTITION BY context) AS total",
        "sum(successors) OVER (PARTITION BY context) AS successors",
    )
    return global_totals.groupBy("shard").agg(
        collect_list(struct("node", "total", "successors")).alias("shared")
    )


def _sample_keys(block: Block, order: int, share: float) -> Batches:
    tokens, lengths = block.training_part()
    if len(tokens):
        rng = np.random.default_rng(len(tokens))
        positions = rng.integers(len(tokens), size=int(len(tokens) * share) + 1)
        keys = ngram_shards.sampled_keys(block.words, tokens, lengths, order, positions)
        yield pa.record_batch({"key": keys})


def _emit_ngram_counts(
    block: Block, order: int, shards: Broadcast, route: ShuffleRoute
) -> Batches:
    for ngrams, rows in distinct_ngrams(block.words, *block.training_part(), order):
        yield route.tables([shards.value.of(ngrams), *ngrams, np.bincount(rows)])


def _repack_counts(_: int, payloads: Iterator[bytes], route: ShuffleRoute) -> Batches:
    for *keys, counts in unpack_tables(payloads, RELAY_BYTES):
        keys, counts = ngram_shards.sum_ngram_counts(keys, counts)
        yield route.tables([*keys, counts])


def _build_trie(shard: int, payloads: Iterator[bytes], folder: str) -> Batches:
    """Write a shard's trie and yield the counts needed to compute its probabilities."""
    _, *ngrams, counts = PlaneCodec().unpack_all(list(payloads))
    ngrams, counts = ngram_shards.sum_ngram_counts(ngrams, counts)
    with shared_files.create(f"{folder}/{shard}.trie") as stream:
        stream.write(encode_trie(ngrams))

    bounds = run_bounds(*ngrams[:-1])
    contexts = [column[bounds[:-1]] for column in ngrams[:-1]]
    successors = np.diff(bounds)
    totals = np.diff(offsets_of(counts)[bounds])
    orders = 1 + sum((column != ANY).astype(np.uint8) for column in contexts)
    ngram_orders = np.repeat(orders, successors)
    once, twice = (
        np.bincount(ngram_orders[counts == n], minlength=len(ngrams) + 1)
        for n in (1, 2)
    )
    hashes = ngram_shards.context_hashes(contexts)
    boundary_nodes = np.flatnonzero((hashes == hashes.min()) | (hashes == hashes.max()))
    words = np.column_stack([column[boundary_nodes] for column in contexts]).astype(
        np.int64
    )
    boundary_contexts = {
        "context": list_array(
            words.ravel(), np.arange(len(boundary_nodes) + 1) * len(contexts)
        ),
        "node": boundary_nodes,
        "total": totals[boundary_nodes],
        "successors": successors[boundary_nodes],
    }
    yield single_row_batch(
        shard=shard,
        counts=PlaneCodec().pack([counts]),
        contexts=PlaneCodec().pack([orders, successors]),
        once=once,
        twice=twice,
        edges=pa.record_batch(boundary_contexts).to_struct_array(),
    )


def _write_smoothed_probabilities(
    batches: Batches, folder: str, discounts: np.ndarray, shards: Broadcast
) -> Batches:
    """Write one backoff byte per trie context, followed by one probability byte per n-gram."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        (counts,) = PlaneCodec().unpack(row["counts"])
        orders, local_successors = PlaneCodec().unpack(row["contexts"])
        totals = np.diff(offsets_of(counts)[offsets_of(local_successors)])
        successors = local_successors.astype(np.int64)
        for boundary in row["shared"]:
            totals[boundary["node"]], successors[boundary["node"]] = (
                boundary["total"],
                boundary["successors"],
            )
        discount = discounts[orders]
        with shared_files.create(f"{folder}/{row['shard']}.weights") as stream:
            stream.write(np.array([len(local_successors)], "<i8").tobytes())
            stream.write(quantize(discount * successors / totals))
            stream.write(
                quantize(
                    (counts - np.repeat(discount, local_successors))
                    / np.repeat(totals, local_successors)
                )
            )
        first_key = shards.value.starts[row["shard"]]
        yield single_row_batch(
            shard=row["shard"], first_key=first_key, ngrams=len(counts)
        )


def _emit_ngram_lookups(
    block: Block, order: int, shards: Broadcast, route: ShuffleRoute
) -> Batches:
    """Emit a block's lookup requests, with consecutive ids assigned by n-gram order and shard."""
    request_count = 0
    for ngrams, _ in distinct_ngrams(block.words, block.tokens, block.lengths, order):
        shard, by_shard = sort_with_order(shards.value.of(ngrams))
        block_ids = np.broadcast_to(block.number, len(shard))
        request_ids = np.arange(
            request_count, request_count := request_count + len(shard), dtype=np.int32
        )
        yield route.tables(
            [shard, block_ids, request_ids, *(column[by_shard] for column in ngrams)]
        )


def _look_up_ngrams(
    shard: int, payloads: Iterator[bytes], folder: str, route: ShuffleRoute
) -> Batches:
    trie = NgramTrie(shared_files.memory_map(f"{folder}/{shard}.trie"))
    weights = np.frombuffer(
        shared_files.memory_map(f"{folder}/{shard}.weights"), np.uint8
    )
    backoffs, probabilities = np.split(weights[8:], weights[:8].view("<i8"))
    for _, block_ids, request_ids, *ngrams in unpack_tables(payloads):
        context, node = trie.find(ngrams)
        backoff = backoffs[context]
        probability = probabilities[node]
        backoff[context == MISSING], probability[node == MISSING] = CERTAIN, IMPOSSIBLE
        yield route.tables([block_ids, request_ids, probability, backoff])


def _score_block(
    block: Block,
    payloads: Iterator[bytes],
    outcomes: int,
    order: int,
    shards: Broadcast,
) -> Batches:
    doc_offsets = offsets_of(block.lengths)[:-1]
    unigram_counts = block.uses[block.tokens]
    token_probs = (unigram_counts + 1) / outcomes
    scores = {
        "doc_id": block.doc_ids,
        "trains": block.trains,
        "n_tokens": block.lengths.astype(np.int64),
        "n_known": np.add.reduceat(unigram_counts > 0, doc_offsets, dtype=np.int64),
        "unigram_score": np.add.reduceat(np.log10(token_probs), doc_offsets),
    }
    # Pack each response's probability and backoff codes into one uint16 to reorder them together.
    responses = np.full(
        (order - 1) * len(token_probs), IMPOSSIBLE << 8 | CERTAIN, np.uint16
    )
    for _, request_ids, probability, backoff in unpack_tables(payloads):
        responses[request_ids] = probability << 8 | backoff
    for ngrams, rows in distinct_ngrams(
        block.words, block.tokens, block.lengths, order
    ):
        _, by_shard = sort_with_order(shards.value.of(ngrams))
        codes = np.empty(len(by_shard), np.uint16)
        codes[by_shard], responses = np.split(responses, [len(by_shard)])
        codes = codes[rows]
        token_probs *= PROBABILITIES[codes & 255]
        token_probs += PROBABILITIES[codes >> 8]
    yield pa.record_batch(
        scores | {"score": np.add.reduceat(np.log10(token_probs), doc_offsets)}
    )
