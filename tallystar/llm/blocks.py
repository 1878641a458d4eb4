"""Storage for a tokenized corpus, with one file per block of tokens.

A block is reread whenever lookup results for its words or n-grams arrive. The task that receives
the results opens the block by id, so the blocks themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from xxhash import xxh3_64_intdigest

from tallystar.llm import shared_files
from tallystar.llm.batches import Batches, single_row_batch, iter_text_blocks
from tallystar.llm.documents import doc_id, text
from tallystar.llm.memory import configure_allocator
from tallystar.llm.parcels import map_buckets
from tallystar.llm.planes import PlaneCodec
from tallystar.operators.frames import materialize, observe_metrics

# Schema of the manifest row that a task emits for each block it writes.
MANIFEST_SCHEMA = "block long, entries long"


class Block:
    """A group of documents with their `doc_ids`, training flags (`trains`) and `lengths` in tokens.

    `tokens` are indices into the sorted `words` array. Initially, `words` holds hashes and `uses`
    holds their counts in this block's training text. Applying a vocabulary replaces these with
    word ids and counts over the entire training set.
    """

    def __init__(self, folder: str, block_id: int):
        self.number = block_id
        buffer = pa.py_buffer(shared_files.memory_map(f"{folder}/{block_id}.block"))
        self._row = pa.ipc.open_stream(buffer).read_next_batch()
        self.doc_ids = self._row["doc_ids"][0].values
        self.trains = self._row["trains"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = self._row["lengths"][0].values.to_numpy()
        self.words, self.uses = PlaneCodec().unpack(self._row["words"][0].as_py())

    @cached_property
    def tokens(self) -> np.ndarray:
        return PlaneCodec().unpack(self._row["tokens"][0].as_py())[0]

    def training_part(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens and lengths of the training documents."""
        return (
            self.tokens[np.repeat(self.trains, self.lengths)],
            self.lengths[self.trains],
        )


def write_block(
    folder: str,
    block_id: int,
    tokens: np.ndarray,
    words: np.ndarray,
    word_counts: np.ndarray,
    **doc_columns,
) -> pa.RecordBatch:
    """Write a block file and return its manifest row (see `MANIFEST_SCHEMA`)."""
    codec = PlaneCodec()
    batch = single_row_batch(
        tokens=codec.pack([tokens]),
        words=codec.pack([words, word_counts]),
        **doc_columns,
    )
    with shared_files.create(f"{folder}/{block_id}.block") as stream:
        with pa.ipc.new_stream(stream, batch.schema) as writer:
            writer.write(batch)
    return single_row_batch(block=block_id, entries=len(words))


@dataclass(frozen=True)
class Corpus:
    """The blocks in `folder` that are recorded in the `listing` manifest.

    `entries` is the total number of entries across the blocks' word lists.
    """

    folder: str
    listing: DataFrame
    block_count: int
    entries: int

    @classmethod
    def written_by(cls, manifest_df: DataFrame, folder: str) -> Corpus:
        manifest_df, metrics = observe_metrics(
            manifest_df, block_count="count(*)", entries="coalesce(sum(entries), 0)"
        )
        return cls(
            folder, materialize(manifest_df.select("block"), folder), **metrics.get
        )

    def map(
        self,
        block_fn: Callable[[Block], Batches],
        schema: str,
        only: Column | bool = True,
    ) -> DataFrame:
        """Apply `block_fn` to each block that matches the `only` filter."""
        folder = self.folder
        spark = self.listing.sparkSession

        def process_partition(batches: Batches) -> Batches:
            configure_allocator()
            for block_id in (
                scalar.as_py() for batch in batches for scalar in batch["block"]
            ):
                yield from block_fn(Block(folder, block_id))

        num_partitions = min(
            self.block_count, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        partitioned_df = self.listing.filter(lit(only)).repartitionByRange(
            max(num_partitions, 1), "block"
        )
        return partitioned_df.mapInArrow(process_partition, schema)

    def meet(
        self,
        payloads_df: DataFrame,
        block_fn: Callable[[Block, Iterator[bytes]], Batches],
        schema: str,
    ) -> DataFrame:
        """Apply `block_fn` to each block and the payloads, if any, keyed by its id."""
        folder = self.folder

        def process_bucket(block_id: int, payloads: Iterator[bytes]) -> Batches:
            return block_fn(Block(folder, block_id), filter(None, payloads))

        placeholders_df = self.listing.select("block", lit(b""))
        return map_buckets(
            payloads_df.union(placeholders_df).repartition("bucket"),
            process_bucket,
            schema,
        )


def split_corpus(
    docs_df: DataFrame, is_training: Column | bool, folder: str, block_bytes: int
) -> Corpus:
    """Tokenize all rows and write them to a new folder in blocks of about `block_bytes` of text.

    Each text is lowercased (A to Z only), split on ASCII whitespace and terminated with an end
    token, which is the empty word. A null or blank text produces only the end token.
    """
    folder = shared_files.make_folder(docs_df.sparkSession, folder)
    is_training = lit(is_training).eqNullSafe(True).alias("trains")
    input_df = docs_df.select(doc_id(), is_training, text().alias("text"))
    tokenize = partial(_tokenize_partition, folder=folder, block_bytes=block_bytes)
    return Corpus.written_by(input_df.mapInArrow(tokenize, MANIFEST_SCHEMA), folder)


def _tokenize_partition(batches: Batches, folder: str, block_bytes: int) -> Batches:
    configure_allocator()
    # Block ids are unique across task attempts, so a failed attempt's files stay out of the manifest.
    first_block_id = TaskContext.get().taskAttemptId() << 20
    for block_id, block in enumerate(
        iter_text_blocks(batches, block_bytes), first_block_id
    ):
        texts = pc.ascii_lower(block["text"]).cast(pa.string())
        # With a trailing space and no leading whitespace, the split ends in one empty word.
        terminated_texts = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(texts, "", " ")
        )
        words = pc.ascii_split_whitespace(terminated_texts)
        encoded_words = words.flatten().cast(pa.binary()).dictionary_encode()
        unique_words = encoded_words.dictionary.to_numpy(zero_copy_only=False)
        hashes = (
            np.fromiter(
                map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
            )
            >> 1
        )
        hashes, hash_indices = np.unique(hashes.view(np.int64), return_inverse=True)
        tokens = hash_indices[encoded_words.indices.to_numpy()]
        lengths = words.value_lengths().to_numpy()
        is_training = block["trains"].to_numpy(zero_copy_only=False)
        word_counts = np.bincount(
            tokens[np.repeat(is_training, lengths)], minlength=len(hashes)
        )
        doc_columns = {
            "doc_ids": block["doc_id"],
            "trains": is_training,
            "lengths": lengths,
        }
        yield write_block(folder, block_id, tokens, hashes, word_counts, **doc_columns)
