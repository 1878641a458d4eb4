"""Byte-level BPE encoding and decoding using tiktoken and a local rank file.

Both operations are row-wise maps. Long texts are first split at boundaries that no match of the
split pattern can span or look across. The token ids are therefore the same as for the whole text,
while tiktoken only processes one piece at a time.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from tallystar.llm.batches import Batches, list_array, iter_text_blocks
from tallystar.llm.documents import doc_id, sanitize_texts
from tallystar.llm.shipping import broadcast

# The GPT-2 pre-tokenization pattern, which was used to build the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PIECE_CHARS = 2**16

# A split pattern match always ends where whitespace begins and where punctuation follows a word.
_SAFE_BOUNDARY = regex.compile(r"(?<=\S)[ \t\r\n]|(?<=[0-9A-Za-z一-龥])[,.;:!?，。]")
_BLOCK_BYTES = 2**20
_IDS_PER_BATCH = 2**16


class ByteBpe:
    """A DataFrame tokenizer. Each line of `rank_file` holds a base64-encoded token and its rank.

    The file is read on the driver and broadcast to the executors once. Special tokens are not
    recognized and are encoded as ordinary text. Every method returns one row per input row,
    regardless of id or length, and ignores other columns. An empty input gives an empty result.
    Null or empty text encodes to an empty array, and null or empty ids decode to empty bytes.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str | Path, piece_chars: int = PIECE_CHARS
    ):
        entries = filter(
            None, map(bytes.split, Path(rank_file).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._codec = broadcast(spark, _Codec(ranks, piece_chars))

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Tokenize each document, returning `doc_id` and its token `ids`."""
        return self._map(sanitize_texts(docs_df), "ids array<int>", _Codec.encode)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `ids` and the raw `decoded` bytes, which may end mid-character."""
        ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
        output_fields = "ids array<int>, decoded binary"
        return self._map(encoded_df.select(doc_id(), ids), output_fields, _Codec.decode)

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Compute `decode(encode(docs_df))` without passing the intermediate ids through Spark."""
        output_fields = "ids array<int>, decoded binary"
        return self._map(
            sanitize_texts(docs_df), output_fields, _Codec.encode, _Codec.decode
        )

    def _map(self, df: DataFrame, output_fields: str, *steps: Callable) -> DataFrame:
        codec = self._codec

        def apply_steps(batches: Batches) -> Batches:
            for step in steps:
                batches = step(codec.value, batches)
            return batches

        return df.mapInArrow(apply_steps, f"doc_id long, {output_fields}")


def split_at_safe_boundaries(text: str, piece_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every `piece_chars` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + piece_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Codec:
    def __init__(self, ranks: dict[bytes, int], piece_chars: int):
        self._ranks = ranks
        self._piece_chars = piece_chars

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _ids(self, text: str) -> Iterator[np.ndarray]:
        for piece in split_at_safe_boundaries(text, self._piece_chars):
            if len(piece) <= 2 * self._piece_chars:
                yield self._splitting.encode_to_numpy(piece, disallowed_special=())
                continue
            # Pre-tokenize here: tiktoken's splitter overflows its stack on very long whitespace runs.
            for match in regex.finditer(SPLIT_PATTERN, piece):
                yield self._unsplit.encode_to_numpy(match[0], disallowed_special=())

    def encode(self, batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            id_buffer, end_offsets = bytearray(), []
            for text in block["text"].to_pylist():
                for piece_ids in self._ids(text):
                    id_buffer += piece_ids.tobytes()
                end_offsets.append(len(id_buffer) // 4)
            ids_column = list_array(
                np.frombuffer(id_buffer, np.int32), np.array([0, *end_offsets])
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "ids": ids_column})

    def _bytes(self, ids: np.ndarray) -> bytes:
        chunks = (
            ids[start : start + _IDS_PER_BATCH]
            for start in range(0, len(ids), _IDS_PER_BATCH)
        )
        return b"".join(
            self._splitting.decode_bytes(chunk.tolist()) for chunk in chunks
        )

    def decode(self, batches: Batches) -> Batches:
        for batch in batches:
            decoded = [self._bytes(ids.values.to_numpy()) for ids in batch["ids"]]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))
