"""Random-access training files of token ids, compressed by bit or byte planes.

A folder contains one file per range of document ids and a Parquet `manifest`, which records the
file order and each file's starting token offset. Files missing from the manifest are orphans from
failed tasks and are ignored. Each file has the following little-endian layout:

    frames      for each block of `block_ids` ids, one zstandard frame per plane, lowest first
    blocks      chunk index: the number of planes in each block
    sizes       chunk index: the size of each frame in bytes
    documents   an Arrow batch of `doc_id` and `n_tokens`
    trailer     the sizes of those three sections, `block_ids`, bits per plane, and "TOKPLANE"
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterable
from functools import partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, xxhash64

from tallystar.llm import shared_files
from tallystar.llm.arrays import offsets_of, run_bounds
from tallystar.llm.batches import (
    Batches,
    decode_utf8,
    single_row_batch,
    iter_text_blocks,
)
from tallystar.llm.documents import doc_id, text_bytes
from tallystar.llm.memory import configure_allocator, limit_arrow_batch_size
from tallystar.llm.planes import PlaneCodec
from tallystar.llm.shipping import broadcast
from tallystar.operators.frames import materialize, workspace
from tallystar.operators.ordering import with_running_totals
from tallystar.sources.files import FileSystem

BLOCK_IDS = 2**16
FILE_TEXT_BYTES = 2**28

_MAGIC = b"TOKPLANE"
_TRAILER_FORMAT = "<3QIB8s"
_DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})
_TEXT_BYTES_PER_BATCH = 4 * 2**20
_IDS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    encoder: Callable[[pa.Array], pa.ListArray],
    folder: str,
    block_ids: int = BLOCK_IDS,
    plane_bits: int = 8,
    file_text_bytes: int = FILE_TEXT_BYTES,
) -> None:
    """Tokenize every text and write the token ids to a new folder, in ascending `doc_id` order.

    Null texts are treated as empty. Null ids sort last, ties are broken by text hash, and duplicate
    rows are all written. A long text may span blocks but never files. Other columns are ignored,
    and an empty table produces an empty manifest.
    """
    spark = docs.sparkSession
    fs = FileSystem(spark, folder)
    if fs.exists(f"{folder}/manifest"):
        raise FileExistsError(folder)
    fs.make_folder(folder)
    write_partition = partial(
        _write_partition,
        encoder=broadcast(spark, encoder),
        folder=fs.absolute(folder),
        file_text_bytes=file_text_bytes,
        block_ids=block_ids,
        plane_bits=plane_bits,
    )
    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    sorted_docs = (
        docs.select(doc_id(), text_bytes().alias("text"))
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = "file string, part long, piece long, n_docs long, n_tokens long"
    with workspace(spark) as work_dir, limit_arrow_batch_size(spark):
        file_stats = materialize(
            sorted_docs.mapInArrow(write_partition, schema), work_dir
        )
        with_running_totals(
            file_stats, ["part", "piece"], {"stop": "n_tokens"}
        ).selectExpr(
            "file", "stop - n_tokens AS start", "n_tokens", "n_docs"
        ).write.parquet(
            f"{folder}/manifest"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian 32-bit ints)."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    read_partition = partial(
        _read_files, folder=FileSystem(spark, folder).absolute(folder)
    )
    return manifest.repartitionByRange(
        max(manifest.count(), 1), "start", "file"
    ).mapInArrow(read_partition, "doc_id long, start long, n_tokens long, ids binary")


def _write_partition(
    batches: Batches,
    encoder: Broadcast,
    folder: str,
    file_text_bytes: int,
    **layout: int,
) -> Batches:
    configure_allocator()
    partition_id = TaskContext.get().partitionId()
    block_bytes = min(_TEXT_BYTES_PER_BATCH, file_text_bytes)
    blocks = iter_text_blocks(batches, block_bytes)
    for file_index, first_block in enumerate(blocks):
        file_blocks = chain(
            [first_block], islice(blocks, file_text_bytes // block_bytes - 1)
        )
        filename = f"{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex[:12]}.tokens"
        with shared_files.create(f"{folder}/{filename}") as stream:
            encoded = (
                (block["doc_id"], encoder.value(decode_utf8(block["text"])))
                for block in file_blocks
            )
            n_docs, n_tokens = write_token_file(stream, encoded, **layout)
        yield single_row_batch(
            file=filename,
            part=partition_id,
            piece=file_index,
            n_docs=n_docs,
            n_tokens=n_tokens,
        )


def write_token_file(
    stream: pa.NativeFile,
    encoded: Iterable[tuple[pa.Array, pa.ListArray]],
    block_ids: int,
    plane_bits: int,
) -> tuple[int, int]:
    """Write (document ids, token ids) batches to one file and return document and token counts."""
    codec = PlaneCodec(plane_bits)
    plane_counts = []
    frame_sizes = []
    doc_batches = []

    def write_blocks(token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), block_ids):
            frames = codec.compress(token_ids[start : start + block_ids])
            stream.write(b"".join(frames))
            plane_counts.append(len(frames))
            frame_sizes.extend(map(len, frames))

    buffer = np.empty(0, np.int32)
    for doc_ids, token_ids in encoded:
        doc_batches.append(
            pa.record_batch([doc_ids, token_ids.value_lengths()], _DOCUMENTS_SCHEMA)
        )
        buffer = np.concatenate([buffer, token_ids.flatten().to_numpy()])
        full_blocks, buffer = np.split(buffer, [len(buffer) // block_ids * block_ids])
        write_blocks(full_blocks)
    write_blocks(buffer)

    doc_index = pa.concat_batches(doc_batches)
    sections = [
        codec.pack([np.array(column, np.int64)])
        for column in (plane_counts, frame_sizes)
    ]
    sections.append(doc_index.serialize().to_pybytes())
    trailer = struct.pack(
        _TRAILER_FORMAT, *map(len, sections), block_ids, plane_bits, _MAGIC
    )
    stream.write(b"".join([*sections, trailer]))
    return len(doc_index), doc_index["n_tokens"].sum().as_py()


class TokenFile:
    """Random-access reader for an open file. `offsets` holds the start of each of `doc_ids`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_bytes = struct.calcsize(_TRAILER_FORMAT)
        trailer_offset = max(file.size() - trailer_bytes, 0)
        trailer = file.read_at(trailer_bytes, trailer_offset)
        if len(trailer) < trailer_bytes or not trailer.endswith(_MAGIC):
            raise ValueError("Not a complete token file")
        *section_sizes, self._block_ids, plane_bits, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self._codec = PlaneCodec(plane_bits)
        file.seek(trailer_offset - sum(section_sizes))
        plane_counts, frame_sizes, doc_section = map(file.read, section_sizes)
        self._first_frames = offsets_of(self._codec.unpack(plane_counts)[0])
        self._frame_offsets = offsets_of(self._codec.unpack(frame_sizes)[0])
        doc_index = pa.ipc.read_record_batch(
            pa.py_buffer(doc_section), _DOCUMENTS_SCHEMA
        )
        self.doc_ids = doc_index["doc_id"]
        self.offsets = offsets_of(doc_index["n_tokens"].to_numpy())

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, reading only the blocks that contain them."""
        first_block, offset = divmod(start, self._block_ids)
        blocks = [
            self._block(index)
            for index in range(first_block, -(-stop // self._block_ids))
        ]
        token_ids = np.concatenate(blocks or [[]], dtype="<u4", casting="unsafe")
        return token_ids[offset : offset + stop - start]

    def _block(self, block_index: int) -> np.ndarray:
        start_frame, end_frame = self._first_frames[block_index : block_index + 2]
        offsets = self._frame_offsets[start_frame : end_frame + 1]
        data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = [data[start:end] for start, end in pairwise(offsets - offsets[0])]
        n_tokens = min(
            self._block_ids, self.offsets[-1] - block_index * self._block_ids
        )
        return self._codec.decompress(frames, n_tokens)

    def documents(self, base_offset: int) -> Batches:
        """Yield all documents in batches with a bounded number of token ids."""
        for start, end in pairwise(run_bounds(self.offsets[:-1] // _IDS_PER_BATCH)):
            offsets = self.offsets[start : end + 1]
            buffers = [
                (4 * (offsets - offsets[0])).astype(np.int32),
                self.ids(*offsets[[0, -1]]),
            ]
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[start:end],
                    "start": base_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), end - start, [None, *map(pa.py_buffer, buffers)]
                    ),
                }
            )


def _read_files(batches: Batches, folder: str) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with shared_files.open_file(f"{folder}/{entry['file']}") as file:
            yield from TokenFile(file).documents(entry["start"])
