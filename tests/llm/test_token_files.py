import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallystar.llm import queries, tokenizing
from tallystar.llm.planes import PlaneCodec
from tallystar.llm.token_files import (
    TokenFile,
    read_token_files,
    write_token_file,
    write_token_files,
)
from tallystar.llm.tokenizing import TextEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    write_corpus,
    make_documents_df,
    generate_long_row,
    generate_rows,
)

TEXT_FRAGMENTS = [*"as't1.,é漢🙂_ \n\t\x0b\x1c\x00\x85\xa0    　", "<|endoftext|>"]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, tokenizer_folder) -> tuple[TextEncoder, Tokenizer]:
    tokenizer_path = tokenizer_folder / request.param
    return TextEncoder(tokenizer_path, end_id=7), Tokenizer.from_file(
        str(tokenizer_path)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=6))
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "CACHE_BYTES", 3000)
        ids = encoder(pa.array(["skipped", *texts])[1:]).to_pylist()
    assert ids == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids + [7]
        for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1)), st.sampled_from([1, 8])
)
def test_plane_codec_round_trips_columns(values, plane_bits):
    columns = [np.array(values, np.int64), np.sort(np.array(values, np.int64))]
    codec = PlaneCodec(plane_bits)
    assert np.array_equal(codec.unpack(codec.pack(columns)), columns)


def build_token_file(documents: list[list[int]], plane_bits: int) -> bytes:
    stream = pa.BufferOutputStream()
    token_lists = pa.array(documents, pa.list_(pa.int32()))
    batches = [
        (pa.array([doc_id]), token_lists.slice(doc_id, 1))
        for doc_id in range(len(token_lists))
    ]
    write_token_file(stream, batches, block_ids=1000, plane_bits=plane_bits)
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_file_supports_random_access_reads(plane_bits):
    rng = np.random.default_rng(0)
    documents = [rng.geometric(0.01, size).tolist() for size in (0, 999, 1, 20_500)] + [
        [2**31 - 1]
    ]
    ids = sum(documents, [])
    file_bytes = build_token_file(documents, plane_bits)
    assert len(file_bytes) < 1.4 * len(ids)
    token_file = TokenFile(pa.BufferReader(file_bytes))
    assert token_file.offsets.tolist() == [0, 0, 999, 1000, 21_500, 21_501]
    for start, stop in [
        (0, 0),
        (0, len(ids)),
        (999, 1001),
        (1000, 2000),
        (21_500, 21_501),
    ]:
        assert token_file.ids(start, stop).tolist() == ids[start:stop]


def test_detects_truncated_and_corrupted_files():
    # Deliberately corrupt the file, first by truncating it and then by flipping a bit.
    file_bytes = bytearray(build_token_file([list(range(5000))], plane_bits=8))
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(file_bytes[:-1]))
    file_bytes[40] ^= 1
    with pytest.raises(zstandard.ZstdError):
        TokenFile(pa.BufferReader(file_bytes)).ids(0, 10)


def test_token_files_contain_all_documents_in_id_order(
    spark, tmp_path, tokenizer_folder, as_if_large
):
    rows = [*generate_rows(80), *EDGE_CASE_ROWS, generate_long_row()]
    reference_tokenizer = Tokenizer.from_file(
        str(tokenizer_folder / "byte_bpe_50k.json")
    )
    expected_ids = [
        reference_tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [0]
        for row in rows
    ]
    actual = queries.token_file_contents(spark, write_corpus(tmp_path, rows)).collect()
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in actual
    ) == Counter(
        (row[0], len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids in zip(rows, expected_ids)
    )
    actual.sort(key=lambda row: (row.doc_id is None, row.doc_id or 0, row.start))
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]


def test_reader_ignores_unlisted_files_and_writer_rejects_overwrite(
    spark, tmp_path, tokenizer_folder
):
    docs = make_documents_df(spark, generate_rows(40))
    folder = tmp_path / "to kens"
    encoder = TextEncoder(tokenizer_folder / "byte_bpe_50k.json", end_id=0)
    write_token_files(
        docs, encoder, str(folder), block_ids=64, plane_bits=1, file_text_bytes=2000
    )
    files = list(folder.glob("*.tokens"))
    assert len(files) > 8
    (folder / "from-a-lost-task.tokens").write_bytes(files[0].read_bytes())
    assert collect_multiset(
        read_token_files(spark, str(folder)), "doc_id"
    ) == collect_multiset(docs, "doc_id")
    with pytest.raises(FileExistsError):
        write_token_files(docs, encoder, str(folder))


def test_empty_table_produces_no_token_files(spark, tmp_path):
    assert queries.token_file_contents(spark, write_corpus(tmp_path, [])).count() == 0
