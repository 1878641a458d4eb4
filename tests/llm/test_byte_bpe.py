import base64
from collections import Counter

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm import queries
from tallystar.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, split_at_safe_boundaries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    write_corpus,
    make_documents_df,
    generate_long_row,
    generate_rows,
    sha256,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def library(tokenizer_folder) -> tiktoken.Encoding:
    lines = (tokenizer_folder / RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("aslt'1.,é漢。🙂 \n\r\t\x1c\x85\xa0 ", max_size=40), st.integers(1, 5))
def test_splitting_at_safe_boundaries_preserves_token_ids(library, text, chunk_chars):
    chunks = list(split_at_safe_boundaries(text, chunk_chars))
    assert sum(map(library.encode_ordinary, chunks), []) == library.encode_ordinary(
        text
    )


@pytest.mark.parametrize(
    "rows",
    [[*generate_rows(30), *EDGE_CASE_ROWS, generate_long_row()], []],
    ids=["odd", "empty"],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, tmp_path, library, rows):
    expected_ids = [library.encode_ordinary(text or "") for _, text, _ in rows]
    assert collect_multiset(
        queries.bpe_round_trip(spark, write_corpus(tmp_path, rows))
    ) == Counter(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text or ""))
        for (doc_id, text, _), ids in zip(rows, expected_ids)
    )


def test_encodes_texts_without_safe_boundaries(spark, tokenizer_folder, library):
    rows = [(1, "é1'" * 50 + " " * 30 + "x", "a"), (2, " " * 1_100_000 + "x", "a")]
    bpe = ByteBpe(spark, tokenizer_folder / RANK_FILE, piece_chars=8)
    short_row, long_row = sorted(
        bpe.decode(bpe.encode(make_documents_df(spark, rows))).collect()
    )
    assert short_row.ids == library.encode_ordinary(rows[0][1])
    assert long_row.decoded == rows[1][1].encode() and long_row.ids[
        -1:
    ] == library.encode_ordinary(" x")


def test_decode_returns_raw_bytes_for_partial_utf8_character(spark, library):
    lead_byte_id = library.encode_single_token(b"\xc3")
    encoded_df = spark.createDataFrame(
        [(1, [lead_byte_id]), (2, None)], "doc_id long, ids array<int>"
    )
    decoded_df = queries.multilingual_bpe(spark).decode(encoded_df)
    assert collect_multiset(decoded_df, "doc_id", "decoded") == {
        (1, b"\xc3"): 1,
        (2, b""): 1,
    }
