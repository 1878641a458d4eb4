"""Tokenization with a `tokenizers` file, using a per-worker cache of encoded words.

A byte-level BPE pre-tokenizes text with a regex and encodes each match independently. Splitting at
guaranteed match boundaries therefore leaves the token ids unchanged and avoids re-encoding repeated
words, which make up most of any corpus. Other tokenizer types receive whole texts.
"""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tallystar.llm.arrays import offsets_of, run_bounds
from tallystar.llm.batches import get_bytes_and_offsets, list_array

CACHE_BYTES = 48 * 2**20

_BYTES_PER_CHUNK = 2**12
_WHITESPACE_BYTES = list(b" \t\r\n")


def _word_ends() -> np.ndarray:
    """Build a lookup table of pre-tokenizer match boundaries, indexed by [byte, previous byte]."""
    alphanumeric = list((string.ascii_letters + string.digits).encode())
    punctuation = list(string.punctuation.encode())
    # UTF-8 continuation bytes that never end a non-ASCII whitespace character.
    non_space_endings = sorted(set(range(0x8B, 0xC0)) - {0x9F, 0xA0, 0xA8, 0xA9, 0xAF})
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[np.ix_(punctuation, alphanumeric)] = True
    is_boundary[
        np.ix_(_WHITESPACE_BYTES, alphanumeric + punctuation + non_space_endings)
    ] = True
    return is_boundary


class TextEncoder:
    """Encode texts like `Tokenizer.encode(text, add_special_tokens=False)` and append `end_id`.

    The tokenizer file is read on the driver. Special token strings in a text are encoded as those
    tokens, as in the library, unless `special_as_text` is set.
    """

    def __init__(
        self, tokenizer_file: str | Path, end_id: int, special_as_text: bool = False
    ):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id = end_id
        self._special_as_text = special_as_text
        config = json.loads(self._definition)
        self._added_tokens = {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._word_ends = _word_ends() if _encodes_words_independently(config) else None
        self._known = pa.schema(
            {"word": pa.binary(), "ids": pa.list_(pa.int32())}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(texts)
        if self._word_ends is None:
            ids, offsets = self._encode(data, offsets)
        else:
            bounds = self._word_bounds(texts, data, offsets)
            words = pa.Array.from_buffers(
                pa.binary(),
                len(bounds) - 1,
                [None, pa.py_buffer(bounds), pa.py_buffer(data)],
            ).dictionary_encode()
            encoded = self._cached(words.dictionary).take(words.indices)
            word_offsets = np.searchsorted(bounds, offsets.astype(np.int32))
            ids = encoded.values.to_numpy()
            offsets = encoded.offsets.to_numpy()[word_offsets]
        terminated_ids = np.insert(ids, offsets[1:], self._end_id)
        return list_array(terminated_ids, offsets + np.arange(len(offsets)))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token id. A byte-level vocabulary uses one character per byte."""
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.encode())
            for token_id, token in self._added_tokens.items()
        }
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    def _encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the texts delimited by `bounds` and return flat ids and per-text offsets."""
        encode = self._tokenizer.encode_batch_fast
        texts = (
            str(data[start:end], "utf-8") for start, end in pairwise(bounds.tolist())
        )
        ids = [
            np.int32(encode([text], add_special_tokens=False)[0].ids) for text in texts
        ]
        return np.concatenate([np.int32([]), *ids]), offsets_of(list(map(len, ids)))

    def _word_bounds(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if len(data) > 2:
            byte_pairs = np.left_shift(data[1:], 8, dtype=np.uint16) | data[:-1]
            is_boundary[1:-1] = self._word_ends.ravel()[byte_pairs]
            # Two-byte characters from U+00C0 onward are never whitespace.
            two_byte_ends = (
                np.flatnonzero(data[:-2] - np.uint8(0xC3) <= 0xDF - 0xC3) + 2
            )
            is_boundary[two_byte_ends] |= np.isin(
                data[two_byte_ends], _WHITESPACE_BYTES
            )
        # An added token may span a word boundary, so texts that contain one are not split.
        for token in self._added_tokens.values():
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary).astype(np.int32)

    def _cached(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words via the cache. Eviction keeps the older, more frequent half."""
        if self._known.nbytes > CACHE_BYTES:
            self._known = self._known[: len(self._known) // 2]
        word_indices = pc.index_in(self._known["word"], words)
        hits = word_indices.drop_null().to_numpy()
        result_indices = np.full(len(words), -1)
        result_indices[hits] = np.arange(len(hits))
        new_words = words.filter(result_indices < 0)
        result_indices[result_indices < 0] = np.arange(len(hits), len(words))
        new_entries = pa.table(
            {"word": new_words, "ids": self._encode_words(new_words)}
        )
        ids = [
            *self._known["ids"].filter(word_indices.is_valid()).chunks,
            *new_entries["ids"].chunks,
        ]
        self._known = pa.concat_tables([self._known, new_entries])
        return pa.concat_arrays(ids).take(result_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize chunks of whitespace-separated words, then split the token ids by word."""
        data, offsets = get_bytes_and_offsets(words)
        first_byte = data[offsets[:-1]]
        prev_byte = data[offsets[:-1] - 1]
        can_concat = (
            np.isin(first_byte, _WHITESPACE_BYTES)
            & self._word_ends[first_byte, prev_byte]
        )
        chunk_bounds = run_bounds(
            np.cumsum(~can_concat), offsets[:-1] // _BYTES_PER_CHUNK
        )
        ids, _ = self._encode(data, offsets[chunk_bounds])
        return list_array(
            ids, np.searchsorted(offsets_of(self._token_bytes[ids]), offsets)
        )


def _encodes_words_independently(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and isinstance(model["vocab"], dict)
        and model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        and not any(map(model.get, unsupported_options))
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )
