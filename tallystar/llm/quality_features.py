"""Language-agnostic features that measure how closely a text resembles prose, without word lists."""

from __future__ import annotations

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallystar.llm.batches import list_array

_PUNCTUATION = ".,;:!?'\"()-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": string.whitespace,
    "line_breaks": "\n",
    "stops": _PUNCTUATION,
    "symbols": "".join(set(string.punctuation) - set(_PUNCTUATION)),
}
_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _BYTE_CLASSES.values()],
    np.int64,
)
_SHORT_WORD_BYTES = 3
_WORDS_PER_PASSAGE = 100

FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "word_length",
    "short_words",
    "top_word",
    "fresh_words",
    "fresh_lines",
    "compressed_size",
)


def features(utf8_col: Column) -> Column:
    """Compute the `FEATURES` vector over the full text. Texts with no words get all zeros."""

    def compute_batch_features(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        values = np.array(
            [_compute_text_features(text.as_py(), compressor) for text in texts],
            np.float64,
        )
        return list_array(values.ravel(), np.arange(len(texts) + 1) * len(FEATURES))

    return arrow_udf(compute_batch_features, "array<double>")(utf8_col)


def _compute_text_features(
    text: bytes, compressor: zstandard.ZstdCompressor
) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in text.splitlines() if line]
    # Compute lexical diversity per passage; over the full text it would only reflect length.
    distinct_word_count = sum(
        len(set(words[start : start + _WORDS_PER_PASSAGE]))
        for start in range(0, len(words), _WORDS_PER_PASSAGE)
    )
    return [
        *(
            _CLASS_MASKS
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / len(text)
        ),
        math.log1p(len(words)),
        word_lengths.sum() / len(words),
        np.count_nonzero(word_lengths <= _SHORT_WORD_BYTES) / len(words),
        (max(Counter(words).values()) - 1) / len(words),
        distinct_word_count / len(words),
        sum(map(len, set(lines))) / sum(map(len, lines)),
        min(len(compressor.compress(text)) / len(text), 1.0),
    ]
