"""Small synthetic document tables and edge-case rows for testing operators."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Column names the operators use internally, added to the input to expose name collisions.
CONFLICTING_COLUMNS = (
    "size target taken weight epoch finish fingerprint root digest file row_index document content"
    " row_hash kept score features spans ids start trains block tie count _metadata _position"
).split()

EDGE_CASE_ROWS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c", "b"),
    (9004, "one", None),
    (9005, " Two  WORDS\n", "É"),
    (
        9006,
        "ÀÉ no break  em \x1c \x85 nul\x00byte 漢字，漢字。 🙂🙂 it's <|endoftext|> ſ",
        "Z",
    ),
    (None, "a row without an id", "a"),
    (None, "another row without an id", "b"),
    (9007, "a row that comes twice", "c"),
    (9007, "a row that comes twice", "c"),
    (9008, "one id with two texts", "a"),
    (9008, "two texts with one id", "b"),
    (-5, "a negative id", "a"),
    (2**62, "a huge id", "a"),
]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 3000) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    syllables = "ta ne o ris um ke la i don sé".split()
    words = ("".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks)
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def generate_rows(count: int, seed: int = 0, max_words: int = 120) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            doc_id,
            generate_text(rng, rng.randint(max_words // 3, max_words)),
            rng.choice("aaabcd"),
        )
        for doc_id in range(count)
    ]


def generate_long_row(num_words: int = 150_000) -> tuple:
    return 9100, generate_text(random.Random(9), num_words), "b"


def make_documents_table(rows: list[tuple]) -> pa.Table:
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return table


def make_documents_df(spark, rows: list[tuple], partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows)).repartition(partitions)


def write_corpus(corpus_dir: Path, rows: list[tuple], **extra_tables: pa.Table) -> str:
    """Write the rows to the `documents` table as three Parquet files, plus any extra tables."""
    (corpus_dir / "documents.parquet").mkdir(parents=True)
    for part in range(3):
        pq.write_table(
            make_documents_table(rows[part::3]),
            corpus_dir / f"documents.parquet/part-{part}.parquet",
        )
    for name, table in extra_tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def split_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def is_in_fold(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == 2


def corrupt_text(variant: int, text: str) -> str:
    """Corrupt the text in one of four ways to simulate a low-quality document."""
    words = text.split()
    corrupted_texts = [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        f"{words[-1]} " * len(words),
    ]
    return corrupted_texts[variant % len(corrupted_texts)]


def make_labels_table(labels: list[tuple]) -> pa.Table:
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
