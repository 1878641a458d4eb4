"""Reading from physical plans which rows a job moves."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, DataFrameWriter


def plan(frame: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as text:
        frame.explain()
    return text.getvalue()


def get_shuffle_keys(*frames: DataFrame) -> list[str]:
    """The keys of each hash shuffle, such as "doc_entry, line_num"."""
    text = re.sub(r"#\d+L?", "", "\n".join(map(plan, frames)))
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\), [A-Z_]+", text)


def capture_parquet_writes(monkeypatch) -> list[DataFrame]:
    """A list that gets every frame that is written as Parquet from now on."""
    frames, write = [], DataFrameWriter.parquet

    def note_and_write(writer, path):
        frames.append(writer._df)
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", note_and_write)
    return frames
