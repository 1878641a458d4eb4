"""Exactly-once delivery of micro-batches to warehouse tables.

After a restart, Spark replays the last uncommitted batch. A table commits each batch ID atomically
with its rows, so a replayed batch is detected and leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallystar.warehouse.table import Table


def build_stream_writer(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that checkpoints under `table.path`. The caller adds a trigger and starts it.

    `process_batch` receives each new batch and must finish by publishing `table` with `batch_id`
    in the commit metadata.
    """

    def process_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(table, batch_id):
            process_batch(batch_df, batch_id)
        else:
            # A stateful query only commits its state when the batch is executed.
            batch_df.write.format("noop").mode("append").save()

    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .foreachBatch(process_if_new)
    )


def is_new_batch(table: Table, batch_id: int) -> bool:
    """Return True if the batch has not yet been committed to the table."""
    return batch_id > table.note("batch_id", -1)


def catch_up(stream_writer: DataStreamWriter) -> None:
    """Process all available input, then stop."""
    stream_writer.trigger(availableNow=True).start().awaitTermination()
