"""Sinks shared by the streaming jobs.

Each job returns a writer with its sink and checkpoint configured, so the caller picks the trigger:
``writer.start()`` keeps running, while ``run_available_now(writer)`` processes the available data
and returns.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from driftlens import storage
from driftlens.sources.keyed_table import KeyedTable


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def checkpointed_writer(stream_df: DataFrame, folder: str) -> DataStreamWriter:
    """Return a writer that checkpoints its offsets and state in the job's folder."""
    return stream_df.writeStream.option(
        "checkpointLocation", storage.join(folder, "checkpoint")
    )


def foreach_batch_writer(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``process_batch`` per micro-batch. A restart may replay the last one with its ID."""
    return checkpointed_writer(stream_df, folder).foreachBatch(process_batch)


def upsert_aggregates(
    aggregates_df: DataFrame, folder: str, table: KeyedTable
) -> DataStreamWriter:
    """Upsert the rows of a streaming aggregation into ``table`` whenever they change."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch():
            table.upsert(batch_id, batch_df)
        else:
            # A replayed batch is already stored, but must be evaluated for its state to commit.
            batch_df.write.format("noop").mode("overwrite").save()

    return foreach_batch_writer(aggregates_df, folder, upsert_batch).outputMode(
        "update"
    )
