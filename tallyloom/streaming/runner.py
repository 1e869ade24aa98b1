"""Helpers for starting streaming queries that update tables in each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyloom.sources.scratch import scratch_step


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID, resuming from the checkpoint under ``target``.

    Output tables track processed batches by ID, so the checkpoint must be retained as long as those tables.
    """

    def process_with_scratch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_step(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    return (
        checkpointed_writer(stream_df, f"{target}/stream_progress", every)
        .foreachBatch(process_with_scratch)
        .start()
    )


def checkpointed_writer(
    stream_df: DataFrame, checkpoint_dir: str, every: str | None
) -> DataStreamWriter:
    """Return a stream writer that checkpoints to ``checkpoint_dir``.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs indefinitely. Otherwise
    it processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream_df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )
