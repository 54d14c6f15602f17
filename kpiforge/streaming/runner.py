"""Running a streaming query until it has processed everything available."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all currently available input in micro-batches, then stop.

    ``handle_batch(batch, epoch)`` must be idempotent: after a failure Spark replays
    the last uncommitted batch from ``checkpoint``. It may read the batch several times; the batch
    is computed once.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            handle_batch(batch, epoch)
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
