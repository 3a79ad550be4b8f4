"""Run a streaming query over what is available, or keep it running."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                 name: str | None = None, every: float | None = None) -> StreamingQuery:
    """Start ``handler`` on each micro-batch; rerunning with the same checkpoint resumes.

    Without ``every`` the query ends with the input now available. ``availableNow`` honours the
    source's per-trigger limits, so large inputs still arrive in several bounded micro-batches.
    With ``every`` it looks for new input that many seconds apart until it is stopped.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": f"{every} seconds"}
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> None:
    """Process all currently available input with ``handler`` per micro-batch, then stop."""
    query = start_stream(stream, handler, checkpoint, name)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
