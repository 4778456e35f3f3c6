"""Starting micro-batch jobs: trigger choice and checkpointed ``foreachBatch``.

Jobs run every few seconds in production (``trigger="5 seconds"``) and with
``trigger="available"`` to process everything present and stop (tests and
catch-up runs). The checkpoint folder records source progress, so a restarted
job resumes after the last committed micro-batch; sinks are idempotent per
batch, so a batch replayed after a crash changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

AVAILABLE = "available"


def start(
    source: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str = AVAILABLE,
    name: str | None = None,
) -> StreamingQuery:
    """Starts ``batch_fn`` over the stream with a checkpoint and trigger."""
    writer = source.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger == AVAILABLE:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run_available(source: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Processes all data present now, then returns."""
    finish(start(source, batch_fn, checkpoint, AVAILABLE))


def finish(*queries: StreamingQuery) -> None:
    """Waits for queries that process what is present, and raises the first error."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
