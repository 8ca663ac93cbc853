"""Starting, draining and stopping streaming queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

DEFAULT_TRIGGER = "5 seconds"
#: Messages that a Python worker gets at once. It holds several copies of them, and a message may be long.
MESSAGES_AT_ONCE = 1_000


@contextmanager
def short_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Queries started inside hand at most ``MESSAGES_AT_ONCE`` rows at a time to Python; they keep the settings of their start."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    if not 0 < int(before) <= MESSAGES_AT_ONCE:
        spark.conf.set(key, str(MESSAGES_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
          drain: bool = False, name: str | None = None) -> StreamingQuery:
    """Start a query with its own required checkpoint location.

    ``drain=True`` processes everything available now and stops (batch-style run);
    otherwise a processing-time trigger fires every ``trigger``.
    """
    if not checkpoint:
        raise ValueError("every streaming query needs its own checkpoint location")
    w = writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if drain else w.trigger(processingTime=trigger)
    with short_arrow_batches(SparkSession.active()):
        return w.start()


def run_to_end(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Drain the input and wait for the query to finish; re-raise its failure.

    Returns the finished query, whose ``recentProgress`` holds per-batch timings.
    """
    q = start(writer, checkpoint, drain=True, name=name)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q


def batch_durations_ms(query: StreamingQuery) -> list[int]:
    """Wall time of each recent micro-batch that read input."""
    return [p["durationMs"].get("triggerExecution", 0) for p in query.recentProgress
            if p.get("numInputRows", 0) > 0]
