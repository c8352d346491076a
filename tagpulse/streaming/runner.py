"""Starting streaming queries with a checkpoint and a trigger."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or "available-now" drains what has landed and stops; else a processing-time interval."""
    if trigger is None or trigger == "available-now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None, name: str | None = None) -> StreamingQuery:
    writer = with_trigger(writer.option("checkpointLocation", checkpoint), trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input; raise its error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
