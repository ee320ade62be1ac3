"""Starting streaming queries and running them over the input available now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str,
                  query_name: str | None = None, trigger: str | None = None) -> StreamingQuery:
    """Process everything available now (possibly in several micro-batches), then stop.

    With ``trigger`` (a processing-time interval such as "30 seconds") the query runs
    continuously instead and is returned running. Restarting with the same
    ``checkpoint`` continues after the last committed batch.
    """
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=trigger) if trigger else w.trigger(availableNow=True)
    if query_name:
        w = w.queryName(query_name)
    q = w.start()
    if trigger:
        return q
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")
    return q


def dedupe_positions(records: DataFrame, position: list[str],
                     horizon: str | None = None, event_time: str = "ts") -> DataFrame:
    """Drop redelivered copies of a log position in a stream.

    Without ``horizon`` every position seen is remembered (exact; the state store holds
    one small entry per record, spread evenly by the position hash). With a horizon such
    as "2 hours", positions are forgotten once the watermark passes their time by that
    much, which bounds state; copies arriving later than that are then dropped as late.
    """
    if horizon is None:
        return records.dropDuplicates(position)
    return records.withWatermark(event_time, horizon).dropDuplicatesWithinWatermark(position)
