"""Latest-value tables kept current by a stream, with their changes written as a log.

Each batch is put through a batch operator together with the table rows of its keys, so a hot key is
split like in a batch job. A deleted key keeps its position, so an older record that is
replayed later cannot revive it, and redelivered copies change nothing.

The table is stored in shards by key. A batch reads and rewrites only the shards of its keys;
a small file, written last, says which batch holds the current version of each shard. A batch
that runs again after a failure therefore starts from the same table and gives the same output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import tables as t
from keyflow.operators import wire as w
from keyflow.session import materialize
from keyflow.sources.schemas import LOG_RECORDS, WIRE_RECORDS
from keyflow.sources.tables import of_topic, read_stream
from keyflow.streaming.runner import dedupe_positions, run_available
from keyflow.streaming.sinks import batch_path, batch_written, last_batch, read_batch, write_batch_once

CHANGE_SCHEMA = "key int, partition int, offset long, ts timestamp, old_value string, value string"
FEED_SCHEMA = "key int, partition int, offset long, ts timestamp, value string"
ROW_SCHEMA = "key int, value string, ts timestamp, partition int, offset long"
ROW = ["key", "value", "ts", "partition", "offset"]
SHARDS = 64

#: Makes the output of a batch from its records and the table before them.
Change = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class StoredTable:
    """The last record of each key below ``folder``, deleted keys included. Choose ``shards`` so that one
    holds some hundred megabytes; the number is fixed once the table exists."""

    folder: str
    shards: int = SHARDS

    def read(self, spark: SparkSession) -> DataFrame:
        """The live rows as of the last complete batch."""
        last = last_batch(spark, f"{self.folder}/current")
        return t.live_rows(self._rows(spark, {} if last is None else self._current(spark, last)))

    def advance(self, records: DataFrame, batch_id: int, change: Change, out_folder: str) -> None:
        """Write ``change(records, table)`` to ``out_folder`` and take the records into the table."""
        spark = records.sparkSession
        if batch_written(spark, f"{self.folder}/current", batch_id):
            return
        shard = F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int").alias("shard")
        new = materialize(t.keyed(records).select(*ROW, shard))
        current = self._current(spark, batch_id - 1) if batch_id > 0 else {}
        touched = [r.shard for r in new.select("shard").distinct().collect()]
        table = self._rows(spark, {s: current[s] for s in touched if s in current})
        write_batch_once(change(new, table), out_folder, batch_id)
        merged = t.merge_snapshot(table, new).select(*ROW, shard).repartition("shard")
        write_batch_once(merged, f"{self.folder}/rows", batch_id, partition_by=["shard"])
        current |= dict.fromkeys(touched, batch_id)
        versions = spark.createDataFrame(list(current.items()), "shard int, version long")
        write_batch_once(versions.coalesce(1), f"{self.folder}/current", batch_id)

    def _current(self, spark: SparkSession, batch_id: int) -> dict[int, int]:
        return dict(map(tuple, read_batch(spark, f"{self.folder}/current", batch_id, "shard int, version long").collect()))

    def _rows(self, spark: SparkSession, versions: dict[int, int]) -> DataFrame:
        if not versions:
            return spark.createDataFrame([], ROW_SCHEMA)
        paths = [f"{batch_path(f'{self.folder}/rows', version)}/shard={shard}" for shard, version in versions.items()]
        return spark.read.schema(ROW_SCHEMA).parquet(*paths)


def follow_table(spark: SparkSession, source: str | DataFrame, topic: str, change: Change, out_folder: str,
                 work: str, max_files_per_trigger: int | None = None, trigger: str | None = None,
                 shards: int = SHARDS):
    """Keep the table of a changelog topic current and write what ``change`` makes of each batch to
    ``out_folder``, once (``sinks.read_batches``).

    ``change`` may be any operator that reports changes since a table, such as
    ``changes_with_old``, ``table_change_feed`` or ``segment_changes``. The table is
    ``StoredTable(f"{work}/table")``. A run with the same ``work`` folder continues where the last one stopped.
    """
    table = StoredTable(f"{work}/table", shards)
    records = of_topic(read_stream(spark, source, LOG_RECORDS, max_files_per_trigger), topic)
    writer = records.writeStream.foreachBatch(lambda rows, batch_id: table.advance(rows, batch_id, change, out_folder))
    return run_available(writer, f"{work}/checkpoint", trigger=trigger)


def follow_wire_table(spark: SparkSession, source: str | DataFrame, change: Change, out_folder: str,
                      quarantine_folder: str, work: str, max_files_per_trigger: int | None = None,
                      trigger: str | None = None, shards: int = SHARDS):
    """``follow_table`` on the raw binary records of one topic. Records with malformed keys go to
    ``quarantine_folder``; the changes are written in binary form."""
    table = StoredTable(f"{work}/table", shards)

    def advance(raw: DataFrame, batch_id: int) -> None:
        write_batch_once(w.quarantined(raw), quarantine_folder, batch_id)
        table.advance(w.decode(raw), batch_id, lambda new, old: w.encode_changes(change(new, old)), out_folder)

    raw = read_stream(spark, source, WIRE_RECORDS, max_files_per_trigger)
    return run_available(raw.writeStream.foreachBatch(advance), f"{work}/checkpoint", trigger=trigger)


def decode_stream(spark: SparkSession, source: str, out_folder: str, quarantine_folder: str,
                  checkpoint: str, max_files_per_trigger: int | None = None,
                  trigger: str | None = None):
    """Decode raw records as a stream: distinct positions, malformed keys quarantined with
    their raw bytes and a reason, the rest typed and written exactly once."""
    raw = dedupe_positions(read_stream(spark, source, WIRE_RECORDS, max_files_per_trigger),
                           ["topic", "partition", "offset"], event_time="timestamp")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch_once(w.decode(batch), out_folder, batch_id)
            write_batch_once(w.quarantined(batch), quarantine_folder, batch_id)
        finally:
            batch.unpersist()

    return run_available(raw.writeStream.foreachBatch(each_batch), checkpoint, trigger=trigger)
