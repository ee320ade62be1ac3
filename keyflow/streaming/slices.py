"""The windowed join with table enrichment as one continuous query.

Arriving records are appended to a log below the work folder. Once the clock (the greatest time
seen, less the grace period) passes a stretch of time, nothing can be added to it: its pairs
are joined and enriched by the batch operators, which split hot keys, and written. A batch
reads only the logged batches that still hold open times, and the table as of the last
clock. Everything a batch needs from its predecessor is in one small row, written last, so a
batch that runs again after a failure gives the same output.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import NULL_TEXT
from keyflow.functions.time import millis
from keyflow.operators import joins
from keyflow.session import materialize
from keyflow.streaming.sinks import batch_written, last_batch, read_batch, write_batch_once

RECORDS = "topic string, partition int, offset bigint, key int, value string, ts timestamp"
FOREVER = 2**62


@dataclass
class JoinEnrich:
    """Pairs records of ``a_topic`` and ``b_topic`` within ``window_ms``, and adds to each pair the value
    of ``table_topic`` as of its time. ``joiner`` makes the value of a pair, ``enricher`` that of the
    result from the pair's and the table's (null for a miss)."""

    a_topic: str
    b_topic: str
    table_topic: str
    window_ms: int
    grace_ms: int
    joiner: Callable[[Column, Column], Column] = F.concat
    enricher: Callable[[Column, Column], Column] | None = None
    null_text: str = NULL_TEXT

    def advance(self, records: DataFrame, batch_id: int, out_folder: str, work: str,
                finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Take in a batch of ``records`` and write the pairs that became final, shaped by
        ``finish``. Records of A and B from before the clock come too late and are left out."""
        spark = records.sparkSession
        if batch_written(spark, f"{work}/state", batch_id):
            return
        state = self._state(spark, work, batch_id - 1)
        usable = records.where(F.col("key").isNotNull() & F.col("topic").isin(self.a_topic, self.b_topic, self.table_topic))
        late = (F.col("topic") != self.table_topic) & (millis("ts") <= state["clock"])
        write_batch_once(usable.where(~late).select("topic", "partition", "offset", "key", "value", "ts"), f"{work}/records", batch_id)
        new = read_batch(spark, f"{work}/records", batch_id, RECORDS)
        low, high = new.agg(F.min(millis("ts")), F.max(millis("ts"))).first()
        if high is not None:
            state["open"].append([batch_id, low, high])
            state["latest"] = max(state["latest"], high)
        self._close(spark, state, state["latest"] - self.grace_ms - 1, batch_id, out_folder, work, finish)

    def close(self, spark: SparkSession, out_folder: str, work: str,
              finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Write all pairs that still wait. No more input may follow."""
        last = last_batch(spark, f"{work}/state")
        if last is not None:
            state = self._state(spark, work, last)
            if state["clock"] < FOREVER:
                self._close(spark, state, FOREVER, last + 1, out_folder, work, finish)

    def _state(self, spark: SparkSession, work: str, batch_id: int) -> dict:
        if batch_id < 0:
            return {"clock": -FOREVER, "latest": -FOREVER, "open": [], "tables": []}
        return json.loads(read_batch(spark, f"{work}/state", batch_id, "state string").first()[0])

    def _close(self, spark: SparkSession, state: dict, clock: int, batch_id: int, out_folder: str, work: str, finish) -> None:
        before = state["clock"]
        ready = [b for b, low, _ in state["open"] if low <= clock]
        if clock > before and ready:
            logged = read_batch(spark, f"{work}/records", ready, RECORDS).where(millis("ts") <= clock)
            a, b = (logged.where((F.col("topic") == t) & (millis("ts") > before - self.window_ms)) for t in (self.a_topic, self.b_topic))
            pairs = joins.interval_join(a, b, self.window_ms, joiner=self.joiner).where(millis("ts") > before)
            pairs = materialize(pairs)
            # with late ones, which still count for the pairs to come
            fresh = logged.where(F.col("topic") == self.table_topic).select("key", "partition", "offset", "ts", "value")
            known = self._tables(spark, work, state).unionByName(fresh)
            needed = known.join(pairs.select("key").distinct(), "key", "left_semi")
            rows = joins.enrich_pairs(pairs, needed, self.null_text, self.enricher)
            write_batch_once(finish(rows), out_folder, batch_id)
            if clock < FOREVER:  # else no pairs follow that need the table
                self._add_versions(spark, work, state, fresh, batch_id)
            state["clock"] = clock
            state["open"] = [b for b in state["open"] if b[2] > clock - self.window_ms]
        write_batch_once(spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1), f"{work}/state", batch_id)

    def _tables(self, spark: SparkSession, work: str, state: dict) -> DataFrame:
        return read_batch(spark, f"{work}/table", [b for b, _ in state["tables"]], "key int, partition int, offset bigint, ts timestamp, value string")

    def _add_versions(self, spark: SparkSession, work: str, state: dict, fresh: DataFrame, batch_id: int) -> None:
        """Store the newest version of each key. Tables of like age are merged, as digits carry over
        when counting in binary, so few are read and a row is rewritten a few times at most."""
        merged, level = fresh, 0
        while state["tables"] and state["tables"][-1][1] == level:
            merged = merged.unionByName(self._tables(spark, work, {"tables": [state["tables"].pop()]}))
            level += 1
        newest = F.max_by(F.struct("partition", "offset", "ts", "value"), F.struct("ts", "offset", "partition"))
        write_batch_once(merged.groupBy("key").agg(newest.alias("row")).select("key", "row.*"), f"{work}/table", batch_id)
        state["tables"].append([batch_id, level])
