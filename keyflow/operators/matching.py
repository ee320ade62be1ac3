"""One-to-one matching of the records of two streams."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.time import from_millis, millis
from keyflow.operators.joins import stream_records
from keyflow.operators.scan import ordered_scan
from keyflow.session import materialize


def _queue(window_ms: int):
    """Clicks wait in a queue; a payment takes the first that is not too old for it."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, stretch = deque(), None
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if stretch != (row.key, row.stretch):
                    waiting, stretch = deque(), (row.key, row.stretch)
                if row.side == 0:
                    waiting.append((row.partition, row.offset, row.ms))
                    continue
                while waiting and waiting[0][2] < row.ms - window_ms:
                    waiting.popleft()
                found.append((row.key, row.partition, row.offset, row.ms, *(waiting.popleft() if waiting else (None, None, None))))
            yield pd.DataFrame(found, columns=["key", "partition", "offset", "ms", "click_partition", "click_offset", "click_ms"]).astype(
                {"click_partition": "Int32", "click_offset": "Int64", "click_ms": "Int64"})
    return run


def match_once(clicks: DataFrame, payments: DataFrame, window_ms: int) -> DataFrame:
    """Each payment with the first click of its key, at most ``window_ms`` before or after it, that no
    earlier payment took; both in the order of ts, offset and partition. This matches as many payments
    as possible, and never in crossed order. Payments without a click stay, with nulls.

    Nothing matches across a pause longer than the window, so a busy key is split at its pauses.
    """
    sides = [stream_records(r).select("key", millis("ts").alias("ms"), F.lit(side).alias("side"), "offset", "partition")
             for side, r in enumerate((clicks, payments))]
    events = materialize(ordered_scan(sides[0].unionByName(sides[1]), by=["key"], order=["ms", "side", "offset", "partition"], prefix_max={"before": "ms"}))
    pause = F.when(F.col("ms") - F.col("before") > window_ms, 1).otherwise(0)
    events = ordered_scan(events.withColumn("pause", pause), by=["key"], order=["ms", "side", "offset", "partition"], prefix_sum={"pauses": "pause"})
    # a payment's turn comes when all clicks that it may take have been seen
    turn = F.col("ms") + F.col("side") * window_ms
    events = events.select("key", (F.coalesce("pauses", F.lit(0)) + F.col("pause")).alias("stretch"), turn.alias("turn"), "side", "ms", "offset", "partition")
    matched = (events.repartition("key", "stretch").sortWithinPartitions("key", "stretch", "turn", "side", "offset", "partition")
               .mapInPandas(_queue(window_ms), "key int, partition int, offset bigint, ms bigint, click_partition int, click_offset bigint, click_ms bigint"))
    return matched.select("key", "partition", "offset", from_millis("ms").alias("ts"), "click_partition", "click_offset", from_millis("click_ms").alias("click_ts"))
