"""Membership from a heartbeat stream.

``sessions_stream`` uses ``session_window`` in append mode: a session is emitted once
the watermark passes its last beat plus the timeout, i.e. once it has closed.

``changes_stream`` (one 'joined' and one 'left' row per session) and ``watch_stream``
(per group and change instant: who joined, who left, who is live) keep per-key state
with an event-time timer. Beats wait in state until the watermark passes them, so the
tracker sees each key's beats in time order even when they arrive out of order; a
session closes when the watermark passes its last beat plus the timeout.

The last run over finished input can end with a far-future marker beat (without a group)
that moves the watermark past every open session so all of them close.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyflow.operators.membership import DEFAULT_TIMEOUT_MS, MEMBER
from keyflow.sources.schemas import HEARTBEATS
from keyflow.sources.tables import read_stream
from keyflow.streaming.runner import run_available

END_TIME = dt.datetime(2200, 1, 1)
DEFAULT_DELAY_MS = 10 * 60 * 1000
_MS = pd.Timedelta(milliseconds=1)


def _ms(ts) -> int:
    return int(pd.Timestamp(ts).value // 1_000_000)


def _ts(ms: int) -> pd.Timestamp:
    return pd.Timestamp(ms, unit="ms")


def heartbeat_stream(spark: SparkSession, source: str, markers: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    beats = read_stream(spark, source, HEARTBEATS, max_files_per_trigger)
    if markers is not None:
        beats = beats.unionByName(spark.readStream.schema(HEARTBEATS).parquet(markers))
    return beats


def write_end_marker(spark: SparkSession, folder: str) -> None:
    """Append the far-future marker beat that closes every open session."""
    spark.createDataFrame([(None, None, None, END_TIME)], HEARTBEATS) \
        .coalesce(1).write.mode("append").parquet(folder)


def prepare_markers(spark: SparkSession, folder: str) -> None:
    spark.createDataFrame([], HEARTBEATS).write.mode("append").parquet(folder)


def sessions_stream(beats: DataFrame, timeout_ms: int = DEFAULT_TIMEOUT_MS,
                    delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Closed sessions as they close: group_id, member_id, session_start, session_end,
    beats (repeated beats within the delay count once)."""
    gap = f"{timeout_ms * 1000 + 1} microseconds"
    b = (beats.withWatermark("ts", f"{delay_ms} milliseconds")
         .dropDuplicatesWithinWatermark([*MEMBER, "ts"]))
    agg = (b.groupBy(*MEMBER, F.session_window("ts", gap).alias("w"))
           .agg(F.min("ts").alias("session_start"), F.max("ts").alias("last_beat"),
                F.count(F.lit(1)).alias("beats")))
    return (agg.where(F.col("group_id").isNotNull())
            .select(*MEMBER, "session_start",
                    F.timestamp_add("MILLISECOND", F.lit(timeout_ms), "last_beat")
                    .alias("session_end"), "beats"))


def _advance(pending: list, open_: dict, watermark: int, timeout_ms: int):
    """Process final beats (<= watermark) in time order. ``open_`` maps member ->
    [start, last]. Returns (events, pending): events are (instant, member, change)."""
    ready = sorted(b for b in pending if b[0] <= watermark)
    pending = [b for b in pending if b[0] > watermark]
    events = []

    def close_until(t: int, inclusive: bool) -> None:
        for m, (start, last) in sorted(open_.items(), key=lambda kv: kv[1][1]):
            end = last + timeout_ms
            if end < t or (inclusive and end <= t):
                events.append((end, m, "left"))
                del open_[m]

    for ts, m in ready:
        close_until(ts, inclusive=False)
        if m in open_:
            open_[m][1] = max(open_[m][1], ts)
        else:
            open_[m] = [ts, ts]
            events.append((ts, m, "joined"))
    close_until(watermark, inclusive=True)
    return events, pending


def _load(state: GroupState):
    if not state.exists:
        return [], {}
    pending, open_ = state.get
    return [tuple(x) for x in json.loads(pending)], json.loads(open_)


def _save(state: GroupState, pending: list, open_: dict, timeout_ms: int) -> None:
    if not pending and not open_:
        state.remove()
        return
    state.update((json.dumps(pending), json.dumps(open_)))
    due = [b[0] for b in pending] + [last + timeout_ms for _, last in open_.values()]
    state.setTimeoutTimestamp(max(min(due), state.getCurrentWatermarkMs() + 1))


def _incoming(batches: Iterator[pd.DataFrame], state: GroupState) -> list:
    if state.hasTimedOut:
        return []
    out = []
    for df in batches:
        out += [(_ms(ts), m) for ts, m in zip(df["ts"], df["member_id"])]
    return out


_STATE = "pending string, open string"


def _changes_fn(timeout_ms: int):
    def run(key: tuple, batches: Iterator[pd.DataFrame],
            state: GroupState) -> Iterator[pd.DataFrame]:
        if pd.isna(key[0]):
            return
        pending, open_ = _load(state)
        pending = sorted(set(pending) | set(_incoming(batches, state)))
        events, pending = _advance(pending, open_, state.getCurrentWatermarkMs(), timeout_ms)
        _save(state, pending, open_, timeout_ms)
        if events:
            yield pd.DataFrame({"group_id": key[0], "member_id": [e[1] for e in events],
                                "at": [_ts(e[0]) for e in events],
                                "change": [e[2] for e in events]})
    return run


def changes_stream(beats: DataFrame, timeout_ms: int = DEFAULT_TIMEOUT_MS,
                   delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """'joined' and 'left' rows per session, each emitted once, with a timer per member."""
    b = beats.select(*MEMBER, "ts").withWatermark("ts", f"{delay_ms} milliseconds")
    return b.groupBy(*MEMBER).applyInPandasWithState(
        _changes_fn(timeout_ms), "group_id long, member_id string, at timestamp, change string",
        _STATE, "append", GroupStateTimeout.EventTimeTimeout)


def _watch_fn(timeout_ms: int):
    def run(key: tuple, batches: Iterator[pd.DataFrame],
            state: GroupState) -> Iterator[pd.DataFrame]:
        if pd.isna(key[0]):
            return
        pending, open_ = _load(state)
        before = {m: list(v) for m, v in open_.items()}
        pending = sorted(set(pending) | set(_incoming(batches, state)))
        events, pending = _advance(pending, open_, state.getCurrentWatermarkMs(), timeout_ms)
        _save(state, pending, open_, timeout_ms)
        if not events:
            return
        # replay the events in time order over the members live before them
        live = set(before)
        rows = []
        by_instant: dict[int, list] = {}
        for t, m, change in events:
            by_instant.setdefault(t, []).append((m, change))
        for t in sorted(by_instant):
            joined = sorted({m for m, c in by_instant[t] if c == "joined"})
            left = sorted({m for m, c in by_instant[t] if c == "left"})
            live = (live - set(left)) | set(joined)
            rows.append((key[0], _ts(t), joined, left, sorted(live)))
        yield pd.DataFrame(rows, columns=["group_id", "at", "joined_ids", "left_ids",
                                          "members"])
    return run


WATCH_SCHEMA = ("group_id long, at timestamp, joined_ids array<string>, "
                "left_ids array<string>, members array<string>")


def watch_stream(beats: DataFrame, timeout_ms: int = DEFAULT_TIMEOUT_MS,
                 delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Per group, a row at every membership change with joined, left and live members."""
    b = beats.select(*MEMBER, "ts").withWatermark("ts", f"{delay_ms} milliseconds")
    return b.groupBy("group_id").applyInPandasWithState(
        _watch_fn(timeout_ms), WATCH_SCHEMA, _STATE, "append",
        GroupStateTimeout.EventTimeTimeout)


def run_membership(spark: SparkSession, source: str, kind: str, out_folder: str, work: str,
                   timeout_ms: int = DEFAULT_TIMEOUT_MS, delay_ms: int = DEFAULT_DELAY_MS,
                   end_of_input: bool = False, max_files_per_trigger: int | None = None,
                   trigger: str | None = None):
    """Run a membership stream (``sessions``, ``changes`` or ``watch``) into
    ``out_folder``. Open sessions stay in the checkpoint for the next run; in the last one,
    ``end_of_input`` closes them all, after which no more input may follow. With
    ``trigger`` the query runs continuously and is returned."""
    build = {"sessions": sessions_stream, "changes": changes_stream, "watch": watch_stream}[kind]
    # the marker folder is always a source, so runs with and without an end marker share
    # one checkpoint
    markers = f"{work}/markers"
    prepare_markers(spark, markers)
    out = build(heartbeat_stream(spark, source, markers, max_files_per_trigger),
                timeout_ms, delay_ms)
    writer = out.writeStream.format("parquet").option("path", out_folder)
    if trigger:  # continuous: sessions close as the watermark advances
        return run_available(writer, f"{work}/checkpoint", trigger=trigger)
    run_available(writer, f"{work}/checkpoint")
    if end_of_input:
        write_end_marker(spark, markers)
        run_available(writer, f"{work}/checkpoint")
