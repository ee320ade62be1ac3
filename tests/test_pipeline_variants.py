"""Processing-time enrichment and cached emission against plain Python replays."""

import datetime as dt
import os

from keyflow.operators import joins as j
from keyflow.operators import tables as t
from keyflow.plans.common import table
from keyflow.sources.tables import of_topic
from tests.edge_data import LOG_SCHEMA


def test_processing_time_lookup_prefers_highest_position(spark):
    e = dt.datetime(2026, 1, 1)
    at = lambda ms: e + dt.timedelta(milliseconds=ms)
    # made-up records: the table record with offset 1 has an older time than offset 0
    table_rows = [("c", 0, 0, 1, "new-time", at(8)), ("c", 0, 1, 1, "old-time", at(5)),
                  ("c", 0, 2, 1, None, at(20))]
    stream_rows = [("s", 0, 0, 1, "x", at(9)), ("s", 0, 1, 1, "y", at(6)),
                   ("s", 0, 2, 1, "z", at(25)), ("s", 0, 3, 1, "w", at(1))]
    stream = spark.createDataFrame(stream_rows, LOG_SCHEMA).withColumnRenamed("ts", "clock")
    got = {r.offset: r.table_value for r in j.processing_time_lookup(
        stream,
        spark.createDataFrame(table_rows, LOG_SCHEMA)).collect()}
    # at 6 ms neither had arrived: the record with the older time came after the other
    assert got == {0: "old-time", 1: None, 2: None, 3: None}


def _replay_cached(rows, interval_ms, marker):
    flushed, clocks = {}, {}
    for r in sorted(rows, key=lambda r: r.offset):
        clock = clocks[r.partition] = max(r.ts, clocks.get(r.partition, r.ts))
        if r.key is None:
            continue
        w = int(clock.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) // interval_ms
        cur = flushed.get((r.key, w))
        if cur is None or (r.offset, r.partition) > (cur.offset, cur.partition):
            flushed[(r.key, w)] = r
    out, prev_ok = set(), {}
    for (key, w), r in sorted(flushed.items(), key=lambda kv: (kv[0][0], kv[0][1], kv[1].offset)):
        ok = r.value is not None and marker in r.value
        if ok or prev_ok.get(key, False):
            value = r.value[r.value.find("_") + 1:] if ok else None
            out.add((key, r.partition, r.offset, value))
        prev_ok[key] = ok
    return out


def test_cached_emission_matches_replay(spark, data_root):
    d = os.path.join(data_root, "odd")
    recs = of_topic(table(spark, d, "log_records"), "acct-state")
    got = {(r.key, r.partition, r.offset, r.value)
           for r in t.cached_emissions(recs, 30_000, "state _").collect()}
    assert got == _replay_cached(recs.dropDuplicates(["partition", "offset"]).collect(),
                                 30_000, "state _")
    # the last row of every key is that of the filtered table
    last = {}
    for key, partition, offset, value in got:
        last[key] = max(last.get(key, (-1, -1, None)), (offset, partition, value or ""))
    want = {r.key: (r.offset, r.partition) for r in t.latest_records(recs).collect() if "state _" in r.value}
    assert {k: v[:2] for k, v in last.items() if k in want} == want
