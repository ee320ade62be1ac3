"""Wire encodings: fixed vectors, round trips and a byte-level decode of whole tables."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyflow.functions.wire import decode_int_key, decode_utf8, encode_int_key, encode_utf8
from keyflow.operators import wire as w
from keyflow.plans.common import table


def test_key_vectors(spark):
    keys = [0, 9, 256, -1, -2147483648, 2147483647, None]
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = df.select(F.hex(encode_int_key("k")).alias("h"),
                    decode_int_key(encode_int_key("k")).alias("back")).collect()
    assert [r.h for r in got] == ["00000000", "00000009", "00000100", "FFFFFFFF", "80000000",
                                  "7FFFFFFF", None]
    assert [r.back for r in got] == keys


def test_value_vectors(spark):
    df = spark.createDataFrame([("é",), ("",), (None,)], "v string")
    got = df.select(F.hex(encode_utf8("v")).alias("h"),
                    decode_utf8(encode_utf8("v")).alias("back")).collect()
    assert [r.h for r in got] == ["C3A9", "", None]
    assert [r.back for r in got] == ["é", "", None]


def _python_decode(raw_path):
    tbl = pq.read_table(raw_path).to_pylist()
    good, bad = {}, {}
    for r in tbl:
        pos = (r["topic"], r["partition"], r["offset"])
        k = r["key"]
        if k is not None and len(k) != 4:
            bad[pos] = True
            continue
        key = None if k is None else int.from_bytes(k, "big", signed=True)
        val = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        good[pos] = (key, val)
    return good, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_python_codecs(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    good, bad = _python_decode(os.path.join(d, "wire_records.parquet"))
    raw = table(spark, d, "wire_records")
    got = {(r.topic, r.partition, r.offset): (r.key, r.value) for r in w.decode(raw).collect()}
    assert got == good
    quarantined = {(r.topic, r.partition, r.offset) for r in w.quarantined(raw).collect()}
    assert quarantined == set(bad)


def test_encode_round_trip(spark, data_root):
    recs = table(spark, os.path.join(data_root, "odd"), "log_records").where("topic = 'acct-state'")
    enc = w.encode(recs)
    back = enc.select("partition", "offset", decode_int_key("key_bytes").alias("key"),
                      decode_utf8("value_bytes").alias("value"))
    assert sorted(back.collect()) == sorted(
        recs.select("partition", "offset", "key", "value").distinct().collect())


def _python_change_feed(raw_path, marker):
    """Decode, keep each key's records in (offset, partition) order, filter by the marker
    and cut after the first underscore, re-encode."""
    good, _ = _python_decode(raw_path)
    by_key = {}
    for (topic, part, off), (key, val) in good.items():
        if key is not None:
            by_key.setdefault(key, []).append((off, part, val))
    out = {}
    for key, recs in by_key.items():
        prev_ok = False
        for off, part, val in sorted(recs):
            ok = val is not None and marker in val
            if ok or prev_ok:
                new = val[val.find("_") + 1:] if ok else None
                out[(part, off)] = (key.to_bytes(4, "big", signed=True).hex().upper(),
                                    None if new is None else new.encode().hex().upper())
            prev_ok = ok
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wire_change_feed_matches_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want = _python_change_feed(os.path.join(d, "wire_records.parquet"), "evt=active")
    got = {(r.partition, r.offset): (r.k, r.v) for r in
           w.change_feed(table(spark, d, "wire_records"), "evt=active")
           .select("partition", "offset", F.hex("key_bytes").alias("k"),
                   F.hex("value_bytes").alias("v")).collect()}
    assert got == want


def test_wire_change_feed_stream_in_arrival_order(spark, data_root, scratch, tmp_path):
    """Replayed in offset order (as a log source delivers), the stream emits the same
    changes as the batch job."""
    from keyflow.operators.tables import table_change_feed
    from keyflow.streaming import table_state
    from keyflow.streaming.sinks import read_batches
    from tests.stream_input import deliver, split
    d = os.path.join(data_root, "odd")
    names = split(os.path.join(d, "wire_records.parquet"), str(tmp_path), 3,
                  order_by=["offset", "partition"])
    src = str(tmp_path / "stream")
    done = 0
    for upto in (1, 3):
        deliver(str(tmp_path), names[done:upto], src)
        done = upto
        table_state.follow_wire_table(spark, src, lambda new, old: table_change_feed(new, "evt=active", old),
                                      f"{scratch}/out", f"{scratch}/bad", f"{scratch}/work",
                                      max_files_per_trigger=1, shards=4)
    got = read_batches(spark, f"{scratch}/out", "partition int, offset long, key_bytes binary, "
                       "value_bytes binary, batch_id long").drop("batch_id")
    want = w.change_feed(table(spark, d, "wire_records"), "evt=active") \
        .select("partition", "offset", "key_bytes", "value_bytes")
    assert sorted(got.collect()) == sorted(want.collect())


def test_kafka_sink_columns(spark):
    from keyflow.sources.kafka import to_wire
    df = spark.createDataFrame([(1, "a"), (-1, None), (None, "x")], "key int, value string")
    got = to_wire(df, "t").select(F.hex("key").alias("k"), F.hex("value").alias("v"),
                                  "topic").collect()
    assert [(r.k, r.v, r.topic) for r in got] == [("00000001", "61", "t"),
                                                  ("FFFFFFFF", None, "t"), (None, "78", "t")]
