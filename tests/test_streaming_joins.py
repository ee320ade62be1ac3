"""Continuous joins, membership streams and capped consumption against batch results."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyflow.functions.wire import decode_int_key, decode_utf8, encode_int_key, encode_utf8
from keyflow.operators import joins as j
from keyflow.operators import membership as m
from keyflow.plans import streams
from keyflow.plans.common import table
from keyflow.sources.tables import of_topic
from keyflow.streaming import joins as sj
from keyflow.streaming import membership as sm
from keyflow.streaming import table_state
from keyflow.operators import wire as w
from keyflow.streaming.sinks import batch_written, read_batches, write_batch_once
from keyflow.streaming.slices import JoinEnrich
from tests.compare import spark_rows
from tests.edge_data import LOG_SCHEMA, t
from tests.stream_input import deliver, split

PAIRS = ["key", "a_partition", "a_offset", "b_partition", "b_offset", "ts", "value"]


def _steps(folder, names, run, steps, src):
    done = 0
    for upto in steps:
        deliver(folder, names[done:upto], src)
        done = upto
        run(src)


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def log_parts(odd, tmp_path_factory):
    """The log delivered in create-time order (the stored file is shuffled), so no record
    is later than the grace period."""
    folder = str(tmp_path_factory.mktemp("log"))
    return folder, split(os.path.join(odd, "log_records.parquet"), folder, 4, order_by=["ts"])


def test_interval_join_stream_with_restarts(spark, odd, log_parts, scratch):
    folder, names = log_parts
    _steps(folder, names, lambda src: sj.interval_join_stream(
        spark, src, "checkout-clicks", "payments", 1, f"{scratch}/out", f"{scratch}/ck",
        max_files_per_trigger=1), (1, 3, 4), f"{scratch}/stream")
    got = spark.read.parquet(f"{scratch}/out").select(*PAIRS)
    log = table(spark, odd, "log_records")
    want = j.interval_join(of_topic(log, "checkout-clicks"), of_topic(log, "payments"), 1)
    assert spark_rows(got)[1] == spark_rows(want)[1]


def test_interval_join_stream_drops_only_late_rows(spark, scratch, tmp_path):
    # made-up records: the second B record arrives after the watermark passed its time
    schema = pa.schema([("topic", pa.string()), ("partition", pa.int32()),
                        ("offset", pa.int64()), ("key", pa.int32()), ("value", pa.string()),
                        ("ts", pa.timestamp("us", tz="UTC"))])
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    at = lambda s: t0 + dt.timedelta(seconds=s)
    batches = [
        [("a", 0, 0, 1, "A0", at(0)), ("b", 0, 0, 1, "B0", at(0))],
        [("a", 0, 1, 2, "A1", at(100)), ("b", 0, 1, 2, "B1", at(100))],
        [("b", 0, 2, 1, "B2", at(0)), ("a", 0, 2, 3, "A3", at(200)), ("b", 0, 3, 3, "B3", at(200))],
    ]
    src = tmp_path / "src"
    src.mkdir()
    for i, rows in enumerate(batches):
        cols = list(zip(*rows))
        pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)],
                                schema=schema), src / f"part-{i}.parquet")
    sj.interval_join_stream(spark, str(src), "a", "b", 1000, f"{scratch}/out", f"{scratch}/ck",
                            grace_ms=10_000, max_files_per_trigger=1)
    got = {(r.a_offset, r.b_offset) for r in spark.read.parquet(f"{scratch}/out").collect()}
    # (0, 2) involves a late record and may be absent; the on-time pairs are all present
    assert {(0, 0), (1, 1), (2, 3)} <= got <= {(0, 0), (1, 1), (2, 3), (0, 2)}


def _feed(spark, odd):
    log = table(spark, odd, "log_records")
    return j.join_enrich(of_topic(log, "checkout-clicks"), of_topic(log, "payments"), of_topic(log, "customer-tier"), 1)


@pytest.mark.parametrize("grace_ms", [None, 0])
def test_join_enrich_stream_equals_batch(spark, odd, log_parts, scratch, grace_ms):
    folder, names = log_parts
    src = f"{scratch}/stream"
    # a restart with new input between two deliveries loses nothing, nor does a clock that follows closely
    for part, last in ((names[:2], False), (names[2:], True)):
        deliver(folder, part, src)
        sj.join_enrich_stream(spark, src, "checkout-clicks", "payments", "customer-tier", 1,
                              f"{scratch}/out", f"{scratch}/work", grace_ms, end_of_input=last,
                              max_files_per_trigger=1)
    got = read_batches(spark, f"{scratch}/out", f"{sj.PAIR_SCHEMA}, batch_id long")
    assert got.select("batch_id").distinct().count() >= 4
    assert spark_rows(got.select(*PAIRS))[1] == spark_rows(_feed(spark, odd))[1]


@pytest.mark.parametrize("failed", [False, True])
def test_last_pairs_leave_no_table(spark, scratch, failed):
    log = spark.createDataFrame([("a", 0, 0, 1, "x", t(10)), ("b", 0, 0, 1, "y", t(11)), ("c", 0, 0, 1, "z", t(5))], LOG_SCHEMA)  # made up for the test
    job, out, work = JoinEnrich("a", "b", "c", 1, 1000), f"{scratch}/out", f"{scratch}/work"
    job.advance(log.limit(0), 0, out, work)
    if failed:  # a run that stopped here had stored the records
        write_batch_once(log.select("topic", "partition", "offset", "key", "value", "ts"), f"{work}/records", 1)
    job.advance(log, 1, out, work)
    job.close(spark, out, work)
    assert [r.value for r in spark.read.parquet(f"{out}/batch_id=2").collect()] == ["xyz"]
    assert not batch_written(spark, f"{work}/table", 2)


def test_running_join_keeps_up_with_a_backlog(spark, odd, log_parts, scratch):
    folder, names = log_parts
    deliver(folder, names, f"{scratch}/stream")
    query = sj.join_enrich_stream(spark, f"{scratch}/stream", "checkout-clicks", "payments", "customer-tier", 1, f"{scratch}/out",
                                  f"{scratch}/work", 0, max_files_per_trigger=1, trigger="0 seconds")
    query.processAllAvailable()
    query.stop()
    got = read_batches(spark, f"{scratch}/out", f"{sj.PAIR_SCHEMA}, batch_id long").select(*PAIRS)
    last = table(spark, odd, "log_records").where("topic IN ('checkout-clicks', 'payments', 'customer-tier') AND key IS NOT NULL").agg(F.max("ts")).first()[0]
    assert spark_rows(got)[1] == spark_rows(_feed(spark, odd).where(F.col("ts") < F.lit(last)))[1]


@pytest.mark.parametrize("steps", [(4,), (1, 3, 4)])
def test_raw_join_equals_typed_join(spark, odd, scratch, tmp_path, steps):
    log = table(spark, odd, "log_records").where("topic != 'acct-state'")
    raw = log.select(encode_int_key("key").alias("key"), encode_utf8("value").alias("value"), "topic", "partition", "offset",
                     F.col("ts").alias("timestamp"), F.lit(0).alias("timestampType"))
    # made-up records whose keys are no integers
    bad = raw.limit(5).withColumns({"key": F.encode(F.lit("ab"), "UTF-8"), "offset": F.col("offset") + 10**9})
    raw.unionByName(bad).coalesce(1).write.parquet(str(tmp_path / "all"))
    names = split(str(tmp_path / "all"), str(tmp_path), 4, order_by=["timestamp"])
    done = 0
    for upto in steps:
        deliver(str(tmp_path), names[done:upto], f"{scratch}/stream")
        done = upto
        sj.raw_join_stream(spark, f"{scratch}/stream", "checkout-clicks", "payments", "customer-tier", 1, f"{scratch}/out",
                           f"{scratch}/bad", f"{scratch}/work", end_of_input=upto == 4)
    got = read_batches(spark, f"{scratch}/out", streams.RAW_PAIRS)
    decoded = got.select(decode_int_key("key_bytes").alias("key"), *PAIRS[1:-1], decode_utf8("value_bytes").alias("value"))
    assert spark_rows(decoded)[1] == spark_rows(_feed(spark, odd))[1]
    assert read_batches(spark, f"{scratch}/bad", "offset long, reason string, batch_id long").where("offset >= 1000000000").count() == 5


@pytest.fixture(scope="module")
def beat_parts(odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("beats"))
    return folder, split(os.path.join(odd, "heartbeats.parquet"), folder, 4, order_by=["ts"])


@pytest.mark.parametrize("kind", ["sessions", "changes", "watch"])
def test_membership_streams_equal_batch(spark, odd, beat_parts, scratch, kind):
    folder, names = beat_parts
    # restarts between deliveries; the end marker is written after the last one only
    src = f"{scratch}/stream"
    _steps(folder, names[:3], lambda s: sm.run_membership(
        spark, s, kind, f"{scratch}/out", f"{scratch}/work", max_files_per_trigger=1), (1, 3), src)
    deliver(folder, names[3:], src)
    sm.run_membership(spark, src, kind, f"{scratch}/out", f"{scratch}/work", end_of_input=True,
                      max_files_per_trigger=1)
    got = spark.read.parquet(f"{scratch}/out")
    s = m.sessions(table(spark, odd, "heartbeats"))
    want = {"sessions": s, "changes": m.changes(s), "watch": m.watch(s)}[kind]
    assert spark_rows(got.select(*want.columns))[1] == spark_rows(want)[1]


def _small_topic(spark, odd, tmp_path, n):
    rows = (table(spark, odd, "log_records").where("topic = 'payments'")
            .dropDuplicates(["partition", "offset"]).orderBy("offset", "partition").limit(n))
    path = str(tmp_path / "small")
    # repeat some rows to check that copies are delivered once
    rows.unionByName(rows.limit(3)).coalesce(1).write.parquet(path)
    return path


def test_decode_stream_equals_batch(spark, odd, scratch):
    src = os.path.join(odd, "wire_records.parquet")
    table_state.decode_stream(spark, src, f"{scratch}/out", f"{scratch}/bad", f"{scratch}/ck")
    schema = ("topic string, partition int, offset long, key int, value string, ts timestamp, "
              "ts_type int, batch_id long")
    got = read_batches(spark, f"{scratch}/out", schema).drop("batch_id")
    raw = table(spark, odd, "wire_records")
    assert spark_rows(got)[1] == spark_rows(w.decode(raw))[1]
    bad = spark.read.parquet(f"{scratch}/bad/batch_id=*")
    assert bad.count() == w.quarantined(raw).count()


def test_extreme_keys_and_groups_are_kept(spark, scratch):
    log = [("a", 0, 1, -2**31, "x"), ("b", 0, 1, -2**31, "y"), ("t", 0, 1, -2**31, "z")]
    at = "timestamp'2026-03-02 00:00:01'"
    rows = spark.createDataFrame(log, "topic string, partition int, offset long, key int, value string")
    rows.selectExpr("*", f"{at} AS ts").coalesce(1).write.parquet(f"{scratch}/log")
    sj.join_enrich_stream(spark, f"{scratch}/log", "a", "b", "t", 1, f"{scratch}/out", f"{scratch}/work",
                          end_of_input=True)
    assert [r.value for r in read_batches(spark, f"{scratch}/out", f"{sj.PAIR_SCHEMA}, batch_id long").collect()] == ["xyz"]
    beats = spark.range(1).selectExpr("-1L AS group_id", "'m' AS member_id", "'app' AS app_name", f"{at} AS ts")
    beats.write.parquet(f"{scratch}/beats")
    sm.run_membership(spark, f"{scratch}/beats", "changes", f"{scratch}/changes", f"{scratch}/work2", end_of_input=True)
    assert {(r.group_id, r.change) for r in spark.read.parquet(f"{scratch}/changes").collect()} == {(-1, "joined"), (-1, "left")}
