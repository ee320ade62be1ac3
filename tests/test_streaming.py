"""Streaming jobs reach the batch result whatever the batch boundaries and restarts."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from keyflow.operators import tables as t
from keyflow.sources.tables import of_topic
from keyflow.streaming import table_state
from keyflow.streaming.sinks import read_batches, write_new_records
from keyflow.plans.common import table
from tests.stream_input import deliver, split


@pytest.fixture(scope="module")
def log_parts(data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("log"))
    names = split(os.path.join(data_root, "odd", "log_records.parquet"), folder, 6)
    return folder, names


def _run_in_steps(folder, names, run, steps=(2, 4, 6)):
    """Deliver the files in steps; ``run(source)`` is called after each (a restart)."""
    src = tempfile.mkdtemp(prefix="keyflow-stream-")
    done = 0
    for upto in steps:
        deliver(folder, names[done:upto], src)
        done = upto
        run(src)


def _batch_log(spark, data_root):
    return table(spark, os.path.join(data_root, "odd"), "log_records")


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_materialized_table_survives_restarts(spark, data_root, log_parts, scratch):
    folder, names = log_parts
    _run_in_steps(folder, names, lambda src: table_state.follow_table(
        spark, src, "acct-state", t.changes_with_old, f"{scratch}/changes", f"{scratch}/work",
        max_files_per_trigger=1, shards=4))
    got = table_state.StoredTable(f"{scratch}/work/table", 4).read(spark)
    want = t.latest_records(of_topic(_batch_log(spark, data_root), "acct-state"))
    cols = ["key", "value", "ts", "partition", "offset"]
    assert _rows(got, cols) == _rows(want, cols)
    changes = read_batches(spark, f"{scratch}/changes", table_state.CHANGE_SCHEMA + ", batch_id long")
    assert changes.select("batch_id").distinct().count() >= 3
    # every applied change is a distinct position, never emitted twice
    assert changes.count() == changes.select("partition", "offset").distinct().count()


@pytest.fixture(scope="module")
def arrival_parts(data_root, tmp_path_factory):
    """The log as a log source delivers it: each partition in offset order."""
    folder = str(tmp_path_factory.mktemp("arrival"))
    names = split(os.path.join(data_root, "odd", "log_records.parquet"), folder, 5,
                  order_by=["offset", "partition"])
    return folder, names


def _segments():
    return {"active": F.col("value").contains("_active"), "low": (F.col("key") < 1000) & (F.col("value") != "")}


@pytest.mark.parametrize("change", [
    lambda new, table=None: t.table_change_feed(new, "state _", table),
    lambda new, table=None: t.segment_changes(new, _segments(), table),
], ids=["feed", "segments"])
def test_changes_over_restarts_equal_one_run(spark, data_root, arrival_parts, scratch, change):
    folder, names = arrival_parts
    _run_in_steps(folder, names, lambda src: table_state.follow_table(
        spark, src, "acct-state", change, f"{scratch}/feed", f"{scratch}/work", max_files_per_trigger=2,
        shards=4), steps=(1, 3, 5))
    want = change(of_topic(_batch_log(spark, data_root), "acct-state"))
    assert want.count() > 0
    got = spark.read.parquet(f"{scratch}/feed")
    assert got.select("batch_id").distinct().count() == 3
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_a_table_ignores_older_records_and_rewrites_only_touched_shards(spark, scratch):
    table = table_state.StoredTable(f"{scratch}/table", 8)

    def take(batch_id, *rows):
        records = spark.createDataFrame([(*r, None) for r in rows], "key int, partition int, offset long, value string, ts timestamp")
        table.advance(records, batch_id, t.changes_with_old, f"{scratch}/out")
        changes = spark.read.schema(table_state.CHANGE_SCHEMA).parquet(f"{scratch}/out/batch_id={batch_id}")
        return sorted((r.key, r.offset, r.old_value, r.value) for r in changes.collect())

    first = [(k, 0, 10 + k, "a") for k in range(20)]
    assert len(take(0, *first, (None, 0, 50, "no key"))) == 20
    assert take(1, (3, 0, 40, None), (3, 0, 13, "a"), (3, 0, 2, "old")) == [(3, 40, "a", None)]
    assert take(2, (3, 0, 39, "late"), (3, 0, 40, None)) == []
    assert take(3) == []
    assert take(4, (3, 0, 41, "b")) == [(3, 41, None, "b")]
    assert take(4, (3, 0, 41, "b")) == [(3, 41, None, "b")]  # a batch that runs again
    assert {r.key: r.value for r in table.read(spark).collect()} == {k: "b" if k == 3 else "a" for k in range(20)}
    assert len([n for n in os.listdir(f"{scratch}/table/rows/batch_id=4") if n.startswith("shard=")]) == 1


def test_a_replayed_batch_is_not_written_again(spark, scratch):
    first = spark.createDataFrame([(0, 5, "a"), (0, 5, "a"), (1, 5, "b")], "partition int, offset long, value string")
    more = spark.createDataFrame([(0, 5, "a"), (0, 6, "c")], first.schema)
    position = ["partition", "offset"]
    written = [write_new_records(df, f"{scratch}/out", n, position)
               for df, n in ((first, 0), (first, 0), (more, 1), (more.limit(0), 2), (more, 3))]
    assert written == [True, False, True, True, True]
    assert _rows(spark.read.parquet(f"{scratch}/out"), ["partition", "offset", "value", "batch_id"]) == \
        Counter([(0, 5, "a", 0), (1, 5, "b", 0), (0, 6, "c", 1)])
