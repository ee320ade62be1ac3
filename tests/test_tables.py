"""Changelog-table semantics on hand-built edge cases."""

from pyspark.sql import functions as F

from keyflow.functions.text import DEFAULT_MARKER, after_first_underscore
from keyflow.operators import tables as t
from tests.edge_data import LOG_SCHEMA, M, changelog_rows


def _df(spark):
    return spark.createDataFrame(changelog_rows(), LOG_SCHEMA)


def _by_key(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.key, r.offset)):
        out.setdefault(r.key, []).append(r.value)
    return out


def test_change_feed_edge_cases(spark):
    got = _by_key(t.filter_changes(_df(spark), "this is a new message _",
                                   mapper=after_first_underscore).collect())
    assert got == {1: ["a", None], 2: ["a", None, "b"], 4: ["a", "b"], 5: [M + "a"],
                   6: [""], 8: ["a", "a"]}


def test_latest_values_reduce_before_dropping_deletes(spark):
    got = {r.key: r.value for r in t.latest_records(_df(spark)).collect()}
    assert got == {1: "other", 2: M + "b", 4: M + "b", 5: "x_" + M + "a", 6: M,
                   7: "this is a new message X1", 8: M + "a"}
    assert 3 not in got and None not in got


def test_filter_keeps_marker_literal(spark):
    rows = t.filter_changes(_df(spark), DEFAULT_MARKER).collect()
    assert rows == []  # no value here contains 'state _'


def test_changes_with_old_values(spark):
    got = {(r.key, r.offset): (r.old_value, r.value) for r in t.changes_with_old(_df(spark)).collect()}
    assert got[(2, 3)] == (M + "a", None)
    assert got[(2, 4)] == (None, M + "b")
    assert got[(8, 13)] == (M + "a", M + "a")
    assert len(got) == 14  # the null-key record and the copy give no row


def test_merge_snapshot_is_idempotent_and_order_free(spark):
    df = _df(spark)
    cols = ["key", "value", "ts", "partition", "offset"]
    first = t.latest_records(df.where("offset < 6"), keep_deletes=True).select(*cols)
    batch = df.where("offset >= 6").select(*cols)
    once = t.merge_snapshot(first, batch)
    twice = t.merge_snapshot(once, batch)
    full = t.latest_records(df)
    assert sorted(t.live_rows(twice).collect()) == sorted(full.collect())
    assert sorted(twice.collect()) == sorted(once.collect())


def test_filter_takes_any_condition(spark):
    rows = spark.createDataFrame([(1, 0, 0, "a"), (1, 0, 1, "b"), (2, 0, 2, "b"), (1, 0, 3, None), (1, 0, 4, "b")],
                                 "key int, partition int, offset long, value string").selectExpr("*", "now() AS ts")
    got = t.filter_changes(rows, (F.col("value") == "b") & (F.col("key") < 2)).orderBy("offset").collect()
    assert [(r.offset, r.value) for r in got] == [(1, "b"), (3, None), (4, "b")]


def test_compaction_without_a_delete_retention_keeps_deletes(spark):
    rows = spark.createDataFrame([("t", 0, 0, 1, "a"), ("t", 0, 1, 1, None), ("t", 0, 2, 2, "b")],
                                 "topic string, partition int, offset long, key int, value string") \
        .selectExpr("*", "timestamp_seconds(offset) AS ts")
    end = F.lit(10).cast("timestamp")
    for retention, kept in ((None, 2), (20_000, 2), (1_000, 1)):
        config = spark.createDataFrame([("t", "compact", retention)], "topic string, cleanup_policy string, delete_retention_ms long")
        assert t.compact(rows, F.lit(retention).cast("long"), end).count() == kept
        ratio = t.dirty_ratio(rows.withColumn("ts", F.when(F.col("key") == 2, end).otherwise(F.col("ts"))), config).first()
        assert ratio.records - ratio.superseded - ratio.expired_deletes == kept
