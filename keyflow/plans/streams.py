"""Streaming jobs run over the input available now, with results read back.

Each job gets a fresh folder below the checkpoint root for its checkpoint and outputs;
running the underlying ``keyflow.streaming`` function again with the same folders resumes
it. The returned DataFrame is the job's final output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow import session as ks
from keyflow.functions.text import DEFAULT_MARKER
from keyflow.operators import tables as t
from keyflow.plans.tables import SEGMENTS
from keyflow.sources.schemas import LOG_RECORDS
from keyflow.sources.tables import of_topic, read_named, read_table, table_path
from keyflow.streaming import log_jobs, table_state
from keyflow.streaming.sinks import read_batches

LOG = "log_records"


def _src(data_dir: str, name: str = LOG) -> str:
    return table_path(data_dir, name)


def materialize_table_stream(spark: SparkSession, data_dir: str,
                             topic_name: str = "acct-state") -> DataFrame:
    """Keep the table of a changelog current and log its changes; return the table."""
    run = ks.new_run_dir(spark, "materialize_table_stream")
    table_state.follow_table(spark, _src(data_dir), topic_name, t.changes_with_old, f"{run}/changes", run)
    return table_state.StoredTable(f"{run}/table").read(spark)


def table_change_feed_stream(spark: SparkSession, data_dir: str, topic_name: str = "acct-state",
                             marker: str = DEFAULT_MARKER) -> DataFrame:
    """The filtered, cut change feed of a table that is kept across restarts."""
    run = ks.new_run_dir(spark, "table_change_feed")
    table_state.follow_table(spark, _src(data_dir), topic_name,
                             lambda new, table: t.table_change_feed(new, marker, table), f"{run}/out", run)
    return read_batches(spark, f"{run}/out", f"{table_state.FEED_SCHEMA}, batch_id long").drop("batch_id")


def segment_changes_stream(spark: SparkSession, data_dir: str, topic_name: str = "acct-state",
                           conditions: dict[str, str] = SEGMENTS) -> DataFrame:
    """Every key that enters or leaves a segment of a table that is kept across restarts."""
    run = ks.new_run_dir(spark, "segment_changes")
    tests = {name: F.expr(c) for name, c in conditions.items()}
    table_state.follow_table(spark, _src(data_dir), topic_name,
                             lambda new, table: t.segment_changes(new, tests, table), f"{run}/out", run)
    return read_batches(spark, f"{run}/out", "segment string, key int, partition int, offset long, ts timestamp, "
                        "change string, value string, batch_id long").drop("batch_id")


def wire_change_feed_stream(spark: SparkSession, data_dir: str,
                            marker: str = "evt=active") -> DataFrame:
    """The change feed over raw binary records, with a table that is kept across restarts."""
    run = ks.new_run_dir(spark, "wire_change_feed")
    table_state.follow_wire_table(spark, _src(data_dir, "wire_records"),
                                  lambda new, table: t.table_change_feed(new, marker, table), f"{run}/out",
                                  f"{run}/quarantine", run)
    return read_batches(spark, f"{run}/out", "partition int, offset long, key_bytes binary, value_bytes binary, "
                        "batch_id long").drop("batch_id")


def stream_print(spark: SparkSession, data_dir: str, topic_name: str = "acct-state") -> DataFrame:
    """Display lines of a topic from its earliest record, written once each."""
    run = ks.new_run_dir(spark, "stream_print")
    log_jobs.print_lines(spark, _src(data_dir), topic_name, f"{run}/lines", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/lines").drop("batch_id")


def consume_and_checkpoint_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic printed once, with per-partition progress saved per batch."""
    run = ks.new_run_dir(spark, "consume_and_checkpoint")
    log_jobs.consume_all(spark, _src(data_dir), f"{run}/lines", f"{run}/progress",
                         f"{run}/checkpoint")
    return log_jobs.read_lines(spark, f"{run}/lines").drop("batch_id")


def mirror_topic(spark: SparkSession, data_dir: str, topic_name: str = "acct-state") -> DataFrame:
    """Copy a topic into another log exactly once; return the target's content."""
    run = ks.new_run_dir(spark, "mirror_topic")
    log_jobs.mirror(spark, _src(data_dir), topic_name, f"{run}/target", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/target").drop("batch_id")


def read_log_earliest(spark: SparkSession, data_dir: str,
                      topic_name: str = "acct-state") -> DataFrame:
    """One topic read as a stream from its earliest record with the declared schema."""
    run = ks.new_run_dir(spark, "read_log_earliest")
    log_jobs.read_earliest(spark, _src(data_dir), topic_name, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out").drop("batch_id")


def read_log_batch(spark: SparkSession, data_dir: str, topic_name: str = "acct-state") -> DataFrame:
    """The same read as a batch."""
    recs = of_topic(read_table(spark, _src(data_dir), LOG_RECORDS), topic_name)
    return recs.dropDuplicates(["partition", "offset"]).select("partition", "offset", "key",
                                                               "value", "ts")


def peek_tap(spark: SparkSession, data_dir: str, topic_name: str = "acct-state") -> DataFrame:
    """Pass a topic's records through while writing each to a tap; returns the main output."""
    run = ks.new_run_dir(spark, "peek_tap")
    log_jobs.peek(spark, _src(data_dir), topic_name, f"{run}/main", f"{run}/tap",
                  f"{run}/checkpoint")
    return read_batches(spark, f"{run}/main", "partition int, offset long, key int, value string, "
                        "ts timestamp, batch_id long").drop("batch_id")


def default_group(spark: SparkSession, data_dir: str, topic_name: str) -> str | None:
    """The first group (by name) with commits for the topic."""
    row = (read_named(spark, data_dir, "group_offsets").where(F.col("topic") == topic_name)
           .agg(F.min("group_id")).first())
    return row[0] if row else None


def resume_consume(spark: SparkSession, data_dir: str, group_id: str | None = None,
                   topic_name: str = "acct-state") -> DataFrame:
    """Records a group reads from its saved positions, committing after each batch."""
    group_id = group_id or default_group(spark, data_dir, topic_name)
    run = ks.new_run_dir(spark, "resume_consume")
    log_jobs.resume(spark, _src(data_dir), _src(data_dir, "group_offsets"), group_id,
                    topic_name, f"{run}/records", f"{run}/commits", f"{run}/checkpoint")
    return read_batches(spark, f"{run}/records", "partition int, offset long, key int, "
                        "value string, ts timestamp, batch_id long").drop("batch_id")


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, bytes and deletes per topic per minute, maintained by a stream."""
    run = ks.new_run_dir(spark, "topic_throughput")
    log_jobs.throughput(spark, _src(data_dir), f"{run}/counts", f"{run}/checkpoint")
    return log_jobs.read_throughput(spark, f"{run}/counts")


CLICKS, PAYMENTS, TIERS = "checkout-clicks", "payments", "customer-tier"
RAW_PAIRS = ("key_bytes binary, a_partition int, a_offset long, b_partition int, b_offset long, ts timestamp, "
             "value_bytes binary, batch_id long")
PAIR_COLUMNS = ["key", "a_partition", "a_offset", "b_partition", "b_offset", "ts", "value"]


def interval_join_late(spark: SparkSession, data_dir: str, a_topic: str = CLICKS,
                       b_topic: str = PAYMENTS, window_ms: int = 1,
                       grace_ms: int | None = None) -> DataFrame:
    """The windowed join as a continuous job accepting records up to ``grace_ms`` late
    (default 24 hours minus the window) with bounded state."""
    from keyflow.streaming import joins as sj
    run = ks.new_run_dir(spark, "interval_join_late")
    sj.interval_join_stream(spark, _src(data_dir), a_topic, b_topic, window_ms, f"{run}/out",
                            f"{run}/checkpoint", grace_ms)
    return spark.read.parquet(f"{run}/out").select(*PAIR_COLUMNS)


def join_enrich_stream(spark: SparkSession, data_dir: str, a_topic: str = CLICKS,
                       b_topic: str = PAYMENTS, table_topic: str = TIERS, window_ms: int = 1,
                       grace_ms: int | None = None) -> DataFrame:
    """Windowed join plus as-of enrichment as a continuous query."""
    from keyflow.streaming import joins as sj
    run = ks.new_run_dir(spark, "join_enrich_stream")
    sj.join_enrich_stream(spark, _src(data_dir), a_topic, b_topic, table_topic, window_ms,
                          f"{run}/out", f"{run}/work", grace_ms, end_of_input=True)
    return read_batches(spark, f"{run}/out", f"{sj.PAIR_SCHEMA}, batch_id long").select(*PAIR_COLUMNS)


def raw_join_feed(spark: SparkSession, raw: DataFrame | str, a_topic: str = CLICKS, b_topic: str = PAYMENTS,
                  table_topic: str = TIERS, window_ms: int = 1) -> DataFrame:
    """The enriched join on a stream of raw records, published in binary form."""
    from keyflow.streaming import joins as sj
    run = ks.new_run_dir(spark, "raw_join_feed")
    sj.raw_join_stream(spark, raw, a_topic, b_topic, table_topic, window_ms, f"{run}/out", f"{run}/quarantine",
                       f"{run}/work", end_of_input=True)
    return read_batches(spark, f"{run}/out", RAW_PAIRS).drop("batch_id")


def rate_limited_consume(spark: SparkSession, data_dir: str, topic_name: str = "acct-state",
                         cap: int = 10_000) -> DataFrame:
    """A topic consumed in micro-batches of at most ``cap`` records each."""
    run = ks.new_run_dir(spark, "rate_limited_consume")
    log_jobs.rate_limited(spark, _src(data_dir), topic_name, cap, f"{run}/out",
                          f"{run}/progress", f"{run}/checkpoint")
    return log_jobs.read_delivered(spark, f"{run}/out")


def decode_wire_records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records decoded as a stream (malformed keys quarantined)."""
    run = ks.new_run_dir(spark, "decode_wire_records")
    table_state.decode_stream(spark, _src(data_dir, "wire_records"), f"{run}/out",
                              f"{run}/quarantine", f"{run}/checkpoint")
    return read_batches(spark, f"{run}/out", "topic string, partition int, offset long, "
                        "key int, value string, ts timestamp, ts_type int, batch_id long") \
        .drop("batch_id")


def _membership(spark, data_dir, kind, timeout_ms):
    from keyflow.streaming import membership as sm
    run = ks.new_run_dir(spark, f"membership_{kind}")
    sm.run_membership(spark, _src(data_dir, "heartbeats"), kind, f"{run}/out", f"{run}/work",
                      timeout_ms, end_of_input=True)
    return spark.read.parquet(f"{run}/out")


def member_sessions_stream(spark: SparkSession, data_dir: str,
                           timeout_ms: int = 15_000) -> DataFrame:
    """Sessions emitted by a stream as they close."""
    return _membership(spark, data_dir, "sessions", timeout_ms)


def member_changes_stream(spark: SparkSession, data_dir: str,
                          timeout_ms: int = 15_000) -> DataFrame:
    """Joined/left notifications from a stream with a timer per member."""
    return _membership(spark, data_dir, "changes", timeout_ms)


def membership_watch_stream(spark: SparkSession, data_dir: str,
                            timeout_ms: int = 15_000) -> DataFrame:
    """Membership changes with live member lists, from a stream with state per group."""
    return _membership(spark, data_dir, "watch", timeout_ms)
