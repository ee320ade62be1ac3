"""Windowed stream-stream joins and as-of table enrichment as continuous jobs.

``interval_join_stream`` is Spark's symmetric-hash stream-stream join with watermarks on
both inputs: a record is kept in join state until the watermark passes its time by the
grace period plus the window, so out-of-order records within grace still find their
partners and state stays bounded. Redelivered copies are dropped within the watermark.

``join_enrich_stream`` adds to each pair the table version current at the pair's time
(``slices.JoinEnrich``); ``raw_join_stream`` does so on raw binary records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.wire import encode_int_key, encode_utf8
from keyflow.operators.joins import PAIR_KEY
from keyflow.operators.wire import decode, quarantined
from keyflow.sources.schemas import LOG_RECORDS, WIRE_RECORDS
from keyflow.sources.tables import of_topic, read_stream
from keyflow.streaming.runner import run_available
from keyflow.streaming.sinks import write_batch_once
from keyflow.streaming.slices import JoinEnrich

PAIR_SCHEMA = ("key int, a_partition int, a_offset long, b_partition int, b_offset long, "
               "ts timestamp, value string")
DEFAULT_GRACE_MS = 24 * 3600 * 1000


def _interval(ms: int):
    return F.expr(f"INTERVAL {int(ms)} MILLISECONDS")


def _side(records: DataFrame, prefix: str, grace_ms: int) -> DataFrame:
    r = (records.where(F.col("key").isNotNull() & F.col("value").isNotNull())
         .withWatermark("ts", f"{grace_ms} milliseconds")
         .dropDuplicatesWithinWatermark(["partition", "offset"]))
    return r.select(F.col("key").alias(f"{prefix}_key"),
                    F.col("partition").alias(f"{prefix}_partition"),
                    F.col("offset").alias(f"{prefix}_offset"),
                    F.col("ts").alias(f"{prefix}_ts"), F.col("value").alias(f"{prefix}_value"))


def interval_pairs_stream(a: DataFrame, b: DataFrame, window_ms: int,
                          grace_ms: int) -> DataFrame:
    """Streaming interval join of two record streams (rows as in ``interval_join``).

    As in the batch join, the equi-join key includes a time bucket ``2 * window + 1`` ms
    wide (each right record goes to the one or two buckets its window touches), so join
    state is probed per (key, bucket) instead of scanning every stored record of a hot
    key; the time-range condition still drives state eviction by watermark.
    """
    width = 2 * window_ms + 1
    left, right = _side(a, "a", grace_ms), _side(b, "b", grace_ms)
    left = left.withColumn("a_bucket", F.floor(F.unix_millis("a_ts") / width).cast("long"))
    lo = F.floor((F.unix_millis("b_ts") - window_ms) / width).cast("long")
    hi = F.floor((F.unix_millis("b_ts") + window_ms) / width).cast("long")
    right = right.withColumn("b_bucket", F.explode(F.sequence(lo, hi)))
    cond = ((F.col("a_key") == F.col("b_key")) & (F.col("a_bucket") == F.col("b_bucket"))
            & (F.col("b_ts") >= F.col("a_ts") - _interval(window_ms))
            & (F.col("b_ts") <= F.col("a_ts") + _interval(window_ms)))
    return left.join(right, cond, "inner").select(
        F.col("a_key").alias("key"), "a_partition", "a_offset", "b_partition", "b_offset",
        F.greatest("a_ts", "b_ts").alias("ts"), F.concat("a_value", "b_value").alias("value"))


def interval_join_stream(spark: SparkSession, source: str, a_topic: str, b_topic: str,
                         window_ms: int, out_folder: str, checkpoint: str,
                         grace_ms: int | None = None,
                         max_files_per_trigger: int | None = None,
                         trigger: str | None = None):
    """Run the windowed join continuously into ``out_folder`` (exactly once)."""
    grace = DEFAULT_GRACE_MS - window_ms if grace_ms is None else grace_ms
    a = of_topic(read_stream(spark, source, LOG_RECORDS, max_files_per_trigger), a_topic)
    b = of_topic(read_stream(spark, source, LOG_RECORDS, max_files_per_trigger), b_topic)
    pairs = interval_pairs_stream(a, b, window_ms, grace)
    return run_available(pairs.writeStream.format("parquet").option("path", out_folder),
                         checkpoint, trigger=trigger)


def join_enrich_stream(spark: SparkSession, source: str | DataFrame, a_topic: str, b_topic: str,
                       table_topic: str, window_ms: int, out_folder: str, work: str,
                       grace_ms: int | None = None, end_of_input: bool = False,
                       max_files_per_trigger: int | None = None,
                       trigger: str | None = None, **how):
    """Windowed join plus as-of enrichment as one continuous query over a stream of log records.

    Final rows go to ``out_folder``, one batch at a time (``sinks.read_batches``). Pairs that wait
    for late records come out in a later run; in the last one, ``end_of_input`` writes all of
    them. With ``trigger`` the running query is returned. ``how`` may hold ``joiner``, ``enricher`` and
    ``null_text`` (see ``slices.JoinEnrich``).
    """
    grace = DEFAULT_GRACE_MS - window_ms if grace_ms is None else grace_ms
    job = JoinEnrich(a_topic, b_topic, table_topic, window_ms, grace, **how)
    records = read_stream(spark, source, LOG_RECORDS, max_files_per_trigger)
    writer = records.writeStream.foreachBatch(lambda rows, batch_id: job.advance(rows, batch_id, out_folder, work))
    query = run_available(writer, f"{work}/checkpoint", trigger=trigger)
    if end_of_input and not trigger:
        job.close(spark, out_folder, work)
    return query


def encode_pairs(rows: DataFrame) -> DataFrame:
    """Joined rows with key and value in the log's binary form."""
    return rows.select(encode_int_key("key").alias("key_bytes"), *PAIR_KEY, "ts", encode_utf8("value").alias("value_bytes"))


def raw_join_stream(spark: SparkSession, source: str | DataFrame, a_topic: str, b_topic: str,
                    table_topic: str, window_ms: int, out_folder: str, quarantine: str, work: str,
                    grace_ms: int | None = None, end_of_input: bool = False,
                    max_files_per_trigger: int | None = None, trigger: str | None = None, **how):
    """``join_enrich_stream`` on raw binary records of several topics in one stream. Records whose key
    is not a 4-byte integer go to ``quarantine``; results are written in binary form."""
    grace = DEFAULT_GRACE_MS - window_ms if grace_ms is None else grace_ms
    job = JoinEnrich(a_topic, b_topic, table_topic, window_ms, grace, **how)

    def advance(raw: DataFrame, batch_id: int) -> None:
        write_batch_once(quarantined(raw), quarantine, batch_id)
        job.advance(decode(raw), batch_id, out_folder, work, encode_pairs)

    raw = read_stream(spark, source, WIRE_RECORDS, max_files_per_trigger)
    query = run_available(raw.writeStream.foreachBatch(advance), f"{work}/checkpoint", trigger=trigger)
    if end_of_input and not trigger:
        job.close(spark, out_folder, work, encode_pairs)
    return query
