"""Log audits, maintenance and consumer positions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow import session as ks
from keyflow.operators import logs as lg
from keyflow.operators import placement
from keyflow.plans.common import instant, instant_or, table, topic
from keyflow.sources import folders, text_index


def _log(spark, data_dir):
    return table(spark, data_dir, "log_records")


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts, copies, offset/time ranges, null keys, deletes and keys per partition."""
    return lg.partition_stats(_log(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges inside each partition."""
    return lg.offset_gaps(_log(spark, data_dir))


def key_partition_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys written to more than one partition of a topic."""
    return lg.key_partition_violations(_log(spark, data_dir))


def validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.validate(_log(spark, data_dir), table(spark, data_dir, "topic_config"))


def validate_log_records(spark: SparkSession, data_dir: str,
                         out_folder: str | None = None) -> DataFrame:
    """Write valid records to ``valid=true`` and failing ones, with the first failed rule in
    ``reason``, to ``valid=false``, both in one pass; returns the failing ones."""
    out_folder = out_folder or ks.new_run_dir(spark, "validate_log_records")
    checked = validated(spark, data_dir).withColumn("valid", F.col("reason").isNull())
    path = folders.publish(checked, out_folder, partition_by=["valid"])
    return (spark.read.schema(checked.schema).parquet(path).where(~F.col("valid"))
            .select("topic", "partition", "offset", "reason"))


def late_records(spark: SparkSession, data_dir: str, grace_ms: int = 0) -> DataFrame:
    """Records created more than ``grace_ms`` before an earlier record of their partition."""
    return lg.late_records(_log(spark, data_dir), grace_ms)


def lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate lateness percentiles per topic."""
    return lg.lateness_quantiles(_log(spark, data_dir))


def retained(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    log = _log(spark, data_dir)
    at = instant(now) if now is not None else log.agg(F.max("ts")).scalar()
    return lg.apply_retention(log, table(spark, data_dir, "topic_config"), at)


def apply_retention(spark: SparkSession, data_dir: str, now=None,
                    out_folder: str | None = None) -> DataFrame:
    """Publish the log without records past their topic's retention."""
    out_folder = out_folder or ks.new_run_dir(spark, "apply_retention")
    path = folders.publish(retained(spark, data_dir, now), out_folder, partition_by=["topic"])
    return (spark.read.parquet(path)
            .select("topic", "partition", "offset", "key", "value", "ts"))


def hot_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest keys of each topic."""
    return lg.hot_keys(_log(spark, data_dir), k)


def approx_hot_keys(spark: SparkSession, data_dir: str, phi: float = 0.01,
                    eps: float = 0.001) -> DataFrame:
    """Keys with at least ``phi`` of their topic's records, from mergeable summaries."""
    return lg.approx_hot_keys(_log(spark, data_dir), phi, eps)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys per topic per UTC day."""
    return lg.approx_distinct_keys(_log(spark, data_dir))


def partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, the position after reading everything (last offset + 1)."""
    return lg.partition_progress(_log(spark, data_dir))


def committed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current saved position of every consumer group per partition."""
    return lg.committed_positions(table(spark, data_dir, "group_offsets"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records each group still has to read per partition."""
    return lg.consumer_lag(table(spark, data_dir, "group_offsets"),
                           _log(spark, data_dir)).drop("committed_at")


def offsets_for_time(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """First offset at or after ``at`` per partition (default: middle of the log's time)."""
    log = _log(spark, data_dir)
    return lg.offsets_for_time(log, instant_or(log, "ts", at))


def dedupe_redeliveries(spark: SparkSession, data_dir: str,
                        out_folder: str | None = None) -> DataFrame:
    """Publish the log with one copy per position. The output depends only on the input,
    so processing the same input again publishes the same content."""
    out_folder = out_folder or ks.new_run_dir(spark, "dedupe_redeliveries")
    path = folders.publish(lg.dedupe(_log(spark, data_dir)), out_folder,
                           partition_by=["topic"])
    return (spark.read.parquet(path)
            .select("topic", "partition", "offset", "key", "value", "ts"))


def stalled_consumer_groups(spark: SparkSession, data_dir: str, now=None,
                            threshold_ms: int = 3_600_000) -> DataFrame:
    """Group partitions with unread records and no recent commit."""
    commits = table(spark, data_dir, "group_offsets")
    at = instant(now) if now is not None else commits.agg(F.max("committed_at")).scalar()
    return lg.stalled_groups(lg.consumer_lag(commits, _log(spark, data_dir)), at, threshold_ms)


def resume_batch(spark: SparkSession, data_dir: str, group_id: str, topic_name: str) -> DataFrame:
    """Records a group reads next from its saved positions (batch form)."""
    positions = lg.resume_positions(table(spark, data_dir, "group_offsets"), group_id,
                                    topic_name)
    records = lg.dedupe(topic(spark, data_dir, topic_name))
    return lg.unread(records, positions).select("partition", "offset", "key", "value", "ts")


def write_keyed_log(spark: SparkSession, data_dir: str, topic_name: str = "acct-state",
                    partitions: int = 12, out_folder: str | None = None) -> DataFrame:
    """Republish a topic so each key's records sit in one output partition, in order.

    Files are written per output partition, range-partitioned on the output offset so a
    large output partition is written by many tasks, each file sorted by offset.
    """
    out_folder = out_folder or ks.new_run_dir(spark, "write_keyed_log")
    rows = lg.keyed_partitioning(topic(spark, data_dir, topic_name), partitions)
    ordered = (rows.repartitionByRange("out_partition", "out_offset")
               .sortWithinPartitions("out_partition", "out_offset"))
    path = folders.publish(ordered, out_folder, partition_by=["out_partition"])
    return (spark.read.parquet(path)
            .select("src_partition", "src_offset", "key", "value", "ts",
                    F.col("out_partition").cast("int"), "out_offset"))


def retain_folder(spark: SparkSession, log_folder: str, config_path: str, now=None) -> str:
    """Apply retention to a log kept as a versioned folder in place: publish its current
    version without expired records as the next version and return its path."""
    from keyflow.sources.schemas import LOG_RECORDS, TOPIC_CONFIG
    from keyflow.sources.tables import check_schema, read_table
    log = folders.read_current(spark, log_folder)
    check_schema(log.schema, LOG_RECORDS, log_folder)
    at = instant(now) if now is not None else log.agg(F.max("ts")).scalar()
    kept = lg.apply_retention(log, read_table(spark, config_path, TOPIC_CONFIG), at)
    return folders.publish(kept.select("topic", "partition", "offset", "key", "value", "ts"),
                           log_folder)


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, the largest partition's share and the key that dominates it."""
    return lg.partition_skew(_log(spark, data_dir))


#: What support and fraud teams look for most.
SEARCHED = ["_frozen:7", "tier=staff;region=north", "東京", "sku4242"]


def search_log(spark: SparkSession, log: str, texts: list[str] | None = None, index: str | None = None) -> DataFrame:
    """Records of the log folder ``log`` whose value contains one of ``texts``. Give ``index`` a lasting folder to
    prepare each file of the log only once."""
    rows, report = text_index.search(spark, log, index or ks.new_run_dir(spark, "text_index"), SEARCHED if texts is None else texts)
    logging.getLogger(__name__).info("text search: %s", report)
    return rows


def partition_plan(spark: SparkSession, data_dir: str, partitions: int = 12) -> DataFrame:
    """The partition each key of a topic should go to for an even load."""
    return placement.partition_plan(_log(spark, data_dir), partitions)
