"""Changelog-table jobs over the record log."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow import session as ks
from keyflow.functions.text import DEFAULT_MARKER, contains_literal
from keyflow.operators import tables as t
from keyflow.operators.state_flow import state_flow
from keyflow.plans.common import instant_or, publish_feed, table, topic
from keyflow.sources import folders


def latest_value_table(spark: SparkSession, data_dir: str,
                       topic_name: str = "acct-state") -> DataFrame:
    """The last value of every key of a changelog topic; deleted keys are absent."""
    return t.latest_records(topic(spark, data_dir, topic_name))


def filter_changelog(spark: SparkSession, data_dir: str, topic_name: str = "acct-state",
                     marker: str = DEFAULT_MARKER) -> DataFrame:
    """Changes of the table filtered by a literal marker; leaving the filter deletes."""
    return t.filter_changes(topic(spark, data_dir, topic_name), marker)


def map_changelog_values(spark: SparkSession, data_dir: str,
                         topic_name: str = "acct-state") -> DataFrame:
    """Every record's value cut after its first underscore; deletes pass through."""
    return t.map_values(topic(spark, data_dir, topic_name))


def table_changes_with_old(spark: SparkSession, data_dir: str,
                           topic_name: str = "acct-state") -> DataFrame:
    """Each change of the table with the key's previous and new value."""
    return t.changes_with_old(topic(spark, data_dir, topic_name))


def conflate_updates(spark: SparkSession, data_dir: str, topic_name: str = "acct-state",
                     interval_ms: int = 30_000) -> DataFrame:
    """The last update per key per fixed interval, as a record cache emits on flush."""
    return t.conflate(topic(spark, data_dir, topic_name), interval_ms)


def compacted(spark: SparkSession, data_dir: str, topic_name: str) -> DataFrame:
    """The compacted content of a compacted topic (deletes kept within retention)."""
    records = topic(spark, data_dir, topic_name)
    cfg = table(spark, data_dir, "topic_config").where(F.col("topic") == topic_name)
    retention = cfg.select(F.max("delete_retention_ms")).scalar()
    horizon = records.agg(F.max("ts")).scalar()
    return t.compact(records, retention, horizon)


def compact_log(spark: SparkSession, data_dir: str, topic_name: str = "acct-state",
                out_folder: str | None = None) -> DataFrame:
    """Compact a topic and publish the result as the topic folder's next version."""
    out_folder = out_folder or f"{ks.new_run_dir(spark, 'compact_log')}/{topic_name}"
    path = folders.publish(compacted(spark, data_dir, topic_name), out_folder)
    return spark.read.parquet(path)


def table_as_of(spark: SparkSession, data_dir: str, topic_name: str = "acct-state",
                at=None) -> DataFrame:
    """The table as it stood at ``at`` (default: the middle of the topic's time range)."""
    records = topic(spark, data_dir, topic_name)
    return t.table_as_of(records, instant_or(records, "ts", at))


def table_versions(spark: SparkSession, data_dir: str, topic_name: str = "acct-state") -> DataFrame:
    """Validity interval of every version of every key, for lookups by time."""
    return t.versions(topic(spark, data_dir, topic_name))


def daily_snapshot_rows(spark: SparkSession, data_dir: str, topic_name: str) -> DataFrame:
    return t.daily_snapshots(topic(spark, data_dir, topic_name))


def daily_snapshots(spark: SparkSession, data_dir: str, topic_name: str = "acct-state",
                    out_folder: str | None = None) -> DataFrame:
    """The table at the end of each UTC day, published as one folder per day."""
    out_folder = out_folder or f"{ks.new_run_dir(spark, 'daily_snapshots')}/{topic_name}"
    rows = daily_snapshot_rows(spark, data_dir, topic_name)
    path = folders.publish(rows, out_folder, partition_by=["day"])
    return (spark.read.schema("key int, value string, offset bigint, day date").parquet(path)
            .select("day", "key", "value", "offset"))


def snapshot_diff(spark: SparkSession, data_dir: str, topic_name: str = "acct-state",
                  first=None, second=None) -> DataFrame:
    """Keys added, removed or changed between two instants (default: 1/3 and 2/3 of the
    topic's time range)."""
    records = topic(spark, data_dir, topic_name)
    return t.snapshot_diff(records, instant_or(records, "ts", first, 1 / 3),
                           instant_or(records, "ts", second, 2 / 3))


SNAPSHOT_COLUMNS = ["key", "value", "ts", "partition", "offset"]


def snapshot_upsert(spark: SparkSession, data_dir: str, topic_name: str = "acct-state",
                    cut=None, store: str | None = None) -> DataFrame:
    """Build a stored snapshot from the records before ``cut``, merge the later records
    as a batch twice (the second merge must change nothing), and return the live keys.

    Each merge publishes a new version of the snapshot folder; a merge interrupted before
    its version completes leaves the previous version current, and re-running it is safe
    because merging keeps the higher log position per key.
    """
    records = topic(spark, data_dir, topic_name)
    c = instant_or(records, "ts", cut)
    store = store or ks.new_run_dir(spark, "snapshot_upsert")
    initial = t.latest_records(records.where(F.col("ts") < c), keep_deletes=True)
    folders.publish(initial.select(*SNAPSHOT_COLUMNS), store)
    batch = records.where(F.col("ts") >= c).select("key", "value", "ts", "partition", "offset")
    for _ in range(2):
        current = folders.read_current(spark, store)
        folders.publish(t.merge_snapshot(current, batch).select(*SNAPSHOT_COLUMNS), store)
    return t.live_rows(folders.read_current(spark, store))


def table_change_feed(spark: SparkSession, data_dir: str, topic_name: str = "acct-state",
                      marker: str = DEFAULT_MARKER) -> DataFrame:
    """Filter by a marker, cut after the first underscore, publish the table's changes."""
    changes = t.table_change_feed(topic(spark, data_dir, topic_name), marker)
    return publish_feed(changes, "table_change_feed", "key", "offset", "partition")


#: Segments of the account state table: SQL conditions on key and value.
SEGMENTS = {
    "active": "contains(value, '_active')",
    "core_frozen": "key < 1000 AND contains(value, '_frozen')",
    "blank": "value = ''",
}


def segment_changes(spark: SparkSession, data_dir: str, topic_name: str = "acct-state",
                    conditions: dict[str, str] = SEGMENTS) -> DataFrame:
    """Publish every key that enters or leaves a segment of the table."""
    changes = t.segment_changes(topic(spark, data_dir, topic_name), {name: F.expr(c) for name, c in conditions.items()})
    return publish_feed(changes, "segment_changes", "key", "offset", "partition")


def cached_update_emission(spark: SparkSession, data_dir: str, topic_name: str = "acct-state",
                           commit_interval_ms: int = 30_000,
                           marker: str = DEFAULT_MARKER) -> DataFrame:
    """The table pipeline's output when its record cache flushes every commit interval:
    per key only the last update of each interval reaches the filter and mapper."""
    return t.cached_emissions(topic(spark, data_dir, topic_name), commit_interval_ms, marker)


def compact_folder(spark: SparkSession, log_folder: str, config_path: str,
                   topic_name: str) -> str:
    """Compact a topic kept as a versioned folder in place: read its current version,
    publish its compacted records, with the untouched ones of all other topics, as the next
    version, return that version's path."""
    from keyflow.sources.schemas import LOG_RECORDS, TOPIC_CONFIG
    from keyflow.sources.tables import check_schema, read_table
    records = folders.read_current(spark, log_folder)
    check_schema(records.schema, LOG_RECORDS, log_folder)
    cfg = read_table(spark, config_path, TOPIC_CONFIG).where(F.col("topic") == topic_name)
    compacted_rows = t.compact(records.where(F.col("topic") == topic_name),
                               cfg.select(F.max("delete_retention_ms")).scalar(),
                               records.where(F.col("topic") == topic_name)
                               .agg(F.max("ts")).scalar())
    compacted_rows = compacted_rows.select(F.lit(topic_name).alias("topic"), "partition",
                                           "offset", "key", "value", "ts")
    others = records.where(~F.col("topic").eqNullSafe(topic_name))
    return folders.publish(compacted_rows.unionByName(others), log_folder)


def dirty_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each compacted topic that compaction would remove."""
    return t.dirty_ratio(table(spark, data_dir, "log_records"), table(spark, data_dir, "topic_config"))


def state_flow_report(spark: SparkSession, data_dir: str, topic_name: str = "acct-state",
                      marker: str = DEFAULT_MARKER) -> DataFrame:
    """Moves of accounts between states per day, with the median time they had stayed. The state is the
    word after ``marker``."""
    value = F.col("value")
    word = F.regexp_extract(value, re.escape(marker) + "([a-z]*)", 1)
    state = F.when(value.isNull(), "(deleted)").when(contains_literal(value, marker), word)
    return state_flow(topic(spark, data_dir, topic_name), state)
