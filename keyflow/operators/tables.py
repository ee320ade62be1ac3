"""Changelog tables: the latest value per key, its history, and its change streams.

A changelog is a keyed log whose records upsert their key; a null value deletes it. The
order of a key's records is their log position (offset, then partition): the highest
position wins even when its timestamp is older. Every operator here takes the records of
one topic (``topic, partition, offset, key, value, ts``) and tolerates redelivered copies.

Reductions use ``max_by`` over the position, which Spark aggregates partially on the map
side, so a hot key costs one row per task before the shuffle. Operators that need a
key's previous record use ``ordered_scan``, which splits hot keys by offset range.

The operators that report changes work in steps as well: given the ``table`` that earlier records
left (``latest_records`` with ``keep_deletes``), they report what the new records change in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.text import after_first_underscore, contains_literal
from keyflow.functions.time import floor_ms, from_millis, millis, utc_day
from keyflow.operators.scan import ordered_scan

RECORD = ["value", "ts", "partition", "offset"]


def keyed(records: DataFrame) -> DataFrame:
    """Records with a key (null keys never enter a table)."""
    return records.where(F.col("key").isNotNull())


def _position() -> Column:
    return F.struct("offset", "partition")


def latest_records(records: DataFrame, keep_deletes: bool = False) -> DataFrame:
    """The last record per key by position: ``key, value, ts, partition, offset``.

    Reduce first, then drop deletes, so an older value never revives a deleted key.
    With ``keep_deletes`` a deleted key keeps a row with a null value (its tombstone).
    """
    last = (keyed(records).groupBy("key")
            .agg(F.max_by(F.struct(*RECORD), _position()).alias("r"))
            .select("key", *[F.col(f"r.{c}").alias(c) for c in RECORD]))
    return last if keep_deletes else last.where(F.col("value").isNotNull())


def table_as_of(records: DataFrame, at: Column) -> DataFrame:
    """The latest-value table as it stood at instant ``at`` (records with ts <= at)."""
    return latest_records(records.where(F.col("ts") <= at))


def _after(records: DataFrame, table: DataFrame | None) -> DataFrame:
    """The records that are newer than their key's row in ``table``, and these rows (``stored``)."""
    new = keyed(records).select("key", *RECORD, F.lit(False).alias("stored"))
    if table is None:
        return new
    known = table.join(new.select("key").distinct(), "key", "left_semi")
    newer = (new.join(known.select("key", _position().alias("last")), "key", "left")
             .where(F.col("last").isNull() | (_position() > F.col("last"))).drop("last"))
    return newer.unionByName(known.select("key", *RECORD, F.lit(True).alias("stored")))


def _key_scan(records: DataFrame, **kw) -> DataFrame:
    """Per-key scan in position order with redelivered copies and stored rows dropped."""
    return ordered_scan(records, by=["key"], order=["offset", "partition"],
                        dedupe=["partition", "offset"], **kw).where(~F.col("stored"))


def filter_changes(records: DataFrame, condition: str | Column, mapper=None,
                   table: DataFrame | None = None) -> DataFrame:
    """Filter a changelog; updates leaving the filter become deletes.

    ``condition`` is a text that passing values contain, or any condition on ``key`` and
    ``value`` (deletes and rows for which it is null do not pass).

    One row per record that matches, or that fails while the key's previous record
    matched (then with a null value). ``mapper`` rewrites the values that pass.
    Columns: key, partition, offset, ts, value.
    """
    ok = contains_literal("value", condition) if isinstance(condition, str) else \
        F.col("value").isNotNull() & F.coalesce(condition, F.lit(False))
    scanned = _key_scan(_after(records, table).withColumn("ok", ok), lag=("prev", ["ok"]))
    prev_ok = F.coalesce(F.col("prev.ok"), F.lit(False))
    passed = mapper(F.col("value")) if mapper else F.col("value")
    return (scanned.where(F.col("ok") | prev_ok)
            .select("key", "partition", "offset", "ts",
                    F.when(F.col("ok"), passed).alias("value")))


def table_change_feed(records: DataFrame, condition: str | Column, table: DataFrame | None = None) -> DataFrame:
    """Filter by ``condition`` and cut the passing values after their first underscore."""
    return filter_changes(records, condition, after_first_underscore, table)


def map_values(records: DataFrame, mapper=after_first_underscore) -> DataFrame:
    """Rewrite every value with ``mapper``; deletes pass through as deletes."""
    return (keyed(records).dropDuplicates(["partition", "offset"])
            .select("key", "partition", "offset", "ts",
                    F.when(F.col("value").isNotNull(), mapper(F.col("value"))).alias("value")))


def changes_with_old(records: DataFrame, table: DataFrame | None = None) -> DataFrame:
    """Each record with the key's previous value (null if none or a delete)."""
    return (_key_scan(_after(records, table), lag=("prev", ["value"]))
            .select("key", "partition", "offset", "ts",
                    F.col("prev.value").alias("old_value"), "value"))


def conflate(records: DataFrame, interval_ms: int, clock: str = "ts") -> DataFrame:
    """The last record per key in each epoch-aligned interval of ``clock``, deletes included."""
    start = floor_ms(millis(clock), interval_ms)
    return (keyed(records).withColumn("w", start)
            .groupBy("key", "w")
            .agg(F.max_by(F.struct(*RECORD), _position()).alias("r"))
            .select("key", from_millis("w").alias("window_start"),
                    from_millis(F.col("w") + F.lit(interval_ms)).alias("window_end"),
                    *[F.col(f"r.{c}").alias(c) for c in RECORD]))


def compact(records: DataFrame, delete_retention_ms: Column | int | None,
            horizon: Column) -> DataFrame:
    """Log compaction: the last record per key; a delete survives only while
    ``ts >= horizon - delete_retention_ms``, or for good without a retention. Offsets are kept
    as they were."""
    last = latest_records(records, keep_deletes=True)
    ret = delete_retention_ms if isinstance(delete_retention_ms, Column) \
        else F.lit(delete_retention_ms)
    keep = F.col("value").isNotNull() | ret.isNull() | (millis("ts") >= millis(horizon) - ret)
    return last.where(keep).select("partition", "offset", "key", "value", "ts")


def dirty_ratio(records: DataFrame, config: DataFrame) -> DataFrame:
    """Per compacted topic, the share of its records that compaction would remove: those
    followed by another of their key, and last deletes older than the delete retention."""
    compacted = (config.where(F.col("cleanup_policy") == "compact")
                 .select("topic", "delete_retention_ms").dropDuplicates(["topic"]))
    own = records.join(compacted.select("topic"), "topic", "left_semi")
    horizon = own.groupBy("topic").agg(F.max(millis("ts")).alias("horizon"))
    per_key = (keyed(own).dropDuplicates(["topic", "partition", "offset"]).groupBy("topic", "key")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.max_by(F.struct(F.col("value").isNull().alias("delete"), millis("ts").alias("ms")),
                             _position()).alias("last")))
    expired = F.col("last.delete") & (F.col("last.ms") < F.col("horizon") - F.col("delete_retention_ms"))
    return (per_key.join(horizon, "topic").join(compacted, "topic").groupBy("topic")
            .agg(F.sum("n").alias("records"), F.sum(F.col("n") - 1).alias("superseded"),
                 F.count(F.when(expired, 1)).alias("expired_deletes"))
            .withColumn("dirty_ratio", (F.col("superseded") + F.col("expired_deletes")) / F.col("records")))


def versions(records: DataFrame) -> DataFrame:
    """Validity intervals per key version, ordered by (ts, offset, partition)."""
    scanned = ordered_scan(keyed(records), by=["key"], order=["ts", "offset", "partition"],
                           lead=("next", ["ts"]),
                           dedupe=["partition", "offset"])
    return scanned.select("key", "partition", "offset", "value",
                          F.col("ts").alias("valid_from"), F.col("next.ts").alias("valid_to"))


def daily_snapshots(records: DataFrame) -> DataFrame:
    """The table at the end of each UTC day, from the first to the last day of the log.

    Per (key, day) the day's last position; a running max over the days of a key carries
    it forward (one row per key and day, so no task sees more than a key's days).
    """
    r = keyed(records).withColumn("day", utc_day("ts"))
    per_day = (r.groupBy("key", "day")
               .agg(F.max(F.struct("offset", "partition", "value")).alias("pick")))
    last_day = records.agg(F.max(utc_day("ts"))).scalar()
    grid = (per_day.groupBy("key").agg(F.min("day").alias("first_day"))
            .select("key", F.explode(F.sequence("first_day", last_day)).alias("day")))
    w = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    carried = (grid.join(per_day, ["key", "day"], "left")
               .withColumn("best", F.max("pick").over(w)))
    return (carried.where(F.col("best.value").isNotNull())
            .select("day", "key", F.col("best.value").alias("value"),
                    F.col("best.offset").alias("offset")))


def snapshot_diff(records: DataFrame, first: Column, second: Column) -> DataFrame:
    """Keys added, removed or changed between the tables at ``first`` and ``second``.

    Both tables come from one aggregation: per key the last record by position among
    those at or before each instant.
    """
    rec = F.struct("value")
    at = (keyed(records).where(F.col("ts") <= second).groupBy("key")
          .agg(F.max_by(rec, F.when(F.col("ts") <= first, _position())).alias("a"),
               F.max_by(rec, _position()).alias("b")))
    old = F.col("a.value")
    new = F.col("b.value")
    change = (F.when(old.isNull() & new.isNotNull(), F.lit("added"))
              .when(old.isNotNull() & new.isNull(), F.lit("removed"))
              .when(old.isNotNull() & new.isNotNull() & (old != new), F.lit("changed")))
    return (at.select("key", change.alias("change"), old.alias("old_value"),
                      new.alias("new_value"))
            .where(F.col("change").isNotNull()))


def with_arrival(records: DataFrame) -> DataFrame:
    """Distinct records with ``clock``, the time at which each arrived: the greatest ``ts`` seen
    in its partition up to it, so a late record does not count as known before it came."""
    arrived = ordered_scan(records, by=["partition"], order=["offset"], prefix_max={"before": "ts"},
                           dedupe=["partition", "offset"])
    return arrived.withColumn("clock", F.greatest("ts", "before")).drop("before")


def cached_emissions(records: DataFrame, interval_ms: int, marker: str,
                     mapper=after_first_underscore) -> DataFrame:
    """What a cached table pipeline emits: the table's record cache keeps the last update
    per key and forwards it at each commit, every ``interval_ms``; downstream the filter
    and value mapper see (previous flushed value, new value) pairs.

    The clock is the greatest time seen so far in the record's partition, so a late record
    is flushed when it arrives and the last row of every key agrees with the filtered table.
    Per key and commit interval the last record by position is flushed; a flushed value
    matching ``marker`` is emitted (mapped), one that stops matching becomes a delete.
    Columns: key, flushed_at (end of the interval), partition, offset, ts, value.
    """
    flushed = conflate(with_arrival(records), interval_ms, "clock")
    ok = contains_literal("value", marker)
    scanned = ordered_scan(flushed.withColumn("ok", ok), by=["key"],
                           order=["window_start", "offset", "partition"],
                           lag=("prev", ["ok"]))
    prev_ok = F.coalesce(F.col("prev.ok"), F.lit(False))
    return (scanned.where(F.col("ok") | prev_ok)
            .select("key", F.col("window_end").alias("flushed_at"), "partition", "offset",
                    "ts", F.when(F.col("ok"), mapper(F.col("value"))).alias("value")))


def segment_changes(records: DataFrame, conditions: dict[str, Column], table: DataFrame | None = None) -> DataFrame:
    """Every time a key enters or leaves a segment of the table.

    ``conditions`` names the segments; each is any condition on ``key`` and ``value``. A key is
    in a segment while its last record has a value that meets the condition. One scan serves
    all segments. Columns: segment, key, partition, offset, ts, change, value (null for a delete).
    """
    names = list(conditions)
    inside = F.array(*(F.col("value").isNotNull() & F.coalesce(conditions[n], F.lit(False)) for n in names))
    scanned = _key_scan(_after(records, table).withColumn("inside", inside), lag=("prev", ["inside"]))
    changes = F.array(*(F.struct(F.lit(n).alias("segment"), F.col("inside")[i].alias("now"),
                                 F.coalesce(F.col("prev.inside")[i], F.lit(False)).alias("before"))
                        for i, n in enumerate(names)))
    return (scanned.withColumn("c", F.explode(F.filter(changes, lambda c: c["now"] != c["before"])))
            .select("c.segment", "key", "partition", "offset", "ts",
                    F.when(F.col("c.now"), "entered").otherwise("left").alias("change"), "value"))


def merge_snapshot(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of records into a stored snapshot that keeps deleted keys' positions.

    Both inputs carry ``key, value, ts, partition, offset`` (a null value is a delete).
    The higher position wins per key, so applying a batch twice, or late, changes nothing.
    """
    cols = ["key", *RECORD]
    both = snapshot.select(*cols).unionByName(keyed(batch).select(*cols))
    return latest_records(both, keep_deletes=True)


def live_rows(snapshot: DataFrame) -> DataFrame:
    """The live keys of a snapshot (its tombstones removed)."""
    return snapshot.where(F.col("value").isNotNull())


__all__ = ["latest_records", "table_as_of", "filter_changes", "table_change_feed",
           "map_values", "changes_with_old", "conflate", "compact", "versions",
           "daily_snapshots", "snapshot_diff", "merge_snapshot", "live_rows"]
