"""Audits and maintenance of keyed record logs and consumer-group positions.

Inputs carry the log-record columns ``topic, partition, offset, key, value, ts``. A log
position (topic, partition, offset) identifies a record; rows repeating a position are
redelivered copies of the same record.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from keyflow.functions.text import display_line
from keyflow.functions.time import millis, utc_day
from keyflow.operators.scan import ordered_scan
from keyflow.sources.tables import POSITION

PART = ["topic", "partition"]


def dedupe(records: DataFrame) -> DataFrame:
    """One row per log position (any copy of a redelivered record)."""
    return records.dropDuplicates(POSITION)


def partition_stats(records: DataFrame) -> DataFrame:
    """Profile per topic partition: counts, copies, offset and time ranges, keys."""
    per_pos = (records.groupBy(*POSITION)
               .agg(F.count(F.lit(1)).alias("copies"), F.first("key").alias("key"),
                    F.max(F.col("value").isNull().cast("int")).alias("is_delete"),
                    F.min("ts").alias("ts")))
    return (per_pos.groupBy(*PART)
            .agg(F.count(F.lit(1)).alias("records"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
                 F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
                 F.sum("is_delete").cast("long").alias("deletes"),
                 F.count_distinct("key").alias("distinct_keys")))


def partition_progress(records: DataFrame) -> DataFrame:
    """Per topic partition: next offset a full reader reaches and distinct offsets."""
    return (records.select(*POSITION).distinct().groupBy(*PART)
            .agg((F.max("offset") + 1).alias("next_offset"),
                 F.count(F.lit(1)).alias("records")))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Maximal runs of missing offsets strictly inside each partition's offset range."""
    scanned = ordered_scan(records.select(*POSITION), by=PART, order=["offset"],
                           lag=("prev", ["offset"]), dedupe=["offset"])
    return (scanned.where(F.col("offset") - F.col("prev.offset") > 1)
            .select(*PART, (F.col("prev.offset") + 1).alias("gap_start"),
                    (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("prev.offset") - 1).alias("missing")))


def key_partition_violations(records: DataFrame) -> DataFrame:
    """Keys found in two or more partitions of a topic."""
    pos = records.where(F.col("key").isNotNull()).select(*POSITION, "key").distinct()
    return (pos.groupBy("topic", "key")
            .agg(F.array_sort(F.collect_set("partition")).alias("partitions"),
                 F.count(F.lit(1)).alias("records"))
            .where(F.size("partitions") >= 2))


def with_lateness(records: DataFrame) -> DataFrame:
    """Adds ``lateness_ms``: the greatest ts among lower offsets of the partition minus
    the record's own ts (null for a partition's first record). Copies are dropped."""
    r = records.withColumn("ts_ms", millis("ts"))
    scanned = ordered_scan(r, by=PART, order=["offset"],
                           prefix_max={"max_before": "ts_ms"}, dedupe=["offset"])
    return scanned.withColumn("lateness_ms", F.col("max_before") - F.col("ts_ms"))


def late_records(records: DataFrame, grace_ms: int = 0) -> DataFrame:
    """Records whose ts lies more than ``grace_ms`` behind an earlier record's ts."""
    return (with_lateness(records).where(F.col("lateness_ms") > grace_ms)
            .select(*POSITION, "ts", "lateness_ms"))


def lateness_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: approximate p50/p90/p99/p999 of lateness (>= 0), exact max and count."""
    late = F.greatest(F.coalesce("lateness_ms", F.lit(0)), F.lit(0))
    q = F.percentile_approx(late, [0.5, 0.9, 0.99, 0.999], accuracy)
    out = (with_lateness(records).groupBy("topic")
           .agg(q.alias("q"), F.max(late).alias("max_ms"), F.count(F.lit(1)).alias("n")))
    return out.select("topic", *[F.col("q")[i].cast("long").alias(n)
                                 for i, n in enumerate(["p50", "p90", "p99", "p999"])],
                      F.col("max_ms").cast("long"), "n")


def validate(records: DataFrame, config: DataFrame) -> DataFrame:
    """Distinct records with ``reason``: the first rule they fail, or null when valid.

    Rules: unknown_topic (not configured), bad_partition (outside 0..partitions-1),
    null_key (a null key in a compacted topic).
    """
    cfg = config.select(F.col("topic").alias("cfg_topic"), "partitions", "cleanup_policy")
    r = dedupe(records).join(cfg, F.col("topic") == F.col("cfg_topic"), "left")
    reason = (F.when(F.col("cfg_topic").isNull(), F.lit("unknown_topic"))
              .when((F.col("partition") < 0) | (F.col("partition") >= F.col("partitions")),
                    F.lit("bad_partition"))
              .when(F.col("key").isNull() & (F.col("cleanup_policy") == "compact"),
                    F.lit("null_key")))
    return r.select(*records.columns, reason.alias("reason"))


def apply_retention(records: DataFrame, config: DataFrame, now: Column) -> DataFrame:
    """Drop records of delete-policy topics older than ``now - retention_ms``."""
    cfg = config.select(F.col("topic").alias("cfg_topic"), "cleanup_policy", "retention_ms")
    r = dedupe(records).join(cfg, F.col("topic") == F.col("cfg_topic"), "left")
    expired = ((F.col("cleanup_policy") == "delete") & F.col("retention_ms").isNotNull()
               & (millis("ts") < millis(now) - F.col("retention_ms")))
    return r.where(~F.coalesce(expired, F.lit(False))).select(*records.columns)


def hot_keys(records: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    """The ``k`` busiest keys per topic (ties to the smaller key) and their share.

    Counts are exact. The top k is taken first within ``spread`` hash buckets of keys and
    then over the survivors, so no task ranks all keys of a topic.
    """
    d = dedupe(records)
    total = d.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    counts = (d.where(F.col("key").isNotNull()).groupBy("topic", "key")
              .agg(F.count(F.lit(1)).alias("records")))
    order = [F.col("records").desc(), F.col("key").asc()]
    bucket = F.pmod(F.hash("key"), F.lit(spread))
    local = (counts.withColumn("b", bucket)
             .withColumn("r", F.row_number().over(Window.partitionBy("topic", "b")
                                                  .orderBy(*order)))
             .where(F.col("r") <= k))
    ranked = (local.withColumn("rank", F.row_number().over(Window.partitionBy("topic")
                                                           .orderBy(*order)))
              .where(F.col("rank") <= k))
    return (ranked.join(total, "topic")
            .select("topic", F.col("rank").cast("int"), "key", "records",
                    (F.col("records") / F.col("n")).alias("share")))


_SKETCH = StructType([StructField("topic", StringType()), StructField("key", IntegerType()),
                      StructField("count", LongType())])


def _frequent_items(eps: float):
    """Per-partition mergeable frequent-items summary (Misra-Gries) with
    ceil(1/eps) counters per topic; each count is at most eps * n_partition too low."""
    k = max(1, int(-(-1 // eps)))

    def shrink(counts: pd.Series) -> pd.Series:
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        counts = counts - cut
        return counts[counts > 0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: dict[str, pd.Series] = {}
        for b in batches:
            b = b[b["key"].notna()]
            for topic, grp in b.groupby("topic"):
                vc = grp["key"].astype("int64").value_counts()
                cur = summary.get(topic)
                merged = vc if cur is None else cur.add(vc, fill_value=0)
                summary[topic] = shrink(merged)
        for topic, counts in summary.items():
            yield pd.DataFrame({"topic": topic, "key": counts.index.astype("int32"),
                                "count": counts.values.astype("int64")})
    return run


def approx_hot_keys(records: DataFrame, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Keys carrying at least ``phi`` of a topic's distinct records, from bounded-memory
    summaries: every key with count >= phi*n is reported, none below (phi-eps)*n, and
    each estimate is within eps*n of the true count (never above it)."""
    d = dedupe(records)
    n = d.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    summaries = d.select("topic", "key").mapInPandas(_frequent_items(eps), _SKETCH)
    est = summaries.groupBy("topic", "key").agg(F.sum("count").alias("est_records"))
    return (est.join(n, "topic")
            .where(F.col("est_records") >= (F.lit(phi - eps) * F.col("n")))
            .select("topic", "key", F.col("est_records").cast("long")))


def approx_distinct_keys(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null keys per topic and UTC day (HyperLogLog++)."""
    return (records.groupBy("topic", utc_day("ts").alias("day"))
            .agg(F.approx_count_distinct("key", rsd).cast("double").alias("est_keys")))


def committed_positions(commits: DataFrame) -> DataFrame:
    """Each group's current position per topic partition from its commit history."""
    pair = F.struct("committed_at", "next_offset")
    return (commits.groupBy("group_id", *PART)
            .agg(F.max(pair).alias("last"), F.count_distinct(pair).alias("commits"))
            .select("group_id", *PART, F.col("last.next_offset").alias("next_offset"),
                    F.col("last.committed_at").alias("committed_at"), "commits"))


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per group partition: position, log end and the distinct offsets not yet read.

    Positions are probes scanned with the partition's distinct offsets in offset order
    (a probe sorts before an equal offset); the running count of offsets before a probe
    gives the offsets below the position.
    """
    pos = committed_positions(commits).select("group_id", *PART,
                                              F.col("next_offset").alias("position"),
                                              "committed_at")
    offs = records.select(*PART, "offset").distinct()
    ends = offs.groupBy(*PART).agg((F.max("offset") + 1).alias("log_end"),
                                   F.count(F.lit(1)).alias("n"))
    probes = pos.select(*PART, F.col("position").alias("o"), F.lit(0).alias("side"),
                        F.lit(0).alias("is_off"), F.struct("group_id").alias("g"))
    rows = offs.select(*PART, F.col("offset").alias("o"), F.lit(1).alias("side"),
                       F.lit(1).alias("is_off"), F.lit(None).cast("struct<group_id:string>")
                       .alias("g"))
    scanned = ordered_scan(probes.unionByName(rows), by=PART, order=["o", "side"],
                           prefix_sum={"below": "is_off"})
    below = scanned.where(F.col("side") == 0).select(F.col("g.group_id").alias("group_id"),
                                                     *PART, "below")
    return (pos.join(below, ["group_id", *PART]).join(ends, PART, "left")
            .select("group_id", *PART, "position", "log_end",
                    F.coalesce(F.col("n") - F.col("below"), F.lit(0)).cast("long").alias("lag"),
                    "committed_at"))


def stalled_groups(lag_rows: DataFrame, now: Column, threshold_ms: int) -> DataFrame:
    """Group partitions with unread records and no commit for more than the threshold."""
    idle = millis(now) - millis("committed_at")
    return (lag_rows.where((F.col("lag") > 0) & (idle > F.lit(threshold_ms)))
            .select("group_id", *PART, "position", "lag", idle.alias("idle_ms")))


def offsets_for_time(records: DataFrame, at: Column) -> DataFrame:
    """Per topic partition: the smallest offset whose ts is at or after ``at``."""
    return (records.groupBy(*PART)
            .agg(F.min(F.when(F.col("ts") >= at, F.col("offset"))).alias("offset")))


def resume_positions(commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """A group's saved position per partition of a topic: partition, next_offset."""
    own = commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    return committed_positions(own).select("partition", "next_offset")


def unread(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after the saved position of their partition. Partitions without a
    saved position start at their end, so none of their existing records are read."""
    return records.join(positions, "partition", "inner") \
        .where(F.col("offset") >= F.col("next_offset")).drop("next_offset")


def display_lines(records: DataFrame) -> DataFrame:
    """'key: K value: V' per distinct record, nulls written as 'null'."""
    return dedupe(records).select(*POSITION, display_line("key", "value").alias("line"))


def keyed_partitioning(records: DataFrame, partitions: int) -> DataFrame:
    """Assign each distinct record to an output partition by key and number each output
    partition from 0 in input order (offset, then partition).

    The numbering is a running count per output partition, computed by the chunked scan
    so an output partition is numbered by many tasks.
    """
    out_p = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    r = records.withColumn("out_partition", out_p)
    scanned = ordered_scan(r, by=["out_partition"], order=["offset", "partition"],
                           prefix_count="out_offset", dedupe=["partition", "offset"])
    return scanned.select(F.col("partition").alias("src_partition"),
                          F.col("offset").alias("src_offset"), "key", "value", "ts",
                          "out_partition", "out_offset")



def partition_skew(records: DataFrame) -> DataFrame:
    """Per topic: how unevenly its distinct records spread over partitions.

    largest_partition holds the most records (ties to the smaller partition number);
    largest_share is its share of the topic. hottest_key is the non-null key with the most
    records in that partition (ties to the smaller key) and hottest_key_share its share of
    the partition. All counts come from partial aggregations; only one row per partition
    and per (partition, key) is shuffled.
    """
    d = dedupe(records)
    per_part = d.groupBy(*PART).agg(F.count(F.lit(1)).alias("n"))
    per_key = (d.where(F.col("key").isNotNull()).groupBy(*PART, "key")
               .agg(F.count(F.lit(1)).alias("kn")))
    topic = (per_part.groupBy("topic")
             .agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("partitions"),
                  F.max(F.struct("n", (-F.col("partition")).alias("neg_p"))).alias("top")))
    topic = topic.select("topic", "records", "partitions",
                         (-F.col("top.neg_p")).alias("largest_partition"),
                         F.col("top.n").alias("largest_n"))
    hottest = (per_key.join(topic.select("topic", F.col("largest_partition").alias("partition")),
                            PART)
               .groupBy("topic")
               .agg(F.max(F.struct("kn", (-F.col("key")).alias("neg_k"))).alias("hk")))
    return (topic.join(hottest, "topic", "left")
            .select("topic", "partitions", "records", "largest_partition",
                    (F.col("largest_n") / F.col("records")).alias("largest_share"),
                    (-F.col("hk.neg_k")).cast("int").alias("hottest_key"),
                    (F.col("hk.kn") / F.col("largest_n")).alias("hottest_key_share")))
