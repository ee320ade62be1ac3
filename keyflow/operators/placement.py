"""Planning which partition each key of a topic goes to, so that load is even."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import ordered_scan
from keyflow.operators.tables import keyed
from keyflow.session import materialize

PLAN = "topic string, heavy array<struct<key:int, new_partition:int>>, ends array<double>"


def _pack(partitions: int):
    """Gives each heavy key, largest first, to the partition with the least load, then shares what all other
    keys hold among the partitions, so that the lower ones fill up to one common level."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for topics in batches:
            plans = []
            for topic, light, heavy in zip(topics["topic"], topics["light"], topics["heavy"]):
                loads = [(0, p) for p in range(partitions)]
                placed = []
                for k in sorted(heavy, key=lambda k: (-k["records"], k["key"])):
                    load, p = heapq.heappop(loads)
                    heapq.heappush(loads, (load + k["records"], p))
                    placed.append({"key": k["key"], "new_partition": p})
                loads.sort()
                level = below = 0
                for n, (load, _) in enumerate(loads, 1):
                    below += load
                    level = (light + below) / n
                    if n == partitions or level <= loads[n][0]:
                        break
                room = {p: max(0.0, level - load) for load, p in loads}
                ends = pd.Series([room[p] for p in range(partitions)]).cumsum().tolist()
                plans.append((topic, placed, ends))
            yield pd.DataFrame(plans, columns=["topic", "heavy", "ends"])
    return run


def partition_plan(records: DataFrame, partitions: int, heavy_share: float = 0.05) -> DataFrame:
    """Per topic and key its distinct records and its planned partition, 0 to ``partitions`` - 1.

    No partition holds more than 1 + ``heavy_share`` times the mean load, unless a single key, or the last one
    of its heavy keys, takes it there. A key is heavy if it holds over ``heavy_share`` of the mean load;
    a topic has at most ``partitions / heavy_share`` such keys, which are placed one by one. All others are
    laid end to end in key order and cut where a partition is full. Records without a key are left out.
    """
    counts = materialize(keyed(records).select("topic", "key", "partition", "offset").distinct()
                         .groupBy("topic", "key").agg(F.count("*").alias("records")))
    total = counts.groupBy("topic").agg(F.sum("records").alias("total"))
    split = (counts.join(F.broadcast(total), "topic")
             .withColumn("is_heavy", F.col("records") * partitions > F.col("total") * heavy_share))
    topics = split.groupBy("topic").agg(
        F.coalesce(F.sum(F.when(~F.col("is_heavy"), F.col("records"))), F.lit(0)).alias("light"),
        F.collect_list(F.when(F.col("is_heavy"), F.struct("key", "records"))).alias("heavy"))
    plan = materialize(topics.mapInPandas(_pack(partitions), PLAN))

    heavy = plan.select("topic", F.explode("heavy").alias("h")).select("topic", "h.*").join(counts, ["topic", "key"])
    laid = ordered_scan(split.where(~F.col("is_heavy")).select("topic", "key", "records"), by=["topic"], order=["key"],
                        prefix_sum={"before": "records"})
    full = F.size(F.filter("ends", lambda end: end <= F.col("before")))
    light = (laid.join(F.broadcast(plan.select("topic", "ends")), "topic")
             .withColumn("new_partition", F.least(full, F.lit(partitions - 1))))
    columns = ["topic", "key", "records", "new_partition"]
    return heavy.select(*columns).unionByName(light.select(*columns))
