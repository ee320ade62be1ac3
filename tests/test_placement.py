"""Keys are spread evenly over partitions, whatever their sizes."""

import os
from collections import defaultdict

import pytest

from keyflow.operators.placement import partition_plan
from keyflow.plans.common import table


def _check(rows, expected, partitions):
    """Each key once with its records; a partition without its smallest key is near the mean at most."""
    assert {(r.topic, r.key): r.records for r in rows} == expected and len(rows) == len(expected)
    loads, totals = defaultdict(list), defaultdict(int)
    for r in rows:
        assert 0 <= r.new_partition < partitions
        loads[r.topic, r.new_partition].append(r.records)
        totals[r.topic] += r.records
    for (topic, _), sizes in loads.items():
        assert sum(sizes) - min(sizes) <= 1.1 * totals[topic] / partitions


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_is_even_in_every_topic(spark, data_root, folder):
    log = table(spark, os.path.join(data_root, folder), "log_records")
    counts = log.where("key IS NOT NULL").select("topic", "partition", "offset", "key").distinct().groupBy("topic", "key").count()
    _check(partition_plan(log, 12).collect(), {(r.topic, r.key): r["count"] for r in counts.collect()}, 12)


@pytest.mark.parametrize("sizes", [
    [900] + [1] * 300,               # one key with most records
    [50] * 7, [1], [30, 29, 28] * 5,  # fewer keys than partitions, and heavy keys only
    [200, 150, 90, 40] + [3] * 200 + [0],
], ids=["hot", "few", "single", "heavy", "mixed"])
def test_uneven_keys(spark, sizes):
    rows = [("t", 0, k * 1000 + i, k) for k, n in enumerate(sizes) for i in range(n)]
    log = spark.createDataFrame([*rows, rows[0], ("t", 1, 5, None)], "topic string, partition int, offset long, key int")
    _check(partition_plan(log, 8).collect(), {("t", k): n for k, n in enumerate(sizes) if n}, 8)


def test_an_empty_log_has_an_empty_plan(spark):
    log = spark.createDataFrame([], "topic string, partition int, offset long, key int")
    assert partition_plan(log, 3).count() == 0
