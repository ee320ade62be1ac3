"""Deadlocks, against a search of the whole graph at every moment."""

import os
import random

import pytest

from keyflow.functions.time import from_millis
from keyflow.operators.deadlocks import deadlocks
from keyflow.plans.common import table
from tests.compare import spark_rows

FOREVER = 2**63 - 1


def every_moment(rows):
    """(started, ended, tasks, resources) by replaying the queues; times in ms."""
    queues, times = {}, set()
    for resource, seq, task, requested, removed in set(rows):
        end = FOREVER if removed is None else max(removed, requested)
        queues.setdefault(resource, []).append((seq, task, requested, end))
        times |= {requested, end}
    current, found = {}, []
    for now in sorted(times):
        waits = []
        for resource, queue in queues.items():
            live = sorted(r for r in queue if r[2] <= now < r[3])
            waits += [(task, live[0][1], resource) for _, task, *_ in live[1:]]
        reach = {}
        for first in {w for w, *_ in waits}:
            seen, todo = set(), {first}
            while todo:
                at = todo.pop()
                new = {h for w, h, _ in waits if w == at} - seen
                seen |= new
                todo |= new
            reach[first] = seen
        sets = {frozenset(b for b in reach[a] if a in reach.get(b, ())) for a in reach if a in reach[a]}
        found += [(start, now, sorted(s), sorted(held)) for s, (start, held) in current.items() if s not in sets]
        current = {s: current.get(s, (now, set())) for s in sets}
        for s, (_, held) in current.items():
            held |= {r for w, h, r in waits if w in s and h in s}
    return [(a, None if b == FOREVER else b, tuple(t), tuple(r)) for a, b, t, r in found]


def requests_of(spark, rows):
    frame = spark.createDataFrame(rows, "resource string, seq bigint, task_id bigint, req bigint, rem bigint")
    return frame.select("resource", "seq", "task_id", from_millis("req").alias("requested"), from_millis("rem").alias("removed"))


def found_rows(frame):
    rows = spark_rows(frame)[1]
    assert all(n == 1 for n in rows.values())
    return sorted(((a // 1000, None if b is None else b // 1000, t, r) for a, b, t, r in rows), key=str)


@pytest.mark.parametrize("seed", range(3))
def test_deadlocks_match_every_moment(spark, seed):
    draw = random.Random(seed)
    rows = []
    for resource in "abcde":
        at = 0
        for seq in range(14):
            at += draw.randint(0, 3)
            end = draw.choice([None, at + draw.randint(-1, 25), at + draw.randint(5, 60)])
            rows.append((resource, seq, draw.randint(0, 9), at, end))
    rows += rows[:5]  # copies
    expected = sorted(every_moment(rows), key=str)
    assert expected and found_rows(deadlocks(requests_of(spark, rows))) == expected


def test_deadlocks_of_whole_tables(spark, data_root):
    for folder in ("odd", "sf0.001"):
        requests = table(spark, os.path.join(data_root, folder), "task_locks")
        rows = [(r[0], r[1], r[2], r[3] // 1000, None if r[4] is None else r[4] // 1000) for r in spark_rows(requests)[1]]
        assert found_rows(deadlocks(requests)) == sorted(every_moment(rows), key=str)
    assert deadlocks(requests.limit(0)).count() == 0
