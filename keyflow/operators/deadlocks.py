"""Deadlocks among tasks that wait for each other's locks.

While a request waits, its task waits for the task that holds the resource. A deadlock is a
largest set of tasks that all wait for each other, directly or through others, over a stretch of
time. Only tasks that hold a lock while they wait for another can be part of one; waits and
holds of others are dropped before waiters meet holders, which happens by resource and hour, so
a busy resource is split by time. Chains that lead into a deadlock are then peeled off, and the
few tasks left are searched group by group.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.time import INFINITE_MS, from_millis
from keyflow.operators.graphs import components
from keyflow.operators.locks import _end_ms, grants_with_end
from keyflow.session import materialize

SLOT_MS = 3_600_000


def _overlap(a: DataFrame, b: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``a`` cut to the times they share with rows of ``b``; both have ``start`` and ``end``."""
    b = b.select(*on, F.col("start").alias("start_b"), F.col("end").alias("end_b"))
    joined = a.join(b, on).where((F.col("start") < F.col("end_b")) & (F.col("start_b") < F.col("end")))
    return joined.withColumns({"start": F.greatest("start", "start_b"), "end": F.least("end", "end_b")}).drop("start_b", "end_b")


def _slots(rows: DataFrame, last: Column) -> DataFrame:
    """One row per hour that [start, end) touches, up to ``last``."""
    slots = F.sequence(F.floor(F.col("start") / SLOT_MS), F.floor((F.least(F.col("end"), last) - 1) / SLOT_MS))
    return rows.where(F.col("start") < last).withColumn("slot", F.explode(slots))


def waits_for(requests: DataFrame) -> DataFrame:
    """Which task waits for which on what and when (``start`` and ``end`` in ms), among tasks that hold a
    lock while they wait. ``requests`` has resource, seq, task_id, requested, removed."""
    asked = materialize(grants_with_end(requests, _end_ms()).select("resource", "task_id", "req_ms", "head_ms", "end_ms"))
    last = asked.agg(F.max(F.greatest("req_ms", F.when(F.col("end_ms") < INFINITE_MS, F.col("end_ms")))) + 1).scalar()
    holds = asked.where("head_ms < end_ms").select("task_id", "resource", F.col("head_ms").alias("start"), F.col("end_ms").alias("end"))
    waits = asked.select("task_id", "resource", F.col("req_ms").alias("start"), F.least("head_ms", "end_ms").alias("end")).where("start < end")
    waiting = _overlap(waits, holds, ["task_id"]).distinct()
    blocked = _overlap(holds, waits, ["task_id"]).distinct()
    waiting = _slots(waiting, last).withColumnRenamed("task_id", "waiter")
    blocked = _slots(blocked, last).select("resource", "slot", F.col("task_id").alias("holder"), F.col("start").alias("from"), F.col("end").alias("until"))
    start, end = F.greatest("start", "from"), F.least("end", "until")
    met = waiting.join(blocked, ["resource", "slot"]).where(start < end)
    return met.select("waiter", "holder", "resource", start.alias("start"), end.alias("end")).distinct()


def _peel(edges: DataFrame) -> DataFrame:
    """Drop waits of tasks that nobody waits for meanwhile, and waits for tasks that do not wait."""
    edges, before = materialize(edges), -1
    while (count := edges.count()) != before:
        before = count
        for near, far in (("waiter", "holder"), ("holder", "waiter")):
            spans = edges.groupBy(F.col(far).alias(near)).agg(F.min("start").alias("from"), F.max("end").alias("until"))
            edges = edges.join(spans, near).where("start < until AND from < end").drop("from", "until")
        edges = materialize(edges)
    return edges


def _circles(waits: dict[int, set[int]]) -> Iterable[frozenset[int]]:
    """The largest sets of tasks that all reach each other, themselves included."""
    reach = {}
    for task in waits:
        seen, todo = set(), [task]
        while todo:
            new = waits.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        reach[task] = seen
    return {frozenset(t for t in reach[task] if task in reach.get(t, ())) for task in waits if task in reach[task]}


def _search(edges: pd.DataFrame) -> pd.DataFrame:
    """The deadlocks of one group of tasks, by going through the times at which a wait starts or ends."""
    rows = list(edges[["waiter", "holder", "resource", "start", "end"]].itertuples(index=False))
    times = sorted({r.start for r in rows} | {r.end for r in rows})
    current: dict[frozenset[int], list] = {}
    found = []
    for time in times:
        active = [r for r in rows if r.start <= time < r.end]
        waits: dict[int, set[int]] = {}
        for r in active:
            waits.setdefault(r.waiter, set()).add(r.holder)
        circles = set(_circles(waits))
        found += [(started, time, sorted(tasks), sorted(held)) for tasks, (started, held) in current.items() if tasks not in circles]
        current = {tasks: current.get(tasks, [time, set()]) for tasks in circles}
        for tasks, (_, held) in current.items():
            held.update(r.resource for r in active if r.waiter in tasks and r.holder in tasks)
    return pd.DataFrame(found, columns=["start", "end", "tasks", "resources"])


def deadlocks(requests: DataFrame) -> DataFrame:
    """One row per deadlock and unbroken time span: started, ended (null if it never ends), its tasks and the
    resources they wait for among themselves."""
    edges = _peel(waits_for(requests))
    groups = components(edges.select(F.col("waiter").alias("a"), F.col("holder").alias("b")))
    grouped = edges.join(groups, edges["waiter"] == groups["node"]).drop("node")
    found = grouped.groupBy("component").applyInPandas(
        _search, "start bigint, end bigint, tasks array<bigint>, resources array<string>")
    return found.select(from_millis("start").alias("started"), F.when(F.col("end") < INFINITE_MS, from_millis("end")).alias("ended"),
                        "tasks", "resources")
