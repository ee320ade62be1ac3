"""Lock-queue jobs over lock requests, claims and heartbeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.time import millis
from keyflow.session import materialize
from keyflow.operators.deadlocks import deadlocks as find_deadlocks
from keyflow.operators import locks as lk
from keyflow.operators import membership as m
from keyflow.plans.common import instant_or, table

D = m.DEFAULT_TIMEOUT_MS


def _req(spark, data_dir):
    return table(spark, data_dir, "lock_requests")


def lock_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """When every request reached the head of its queue and whether it waited."""
    return lk.grants(_req(spark, data_dir))


def lock_holder(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """Holder of every lock at ``at`` (default: the first request at or after the middle
    of the request time range)."""
    req = _req(spark, data_dir)
    return lk.holder_at(req, instant_or(req, "requested", at, snap=True))


def lock_ownership_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each claimant held the claimed lock at the claimed instant."""
    return lk.ownership(table(spark, data_dir, "lock_claims"), _req(spark, data_dir))


def lock_session_expiry(spark: SparkSession, data_dir: str, timeout_ms: int = D) -> DataFrame:
    """Lock grants when requests also end with their owner's session."""
    sessions = materialize(m.sessions(table(spark, data_dir, "heartbeats"), timeout_ms))
    return lk.grants_with_sessions(_req(spark, data_dir), sessions, materialize)


def orphan_lock_requests(spark: SparkSession, data_dir: str, timeout_ms: int = D) -> DataFrame:
    """Never-deleted requests whose owner's session is over."""
    hb = table(spark, data_dir, "heartbeats")
    horizon = hb.agg(F.max("ts")).scalar()
    return lk.orphans(_req(spark, data_dir), materialize(m.sessions(hb, timeout_ms)), horizon)


def lock_contention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, grants, waits and wait/hold times per lock per UTC day."""
    return lk.contention(lk.grants(_req(spark, data_dir)))


def lock_queue_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest queue per lock per minute."""
    req = _req(spark, data_dir)
    horizon = req.agg(F.greatest(F.max(millis("requested")), F.max(millis("removed")))).scalar()
    return lk.queue_depth(req, horizon)


def lock_holder_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who held each lock and when."""
    return lk.holder_intervals(_req(spark, data_dir))


def lock_wait_blame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whose locks kept whom waiting, and for how long, up to the last event of the log."""
    req = _req(spark, data_dir)
    last = req.agg(F.greatest(F.max(millis("requested")), F.max(millis("removed")))).scalar()
    return lk.wait_blame(req, last)


def lock_deadlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks that block each other for good, each waiting for a lock that another of them holds."""
    return find_deadlocks(table(spark, data_dir, "task_locks"))
