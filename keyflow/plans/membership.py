"""Membership jobs over heartbeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.time import millis, parse_instant
from keyflow.operators import membership as m
from keyflow.operators.suspicion import suspicions
from keyflow.plans.common import instant, instant_or, table
from keyflow.session import materialize

D = m.DEFAULT_TIMEOUT_MS


def _hb(spark, data_dir):
    return table(spark, data_dir, "heartbeats")


def member_sessions(spark: SparkSession, data_dir: str, timeout_ms: int = D) -> DataFrame:
    """Live sessions of every registered member."""
    return m.sessions(_hb(spark, data_dir), timeout_ms)


def members_live(spark: SparkSession, data_dir: str, at=None, timeout_ms: int = D) -> DataFrame:
    """Live members of every group at ``at`` (default: the first beat at or after the
    middle of the heartbeat time range)."""
    hb = _hb(spark, data_dir)
    return m.members_live(hb, instant_or(hb, "ts", at, snap=True), timeout_ms)


def member_changes(spark: SparkSession, data_dir: str, timeout_ms: int = D) -> DataFrame:
    """A joined and a left notification per session."""
    return m.changes(m.sessions(_hb(spark, data_dir), timeout_ms))


def live_member_timeline(spark: SparkSession, data_dir: str, timeout_ms: int = D) -> DataFrame:
    """Live members per group at every minute boundary."""
    return m.timeline(m.sessions(_hb(spark, data_dir), timeout_ms))


def member_uptime(spark: SparkSession, data_dir: str, timeout_ms: int = D) -> DataFrame:
    """Live milliseconds and session starts per member per UTC day."""
    return m.uptime(m.sessions(_hb(spark, data_dir), timeout_ms))


def near_expiry_gaps(spark: SparkSession, data_dir: str, timeout_ms: int = D,
                     share: float = 0.66) -> DataFrame:
    """Heartbeat gaps that nearly expired a session."""
    return m.near_expiry(_hb(spark, data_dir), timeout_ms, share)


def session_duration_quantiles(spark: SparkSession, data_dir: str,
                               timeout_ms: int = D) -> DataFrame:
    """Session count, median, p95 and longest session per group."""
    return m.duration_quantiles(m.sessions(_hb(spark, data_dir), timeout_ms))


def membership_watch(spark: SparkSession, data_dir: str, timeout_ms: int = D) -> DataFrame:
    """Joined, left and live members at every membership change (batch form)."""
    return m.watch(m.sessions(_hb(spark, data_dir), timeout_ms))


def restart_list(spark: SparkSession, data_dir: str, timeout_ms: int = D, patience_ms: int = 60_000,
                 now=None, after=None) -> DataFrame:
    """Servers that died and did not come back by themselves by ``now`` (default: the last beat);
    with ``after``, only those due since then."""
    hb = _hb(spark, data_dir)
    now_ms = F.lit(parse_instant(now)) if now is not None else hb.agg(F.max(millis("ts"))).scalar()
    after_ms = F.lit(parse_instant(after)) if after is not None else None
    return m.restart_list(hb, materialize(m.sessions(hb, timeout_ms)), now_ms, timeout_ms, patience_ms, after_ms)


def suspect_members(spark: SparkSession, data_dir: str, timeout_ms: int = D, after=None) -> DataFrame:
    """Servers suspected dead from their own usual gaps, and which suspicions were false alarms; with
    ``after``, only those due since then."""
    hb = _hb(spark, data_dir)
    return suspicions(hb, hb.agg(F.max("ts")).scalar(), timeout_ms, after=None if after is None else instant(after))
