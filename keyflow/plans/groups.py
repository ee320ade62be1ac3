"""Jobs over the commits of registered group members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import groups as g
from keyflow.operators import membership as m
from keyflow.plans.common import table
from keyflow.session import materialize


def _sessions(spark: SparkSession, data_dir: str, timeout_ms: int) -> DataFrame:
    return materialize(m.sessions(table(spark, data_dir, "heartbeats"), timeout_ms))


def group_rebalance_gaps(spark: SparkSession, data_dir: str, timeout_ms: int = m.DEFAULT_TIMEOUT_MS,
                         least_ms: int = 15_000) -> DataFrame:
    """When a consumer group had live members but nobody committed, as in a long rebalance."""
    return g.rebalance_gaps(table(spark, data_dir, "member_commits"), _sessions(spark, data_dir, timeout_ms), least_ms)


def partition_handovers(spark: SparkSession, data_dir: str, timeout_ms: int = m.DEFAULT_TIMEOUT_MS) -> DataFrame:
    """Every partition that passed to another member, with the pause and the records read again."""
    return g.handovers(table(spark, data_dir, "member_commits"), _sessions(spark, data_dir, timeout_ms),
                       table(spark, data_dir, "log_records"))
