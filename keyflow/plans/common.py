"""Shared input loading and parameter handling for the plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.time import from_millis, millis, parse_instant
from keyflow.session import new_run_dir
from keyflow.sources import folders
from keyflow.sources.tables import of_topic, read_named


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_named(spark, data_dir, name)


def topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return of_topic(table(spark, data_dir, "log_records"), name)


def publish_feed(rows: DataFrame, job: str, key: str, *order: str) -> DataFrame:
    """Write ``rows`` as a keyed log below the checkpoint folder and return what it holds.

    Files hold ranges of (``key``, ``order``), so each key's rows are contiguous and in their
    order, and a hot key is written by several tasks.
    """
    folder = new_run_dir(rows.sparkSession, job)
    path = folders.publish(rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order), folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def instant(value) -> Column:
    """A fixed instant parameter as a timestamp literal."""
    return from_millis(F.lit(parse_instant(value)))


def fraction_of_range(df: DataFrame, col: str, fraction: float) -> Column:
    """The instant ``fraction`` of the way through ``df``'s ``col`` range (whole ms),
    as a lazily evaluated scalar subquery."""
    lo, hi = F.min(millis(col)), F.max(millis(col))
    point = F.floor(lo + (hi - lo) * F.lit(fraction)).cast("long")
    return from_millis(df.agg(point).scalar())


def first_event_after(df: DataFrame, col: str, fraction: float) -> Column:
    """The first ``col`` value at or after ``fraction`` of ``df``'s time range: an
    instant at which something in the table is happening."""
    point = fraction_of_range(df, col, fraction)
    return df.where(F.col(col) >= point).agg(F.min(col)).scalar()


def instant_or(df: DataFrame, col: str, value, fraction: float = 0.5,
               snap: bool = False) -> Column:
    """``value`` as an instant, or a default derived from ``df``'s ``col`` range."""
    if value is not None:
        return instant(value)
    return first_event_after(df, col, fraction) if snap else fraction_of_range(df, col, fraction)
