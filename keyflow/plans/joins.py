"""Windowed joins and table enrichment over the record log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import joins as j
from keyflow.operators import payments as pay
from keyflow.operators.matching import match_once
from keyflow.plans.common import publish_feed, topic
from keyflow.session import materialize, new_run_dir
from keyflow.sources import folders

CLICKS, PAYMENTS, TIERS = "checkout-clicks", "payments", "customer-tier"


def interval_join(spark: SparkSession, data_dir: str, a_topic: str = CLICKS,
                  b_topic: str = PAYMENTS, window_ms: int = 1) -> DataFrame:
    """Pairs of A and B records of equal key within ``window_ms`` of each other."""
    return j.interval_join(topic(spark, data_dir, a_topic), topic(spark, data_dir, b_topic),
                           window_ms)


def asof_enrich(spark: SparkSession, data_dir: str, stream_topic: str = CLICKS,
                table_topic: str = TIERS) -> DataFrame:
    """Each stream record with the table value current at its time."""
    return j.asof_enrich(topic(spark, data_dir, stream_topic),
                         topic(spark, data_dir, table_topic))


def enrich_latest_snapshot(spark: SparkSession, data_dir: str, stream_topic: str = CLICKS,
                           table_topic: str = TIERS) -> DataFrame:
    """Each stream record with the table's latest value for its key."""
    return j.enrich_latest(topic(spark, data_dir, stream_topic),
                           topic(spark, data_dir, table_topic))


def join_enrich_feed(spark: SparkSession, data_dir: str, a_topic: str = CLICKS,
                     b_topic: str = PAYMENTS, table_topic: str = TIERS,
                     window_ms: int = 1) -> DataFrame:
    """Interval join of A and B, enriched from the table as of each pair's time and published."""
    pairs = materialize(j.interval_join(topic(spark, data_dir, a_topic),
                                        topic(spark, data_dir, b_topic), window_ms))
    enriched = j.enrich_pairs(pairs, topic(spark, data_dir, table_topic))
    return publish_feed(enriched, "join_enrich_feed", "key", "ts")


def join_pair_counts(spark: SparkSession, data_dir: str, a_topic: str = CLICKS,
                     b_topic: str = PAYMENTS, window_ms: int = 1) -> DataFrame:
    """Per key, the number of pairs the interval join would produce."""
    return j.pair_counts(topic(spark, data_dir, a_topic), topic(spark, data_dir, b_topic),
                         window_ms)


def processing_time_enrichment(spark: SparkSession, data_dir: str, a_topic: str = CLICKS,
                               b_topic: str = PAYMENTS, table_topic: str = TIERS,
                               window_ms: int = 1) -> DataFrame:
    """Joined pairs enriched with the table value the running job holds when it
    processes each pair (the highest log position received by then)."""
    pairs = materialize(j.pairs_as_processed(topic(spark, data_dir, a_topic),
                                             topic(spark, data_dir, b_topic), window_ms))
    return j.enrich_pairs_processing_time(pairs, topic(spark, data_dir, table_topic))


def join_window_coverage(spark: SparkSession, data_dir: str, a_topic: str = CLICKS, b_topic: str = PAYMENTS,
                         windows_ms: tuple[int, ...] = (0, 1, 2, 5, 10, 100, 1000, 60_000, 3_600_000)) -> DataFrame:
    """How many pairs each join window gives, and how many records find a partner."""
    return j.window_coverage(topic(spark, data_dir, a_topic), topic(spark, data_dir, b_topic), list(windows_ms))


def paid_clicks_report(spark: SparkSession, data_dir: str, a_topic: str = CLICKS, b_topic: str = PAYMENTS,
                       table_topic: str = TIERS, window_ms: int = 1, combine=pay.page_and_tier,
                       quarantine: str | None = None) -> DataFrame:
    """What customers of each tier paid per day after clicking which page. Payments without a
    readable amount are published to the folder ``quarantine``."""
    payments = topic(spark, data_dir, b_topic)
    folders.publish(pay.unreadable(payments), quarantine or new_run_dir(spark, "unreadable_payments"))
    return pay.paid_clicks(topic(spark, data_dir, a_topic), payments, topic(spark, data_dir, table_topic), window_ms, combine)


def payment_click_matches(spark: SparkSession, data_dir: str, a_topic: str = CLICKS, b_topic: str = PAYMENTS,
                          window_ms: int = 1) -> DataFrame:
    """Each payment with the one click that led to it, and payments left without a click."""
    return match_once(topic(spark, data_dir, a_topic), topic(spark, data_dir, b_topic), window_ms)
