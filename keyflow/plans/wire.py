"""Binary wire records: encoding typed records and decoding raw ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow import session as ks
from keyflow.operators import wire as w
from keyflow.plans.common import publish_feed, table, topic
from keyflow.sources import folders


def encode_wire_records(spark: SparkSession, data_dir: str,
                        topic_name: str = "acct-state") -> DataFrame:
    """Typed records of a topic as 4-byte big-endian keys and UTF-8 values."""
    return w.encode(topic(spark, data_dir, topic_name))


def decode_wire_records(spark: SparkSession, data_dir: str,
                        out_folder: str | None = None) -> DataFrame:
    """Decode raw records; records with malformed keys go to the quarantine table."""
    out_folder = out_folder or ks.new_run_dir(spark, "decode_wire_records")
    raw = table(spark, data_dir, "wire_records")
    folders.publish(w.quarantined(raw), f"{out_folder}/quarantine")
    return w.decode(raw)


def wire_change_feed(spark: SparkSession, data_dir: str, marker: str = "evt=active") -> DataFrame:
    """Table change feed over raw records, re-encoded and published; records with malformed
    keys go to a quarantine table."""
    raw = table(spark, data_dir, "wire_records")
    folders.publish(w.quarantined(raw), f"{ks.new_run_dir(spark, 'wire_change_feed')}/quarantine")
    changes = w.change_feed(raw, marker).select("partition", "offset", "key_bytes", "value_bytes")
    return publish_feed(changes, "wire_change_feed", "key_bytes", "offset", "partition")
