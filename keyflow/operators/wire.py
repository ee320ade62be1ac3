"""Conversion between raw binary log records and typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.wire import (decode_int_key, decode_utf8, encode_int_key, encode_utf8,
                                    key_is_well_formed)
from keyflow.operators.tables import table_change_feed

RAW_POSITION = ["topic", "partition", "offset"]


def encode(records: DataFrame) -> DataFrame:
    """Distinct typed records -> partition, offset, key_bytes, value_bytes."""
    return (records.dropDuplicates(["partition", "offset"])
            .select("partition", "offset", encode_int_key("key").alias("key_bytes"),
                    encode_utf8("value").alias("value_bytes")))


def decode(raw: DataFrame) -> DataFrame:
    """Distinct raw records with well-formed keys -> typed records."""
    good = raw.where(key_is_well_formed("key"))
    if not raw.isStreaming:
        good = good.dropDuplicates(RAW_POSITION)
    return good.select("topic", "partition", "offset", decode_int_key("key").alias("key"),
                       decode_utf8("value").alias("value"), F.col("timestamp").alias("ts"),
                       F.col("timestampType").alias("ts_type"))


def quarantined(raw: DataFrame) -> DataFrame:
    """Distinct raw records whose key is not null and not 4 bytes, with a reason."""
    bad = raw.where(~key_is_well_formed("key"))
    if not raw.isStreaming:
        bad = bad.dropDuplicates(RAW_POSITION)
    return bad.select(*raw.columns, F.format_string("key is %d bytes, expected 4",
                                                    F.octet_length("key")).alias("reason"))


def change_feed(raw: DataFrame, marker: str) -> DataFrame:
    """Decode, run the table change feed with ``marker``, re-encode the changes."""
    typed = decode(raw).select("partition", "offset", "key", "value", "ts")
    return encode_changes(table_change_feed(typed, marker))


def encode_changes(changes: DataFrame) -> DataFrame:
    """Changes of a table with key and value in the log's binary form."""
    return changes.select("partition", "offset", encode_int_key("key").alias("key_bytes"),
                          encode_utf8("value").alias("value_bytes"))
