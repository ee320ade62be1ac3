"""Reading and writing topics on a Kafka cluster with Spark's Kafka connector.

The jobs in this library read logs as Parquet folders in the layout a log source
delivers (``WIRE_RECORDS``: binary key and value, topic, partition, offset, timestamp,
timestampType). Spark's Kafka source produces the same layout, so a live topic plugs in
through these functions: decode it with ``keyflow.operators.wire.decode`` to get the
typed record columns. They need the ``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.wire import encode_int_key, encode_utf8


def read_topic_stream(spark: SparkSession, servers: str, topics: str,
                      starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topics`` (comma-separated) as a stream of raw records.

    ``starting_offsets`` applies to a new query only; a restarted query continues from
    its checkpoint. ``max_offsets_per_trigger`` caps the records of each micro-batch.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp",
                                "timestampType")


def read_topic(spark: SparkSession, servers: str, topics: str) -> DataFrame:
    """The records currently in ``topics`` as a batch."""
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topics).option("startingOffsets", "earliest")
            .option("endingOffsets", "latest").load()
            .select("key", "value", "topic", "partition", "offset", "timestamp",
                    "timestampType"))


def to_wire(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Typed records (key int, value string) as the Kafka sink's key/value columns;
    a null value is written as a tombstone."""
    return records.select(encode_int_key("key").alias("key"),
                          encode_utf8("value").alias("value"),
                          *([F.lit(topic).alias("topic")] if topic else []))


def write_topic_stream(records: DataFrame, servers: str, topic: str, checkpoint: str):
    """Publish a stream of typed records to ``topic`` (at-least-once)."""
    return (to_wire(records).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
