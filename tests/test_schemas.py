"""Inputs must carry their declared schema; a mismatch fails instead of casting."""

import pytest
from pyspark.sql import functions as F

from keyflow.sources.schemas import LOG_RECORDS
from keyflow.sources.tables import SchemaMismatch, read_stream, read_table


def test_batch_reader_rejects_wrong_types(spark, scratch):
    path = f"{scratch}/bad"
    # made-up rows whose key column is text instead of an integer
    spark.createDataFrame([("t", 0, 1, "k", "v")], "topic string, partition int, offset long, "
                          "key string, value string").withColumn("ts", F.current_timestamp()) \
        .write.parquet(path)
    with pytest.raises(SchemaMismatch, match="key"):
        read_table(spark, path, LOG_RECORDS)
    with pytest.raises(SchemaMismatch):
        read_stream(spark, path, LOG_RECORDS)


def test_batch_reader_rejects_missing_columns(spark, scratch):
    path = f"{scratch}/short"
    spark.createDataFrame([("t", 0)], "topic string, partition int").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column offset"):
        read_table(spark, path, LOG_RECORDS)


def test_reader_returns_declared_columns_only(spark, scratch):
    path = f"{scratch}/extra"
    spark.createDataFrame([("t", 0, 1, 2, "v", None, "x")],
                          "topic string, partition int, offset long, key int, value string, "
                          "ts timestamp, extra string").write.parquet(path)
    assert read_table(spark, path, LOG_RECORDS).columns == [f.name for f in LOG_RECORDS.fields]
