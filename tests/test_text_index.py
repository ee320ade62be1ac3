"""Searching an indexed log, against a scan of all of it."""

import os

from pyspark.sql import functions as F

from keyflow.plans.common import table
from keyflow.sources import text_index
from tests.compare import spark_rows

TEXTS = ["_frozen:7", "%", "_", "東京", "sku4242", "", "active:12", "tier=staff;region=north", "sku4242", "not in any value", "é"]


def scan(log, texts):
    log = log.dropDuplicates(["topic", "partition", "offset"])
    found = [log.where(F.contains("value", F.lit(t))).select(F.lit(t).alias("text"), "topic", "partition", "offset", "key", "ts", "value")
             for t in dict.fromkeys(texts)]
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return rows


def test_search_finds_what_a_scan_finds(spark, data_root, tmp_path):
    log, folder, index = table(spark, os.path.join(data_root, "odd"), "log_records"), str(tmp_path / "log"), str(tmp_path / "index")
    log.where("offset % 2 = 0").repartitionByRange(6, "ts").write.parquet(folder)
    rows, _ = text_index.search(spark, folder, index, TEXTS)
    assert spark_rows(rows)[1] == spark_rows(scan(log.where("offset % 2 = 0"), TEXTS))[1]
    # files that join the log are found too, and only they are prepared
    log.where("offset % 2 = 1").repartitionByRange(3, "ts").write.mode("append").parquet(folder)
    assert text_index.update(spark, folder, index) == 3 and text_index.update(spark, folder, index) == 0
    rows, _ = text_index.search(spark, folder, index, TEXTS)
    assert spark_rows(rows)[1] == spark_rows(scan(log, TEXTS))[1]


def test_files_without_the_text_are_skipped(spark, tmp_path):
    # made-up values; each file has words of its own
    values = spark.range(8000).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.col("id").cast("int").alias("key"),
        F.concat(F.lit("word"), F.floor(F.col("id") / 1000), F.lit("x"), F.col("id")).alias("value"), F.current_timestamp().alias("ts"))
    values.repartitionByRange(8, "offset").write.parquet(str(tmp_path / "log"))
    rows, report = text_index.search(spark, str(tmp_path / "log"), str(tmp_path / "index"), ["word3x", "x5999"])
    assert rows.count() == 1001 and report["files_read"] + report["files_skipped"] == 8 and report["files_read"] <= 4
    rows, report = text_index.search(spark, str(tmp_path / "log"), str(tmp_path / "index"), ["nowhere"])
    assert rows.count() == 0 and report == {"files_read": 0, "files_skipped": 8}
